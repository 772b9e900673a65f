"""One job per query: each takes a session and the folder of input tables
and returns the result as a DataFrame.

Jobs whose purpose includes writing (observations, quarantine, panels,
reports) write to a fresh folder under the session's work root (the
cluster's checkpoint folder) and return the table read back from it, so the
result has a short lineage.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.config import PRESETS, TABLES_BY_NAME, PanelWindow
from panelsmith.operators import annual as A
from panelsmith.operators import grid as G
from panelsmith.operators.combine import overlay_preferred as overlay
from panelsmith.operators.entities import resolve_names_prefix as resolve_prefix
from panelsmith.operators.spells import recession_spells as spells
from panelsmith.plans import build as B
from panelsmith.plans import measures as M
from panelsmith.plans import ownership as O
from panelsmith.plans import preflight as P
from panelsmith.plans import refresh as N
from panelsmith.plans import unemployment as U
from panelsmith.plans.finalize import finalize_panel as finalize, sorted_panel
from panelsmith.plans.reconcile import reconcile_sources as reconcile
from panelsmith.plans.rejects import panel_rejects as rejects
from panelsmith.session import fresh_dir, work_root
from panelsmith.sources import reports as R
from panelsmith.sources import revisions as V
from panelsmith.sources import series as S
from panelsmith.sources import sheets as W
from panelsmith.sources.sinks import read_panel_csv, write_panel_csv, write_parquet
from panelsmith.sources.tables import Inputs

FULL = PRESETS["full"]


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder and read it back."""
    path = fresh_dir(spark, name)
    write_parquet(df, path)
    return spark.read.parquet(path)


def _build(spark: SparkSession, root: str, materialize: bool = False) -> B.PanelBuild:
    """A build over the tables under ``root``.

    A job that reads one measure reads the observations lazily, so that
    measure is filtered before the landings are joined; jobs over several
    measures or tables (``materialize``) store the observations once,
    partitioned by measure, and read back only what each step needs.
    """
    return B.PanelBuild(spark, root, FULL, materialize=materialize)


# Landed series ---------------------------------------------------------------

def scan_series_csv(spark, root):
    return S.scan_series_csv(Inputs(spark, root).series_obs)


def landing_quarantine(spark, root):
    """Unusable landings, written apart from the observations."""
    return _written(spark, S.landing_quarantine(Inputs(spark, root).series_obs), "quarantine")


def ingest_series_files(spark, root):
    """Observations of each series' latest usable landing; unusable landings
    are written to a quarantine table first."""
    i = Inputs(spark, root)
    _written(spark, S.landing_quarantine(i.series_obs), "quarantine")
    return _written(spark, S.ingest_series_files(i.series_obs, i.measures), "observations")


def revision_log(spark, root):
    """Every revision of a published value, in a table of its own."""
    return _written(spark, V.revision_log(Inputs(spark, root).series_obs), "revisions")


def scan_series_json(spark, root):
    return S.scan_series_json(Inputs(spark, root).series_docs)


def fallback_source(spark, root):
    return _build(spark, root).observations


def load_entity_series(spark, root, measure: str = "UR"):
    """One measure of all target areas; fails if none of them has it."""
    loaded = _written(spark, _build(spark, root).src.load(measure), f"series-{measure}")
    if loaded.isEmpty():
        raise LookupError(f"no target area has a usable series of {measure}")
    return loaded


def missing_series(spark, root):
    return _build(spark, root).missing_series()


def series_summary(spark, root):
    return S.series_summary(_build(spark, root).observations)


def ingest_series_stream(spark, root):
    from panelsmith.streaming.ingest import run_ingest_stream

    return run_ingest_stream(spark, f"{root.rstrip('/')}/series_obs.parquet",
                             Inputs(spark, root).measures, fresh_dir(spark, "ingest-stream"))


# Population and per-capita ---------------------------------------------------

def annual_last(spark, root):
    return A.annual_last(_build(spark, root).src.load("POP")).select(
        "state_abbr", F.col("year").cast("int").alias("year"), "value"
    )


def forward_fill(spark, root):
    return A.forward_fill(annual_last(spark, root), "state_abbr", "year")


def population_panel(spark, root):
    return M.population_panel(_build(spark, root).src)


def _joined(b: B.PanelBuild) -> DataFrame:
    """Quarterly income totals with their year's population."""
    return M.quarterly_with_population(b.src, "OTOT", M.population_panel(b.src)).select(
        "state_abbr", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        "value", "population",
    )


def _per_person(b: B.PanelBuild) -> DataFrame:
    return _joined(b).select(
        "state_abbr", "year", "quarter", A.per_capita("value", "population").alias("per_person")
    )


def join_annual(spark, root):
    return _joined(_build(spark, root, materialize=True))


def per_capita(spark, root):
    return _per_person(_build(spark, root, materialize=True))


def overlay_preferred(spark, root):
    b = _build(spark, root, materialize=True)
    computed = _per_person(b).withColumnRenamed("per_person", "value")
    published = M.published_income(b.src).select("state_abbr", "year", "quarter", "value")
    both = computed.join(published.select("state_abbr").distinct(), "state_abbr", "left_semi")
    return overlay(both, published, ["state_abbr", "year", "quarter"])


def splice_sources(spark, root, cutover: int = 2005):
    b = _build(spark, root, materialize=True)
    window = PRESETS["full"].__class__(2001, 2025, True, cutover)
    return M.splice_output(b.src, window).select(
        "state_abbr", F.col("year").cast("int").alias("year"), F.col("quarter").cast("int").alias("quarter"),
        "value", "source",
    )


def route_source(spark, root):
    return M.route_source(_build(spark, root).src, FULL)


def income_per_capita_panel(spark, root):
    """Income per person; writes the table and the per-method counts."""
    b = _build(spark, root, materialize=True)
    routes = M.route_source(b.src, FULL)
    _written(spark, M.method_counts(routes), "income-methods")
    return _written(spark, sorted_panel(M.income_per_capita_panel(b.src, FULL, routes)), "income_per_capita")


def gdp_per_capita_panel(spark, root):
    return _written(spark, sorted_panel(_build(spark, root, materialize=True).gdp()), "gdp_per_capita")


# Unemployment -------------------------------------------------------------------

def interval_half_width(spark, root):
    return W.interval_widths(Inputs(spark, root).sheet_rows)


def error_reference(spark, root):
    """Reference rates and margins; target areas without one are listed in a table of their own."""
    b = _build(spark, root)
    reference = _written(spark, b.reference, "error-reference")
    _written(spark, b.targets.join(reference.withColumnRenamed("state_abbr", "code"), "code", "left_anti"), "areas-without-error-reference")
    return reference


def attach_scaled_error(spark, root):
    b = _build(spark, root)
    rates = b.src.load("UR").select("state_abbr", "date", F.col("value").alias("unemployment_rate"))
    return U.attach_scaled_error(rates, b.reference, "unemployment_rate")


def complete_grid(spark, root):
    return U.rate_grid(_build(spark, root).src, FULL)


def interpolate_inside(spark, root):
    return G.interpolate_inside(complete_grid(spark, root), value="unemployment_rate")


def imputation_audit(spark, root):
    grid = complete_grid(spark, root)
    return G.imputation_audit(grid, G.interpolate_inside(grid, value="unemployment_rate"), value="unemployment_rate")


def unfilled_gaps(spark, root, n: int = 10):
    return G.unfilled_gaps(interpolate_inside(spark, root), n, value="unemployment_rate")


def monthly_rate_panel(spark, root, on_gap: str = "keep"):
    return _written(spark, sorted_panel(_build(spark, root).monthly(on_gap)), "monthly_rate")


def quarterly_mean(spark, root):
    return U.raw_quarterly_mean(_build(spark, root).src)


def quarterly_rate_panel(spark, root):
    return _written(spark, sorted_panel(_build(spark, root).quarterly()), "quarterly_rate")


def finalize_panel(spark, root):
    b = _build(spark, root)
    obs = b.src.load("UR").select(
        "state_abbr", F.year("date").alias("year"), F.month("date").alias("month"), "date", "value"
    )
    return sorted_panel(finalize(obs, M.entities(b.inputs.areas), FULL, "M", ["value"], order=["date"]))


# Workbooks and reports -------------------------------------------------------------

def scan_workbook_rows(spark, root):
    """Workbook rows in book and row order with typed cells."""
    rows = Inputs(spark, root).sheet_rows
    return rows.select("book", "sheet", "row_no", "cells").orderBy("book", "sheet", "row_no")


def entity_allow_list(spark, root):
    i = Inputs(spark, root)
    allowed = W.entity_allow_list(i.sheet_rows, i.areas)
    W.require_allow_list(allowed)
    return allowed


def blocks_inline_header(spark, root):
    return W.blocks_inline_header(Inputs(spark, root).sheet_rows).select("book", "row_no", "year")


def blocks_subheader(spark, root):
    return W.blocks_subheader(Inputs(spark, root).sheet_rows).select("book", "row_no", "year")


def unpivot_value_pairs(spark, root):
    return W.unpivot_value_pairs(W.tagged_rows(Inputs(spark, root).sheet_rows)).select(
        "book", "row_no", "layout", "label", "year", F.col("quarter").cast("int").alias("quarter"),
        "rate", "margin",
    )


def resolve_names_exact(spark, root):
    i = Inputs(spark, root)
    return W.resolve_sheet_labels(i.sheet_rows, i.areas)


def tidy_workbook(spark, root):
    i = Inputs(spark, root)
    tidy = W.tidy_workbook(i.sheet_rows, i.areas).orderBy("state_abbr", "year", "quarter")
    return _written(spark, tidy, "tidy_workbook")


def scan_report_lines(spark, root):
    return R.scan_report_lines(Inputs(spark, root).report_lines)


def locate_year_column(spark, root):
    return R.locate_year_column(R.scan_report_lines(Inputs(spark, root).report_lines))


def extract_report_rows(spark, root):
    return R.extract_report_rows(R.scan_report_lines(Inputs(spark, root).report_lines))


def normalize_labels(spark, root):
    return R.normalize_labels(extract_report_rows(spark, root))


def resolve_names_prefix(spark, root):
    i = Inputs(spark, root)
    return resolve_prefix(normalize_labels(spark, root), i.areas)


def report_year_values(spark, root, strict: bool = False):
    """One rate per area and release year; what wasn't found is listed, and fails the job if ``strict``."""
    i = Inputs(spark, root)
    values = _written(spark, O.report_year_values(i.report_lines, i.areas), "report-values")
    releases = R.scan_report_lines(i.report_lines).select("release_year").distinct().where("release_year is not null")
    years = sorted(r[0] for r in releases.collect())
    if strict:
        O.require_report_values(values, i.areas, years)
    _written(spark, O.report_gaps(values, i.areas, years), "report-gaps")
    return values


def annual_to_quarters(spark, root, years=tuple(range(2001, 2007))):
    i = Inputs(spark, root)
    return O.annual_report_quarters(i.report_lines, i.areas, list(years))


def bridge_years(spark, root, cutover: int = 2005):
    i = Inputs(spark, root)
    return O.bridge_years(W.tidy_workbook(i.sheet_rows, i.areas), cutover)


def ownership_panel(spark, root):
    return _written(spark, sorted_panel(_build(spark, root).ownership()), "ownership")


# Quality and provenance ---------------------------------------------------------------

def _facts(spark, root):
    return _build(spark, root, materialize=True).facts


def source_notes(spark, root):
    b = _build(spark, root, materialize=True)
    return _written(spark, B.source_notes(b.facts, B.TABLE_NAMES, FULL), "source_notes")


def build_panel_set(spark, root, window: str = "full", out: str | None = None):
    """Publish the panel set of a window in ``out``; a rerun there replaces it."""
    return B.build_panel_set(spark, root, out or f"{work_root(spark)}/panel-set", PRESETS[window]).summary


def build_preflight(spark, root, strict: bool = False):
    """What each source fails to give, written whole; errors fail the job if ``strict``."""
    b = _build(spark, root)
    i = b.inputs
    reports = O.report_year_values(i.report_lines, i.areas, list(P.REPORT_YEARS))
    gaps = _written(spark, P.source_gaps(b.targets, i.measures, b.observations, reports, b.reference), "source-gaps")
    if strict:
        P.require_sources(gaps)
    return gaps


def reconcile_sources(spark, root):
    """How far the sources that a panel splices agree where they overlap."""
    b = _build(spark, root, materialize=True)
    i = b.inputs
    years = range(FULL.start_year, FULL.end_year + 1)
    found = reconcile(
        b.src, O.report_year_values(i.report_lines, i.areas, list(years)), W.tidy_workbook(i.sheet_rows, i.areas), b.targets, years[0], years[-1]
    )
    return _written(spark, found, "reconciled-sources")


def recession_spells(spark, root):
    """When unemployment in each area stood well above its low of the past year."""
    return _written(spark, spells(_build(spark, root).monthly()), "recession-spells")


def compare_panel_coverage(spark, root):
    out = fresh_dir(spark, "panel-coverage")
    parts = []
    loaded = _build(spark, root, materialize=True)
    for w in ("standard", "extended"):
        s = B.write_panel_set(loaded.for_window(PRESETS[w]), out).summary
        parts.append(s.select("file", F.lit(w).alias("window"), "status"))
    both = parts[0].unionByName(parts[1])
    return both.withColumn("complete", F.col("status") == "ok")


# Assembled panel files -----------------------------------------------------------------


def panel_rejects(spark, root):
    """Lines that cleaning doesn't deliver, written as they came, and their number per file and reason."""
    i = Inputs(spark, root)
    rejected = _written(spark, rejects(i.panel_lines, i.areas, FULL), "rejected-lines")
    _written(spark, rejected.groupBy("file", "reason").count(), "reject-counts")
    return rejected.select("file", "line_no", "reason")


def write_panel_csv_roundtrip(spark, root):
    """Write the monthly panel as headed CSV and read it back unchanged."""
    df = sorted_panel(_build(spark, root).monthly("keep"))
    path = fresh_dir(spark, "monthly-csv")
    write_panel_csv(df, path)
    return read_panel_csv(spark, path, df.schema)
