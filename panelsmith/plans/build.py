"""Build the five panel tables, their notes and quality reports.

A build reads the input tables once per plan, composes every table lazily,
and acts only at the sinks.  The outputs of a window are published as a whole
once all are written, so a stopped run never leaves a partial set, and a rerun
replaces what it left.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.config import PRESETS, TABLES, TABLES_BY_NAME, PanelWindow
from panelsmith.operators import quality as Q
from panelsmith.plans import measures as M
from panelsmith.plans import unemployment as U
from panelsmith.plans.finalize import in_window, sorted_panel
from panelsmith.plans.ownership import ownership_panel
from panelsmith.session import fresh_dir
from panelsmith.sources.published import PublishedFolder
from panelsmith.sources.series import (
    chosen_sources, fallback_series, latest_arrivals, missing_series, target_areas, unpacked,
)
from panelsmith.sources.sheets import error_reference
from panelsmith.sources.sinks import read_panel_csv, write_panel_csv
from panelsmith.sources.tables import Inputs

TABLE_NAMES = [t.name for t in TABLES]

# Provenance text per table: source, seasonal adjustment, units and method.
NOTE_TEXT = {
    "gdp_per_capita": (
        "Real gross product by area (quarterly, annual before the cutover) over resident population",
        "Seasonally adjusted annual rate",
        "Chained dollars per person",
        "Quarterly output times 1e6 over annual population",
    ),
    "income_per_capita": (
        "Personal income per person where published, else total personal income over population",
        "Seasonally adjusted annual rate",
        "Dollars per person",
        "Method chosen per area: published, computed from totals, or a blend",
    ),
    "monthly_rate": (
        "Monthly unemployment rate by area with 90 percent margins from the rate error workbook",
        "Seasonally adjusted",
        "Percent",
        "Interior gaps filled by linear interpolation; margins scaled from the reference rate",
    ),
    "quarterly_rate": (
        "Quarterly means of the monthly unemployment rate panel",
        "Seasonally adjusted",
        "Percent",
        "Complete quarters only (three months); means rounded to 4 decimals",
    ),
    "ownership": (
        "Homeownership rate by area from the quarterly workbook, annual text reports before it",
        "Not seasonally adjusted",
        "Percent",
        "Annual report rates copied to all four quarters where used",
    ),
}
BACKFILLED = ("gdp_per_capita", "ownership")


def stored_series(series: DataFrame) -> DataFrame:
    """Loaded series written to the work folder by measure and read back."""
    spark = series.sparkSession
    path = fresh_dir(spark, "series")
    series.write.partitionBy("measure").parquet(path)
    return spark.read.schema(series.schema).parquet(path).select(*series.columns)


@dataclass
class PanelBuild:
    """Lazy plans of one panel build over the input tables under ``root``."""

    spark: SparkSession
    root: str
    window: PanelWindow = PRESETS["full"]

    @cached_property
    def inputs(self) -> Inputs:
        return Inputs(self.spark, self.root)

    materialize: bool = True

    @cached_property
    def series(self) -> DataFrame:
        """Every loaded series with its observations, one row a series.

        Every panel starts from this table, so it is written once to the work
        folder, partitioned by measure, and read back: later plans read only
        the measure they need (partition pruning) and carry a short lineage.
        """
        i = self.inputs
        # One small row a series, stored first: the landed rows are then read
        # twice in all, to choose the landings and to take their values.
        path = fresh_dir(self.spark, "series-sources")
        chosen_sources(latest_arrivals(i.series_obs, i.series_docs), i.measures).write.parquet(path)
        series = fallback_series(i.series_obs, i.series_docs, i.measures, chosen=self.spark.read.parquet(path))
        return stored_series(series) if self.materialize else series

    @cached_property
    def observations(self) -> DataFrame:
        """Loaded observations of every series, one row each."""
        return unpacked(self.series).select("series_id", "code", "measure", "date", "value", "source")

    @cached_property
    def src(self) -> M.SeriesSet:
        return M.SeriesSet(self.series, self.inputs.areas)

    @cached_property
    def reference(self) -> DataFrame:
        return error_reference(self.inputs.sheet_rows, self.inputs.areas)

    @cached_property
    def targets(self) -> DataFrame:
        return target_areas(self.inputs.areas)

    def gdp(self) -> DataFrame:
        return M.gdp_per_capita_panel(self.src, self.window)

    def income(self) -> DataFrame:
        return M.income_per_capita_panel(self.src, self.window)

    def monthly(self, on_gap: str = "keep") -> DataFrame:
        return U.monthly_rate_panel(self.src, self.reference, self.window, on_gap)

    def quarterly(self, monthly: DataFrame | None = None) -> DataFrame:
        return in_window(U.quarterly_rate_panel(self.monthly() if monthly is None else monthly), self.window)

    def ownership(self) -> DataFrame:
        i = self.inputs
        return ownership_panel(i.sheet_rows, i.report_lines, i.areas, self.window)

    def tables(self) -> dict[str, DataFrame]:
        monthly = self.monthly()
        return {
            "gdp_per_capita": self.gdp(),
            "income_per_capita": self.income(),
            "monthly_rate": monthly,
            "quarterly_rate": self.quarterly(monthly),
            "ownership": self.ownership(),
        }

    def _stored(self, df: DataFrame, name: str) -> DataFrame:
        path = fresh_dir(self.spark, f"{self.window.name}-{name}")
        sorted_panel(df).write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    @cached_property
    def stored_tables(self) -> dict[str, DataFrame]:
        """The five tables, each computed once, written sorted to the work
        folder and read back.

        Reports over several tables read these, so no table is recomputed
        per report, and the quarterly table is averaged from the stored
        monthly one.
        """
        monthly = self._stored(self.monthly(), "monthly_rate")
        return {
            "gdp_per_capita": self._stored(self.gdp(), "gdp_per_capita"),
            "income_per_capita": self._stored(self.income(), "income_per_capita"),
            "monthly_rate": monthly,
            "quarterly_rate": self._stored(self.quarterly(monthly), "quarterly_rate"),
            "ownership": self._stored(self.ownership(), "ownership"),
        }

    @cached_property
    def facts(self) -> DataFrame:
        """The facts of the stored tables, kept for all reports."""
        return stored_facts(self.stored_tables)

    def for_window(self, window: PanelWindow) -> PanelBuild:
        """A build of another window from the same loaded series, which don't depend on it."""
        other = PanelBuild(self.spark, self.root, window, self.materialize)
        other.series = self.series
        return other

    def missing_series(self) -> DataFrame:
        i = self.inputs
        return missing_series(self.observations, i.areas, i.measures)


def stored_facts(tables: dict[str, DataFrame]) -> DataFrame:
    """The facts of built tables, written to the work folder and read back: several reports start from them."""
    facts = Q.panel_facts(tables)
    path = fresh_dir(facts.sparkSession, "panel-facts")
    facts.write.parquet(path)
    return facts.sparkSession.read.schema(facts.schema).parquet(path)


def source_notes(facts: DataFrame, names: list[str], window: PanelWindow) -> DataFrame:
    """One provenance row per table: fixed text, observed range and whether
    the table reaches the window start (plus the cutover where backfilled)."""
    spark = facts.sparkSession
    meta = spark.createDataFrame(
        [
            (
                n, ("monthly_" if n == "monthly_rate" else "") + TABLES_BY_NAME[n].value_col, TABLES_BY_NAME[n].output_file, *NOTE_TEXT[n][:3],
                "Monthly" if TABLES_BY_NAME[n].frequency == "M" else "Quarterly",
                NOTE_TEXT[n][3],
                (f"Annual values fill the years before {window.cutover}." if window.backfill and n in BACKFILLED
                 else (f"No annual backfill; cutover year {window.cutover} not applied." if n in BACKFILLED else "")),
            )
            for n in names
        ],
        "file string, variable string, output_file string, source string, seasonal_adjustment string, units string, "
        "frequency string, method string, splice string",
    )
    rng = Q.coverage_range(facts, names)
    reach = Q.reaches_start(facts, names, window.start_year)
    notes = F.concat_ws(
        " ", F.concat(F.col("method"), F.lit(".")),
        F.when(F.col("reaches"), F.lit(f"Covers the window from {window.start_year} on.")).otherwise(F.lit(f"Begins after the window's first period, in {window.start_year}.")),
        F.when(F.col("splice") != "", F.col("splice")),
    )
    return meta.join(rng, "file").join(reach, "file").select(
        "variable", "source", "frequency", "seasonal_adjustment", "units", "date_range",
        "output_file", notes.alias("notes"),
    )


def clean_built_table(df: DataFrame, name: str, areas: DataFrame, window: PanelWindow) -> DataFrame:
    """Clean a built table to its contract: canonical codes and names of
    target entities, the window, the last row per entity and date, sorted."""
    spec = TABLES_BY_NAME[name]
    code = F.upper(F.trim("state_abbr"))
    names = target_areas(areas).select(F.col("code").alias("state_abbr"), F.col("name").alias("state"))
    rows = in_window(df.withColumn("state_abbr", code).drop("state").join(names, "state_abbr"), window)
    rows = rows.where(F.col("year").isNotNull() & F.col(spec.period).isNotNull())
    # Dealt in the order of the sorted table, the rows are shuffled once for the aggregate and the sort.
    dealt = rows.repartitionByRange(F.col("state_abbr").asc_nulls_last())
    last = dealt.groupBy("state_abbr", "date").agg(
        F.max_by(F.struct(*[c for c in spec.columns if c not in ("state_abbr", "date")]),
                 F.struct("year", spec.period)).alias("_r")
    )
    flat = last.select("state_abbr", "date", "_r.*")
    return sorted_panel(flat.select(*spec.columns))


@dataclass
class BuildOutput:
    run_dir: str
    summary: DataFrame


def build_panel_set(spark: SparkSession, root: str, out: str, window: PanelWindow) -> BuildOutput:
    """:func:`write_panel_set` for the tables under ``root``."""
    return write_panel_set(PanelBuild(spark, root, window), out)


def write_panel_set(b: PanelBuild, out: str) -> BuildOutput:
    """Write the five tables, notes, raw report, missing series, the cleaned
    layer and its report; return ``file, rows, status`` per table.

    The set lies in ``<out>/<window name>``, a :class:`PublishedFolder`."""
    spark, window = b.spark, b.window
    folder = PublishedFolder(spark, f"{out.rstrip('/')}/{window.name}")
    run_dir = folder.unused()
    monthly = b.monthly()
    path = f"{run_dir}/raw/monthly_rate"
    write_panel_csv(sorted_panel(monthly), path)
    monthly = read_panel_csv(spark, path, monthly.schema)
    tables = {
        "gdp_per_capita": b.gdp(),
        "income_per_capita": b.income(),
        "monthly_rate": monthly,
        "quarterly_rate": b.quarterly(monthly),
        "ownership": b.ownership(),
    }
    raw = {}
    for name, df in tables.items():
        path = f"{run_dir}/raw/{name}"
        if name != "monthly_rate":
            write_panel_csv(sorted_panel(df), path)
        raw[name] = read_panel_csv(spark, path, df.schema)
    facts = stored_facts(raw)
    write_panel_csv(source_notes(facts, TABLE_NAMES, window), f"{run_dir}/raw/source_notes")
    targets = b.targets
    raw_profile = Q.profile_panel(facts, targets, TABLE_NAMES)
    write_panel_csv(raw_profile, f"{run_dir}/raw/data_quality_report")
    write_panel_csv(b.missing_series(), f"{run_dir}/raw/missing_series")
    cleaned = {}
    for name, df in raw.items():
        path = f"{run_dir}/cleaned/{name}"
        write_panel_csv(clean_built_table(df, name, b.inputs.areas, window), path)
        cleaned[name] = read_panel_csv(spark, path, df.schema)
    facts = stored_facts(cleaned)
    write_panel_csv(source_notes(facts, TABLE_NAMES, window), f"{run_dir}/cleaned/source_notes")
    graded = Q.grade_panel(Q.profile_panel(facts, targets, TABLE_NAMES), targets, window)
    report_path = f"{run_dir}/cleaned/data_quality_report"
    write_panel_csv(graded, report_path)
    folder.publish()
    report = spark.read.schema(graded.schema).options(header="true", emptyValue="").csv(report_path)
    return BuildOutput(run_dir, report.select("file", "rows", "status"))
