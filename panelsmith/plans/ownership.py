"""Quarterly homeownership: workbook rows, bridged and backfilled from the
annual text reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.config import PanelWindow
from panelsmith.functions.periods import quarter_end, quarter_from_label
from panelsmith.operators.annual import annual_to_quarters
from panelsmith.operators.combine import dedupe_keep_last
from panelsmith.operators.entities import resolve_names_prefix
from panelsmith.plans.failures import fail_if_any
from panelsmith.plans.finalize import in_window
from panelsmith.sources.reports import (
    extract_report_rows, is_page_break, locate_year_column, normalize_labels, scan_report_lines,
)
from panelsmith.sources.series import target_areas
from panelsmith.sources.sheets import entity_allow_list, tidy_workbook


class MissingReportDataError(ValueError):
    """A strict extraction missed a year's header or a target entity."""


def report_year_values(
    report_lines: DataFrame, areas: DataFrame, years: list[int] | None = None,
) -> DataFrame:
    """One year's rate per target entity, read from that year's column in
    the reports of its own release.

    Data lines run from the year's header to the next page break.  Labels
    resolve against every area (so an excluded area cannot take a target's
    value by prefix) and are filtered to the targets afterwards.  The last
    line per entity and year wins.
    """
    lines = scan_report_lines(report_lines)
    if years is not None:
        lines = lines.where(F.col("release_year").isin(*years))
    loc = locate_year_column(lines)
    breaks = lines.where(is_page_break("text")).select("file", F.col("line_no").alias("_brk"))
    ends = (
        loc.join(breaks, "file", "left")
        .groupBy("file", "year", "header_line", "column")
        .agg(F.min(F.when(F.col("_brk") > F.col("header_line"), F.col("_brk"))).alias("_end"))
    )
    rows = extract_report_rows(lines).join(ends, "file").where(
        (F.col("line_no") > F.col("header_line"))
        & (F.col("_end").isNull() | (F.col("line_no") < F.col("_end")))
    ).withColumn("rate", F.get("numbers", F.col("column"))).where(F.col("rate").isNotNull())
    norms = normalize_labels(rows.select("label"))
    resolved = norms.join(resolve_names_prefix(norms.select("norm"), areas), "norm").select(
        "label", "state_abbr"
    )
    targets = target_areas(areas).select(F.col("code").alias("state_abbr"))
    hits = rows.join(resolved, "label").join(targets, "state_abbr", "left_semi")
    return hits.groupBy("state_abbr", "year").agg(
        F.max_by("rate", F.struct("file", "line_no")).alias("rate")
    ).select("state_abbr", F.col("year").cast("int").alias("year"), "rate")


def report_gaps(values: DataFrame, areas: DataFrame, years: list[int]) -> DataFrame:
    """Target entities (and years) with no value: ``state_abbr`` null marks
    a year whose header was not found at all."""
    targets = target_areas(areas).select(F.col("code").alias("state_abbr"))
    wanted = targets.select("state_abbr", F.explode(F.array(*[F.lit(y) for y in years])).alias("year"))
    missing = wanted.join(values, ["state_abbr", "year"], "left_anti")
    found_years = values.select("year").distinct()
    no_year = (
        values.sparkSession.createDataFrame([(y,) for y in years], "year int")
        .join(found_years, "year", "left_anti")
        .select(F.lit(None).cast("string").alias("state_abbr"), "year")
    )
    return no_year.unionByName(missing)


def require_report_values(values: DataFrame, areas: DataFrame, years: list[int]) -> None:
    """Fail if a year's header or a target area's value is missing."""
    fail_if_any(report_gaps(values, areas, years), "report-gaps", MissingReportDataError, "report values missing")


def annual_report_quarters(
    report_lines: DataFrame, areas: DataFrame, years: list[int]
) -> DataFrame:
    """Annual report rates copied to quarters 1-4, margins null."""
    vals = report_year_values(report_lines, areas, years).where(F.col("year").isin(*years))
    return annual_to_quarters(vals).select(
        "state_abbr", "year", F.col("quarter").cast("int").alias("quarter"),
        F.col("rate").alias("homeownership_rate"),
        F.lit(None).cast("double").alias("margin_of_error"),
    )


def bridge_years(tidy: DataFrame, cutover: int = 2005) -> DataFrame:
    """Years from the cutover up to, not including, the first workbook year."""
    first = tidy.agg(F.min("year").alias("_f"))
    seq = F.when(
        F.col("_f") > cutover, F.sequence(F.lit(cutover), F.col("_f") - 1)
    ).otherwise(F.array().cast("array<int>"))
    return first.select(F.explode(seq).alias("year")).select(F.col("year").cast("int"))


def ownership_panel(
    sheet_rows: DataFrame, report_lines: DataFrame, areas: DataFrame, window: PanelWindow
) -> DataFrame:
    """Quarterly homeownership rate and margin per allowed target entity."""
    allowed = entity_allow_list(sheet_rows, areas)
    tidy = tidy_workbook(sheet_rows, areas, allowed)
    book = tidy.select(
        "state_abbr", "year", quarter_from_label("quarter").alias("quarter"),
        F.col("homeownership_rate_pct").alias("homeownership_rate"), "margin_of_error",
        F.lit(1).alias("_rank"),
    )
    parts = book
    if window.backfill:
        book = book.where(F.col("year") >= window.cutover)
        early = list(range(window.start_year, window.cutover))
        bridge = bridge_years(book, window.cutover)
        # Bridge years lie between the cutover and the first workbook year,
        # so the report years to read are bounded by the report releases.
        annual = annual_report_quarters(
            report_lines, areas, early + list(range(window.cutover, window.end_year + 1))
        )
        annual = annual.join(
            bridge.unionByName(
                areas.sparkSession.createDataFrame([(y,) for y in early] or [(None,)], "year int")
            ).where(F.col("year").isNotNull()),
            "year", "left_semi",
        )
        parts = book.unionByName(annual.withColumn("_rank", F.lit(0)))
    names = target_areas(areas).select(F.col("code").alias("state_abbr"), F.col("name").alias("state"))
    rows = (
        parts.join(allowed.select("state_abbr"), "state_abbr", "left_semi")
        .join(names, "state_abbr")
        .transform(in_window, window)
    )
    rows = dedupe_keep_last(rows, ["state_abbr", "year", "quarter"], ["_rank"])
    return rows.select(
        "state", "state_abbr", "year", "quarter", quarter_end("year", "quarter").alias("date"),
        "homeownership_rate", "margin_of_error",
    )
