"""Account for the lines of assembled panel files that cleaning doesn't deliver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.config import PanelWindow
from panelsmith.functions.periods import month_end, quarter_end
from panelsmith.functions.text import clean_cell, csv_null, strict_date, whole_number
from panelsmith.operators.entities import canonical_code
from panelsmith.plans.cleanup import PERIOD_RANGE, with_table
from panelsmith.sources.panel_files import first_copies, standardize_columns

READ = ("state_abbr", "date", "year", "quarter", "month")


def panel_rejects(panel_lines: DataFrame, areas: DataFrame, window: PanelWindow) -> DataFrame:
    """``file, line_no, fields, reason`` of every line that is missing from its cleaned table.

    The first reason that applies: ``wrong_width``, ``unknown_code``, ``not_target``, ``bad_period``,
    ``outside_window``, or ``superseded`` by a later line with the same code and date that none of the others removes.

    Lines stay whole: each meets its header once, as the positions of the few columns
    that decide, instead of being split into cells and joined back.
    """
    columns = first_copies(standardize_columns(panel_lines))
    heads = columns.groupBy("file").agg(
        F.count("*").alias("_width"), *[F.max(F.when(F.col("kept") & (F.col("name") == c), F.col("position"))).alias(f"_{c}") for c in READ]
    )
    lines = with_table(panel_lines.where("line_no > 1").join(heads, "file", "left"))

    def cell(name: str) -> Column:
        return F.get("fields", F.col(f"_{name}"))

    def period(name: str) -> Column:
        value, fractional = whole_number(clean_cell(csv_null(cell(name))))
        low, high = PERIOD_RANGE.get(name, (None, None))
        return F.when(~fractional & (F.lit(True) if low is None else value.between(low, high)), value).cast("int")

    known = areas.select(F.col("code").alias("_code"), F.col("kind").alias("_kind"))
    monthly = F.col("frequency") == "M"
    read = lines.select(
        "file", "line_no", "fields", "frequency", "_width", "_date", canonical_code(cell("state_abbr")).alias("_code"), strict_date(clean_cell(csv_null(cell("date")))).alias("_own"),
        *[period(name).alias(name) for name in ("year", "quarter", "month")],
    ).join(known, "_code", "left")
    step = F.when(monthly, F.col("month")).otherwise(F.col("quarter"))
    first = (
        F.when(F.coalesce(F.size("fields") != F.col("_width"), F.lit(True)), "wrong_width")
        .when(F.col("_kind").isNull(), "unknown_code")
        .when(F.col("_kind") != "area", "not_target")
        .when(F.col("year").isNull() | step.isNull(), "bad_period")
        .when(~F.col("year").between(window.start_year, window.end_year), "outside_window")
    )
    derived = F.when(monthly, month_end("year", "month")).otherwise(quarter_end("year", "quarter"))
    dated = read.withColumn("reason", first).withColumn("_day", F.when(F.col("reason").isNull(), F.when(F.col("_date").isNotNull(), F.col("_own")).otherwise(derived)))
    # Removed lines supersede none, and spread by their own number.
    rivals = Window.partitionBy("file", "_code", "_day", F.when(F.col("reason").isNotNull(), F.col("line_no")))
    last = F.max("line_no").over(rivals)
    judged = dated.withColumn("reason", F.coalesce("reason", F.when(F.col("line_no") < last, "superseded")))
    return judged.where("reason is not null").select("file", "line_no", "fields", "reason")
