"""Finalize a panel: targets, window, period-end dates, dedupe, order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.config import PanelWindow
from panelsmith.functions.periods import month_end, quarter_end
from panelsmith.operators.combine import dedupe_keep_last


def in_window(df: DataFrame, window: PanelWindow) -> DataFrame:
    """Rows whose ``year``, and ``quarter`` or ``month``, lie in the window (plain comparisons push down)."""
    inside = F.col("year").between(window.start_year, window.end_year)
    for period, last, whole in (("quarter", window.last_quarter, 4), ("month", window.last_month, 12)):
        if last < whole and period in df.columns:
            inside &= (F.col("year") < window.end_year) | (F.col(period) <= last)
    return df.where(inside)


def stamp_period_end(df: DataFrame, frequency: str) -> DataFrame:
    if frequency == "M":
        return df.withColumn("date", month_end("year", "month"))
    return df.withColumn("date", quarter_end("year", "quarter"))


def finalize_panel(
    df: DataFrame, entities: DataFrame, window: PanelWindow, frequency: str,
    measures: list[str], order: list[str] | None = None,
) -> DataFrame:
    """Restrict to target ``entities`` (``state_abbr``, ``state``) and the
    window, stamp period-end dates, keep the last row per entity and period
    (by ``order``), and lay out the contract columns.  Null measures stay.

    Sorting is left to the sink (:func:`sorted_panel`), so plans that feed
    other plans do not pay for it.
    """
    period = "month" if frequency == "M" else "quarter"
    keyed = in_window(df, window).join(
        entities.select("state_abbr", "state"), "state_abbr", "left_semi"
    )
    if "state" in keyed.columns:
        keyed = keyed.drop("state")
    keyed = keyed.join(entities.select("state_abbr", "state"), "state_abbr")
    keyed = keyed.where(F.col(period).isNotNull())
    cols = ["state", "state_abbr", "year", period, *measures]
    ordered = keyed.select(*cols, *[o for o in (order or []) if o not in cols])
    deduped = dedupe_keep_last(ordered, ["state_abbr", "year", period], order or [F.lit(0)])
    return stamp_period_end(deduped, frequency).select(
        "state", "state_abbr", "year", period, "date", *measures
    )


def sorted_panel(df: DataFrame) -> DataFrame:
    """Order by entity code, year and period, nulls last."""
    period = "month" if "month" in df.columns else "quarter"
    return df.orderBy(
        F.col("state_abbr").asc_nulls_last(), F.col("year").asc_nulls_last(),
        F.col(period).asc_nulls_last(),
    )
