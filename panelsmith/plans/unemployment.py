"""Monthly and quarterly unemployment-rate panels with error margins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.config import PanelWindow
from panelsmith.functions.periods import month_end, quarter_end, quarter_of_month, round4
from panelsmith.operators.grid import complete_grid, interpolate_inside, require_filled
from panelsmith.operators.resample import quarterly_mean
from panelsmith.plans.measures import SeriesSet, entities

RATE = "UR"
ON_GAP = ("error", "keep", "drop")


def scaled_margin(rate: str, ref_rate: str = "ref_rate", ref_moe: str = "ref_moe") -> F.Column:
    """The reference margin scaled to a rate.

    The ratio is taken first: the other order can differ in the last bit,
    which matters once the margin is rounded.
    """
    return F.col(rate) * (F.col(ref_moe) / F.col(ref_rate))


def attach_scaled_error(rates: DataFrame, reference: DataFrame, rate: str) -> DataFrame:
    """Left-join the per-entity error reference and add ``margin_of_error``.

    The reference has one row per entity, so no rate row is lost or repeated.
    """
    return (
        rates.join(reference.select("state_abbr", "ref_rate", "ref_moe"), "state_abbr", "left")
        .withColumn("margin_of_error", scaled_margin(rate))
        .drop("ref_rate", "ref_moe")
    )


def rate_grid(src: SeriesSet, window: PanelWindow) -> DataFrame:
    """Every target entity x month of the window, with the observed rate."""
    return complete_grid(
        entities(src.areas).select("state_abbr"), src.load(RATE),
        window.start_year, window.end_year, out="unemployment_rate", last_month=window.last_month,
    )


def monthly_rate_panel(
    src: SeriesSet, reference: DataFrame, window: PanelWindow, on_gap: str = "error",
    filled: DataFrame | None = None,
) -> DataFrame:
    """Gap-free monthly rate per target entity with a scaled, rounded margin.

    ``on_gap`` decides cells interpolation cannot fill: ``error`` fails
    (naming them), ``keep`` leaves them null, ``drop`` removes them.
    """
    if on_gap not in ON_GAP:
        raise ValueError(f"on_gap must be one of {ON_GAP}")
    if filled is None:
        filled = interpolate_inside(rate_grid(src, window), value="unemployment_rate")
    if on_gap == "error":
        require_filled(filled, value="unemployment_rate")
    elif on_gap == "drop":
        filled = filled.where(F.col("unemployment_rate").isNotNull())
    with_moe = attach_scaled_error(filled, reference, "unemployment_rate").withColumn(
        "margin_of_error", round4("margin_of_error")
    )
    return with_moe.join(entities(src.areas), "state_abbr").select(
        "state", "state_abbr", "year", "month", month_end("year", "month").alias("date"),
        "unemployment_rate", "margin_of_error",
    )


def quarterly_rate_panel(monthly: DataFrame) -> DataFrame:
    """Quarterly means of complete quarters (exactly three month rows)."""
    q = quarterly_mean(
        monthly.withColumn("quarter", quarter_of_month("month")),
        ["state", "state_abbr"], ["unemployment_rate", "margin_of_error"], order="month",
    )
    return q.where(F.col("months") == 3).select(
        "state", "state_abbr", "year", "quarter", quarter_end("year", "quarter").alias("date"),
        "unemployment_rate", "margin_of_error",
    )


def raw_quarterly_mean(src: SeriesSet, start_year: int = 2001, end_year: int = 2025) -> DataFrame:
    """Per entity and quarter of the observed rates: month rows, rounded mean
    of the non-null values, and whether the quarter is complete."""
    rows = (
        src.load(RATE)
        .withColumn("year", F.year("date"))
        .where(F.col("year").between(start_year, end_year))
        .withColumn("quarter", F.quarter("date"))
        .select("state_abbr", "year", "quarter", "date", F.col("value").alias("mean_rate"))
    )
    q = quarterly_mean(rows, ["state_abbr"], ["mean_rate"], order="date")
    return q.select(
        "state_abbr", "year", "quarter", F.col("months").cast("long").alias("months"),
        "mean_rate", (F.col("months") == 3).alias("complete"),
    )
