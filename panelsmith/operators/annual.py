"""Annual values: reduce a series per year, carry forward, join to periods."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions.periods import quarter_of_month


def annual_last(obs: DataFrame, key: str = "state_abbr", value: str = "value") -> DataFrame:
    """One row per key and calendar year: the value of the latest date in the
    year whose value is non-null, null if all are null.

    ``obs`` has ``key``, ``date`` and ``value``.  The reduction is an
    aggregate, so it is combined on the map side.
    """
    v = F.col(value)
    return (
        obs.withColumn("year", F.year("date"))
        .groupBy(key, "year")
        .agg(F.max_by(v, F.when(v.isNotNull(), F.col("date"))).alias(value))
    )


def forward_fill(
    df: DataFrame, keys: list[str] | str, order: str, value: str = "value"
) -> DataFrame:
    """Replace a null ``value`` with the nearest earlier non-null one of the
    same key, without limit.  Leading nulls stay; no rows are added.

    The window holds one entity's periods, which the window bounds.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    w = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(value, F.last(value, ignorenulls=True).over(w))


def with_year_quarter(obs: DataFrame) -> DataFrame:
    """Add ``year`` and ``quarter`` of ``date``."""
    return obs.withColumn("year", F.year("date")).withColumn("quarter", F.quarter("date"))


def join_annual(
    periodic: DataFrame, annual: DataFrame, keys: list[str], value: str
) -> DataFrame:
    """Left equi-join of each periodic row to its year's annual ``value``."""
    return periodic.join(annual.select(*keys, "year", value), [*keys, "year"], "left")


def per_capita(total: str = "value", population: str = "population", scale: float = 1e6):
    """``total * scale / population``; null if either is null or the
    population is 0, so never infinite."""
    p = F.col(population)
    return F.when(p != 0, F.col(total) * F.lit(scale) / p)


def annual_to_quarters(annual: DataFrame) -> DataFrame:
    """Repeat each annual row for quarters 1-4, values copied, not divided.

    A generator on a fixed four-element array: no join and no shuffle.
    """
    return annual.withColumn("quarter", F.explode(F.sequence(F.lit(1), F.lit(4))))
