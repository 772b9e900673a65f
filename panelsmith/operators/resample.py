"""Monthly to quarterly rollups with a fixed summation order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.periods import round4


def ordered_mean(values):
    """Mean of the non-null elements of an array, added in array order.

    A fixed order makes the double sum, and so a rounded mean, repeatable
    whatever the partitioning.
    """
    kept = F.filter(values, lambda x: x.isNotNull())
    total = F.aggregate(kept, F.lit(0.0), lambda acc, x: acc + x)
    return F.when(F.size(kept) > 0, total / F.size(kept))


def quarterly_mean(
    monthly: DataFrame, keys: list[str], values: list[str], order: str = "month"
) -> DataFrame:
    """Per key, year and quarter: ``months`` (row count) and, for each value
    column, the 4-decimal mean of its non-null values in ``order``.

    One aggregate computes the count and the means (a quarter holds at most
    a few rows, so the ordered list is small); completeness is then a filter
    on ``months``.
    """
    rows = F.sort_array(F.collect_list(F.struct(order, *values)))
    agg = monthly.groupBy(*keys, "year", "quarter").agg(
        F.count(F.lit(1)).alias("months"), rows.alias("_rows")
    )
    for v in values:
        agg = agg.withColumn(v, round4(ordered_mean(F.col(f"_rows.{v}"))))
    return agg.drop("_rows")
