"""Spells in which a monthly rate stands well above its recent low."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

AVERAGED, LOOKBACK = 3, 12


def recession_spells(monthly: DataFrame, value: str = "unemployment_rate", threshold: float = 0.5) -> DataFrame:
    """One row per entity and unbroken run of months in recession.

    ``monthly`` holds every month of a window for each entity, null where the rate is unknown.  A month's average
    covers it and the two before; its rise is that average less the smallest average of the twelve months before,
    and from ``threshold`` on the month is in recession.  A month whose rise would need an unknown rate is in none.
    Each window holds one entity's months.
    """
    in_order = Window.partitionBy("state_abbr").orderBy("year", "month")
    recent, past = in_order.rowsBetween(1 - AVERAGED, 0), in_order.rowsBetween(-LOOKBACK, -1)
    averages = monthly.withColumn("_average", F.when(F.count(value).over(recent) == AVERAGED, F.avg(value).over(recent)))
    rises = averages.withColumn(
        "_rise", F.when(F.count("_average").over(past) == LOOKBACK, F.round(F.col("_average") - F.min("_average").over(past), 6))
    ).withColumn("_position", F.row_number().over(in_order)).withColumn("_last", F.max("date").over(Window.partitionBy("state_abbr")))
    spell = F.col("_position") - F.row_number().over(in_order)
    return (
        rises.where(F.col("_rise") >= threshold).withColumn("_spell", spell)
        .groupBy("state_abbr", "_spell")
        .agg(
            F.min("date").alias("first_month"), F.max("date").alias("last_month"), F.count(F.lit(1)).cast("int").alias("months"),
            F.max("_rise").alias("peak_rise"), F.min(F.struct(-F.col("_rise"), "date"))["date"].alias("peak_month"),
            (F.max("date") == F.max("_last")).alias("is_open"),
        )
        .drop("_spell")
    )
