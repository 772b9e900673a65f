"""Revisions: how published values change from one landing of a series to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.sources.series import scan_series_csv


def revision_log(series_obs: DataFrame, start=None) -> DataFrame:
    """One row where a landing changes a value: ``series_id, date, landed_at, file, old_value, new_value``.

    A value is compared with that of the nearest earlier landing that holds the same date; null
    equals null and differs from every number.  Within a landing a repeated date keeps its last line.  Windows span
    the landings of one series and one date, so a series that every run lands again spreads over its dates.
    """
    landing = F.struct("landed_at", "file")
    lines = Window.partitionBy("series_id", "date").orderBy("landed_at", "file", "row_no")
    landings = Window.partitionBy("series_id", "date").orderBy("landed_at", "file")
    values = (
        scan_series_csv(series_obs, start)
        .withColumn("_next", F.lead(landing).over(lines))
        .where(F.col("_next").isNull() | (F.col("_next") != landing))
    )
    before = values.withColumn("_before", F.lag(F.struct("value")).over(landings))
    return before.where(F.col("_before").isNotNull() & ~F.col("_before.value").eqNullSafe(F.col("value"))).select(
        "series_id", "date", "landed_at", "file", F.col("_before.value").alias("old_value"), F.col("value").alias("new_value")
    )
