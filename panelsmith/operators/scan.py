"""Running "latest marker so far" over ordered rows, safe for huge groups.

Segmenting a document (a worksheet, a report) needs, for every row, the
latest marker row at or before it.  A plain running window would put a whole
document in one task, and one document may hold a large share of all rows.
This operator scans in two levels instead: rows are cut into fixed-size
chunks of the order column, each chunk is scanned on its own, and the last
marker of every earlier chunk is carried in from a much smaller window over
per-chunk summaries (one row per chunk).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK = 1 << 16


def carry_last(
    df: DataFrame, group: list[str], order: str, values: dict[str, str],
    chunk: int = DEFAULT_CHUNK,
) -> DataFrame:
    """For each ``out: value`` pair, add column ``out``: the last non-null
    ``value`` at or before the row by ``order`` within ``group``.

    ``order`` must be an integer column (a line or row number).
    """
    d = df.withColumn("_chunk", F.floor(F.col(order) / F.lit(chunk)))
    local_w = (
        Window.partitionBy(*group, "_chunk").orderBy(order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    for out, value in values.items():
        d = d.withColumn(f"_local_{out}", F.last(value, ignorenulls=True).over(local_w))
    tails = d.groupBy(*group, "_chunk").agg(
        *[
            F.max_by(value, F.when(F.col(value).isNotNull(), F.col(order))).alias(f"_tail_{out}")
            for out, value in values.items()
        ]
    )
    chunk_w = (
        Window.partitionBy(*group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    )
    carry = tails.select(
        *group, "_chunk",
        *[
            F.last(f"_tail_{out}", ignorenulls=True).over(chunk_w).alias(f"_carry_{out}")
            for out in values
        ],
    )
    res = d.join(carry, [*group, "_chunk"], "left")
    for out in values:
        res = res.withColumn(out, F.coalesce(f"_local_{out}", f"_carry_{out}"))
    return res.drop("_chunk", *[f"_local_{o}" for o in values], *[f"_carry_{o}" for o in values])
