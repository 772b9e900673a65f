"""Combine sources: keep-last dedupe, preferred overlay and source splicing."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def dedupe_keep_last(df: DataFrame, keys: list[str], order: list[Column | str]) -> DataFrame:
    """Keep the whole row that is last by ``order`` within each ``keys`` group,
    whatever its values.  Null keys form their own group.

    Written as an aggregate of a struct (``max_by``), so it is combined on the
    map side before the shuffle instead of sorting every group.
    """
    others = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*others), F.struct(*order_cols)).alias("_last"))
        .select(*keys, *[F.col(f"_last.{c}").alias(c) for c in others])
    )


def overlay_preferred(
    computed: DataFrame, preferred: DataFrame, keys: list[str], value: str = "value"
) -> DataFrame:
    """Per key, the preferred value if non-null, else the computed one.

    The computed side decides which keys exist: preferred keys without a
    computed row are dropped.
    """
    pref = preferred.select(*keys, F.col(value).alias("_pref"))
    return computed.join(pref, keys, "left").withColumn(
        value, F.coalesce("_pref", value)
    ).drop("_pref")


def splice_sources(
    early: DataFrame, late: DataFrame, keys: list[str], early_name: str, late_name: str
) -> DataFrame:
    """Union by name of two sources of one series, tagged ``source``; where
    both give a key, the late source wins."""
    both = early.withColumn("source", F.lit(early_name)).withColumn("_rank", F.lit(0)).unionByName(
        late.withColumn("source", F.lit(late_name)).withColumn("_rank", F.lit(1)),
        allowMissingColumns=True,
    )
    order = ["_rank"] + (["date"] if "date" in both.columns else [])
    return dedupe_keep_last(both, keys, order).drop("_rank")
