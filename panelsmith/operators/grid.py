"""Calendar grid, linear interpolation inside known values, and gap audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.functions.periods import year_month_label


def complete_grid(
    entities: DataFrame, obs: DataFrame, start_year: int, end_year: int,
    key: str = "state_abbr", value: str = "value", out: str | None = None, last_month: int = 12,
) -> DataFrame:
    """Cross every entity with every month of the window; absent cells null.

    The window ends with ``last_month`` of ``end_year``.

    ``entities`` has ``key``; ``obs`` has ``key``, ``date`` and ``value``.
    Observations outside the window are not used.  A month with several
    observations takes the latest date.  Entities meet their observations as
    one array each, and every known month is stretched up to the next one, so
    the cells need no join of their own.
    """
    if start_year > end_year:
        raise ValueError("start_year must not be after end_year")
    lo, hi = start_year * 12, end_year * 12 + last_month - 1
    p = F.year("date") * 12 + F.month("date") - 1
    known = (
        obs.where(F.year("date").between(start_year, end_year) & (p <= hi))
        .groupBy(key).agg(F.sort_array(F.collect_list(F.struct(p.alias("p"), "date", F.col(value).alias("v")))).alias("_known"))
    )
    # The month before the window starts the first stretch, the one after it ends the last.
    before = F.array(F.struct(F.lit(lo - 1).alias("p"), F.lit(None).cast("date").alias("date"), F.lit(None).cast(obs.schema[value].dataType).alias("v")))
    marks = entities.select(key).join(known, key, "left").select(
        key, F.when(F.col("_known").isNull(), before).otherwise(F.concat(before, "_known")).alias("_marks")
    )
    stretches = F.zip_with(
        "_marks", F.slice("_marks", F.lit(2), F.size("_marks")),
        lambda x, y: F.struct(x["p"].alias("p"), x["v"].alias("v"), F.coalesce(y["p"], F.lit(hi + 1)).alias("end")),
    )
    cells = (
        marks.select(key, F.explode(stretches).alias("_s")).where(F.col("_s.p") < F.col("_s.end"))
        .select(key, "_s.p", "_s.v", F.explode(F.sequence(F.col("_s.p"), F.col("_s.end") - 1)).alias("_at"))
        .where(F.col("_at") >= lo)
    )
    return cells.select(
        key,
        F.floor(F.col("_at") / 12).cast("int").alias("year"),
        (F.col("_at") % 12 + 1).cast("int").alias("month"),
        F.when(F.col("_at") == F.col("p"), F.col("v")).alias(out or value),
    )


def interpolate_inside(
    grid: DataFrame, key: str = "state_abbr", value: str = "value"
) -> DataFrame:
    """Fill null runs linearly between the nearest known months of the same
    key, never beyond the first or last known month.

    Two running frames (ascending and descending) carry the nearest known
    ``(p, v)`` on each side; both share one exchange on ``key``, and each
    partition holds one entity's months, which the window bounds.
    """
    p = F.col("year") * 12 + F.col("month") - 1
    v = F.col(value)
    known = F.when(v.isNotNull(), F.struct(p.alias("p"), v.alias("v")))
    before = Window.partitionBy(key).orderBy(p).rowsBetween(Window.unboundedPreceding, 0)
    after = Window.partitionBy(key).orderBy(p.desc()).rowsBetween(Window.unboundedPreceding, 0)
    prev = F.last(known, ignorenulls=True).over(before)
    nxt = F.last(known, ignorenulls=True).over(after)
    df = grid.withColumn("_prev", prev).withColumn("_next", nxt)
    p0, v0, p1, v1 = F.col("_prev.p"), F.col("_prev.v"), F.col("_next.p"), F.col("_next.v")
    filled = F.when(v.isNotNull(), v).when(
        F.col("_prev").isNotNull() & F.col("_next").isNotNull(),
        (v1 - v0) / (p1 - p0) * (p - p0) + v0,
    )
    return df.withColumn(value, filled).drop("_prev", "_next")


def imputation_audit(
    grid: DataFrame, filled: DataFrame, key: str = "state_abbr", value: str = "value"
) -> DataFrame:
    """Per key: cells filled by interpolation, cells still missing, and the
    first filled month as ``yyyy-MM``."""
    both = grid.select(key, "year", "month", F.col(value).alias("_before")).join(
        filled.select(key, "year", "month", F.col(value).alias("_after")),
        [key, "year", "month"],
    )
    was_filled = F.col("_before").isNull() & F.col("_after").isNotNull()
    month = F.make_date("year", "month", F.lit(1))
    return both.groupBy(key).agg(
        F.count_if(was_filled).alias("filled"),
        F.count_if(F.col("_before").isNull() & F.col("_after").isNull()).alias("still_missing"),
        year_month_label(F.min(F.when(was_filled, month))).alias("first_filled"),
    )


def unfilled_gaps(
    filled: DataFrame, n: int = 10, key: str = "state_abbr", value: str = "value"
) -> DataFrame:
    """The first ``n`` cells still null, by key, year and month (a top-k)."""
    return (
        filled.where(F.col(value).isNull())
        .select(key, "year", "month")
        .orderBy(key, "year", "month")
        .limit(n)
    )


class UnfilledGapsError(ValueError):
    """A strict build found grid cells that interpolation could not fill."""


def require_filled(
    filled: DataFrame, n: int = 10, key: str = "state_abbr", value: str = "value"
) -> None:
    """Fail when any cell is still null, naming the first ``n`` of them."""
    sample = unfilled_gaps(filled, n, key, value).collect()
    if sample:
        cells = ", ".join(f"{r[key]} {r['year']}-{r['month']:02d}" for r in sample)
        raise UnfilledGapsError(f"cells still null after interpolation: {cells}")
