"""Bring stored panel tables up to date after new landings.

Beside the tables lies a small state: the newest usable landing and document of
each series.  A refresh reads only what landed later, finds the series that are
now taken from elsewhere, rebuilds the tables of their areas alone, and publishes
those rows with the stored rows of all other areas.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.config import TABLES_BY_NAME, PanelWindow
from panelsmith.plans import measures as M
from panelsmith.plans import unemployment as U
from panelsmith.plans.build import stored_series
from panelsmith.plans.finalize import in_window
from panelsmith.sources import series as S
from panelsmith.sources.published import PublishedFolder
from panelsmith.sources.sheets import error_reference
from panelsmith.sources.tables import Inputs

SERIES_TABLES = ("gdp_per_capita", "income_per_capita", "monthly_rate", "quarterly_rate")
ARRIVALS = "arrivals"


def written_time(cutoff: dt.datetime) -> Column:
    """The cutoff as it would be written in ``landed_at``, whatever the session's time zone."""
    return F.lit(cutoff.isoformat(sep=" ")).cast("timestamp_ntz")


def write_series_tables(
    inputs: Inputs, areas: DataFrame, chosen: DataFrame, window: PanelWindow, path: str, kept: dict[str, DataFrame] | None = None,
) -> None:
    """Build the series-based tables of ``areas`` from the ``chosen`` sources and write them under ``path``,
    together with the ``kept`` rows of other areas."""
    spark = inputs.spark
    series = stored_series(S.fallback_series(inputs.series_obs, inputs.series_docs, inputs.measures, chosen=chosen))
    src = M.SeriesSet(series, areas)

    def write(name: str, rows: DataFrame) -> None:
        whole = rows if kept is None else rows.unionByName(kept[name])
        whole.write.mode("overwrite").parquet(f"{path}/{name}")

    write("gdp_per_capita", M.gdp_per_capita_panel(src, window))
    write("income_per_capita", M.income_per_capita_panel(src, window))
    write("monthly_rate", U.monthly_rate_panel(src, error_reference(inputs.sheet_rows, inputs.areas), window, "keep"))
    monthly = spark.read.parquet(f"{path}/monthly_rate").join(areas.select(F.col("code").alias("state_abbr")), "state_abbr", "left_semi")
    write("quarterly_rate", in_window(U.quarterly_rate_panel(monthly), window))


def store_series_tables(inputs: Inputs, store: PublishedFolder, window: PanelWindow, cutoff: dt.datetime) -> None:
    """Publish the tables as of ``cutoff``: built from what had landed by then."""
    path = store.unused()
    landed = F.col("landed_at") <= written_time(cutoff)
    S.latest_arrivals(inputs.series_obs.where(landed), inputs.series_docs.where(landed)).write.mode("overwrite").parquet(f"{path}/{ARRIVALS}")
    chosen = S.chosen_sources(inputs.spark.read.parquet(f"{path}/{ARRIVALS}"), inputs.measures)
    write_series_tables(inputs, inputs.areas, chosen, window, path)
    store.publish()


def affected_codes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Codes of the areas with a series that two states of :func:`chosen_sources` take from different places."""
    place = F.struct("source", "landed_at", "file", "doc_id")
    old = before.select("series_id", "code", place.alias("old"))
    new = after.select("series_id", "code", place.alias("new"))
    return old.join(new, ["series_id", "code"], "full").where(~F.col("old").eqNullSafe(F.col("new"))).select("code").distinct()


def refresh_series_tables(inputs: Inputs, store: PublishedFolder, window: PanelWindow, cutoff: dt.datetime) -> DataFrame:
    """Publish the tables with everything that landed after ``cutoff``, the time of the stored state, and return
    what :func:`table_changes` finds.  The tables equal those of a build from all landings."""
    spark, old, new = inputs.spark, store.current(), store.unused()
    later = F.col("landed_at") > written_time(cutoff)
    arrivals = spark.read.parquet(f"{old}/{ARRIVALS}")
    S.newest_arrivals(
        arrivals.unionByName(S.latest_arrivals(inputs.series_obs.where(later), inputs.series_docs.where(later)))
    ).write.mode("overwrite").parquet(f"{new}/{ARRIVALS}")
    before = S.chosen_sources(arrivals, inputs.measures)
    after = S.chosen_sources(spark.read.parquet(f"{new}/{ARRIVALS}"), inputs.measures)
    affected_codes(before, after).write.mode("overwrite").parquet(f"{new}/affected")
    affected = spark.read.parquet(f"{new}/affected")
    codes = affected.withColumnRenamed("code", "state_abbr")
    stored = {name: spark.read.parquet(f"{old}/{name}") for name in SERIES_TABLES}
    write_series_tables(
        inputs, inputs.areas.join(affected, "code", "left_semi"), after.join(affected, "code", "left_semi"), window, new,
        kept={name: rows.join(codes, "state_abbr", "left_anti") for name, rows in stored.items()},
    )
    store.publish()
    changes = [
        table_changes(stored[name].join(codes, "state_abbr", "left_semi"), spark.read.parquet(f"{new}/{name}").join(codes, "state_abbr", "left_semi"), name)
        for name in SERIES_TABLES
    ]
    whole = changes[0]
    for part in changes[1:]:
        whole = whole.unionByName(part)
    return whole


def table_changes(before: DataFrame, after: DataFrame, name: str) -> DataFrame:
    """Per area whose rows differ between two states of table ``name``: how many periods were added, removed
    and changed.  Null equals null; an area without differences gives no row."""
    spec = TABLES_BY_NAME[name]
    keys = ["state_abbr", "year", spec.period]
    others = F.struct(*[c for c in spec.columns if c not in keys])
    both = before.select(*keys, others.alias("old")).join(after.select(*keys, others.alias("new")), keys, "full")
    old, new = F.col("old"), F.col("new")
    return (
        both.where(~old.eqNullSafe(new)).groupBy("state_abbr")
        .agg(
            F.count_if(old.isNull()).alias("added"), F.count_if(new.isNull()).alias("removed"),
            F.count_if(old.isNotNull() & new.isNotNull()).alias("changed"),
        )
        .select(F.lit(name).alias("file"), "state_abbr", "added", "removed", "changed")
    )
