"""Landed series: usable landings, typed rows, fallback documents, loading.

A *landing* is the set of rows sharing ``(file, landed_at)``: one series file
as it arrived.  Work is arranged so that no step groups the raw rows by
``series_id`` (one national series may hold a large share of all rows): raw
rows are only grouped by landing, the small landing summaries decide which
landing a series takes, and the rows of the chosen landings are then picked
with an equi-join.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelsmith.functions.periods import year_month_label
from panelsmith.functions.text import plain_decimal, strict_date, unicode_trim

DEFAULT_START = dt.date(2001, 1, 1)
LANDING = ["file", "landed_at"]
#: Landed lines that a partition of packed series holds on average, at the most: some 40 MB.
PARTITION_LINES = 1_000_000

OBSERVATIONS_SCHEMA = T.StructType(
    [
        T.StructField("realtime_start", T.StringType()),
        T.StructField("realtime_end", T.StringType()),
        T.StructField("date", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
DOCUMENT_SCHEMA = T.StructType(
    [T.StructField("observations", T.ArrayType(OBSERVATIONS_SCHEMA))]
)


def _start(start: dt.date | str | None) -> Column:
    s = DEFAULT_START if start is None else start
    if isinstance(s, str):
        s = dt.date.fromisoformat(s)
    return F.lit(s)


def typed_rows(series_obs: DataFrame) -> DataFrame:
    """Raw landed rows with parsed ``date`` and ``value`` columns added."""
    return series_obs.withColumn("date", strict_date("date_text")).withColumn(
        "value", plain_decimal("value_text")
    )


def landing_summary(series_obs: DataFrame, start=None) -> DataFrame:
    """One row per landing: its series, row count, number of rows dated from
    ``start`` on (``kept_rows``) and usability.

    A landing is unusable if any row has a third field (``wrong_width``, a
    blank field counts) or no row has a valid date (``no_rows``).  The file
    of a landing names its series, so ``series_id`` is a grouping key rather
    than an aggregate: every aggregate is then a count, which keeps the
    partial aggregation in a hash map on the map side, and only one small
    row per landing and task crosses the shuffle.
    """
    return (
        series_obs.select(
            "file", "landed_at", "series_id", "extra_text",
            strict_date("date_text").alias("_date"),
        )
        .groupBy(*LANDING, "series_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("extra_text").alias("_wide"),
            F.count("_date").alias("_dated"),
            F.count_if(F.col("_date") >= _start(start)).alias("kept_rows"),
        )
        .withColumn(
            "reason",
            F.when(F.col("_wide") > 0, F.lit("wrong_width")).when(
                F.col("_dated") == 0, F.lit("no_rows")
            ),
        )
        .drop("_wide", "_dated")
    )


def landing_quarantine(series_obs: DataFrame) -> DataFrame:
    """Landings that cannot be used, with the reason and their row count."""
    return (
        landing_summary(series_obs)
        .where(F.col("reason").isNotNull())
        .select("file", "landed_at", "series_id", "reason", F.col("rows").cast("long"))
    )


def usable_landings(series_obs: DataFrame) -> DataFrame:
    return landing_summary(series_obs).where(F.col("reason").isNull()).select(
        "file", "landed_at", "series_id"
    )


def scan_series_csv(series_obs: DataFrame, start=None) -> DataFrame:
    """Typed rows of every usable landing, all landings and dates kept."""
    rows = typed_rows(series_obs).where(
        F.col("date").isNotNull() & (F.col("date") >= _start(start))
    )
    return rows.join(usable_landings(series_obs).select(*LANDING), LANDING, "left_semi").select(
        "file", "landed_at", "row_no", "series_id", "date", "value"
    )


def split_series_id(series: DataFrame, measures: DataFrame) -> DataFrame:
    """Add ``code`` and ``measure``: the longest measure ending ``series_id``.

    ``measures`` is a fixed dimension of a handful of rows, so its names come
    in as one array (a scalar subquery) and no join is needed.  Series with no
    measure suffix are dropped.
    """
    names = measures.where(F.length("measure") > 0).select(F.collect_set("measure")).scalar()
    series_id = F.col("series_id")
    endings = F.filter("_measures", lambda m: series_id.endswith(m))
    longest = F.array_max(F.transform(endings, lambda m: F.struct(F.length(m).alias("size"), m.alias("name"))))
    return (
        series.withColumn("_measures", names).withColumn("measure", longest["name"])
        .where(F.col("measure").isNotNull()).drop("_measures")
        .withColumn("code", F.expr("substring(series_id, 1, length(series_id) - length(measure))"))
    )


def current_landings(series_obs: DataFrame) -> DataFrame:
    """Per series, the usable landing with the latest ``landed_at`` (ties to
    the greater file)."""
    return (
        usable_landings(series_obs)
        .groupBy("series_id")
        .agg(F.max(F.struct("landed_at", "file")).alias("_cur"))
        .select("series_id", "_cur.landed_at", "_cur.file")
    )


def ingest_series_files(series_obs: DataFrame, measures: DataFrame, start=None) -> DataFrame:
    """Clean observations: each series whole from its latest usable landing.

    A repeated date within the landing keeps the higher ``row_no``.  Older
    landings contribute nothing, even for dates the current one lacks.
    """
    return landed_values(series_obs, split_series_id(current_landings(series_obs), measures), start)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows of one landing as a single row: ``file, landed_at`` and the array of their ``point``."""
    for batch in batches:
        if batch.num_rows:
            new = np.zeros(batch.num_rows, bool)
            new[0] = True
            for key in batch.columns[:2]:
                new[1:] |= pc.fill_null(pc.not_equal(key[1:], key[:-1]), True).to_numpy(zero_copy_only=False)
            first = np.flatnonzero(new)
            points = pa.ListArray.from_arrays(pa.array(np.append(first, batch.num_rows), pa.int32()), batch.column(2))
            yield pa.RecordBatch.from_arrays([*(key.take(pa.array(first)) for key in batch.columns[:2]), points], names=[*LANDING, "points"])


def unpacked(series: DataFrame) -> DataFrame:
    """One row per observation of series whose observations lie in an array of ``points``."""
    others = [c for c in series.columns if c != "points"]
    return series.select(*others, F.explode("points").alias("_p")).select(*others, "_p.date", "_p.value")


def landed_series(series_obs: DataFrame, chosen: DataFrame, start=None) -> DataFrame:
    """The landings in ``chosen``, one landing and one row a series, with the ``points`` (``date, value``) in date order.

    Lines of a file lie together, so they are packed before anything is
    shuffled: joins, sorts and aggregates then hold a few rows a series instead
    of one with the file's name for every observation.  The small side of the
    join is hashed, so the packed rows need no sort for it, and many lines are
    dealt over more partitions, so a task's share doesn't grow with the table.
    """
    rows = typed_rows(series_obs).where(F.col("date").isNotNull() & (F.col("date") >= _start(start))).select(
        *LANDING, F.struct("date", "row_no", "value").alias("point")
    )
    fields = rows.schema
    packed = T.StructType([*fields.fields[:2], T.StructField("points", T.ArrayType(fields["point"].dataType))])
    runs = rows.mapInArrow(_runs, packed)
    parts = math.ceil(series_obs.count() / PARTITION_LINES)
    if parts > int(series_obs.sparkSession.conf.get("spark.sql.shuffle.partitions")):
        runs = runs.repartition(parts, *LANDING)
    whole = (
        runs.join(chosen.hint("shuffle_hash"), LANDING)
        .groupBy("series_id", "code", "measure", *LANDING)
        .agg(F.sort_array(F.flatten(F.collect_list("points"))).alias("points"))
    )
    # In order of date and row_no, a point counts if the next one has another date.
    following = F.slice("points", F.lit(2), F.size("points"))
    last = F.zip_with("points", following, lambda x, y: F.when(
        ~x["date"].eqNullSafe(y["date"]), F.struct(x["date"].alias("date"), x["value"].alias("value"))
    ))
    return whole.select("series_id", "code", "measure", "landed_at", F.filter(last, lambda x: x.isNotNull()).alias("points"))


def landed_values(series_obs: DataFrame, chosen: DataFrame, start=None) -> DataFrame:
    """Observations of the landings in ``chosen``, one landing a series."""
    return unpacked(landed_series(series_obs, chosen, start)).select("series_id", "code", "measure", "date", "value", "landed_at")


def scan_series_json(series_docs: DataFrame, start=None) -> DataFrame:
    """One typed row per observation element of each JSON document."""
    parsed = series_docs.select(
        "doc_id", "series_id",
        F.from_json("body", DOCUMENT_SCHEMA).alias("_doc"),
    )
    elements = parsed.select(
        "doc_id", "series_id", F.posexplode("_doc.observations").alias("position", "_o")
    )
    return (
        elements.select(
            "doc_id", "series_id", F.col("position").cast("int").alias("position"),
            strict_date("_o.date").alias("date"),
            plain_decimal("_o.value").alias("value"),
        )
        .where(F.col("date").isNotNull() & (F.col("date") >= _start(start)))
    )


def latest_arrivals(series_obs: DataFrame, series_docs: DataFrame, start=None) -> DataFrame:
    """Per series, its latest usable landing and its latest usable document.

    Either is null where there is none.  A document is usable if it holds a
    valid date from ``start`` on.  The table has one small row a series, so it
    can be kept and brought up to date with :func:`newest_arrivals`.
    """
    landings = landing_summary(series_obs, start).where(F.col("reason").isNull()).select(
        "series_id", F.struct("landed_at", "file", "kept_rows").alias("landing")
    )
    dates = F.from_json("body", DOCUMENT_SCHEMA)["observations"]
    documents = series_docs.where(F.exists(dates, lambda o: strict_date(o["date"]) >= _start(start))).select(
        "series_id", F.struct("landed_at", "doc_id").alias("document")
    )
    return newest_arrivals(landings.unionByName(documents, allowMissingColumns=True))


def newest_arrivals(arrivals: DataFrame) -> DataFrame:
    """One row per series of several tables of arrivals: the newest of each kind
    (ties to the greater file or document id)."""
    return arrivals.groupBy("series_id").agg(F.max("landing").alias("landing"), F.max("document").alias("document"))


def chosen_sources(arrivals: DataFrame, measures: DataFrame) -> DataFrame:
    """What each series is taken from: its landing if that gives a row, else its document."""
    from_file = F.coalesce(F.col("landing.kept_rows") > 0, F.lit(False))
    return split_series_id(arrivals, measures).select(
        "series_id", "code", "measure",
        F.when(from_file, F.lit("csv")).when(F.col("document").isNotNull(), F.lit("json")).alias("source"),
        F.when(from_file, F.col("landing.landed_at")).alias("landed_at"),
        F.when(from_file, F.col("landing.file")).alias("file"),
        F.when(~from_file, F.col("document.doc_id")).alias("doc_id"),
    ).where(F.col("source").isNotNull())


def fallback_series(
    series_obs: DataFrame, series_docs: DataFrame, measures: DataFrame, start=None, chosen: DataFrame | None = None,
) -> DataFrame:
    """:func:`fallback_source` with one row a series, its observations in an array of ``points``."""
    if chosen is None:
        chosen = chosen_sources(latest_arrivals(series_obs, series_docs, start), measures)
    columns = ["series_id", "code", "measure", "points"]
    files = chosen.where(F.col("source") == "csv").select("series_id", "code", "measure", "landed_at", "file")
    documents = chosen.where(F.col("source") == "json").select("series_id", "code", "measure", "doc_id")
    used = series_docs.join(documents, ["series_id", "doc_id"], "left_semi")
    read = (
        scan_series_json(used, start).groupBy("series_id", "doc_id", "date").agg(F.max_by("value", "position").alias("value"))
        .groupBy("series_id", "doc_id").agg(F.sort_array(F.collect_list(F.struct("date", "value"))).alias("points"))
    )
    return landed_series(series_obs, files, start).select(*columns, F.lit("csv").alias("source")).unionByName(
        read.join(documents, ["series_id", "doc_id"]).select(*columns, F.lit("json").alias("source"))
    )


def fallback_source(
    series_obs: DataFrame, series_docs: DataFrame, measures: DataFrame, start=None, chosen: DataFrame | None = None,
) -> DataFrame:
    """Each series whole from its file landing if usable, else from its latest
    usable JSON document; file and document are never mixed.

    ``chosen`` is the result of :func:`chosen_sources`; given as a stored table,
    the landed rows are read once here instead of once more for each use of it.
    """
    return unpacked(fallback_series(series_obs, series_docs, measures, start, chosen)).select(
        "series_id", "code", "measure", "date", "value", "source"
    )


def target_areas(areas: DataFrame) -> DataFrame:
    """The entities a panel is built for: areas of kind ``area``."""
    return areas.where(F.col("kind") == "area")


def load_entity_series(
    observations: DataFrame, areas: DataFrame, measure: str
) -> DataFrame:
    """One measure for every target area, tagged with code and name.

    ``observations`` is the output of :func:`fallback_source` or
    :func:`fallback_series`.  Series are joined before they are unpacked, dealt
    by code over all shuffle partitions: the packed size says little about the
    number of observations in a partition.
    """
    tgt = target_areas(areas).select(F.col("code"), F.col("name").alias("state"))
    one = observations.where(F.col("measure") == measure)
    if "points" in one.columns:
        parts = int(one.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        one = unpacked(one.select("code", "points").repartition(parts, "code").join(tgt.hint("shuffle_hash"), "code"))
    else:
        one = one.join(tgt, "code")
    return one.select(F.col("code").alias("state_abbr"), "state", "date", "value")


def missing_series(
    observations: DataFrame, areas: DataFrame, measures: DataFrame,
    optional: tuple[str, ...] = ("OPCI",),
) -> DataFrame:
    """Expected series of the target areas that gave no usable data."""
    # ``measures`` is a fixed dimension of a handful of rows: its names come
    # in as one array (a scalar subquery) and each area expands over them.
    names = measures.select(F.sort_array(F.collect_set("measure"))).scalar()
    expected = (
        target_areas(areas).select("code", F.explode(names).alias("measure"))
        .withColumn("series_id", F.concat("code", "measure"))
    )
    loaded = observations.select("series_id").distinct()
    return expected.join(loaded, "series_id", "left_anti").select(
        "series_id", "code", "measure",
        F.col("measure").isin(*optional).alias("optional"),
    )


def series_summary(observations: DataFrame) -> DataFrame:
    """Rows, null values, first and latest month of each loaded series."""
    # The text column is a grouping key first, so the rows are combined in a hash map and not sorted.
    by_source = observations.groupBy("series_id", "source").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("value").isNull()).alias("null_values"),
        F.min("date").alias("first"), F.max("date").alias("latest"),
    )
    return by_source.groupBy("series_id").agg(
        F.max("source").alias("source"),
        F.sum("rows").alias("rows"),
        F.sum("null_values").alias("null_values"),
        year_month_label(F.min("first")).alias("first_month"),
        year_month_label(F.max("latest")).alias("latest_month"),
    )
