"""Keep the observations table current while series landings stream in.

Landed rows are read as a file stream.  All rows of one landing arrive in
one micro-batch, but landings may come out of ``landed_at`` order and late.
Per batch (``foreachBatch``):

1. landings of the batch are summarized; unusable ones go to a quarantine
   folder of the batch;
2. each series' best usable landing of the batch is compared with the
   landing index (one row per series: its current landing);
3. rows of the landings that win are parsed and appended to a rows folder of
   the batch, and a new version of the index is written;
4. a commit marker for the batch is written last.

The current table is the committed rows joined to the latest committed
index, so a newer landing replaces a whole series and an older one arriving
later changes nothing.  Every write of batch ``k`` goes to folders named by
``k`` with overwrite, and a batch reads only versions committed before it,
so a batch replayed after a failure produces the same result.  Per batch the
rows processed grow with the batch and the number of series; of the history
only the commit markers are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelsmith.sources import series as S

SERIES_OBS_SCHEMA = T.StructType(
    [
        T.StructField("obs_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("row_no", T.IntegerType()),
        T.StructField("date_text", T.StringType()),
        T.StructField("value_text", T.StringType()),
        T.StructField("extra_text", T.StringType()),
        T.StructField("run_at", T.TimestampType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)
FILES_PER_BATCH = 200
INDEX_SCHEMA = "series_id string, landed_at timestamp, file string, code string, measure string"
ROWS_SCHEMA = (
    "series_id string, code string, measure string, date date, value double, landed_at timestamp, file string"
)


class IngestTable:
    """Folders of one streaming-maintained observations table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, part: str, batch_id: int | None = None) -> str:
        return f"{self.root}/{part}" + ("" if batch_id is None else f"/batch={batch_id:012d}")

    def committed(self, before: int | None = None) -> list[int]:
        """Committed batch ids, ascending (only those before ``before``)."""
        try:
            ids = self.spark.read.schema("batch_id long").json(self.path("commits"))
        except Exception as exc:  # no commit yet
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return []
            raise
        if before is not None:
            ids = ids.where(F.col("batch_id") < before)
        return sorted(r[0] for r in ids.distinct().collect())

    def index(self, before: int | None = None) -> DataFrame:
        done = self.committed(before)
        if not done:
            return self.spark.createDataFrame([], INDEX_SCHEMA)
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.path("index", done[-1]))

    def current(self) -> DataFrame:
        """The observations table: committed rows of each series' current
        landing."""
        done = self.committed()
        if not done:
            return self.spark.createDataFrame([], ROWS_SCHEMA).drop("file")
        rows = self.spark.read.schema(ROWS_SCHEMA).parquet(
            *[self.path("rows", b) for b in done]
        )
        idx = self.index().select("series_id", "landed_at", "file")
        return rows.join(idx, ["series_id", "landed_at", "file"], "left_semi").select(
            "series_id", "code", "measure", "date", "value", "landed_at"
        )

    def quarantine(self) -> DataFrame:
        done = self.committed()
        schema = "file string, landed_at timestamp, series_id string, reason string, rows long"
        if not done:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*[self.path("quarantine", b) for b in done])


def process_batch(table: IngestTable, measures: DataFrame, batch: DataFrame, batch_id: int, start=None) -> None:
    """Apply one micro-batch of landed rows to the table (idempotent)."""
    spark = table.spark
    batch = batch.persist()
    try:
        S.landing_quarantine(batch).write.mode("overwrite").parquet(table.path("quarantine", batch_id))
        best = S.split_series_id(S.current_landings(batch), measures)
        prior = table.index(before=batch_id)
        old = prior.select(
            "series_id", F.col("landed_at").alias("_old_at"), F.col("file").alias("_old_file")
        )
        winners = best.join(old, "series_id", "left").where(
            F.col("_old_at").isNull()
            | (F.struct("landed_at", "file") > F.struct(F.col("_old_at"), F.col("_old_file")))
        ).select("series_id", "landed_at", "file", "code", "measure")
        winners = winners.persist()
        rows = (
            S.typed_rows(batch)
            .where(F.col("date").isNotNull() & (F.col("date") >= S._start(start)))
            .select("file", "landed_at", "row_no", "date", "value")
            .join(winners, ["file", "landed_at"])
            .groupBy("file", "landed_at", "series_id", "code", "measure", "date")
            .agg(F.max_by("value", "row_no").alias("value"))
            .select("series_id", "code", "measure", "date", "value", "landed_at", "file")
        )
        rows.write.mode("overwrite").parquet(table.path("rows", batch_id))
        new_index = prior.join(winners.select("series_id"), "series_id", "left_anti").unionByName(winners)
        new_index.write.mode("overwrite").parquet(table.path("index", batch_id))
        winners.unpersist()
        spark.createDataFrame([(batch_id,)], "batch_id long").write.mode("overwrite").json(
            table.path("commits", batch_id)
        )
    finally:
        batch.unpersist()


def start_ingest_stream(
    spark: SparkSession, source: str, measures: DataFrame, root: str,
    max_files_per_trigger: int = FILES_PER_BATCH, available_now: bool = True,
):
    """Start the stream over landed Parquet files at ``source``; progress is
    saved under ``root/_checkpoint`` so a restart resumes."""
    table = IngestTable(spark, root)
    reader = spark.readStream.schema(SERIES_OBS_SCHEMA)
    reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a pattern, the path may name a folder of landed files or one file, in any store.
    source = source.rstrip("/")
    if not any(c in source for c in "*?[{"):
        source = f"{source[:-1]}[{source[-1]}]"
    stream = reader.parquet(source)
    writer = (
        stream.writeStream.foreachBatch(lambda df, bid: process_batch(table, measures, df, bid))
        .option("checkpointLocation", f"{table.root}/_checkpoint")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(), table


def run_ingest_stream(
    spark: SparkSession, source: str, measures: DataFrame, root: str,
    max_files_per_trigger: int = FILES_PER_BATCH,
) -> DataFrame:
    """Consume everything available at ``source`` and return the table."""
    query, table = start_ingest_stream(spark, source, measures, root, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return table.current()
