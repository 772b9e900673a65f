"""Shuffle a corpus into shards with a two-pass external shuffle.

Pass one scatters rows into buckets by a seeded hash, as many as it takes for
each to fit into a task's memory.  Pass two puts each bucket in order, applies a
seeded Fisher-Yates shuffle and deals its rows to the shards in turn.  A
bucket's place in the whole order follows from the sizes of those before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKET_BYTES = 32 << 20


def fisher_yates(n: int, rng: np.random.Generator) -> np.ndarray:
    """A uniformly random order of ``n`` rows."""
    order, picks = np.arange(n), rng.random(n)
    for last in range(n - 1, 0, -1):
        pick = int(picks[last] * (last + 1))
        order[last], order[pick] = order[pick], order[last]
    return order


def shuffled_shards(
    docs: DataFrame, shards: int = 16, seed: int = 7, id_column: str = "doc_id", text_column: str = "text", bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """All rows of ``docs`` in random order, with ``shard`` (from 0) and ``slot`` (gapless from 0 in each shard).

    The numbers of rows in any two shards differ by one at most.  The same rows,
    seed and bucket size give the same shards, whatever the partitioning of the
    input.  A null text takes no room; all other columns pass through, and ones
    already called ``shard`` or ``slot`` are replaced.  Repeated rows are all
    kept; ids should be nearly unique, as rows that share one share a bucket.
    """
    docs = docs.drop("shard", "slot")
    scatter = F.xxhash64(F.lit(seed), F.col(id_column))
    total = docs.agg(F.sum(F.coalesce(F.octet_length(text_column), F.lit(0)) + F.lit(64)).alias("n")).first()["n"] or 0
    buckets = max(1, -(-total // bucket_bytes))
    bucket = F.pmod(scatter, F.lit(buckets)).cast("int")
    # One count per bucket of 32 MB: a few bytes for each gigabyte of the corpus.
    sizes = np.zeros(buckets, np.int64)
    for row in docs.groupBy(bucket.alias("bucket")).count().toLocalIterator():
        sizes[row["bucket"]] = row["count"]
    before = np.concatenate([[0], np.cumsum(sizes)])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [b for b in batches if b.num_rows]
        if not held:
            return
        k = TaskContext.get().partitionId()
        rows = pa.Table.from_batches(held)
        # The order in which rows arrive differs from run to run; ids and texts don't.
        rows = rows.take(pa.compute.sort_indices(rows, [("_order", "ascending"), ("_text_order", "ascending")])).drop_columns(["_order", "_text_order"])
        rows = rows.take(pa.array(fisher_yates(rows.num_rows, np.random.default_rng([seed, k]))))
        place = before[k] + np.arange(rows.num_rows)
        rows = rows.append_column("shard", pa.array((place % shards).astype(np.int32))).append_column("slot", pa.array(place // shards))
        yield from rows.to_batches(max_chunksize=1000)

    schema = T.StructType([*docs.schema.fields, T.StructField("shard", T.IntegerType()), T.StructField("slot", T.LongType())])
    return (
        docs.withColumns({"_order": scatter, "_text_order": F.xxhash64(text_column)})
        .repartitionById(int(buckets), bucket)
        .mapInArrow(deal, schema)
    )


def write_shards(shuffled: DataFrame, path: str) -> None:
    """Write each shard to its own folder ``shard=<n>``, a sorted file for every run of slots."""
    shuffled.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
