"""Bounded samples of labelled texts, to fit a model on the driver."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.storage import stored


def held_out(id_column: str, folds: int, fold: int) -> Column:
    """Whether a row is kept from training: the checksum of its id, as text, falls into ``fold`` of ``folds``."""
    return F.pmod(F.crc32(F.col(id_column).cast("string").cast("binary")), F.lit(folds)) == fold


def _below(id_column: str, chance: Column | float) -> Column:
    """Picks rows by a hash of their id: no sorting or shuffling, and a rerun picks the same."""
    return F.pmod(F.xxhash64(F.lit(11), id_column), F.lit(1 << 30)) / F.lit(1 << 30) < chance


def even_sample(rows: DataFrame, label: str, id_column: str, most: int) -> DataFrame:
    """About ``most`` rows at the most, as many of each label as there are or as an even share allows."""
    counts = {r[label]: r["count"] for r in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect()}
    left, room, chance = len(counts), most, F.lit(-1.0)
    for value, count in sorted(counts.items(), key=lambda x: x[1]):
        chance = F.when(F.col(label) == F.lit(value), min(1.0, room / left / count)).otherwise(chance)
        room, left = room - min(count, room // left), left - 1
    return rows.where(_below(id_column, chance))


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, trains: Column, most: int, columns: list[str]) -> DataFrame:
    """``label`` beside ``columns`` of at most about ``most`` documents for which ``trains`` holds.

    Only the sampled ids are sent to all executors; their number is bounded by
    ``most``, whatever the size of the corpus.  Rows without a label are left out.
    """
    known = labels.where(trains & F.col(label).isNotNull()).select("doc_id", F.col(label).cast("int").alias("label"))
    picked = known.where(_below("doc_id", most / max(known.count(), 1)))
    return stored(docs.select("doc_id", *columns).join(F.broadcast(picked), "doc_id").select("label", *columns), "labelled-texts")
