"""Mix the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in a random order that a rerun repeats,
followed by a second copy of them if its target asks for more words than it has.
The virtual time at which a copy is finished is the number of words served from
its source up to its end, divided by the source's target.  Copies of all sources are
sorted by that time, and the mix ends where it has reached its total budget:
by then each source has been served about its target, wherever the mix is cut.

Running sums are taken in slices of bounded size, which small tables of slice totals
connect: neither a source nor the mix passes through one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.llm.storage import stored

WEIGHTS = (5, 2, 1)
BUDGET = 1.5
MOST_COPIES = 2
SLICE_ROWS = 50_000
LEAST_SLICES = 512


def word_count(text: str) -> Column:
    """Runs of characters other than white space (ASCII); none for null."""
    return F.regexp_count(F.coalesce(F.col(text), F.lit("")), F.lit("[^\\x20\\x09-\\x0D]+")).cast("long")


def source_targets(sized: DataFrame, weights: tuple[int, ...] = WEIGHTS, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """``source, source_size, target`` for each source of ``sized`` (``source, size``).

    Sources take the ``weights`` in turn, by code point with null last, and share
    ``budget`` times all words.  No target exceeds ``most`` times its source; what
    is left over goes to the others by weight.  One level serves all: a target is
    its weight times the level, or the source's limit if that is lower.
    """
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    by_name, by_limit = Window.orderBy(F.col("source").asc_nulls_last()), Window.orderBy("full_at", F.col("source").asc_nulls_last())
    sources = (
        sized.groupBy("source").agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1))
        .withColumn("limit", F.col("source_size") * F.lit(float(most)))
        .withColumn("full_at", F.col("limit") / F.col("weight"))
    )
    everything = Window.partitionBy()
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # The level if this source and all that fill up later were below their limits.
    level = (F.sum("source_size").over(everything) * F.lit(float(min(budget, most))) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    held = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return sources.withColumn("level", level).withColumn("held", held).select(
        "source", "source_size", F.coalesce(F.least("limit", F.col("weight") * F.col("held")), "limit").alias("target")
    )


def _slices(rows: int) -> int:
    return max(LEAST_SLICES, -(-rows // SLICE_ROWS))


def _running(rows: DataFrame, queue: list[str], part: str, order: list[str], name: str) -> DataFrame:
    """Add ``turn`` and ``served``: rows and words of a row's queue up to and including it.

    A queue is cut into its parts, in the order of ``part``; ``order`` holds within one.
    """
    totals = stored(rows.groupBy(*queue, part).agg(F.count("*").alias("rows"), F.sum("size").alias("words")), name)
    before = Window.partitionBy(*queue).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    starts = totals.select(
        *[F.col(q).alias(f"_{q}") for q in queue], F.col(part).alias("_part"),
        *[F.coalesce(F.sum(x).over(before), F.lit(0)).alias(f"{x}_before") for x in ("rows", "words")],
    )
    same = [F.col(q).eqNullSafe(F.col(f"_{q}")) for q in queue] + [F.col(part) == F.col("_part")]
    within = Window.partitionBy(*queue, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    summed = rows.withColumn("_turn", F.row_number().over(within)).withColumn("_served", F.sum("size").over(within))
    return summed.join(starts, same).select(
        *rows.columns, (F.col("rows_before") + F.col("_turn")).alias("turn"), (F.col("words_before") + F.col("_served")).alias("served")
    )


def sized_documents(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``doc_id, source, size``, written once: the texts are read for their number of words alone."""
    sized = docs.select(F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text_column).alias("size"))
    return stored(sized, "document-sizes")


def shuffled_queues(sized: DataFrame, seed: int = 7) -> DataFrame:
    """The queue of each source: ``doc_id, source, size``, the document's ``turn``, and the words ``served`` up to its end.

    ``sized`` comes from :func:`sized_documents`.  The order is random, and the same in a rerun.
    Rows that repeat an id are documents of their own.
    """
    slices = _slices(sized.count())
    chance = sized.withColumn("chance", F.xxhash64(F.lit(seed), "doc_id")).withColumn("slice", F.pmod(F.shiftrightunsigned("chance", 20), F.lit(slices)))
    turns = _running(chance, ["source"], "slice", ["chance", "doc_id", "size"], "slice-totals")
    return stored(turns.select("doc_id", "source", "size", "turn", "served"), "queues")


def mix_sources(queues: DataFrame, targets: DataFrame, budget: float = BUDGET, most: int = MOST_COPIES) -> DataFrame:
    """The mix: ``source, turn, doc_id, size, copy, finish, place`` of each copy taken.

    ``queues`` comes from :func:`shuffled_queues`, ``targets`` from :func:`source_targets`.
    ``finish`` is the virtual time and ``place`` the number of words of the mix up to the copy's end,
    so sorting by it gives the order to train in.  Documents without words are never taken.
    """
    totals = queues.agg(F.count("*"), F.sum("size")).first()
    slices, words = _slices(totals[0]), totals[1] or 0
    quotas = stored(targets.select(F.col("source").alias("_source"), "source_size", "target"), "targets")
    copies = (
        queues.where("size > 0").join(quotas, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(most))))
        .withColumn("finish", ((F.col("copy") - 1) * F.col("source_size") + F.col("served")) / F.col("target"))
        .select("source", F.col("turn").alias("own_turn"), "doc_id", "size", "copy", "finish")
    )
    # In a unit of virtual time all sources together serve the whole budget, so equal spans of it hold about equally many words.
    timed = copies.withColumn("span", F.floor(F.col("finish") * slices))
    placed = _running(timed, [], "span", ["finish", F.col("source").asc_nulls_last(), "copy", "own_turn"], "span-totals")
    return placed.where(F.col("served") <= F.lit(words * min(budget, most) + 0.5)).select(
        "source", F.col("own_turn").alias("turn"), "doc_id", "size", "copy", "finish", F.col("served").alias("place")
    )
