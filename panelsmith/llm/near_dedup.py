"""Near duplicates by DartMinHash signatures, banding and an exact check.

Two texts are near duplicates when the weighted Jaccard similarity of their
five-word shingles, each weighted by how often it occurs, is 0.8 or more.
Classes are the connected components of these links.

1. Texts with the same words in the same order collapse to one representative.
2. Bands of a representative's signature are bucket keys.  With 24 bands of 5,
   a pair at similarity 0.8 shares no bucket in 1 of 14,000 cases.
3. Each bucket compares its members with a leader, not with each other:
   candidates grow with the rows, not with their square.  All buckets rank their
   members alike, so the many buckets of a large group of copies yield few different pairs.
4. A small sketch travels with every member and rules out most dissimilar pairs
   inside the join: one bit of each signature coordinate, the number of shingles,
   and whether an odd number of them falls into each of 128 slots.
5. Candidates are checked on their complete shingles, and links join into classes.
6. Buckets that still hold several classes are split by eight further coordinates of the
   signature, others in every pass.  Each part chooses two leaders and compares the members outside
   a leader's class with it.  Members of a part are more alike than those of its bucket, so near copies
   find each other while candidates keep growing with the rows, even where thousands of texts are alike but under 0.8.
7. Buckets that hold several classes even then are finished exactly: all members outside the
   bucket's largest class are compared with every member of another class.  The parities of 1024 slots rule out
   pairs inside this join, and never a link, so the pairs that leave it are few beyond the links themselves.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.components import components
from panelsmith.llm.dart_minhash import dart_signatures
from panelsmith.llm.storage import stored
from panelsmith.llm.word_arrays import chunks, find_words, mix, packed_texts, shingles

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 24, 5
SPLIT_PASSES = 7
#: Texts at similarity 0.8 differ in 12 of 120 bits on average, and in more than this in fewer than one of 100,000 cases.
MOST_DIFFERENT_BITS = 28
#: What travels with each member of a bucket: signature bits, shingle parities and the number of shingles.
TRAITS = ("bits_a", "bits_b", "odd_a", "odd_b", "size")

_STEP = np.uint64(0x9E3779B97F4A7C15)


def _counted(hashes: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text, their counts, and each text's first."""
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, owner))
    hashes, owner = hashes[order], owner[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    at = np.flatnonzero(new)
    return hashes[at], np.diff(at, append=len(hashes)), np.searchsorted(owner[at], np.arange(len(offsets)))


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, words_key, bands`` and ``TRAITS``: what tells equal word sequences, the signature's band keys, and the sketch."""
    for batch in batches:
        data, offsets = packed_texts(batch.column(1))
        for first, last, part, starts in chunks(data, offsets):
            words = find_words(part, starts)
            elements, counts, at = _counted(*shingles(words, SHINGLE_WORDS))
            signature = dart_signatures(elements, counts.astype(np.float64), at, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
            bits = np.zeros((len(signature), 128), bool)
            bits[:, : BANDS * BAND_ROWS] = (signature >> np.uint64(17) & np.uint64(1)).reshape(len(signature), -1)
            sketch = np.packbits(bits, axis=1).view(np.int64)
            sizes = np.diff(np.concatenate([[0], np.cumsum(counts)])[at])
            slots = np.repeat(np.arange(last - first) * 128, np.diff(at)) + (elements >> np.uint64(40) & np.uint64(127)).astype(np.int64)
            odd = np.bincount(slots, counts, (last - first) * 128).astype(np.int64) & 1
            parity = np.packbits(odd.astype(bool).reshape(-1, 128), axis=1).view(np.int64)
            keys = np.zeros(signature.shape[:2], np.uint64)
            for k in range(BAND_ROWS):
                keys = mix(keys * _STEP + signature[:, :, k])
            keys = mix(keys + np.arange(BANDS, dtype=np.uint64) * _STEP)
            # The order of the words matters here, unlike in the signature.
            place = np.arange(len(words.hashes)) - np.repeat(words.offsets[:-1], np.diff(words.offsets))
            ordered = mix(words.hashes + place.astype(np.uint64) * _STEP)
            sums = [np.concatenate([[np.uint64(0)], np.cumsum(x)]) for x in (ordered, mix(ordered ^ _STEP))]
            whole = np.stack([x[words.offsets[1:]] - x[words.offsets[:-1]] for x in sums], axis=1)
            empty = np.diff(words.offsets) == 0
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, last - first),
                    pa.array([None if e else w.tobytes() for e, w in zip(empty, whole)], pa.binary()),
                    pa.array([None if e else k for e, k in zip(empty, keys.view(np.int64))], pa.list_(pa.int64())),
                    *(pa.array(half[:, k]) for half in (sketch, parity) for k in range(2)),
                    pa.array(sizes, pa.int64()),
                ],
                names=["id", "words_key", "bands", *TRAITS],
            )


def _layered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``id, shingles, odd_slots``: the sorted multiset of a text's shingles, its n-th copy of one told apart by n, and its parity in 1024 slots."""
    for batch in batches:
        data, offsets = packed_texts(batch.column(1))
        for first, last, part, starts in chunks(data, offsets):
            elements, counts, at = _counted(*shingles(find_words(part, starts), SHINGLE_WORDS))
            copy = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
            keys = mix(np.repeat(elements, counts) + copy.astype(np.uint64) * _STEP)
            ends = np.concatenate([[0], np.cumsum(counts)])[at]
            slots = (keys >> np.uint64(54)).astype(np.int64)
            odd = [np.packbits((np.bincount(slots[a:b], minlength=1024) & 1).astype(bool)).view(np.int64) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(first, last - first),
                    pa.array([np.sort(keys[a:b]).tobytes() for a, b in zip(ends, ends[1:])], pa.binary()),
                    pa.array(odd, pa.list_(pa.int64())),
                ],
                names=["id", "shingles", "odd_slots"],
            )


def _similar(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of candidate pairs with both texts' shingles, the first two columns of those that are similar enough."""
    for batch in batches:
        kept = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
            shared = 0
            if min(len(x), len(y)) >= SIMILARITY * max(len(x), len(y)):
                shared = len(np.intersect1d(x, y, assume_unique=True))
            kept.append(shared > 0 and shared >= SIMILARITY * (len(x) + len(y) - shared))
        yield pa.RecordBatch.from_arrays([c.filter(pa.array(kept, pa.bool_())) for c in batch.columns[:2]], names=["a", "b"])


def _different(x: str, y: str, *bits: str) -> Column:
    """In how many of their ``bits`` two members differ."""
    return sum(F.bit_count(F.col(f"{x}.{b}").bitwiseXOR(F.col(f"{y}.{b}"))) for b in bits)


def _different_slots(x: str, y: str) -> Column:
    """In how many of the 1024 slots the parities of two texts differ."""
    return sum(F.bit_count(F.col(x)[k].bitwiseXOR(F.col(y)[k])) for k in range(1024 // 64))


def _room_for_link(different_slots: Column, size: Column, other: Column) -> Column:
    """Whether two texts of these sizes can be similar enough.

    Each slot of different parity takes at least one shingle that only one text
    has, so this test never rules out a link.
    """
    return different_slots * (1 + SIMILARITY) <= (size + other) * (1 - SIMILARITY) + 1e-6


def _sizes_and_parities_allow(x: str, y: str) -> Column:
    """Whether two members may be similar by their sizes and parities, which never rule out a link."""
    one, other = F.col(f"{x}.size"), F.col(f"{y}.size")
    return (F.least(one, other) >= SIMILARITY * F.greatest(one, other)) & _room_for_link(_different(x, y, "odd_a", "odd_b"), one, other)


def _may_be_similar(x: str, y: str) -> Column:
    """Whether the sketches of two members, signature bits included, leave room for a link."""
    return _sizes_and_parities_allow(x, y) & (_different(x, y, "bits_a", "bits_b") <= MOST_DIFFERENT_BITS)


def _pairs(joined: DataFrame) -> DataFrame:
    """Distinct pairs of the members ``x`` and ``y``, the smaller id first: ``a, b`` and their classes ``class_a, class_b``."""
    swapped = F.col("x.id") > F.col("y.id")
    one, other = F.struct("x.id", "x.class"), F.struct("y.id", "y.class")
    return (
        joined.select(F.when(swapped, other).otherwise(one).alias("a"), F.when(swapped, one).otherwise(other).alias("b"))
        .select(F.col("a.id").alias("a"), F.col("b.id").alias("b"), F.col("a.class").alias("class_a"), F.col("b.class").alias("class_b"))
        .distinct()
    )


def _split(placed: DataFrame, attempt: int) -> DataFrame:
    """Members of open buckets with the keys of the bucket's parts: members of a part agree in one bit of eight coordinates."""
    eight = F.shiftright("bits_a" if attempt <= 8 else "bits_b", 8 * ((attempt - 1) % 8)).bitwiseAND(F.lit(255))
    return placed.withColumn("key", F.xxhash64("key", eight))


def _leader_pairs(placed: DataFrame, attempt: int) -> DataFrame:
    """Members of a bucket with its leader, where their classes differ.

    After the first attempt the leaders come from a bucket's first and last class,
    and the last one's leader isn't compared with the first class: a large class and
    its stray neighbours cost as many pairs as there are strays.
    """
    turn = F.xxhash64(F.lit(attempt), F.col("band") if attempt else F.lit(0), "id").alias("turn")
    rank = F.struct(*((turn, "class") if attempt == 0 else ("class", turn)), "id", *TRAITS)
    leaders = (
        placed.groupBy("key")
        .agg(F.min(rank).alias("low"), F.max(rank).alias("high"), F.min("class").alias("first"), F.max("class").alias("last"))
        .where("first <> last")
        .select("key", "first", F.posexplode(F.array("low", "high") if attempt else F.array("low")).alias("which", "y"))
    )
    members = placed.select("key", F.struct("id", "class", *TRAITS).alias("x"))
    apart = (F.col("x.class") != F.col("y.class")) & ((F.col("which") == 0) | (F.col("x.class") != F.col("first")))
    return _pairs(members.join(leaders, "key").where(apart & _may_be_similar("x", "y")))


def _open_pairs(placed: DataFrame, checked: DataFrame) -> DataFrame:
    """All pairs of open buckets in different classes but those that cannot be links.

    One of the two always lies outside the bucket's largest class.  Only tests that
    never rule out a link are used here, not the signature's bits.
    """
    placed = placed.join(checked.select("id", "odd_slots"), "id")
    sizes = placed.groupBy("key", "class").count()
    largest = sizes.groupBy("key").agg(F.max(F.struct("count", "class")).alias("most"), F.count("*").alias("classes")).where("classes > 1")
    outside = placed.join(largest.select("key", F.col("most.class").alias("largest")), "key").where("class <> largest")
    x, y = (rows.select("key", F.struct("id", "class", *TRAITS, "odd_slots").alias(name)) for rows, name in ((placed, "x"), (outside, "y")))
    near = _sizes_and_parities_allow("x", "y") & _room_for_link(_different_slots("x.odd_slots", "y.odd_slots"), F.col("x.size"), F.col("y.size"))
    return _pairs(x.join(y, "key").where((F.col("x.class") != F.col("y.class")) & near))


def _finished(classes: DataFrame, placed: DataFrame, checked: DataFrame) -> DataFrame:
    """``classes`` joined by all links that the open buckets in ``placed`` still hide.

    Pairs are checked in portions, since each brings the shingles of two texts.
    Links found in one portion spare comparisons in the next.
    """
    pairs = stored(_open_pairs(placed, checked).select("a", "b"), "open-pairs")
    portions = math.ceil(pairs.count() / max(1, BANDS * checked.count()))
    for k in range(portions):
        portion = pairs.where(F.pmod(F.xxhash64("a", "b"), F.lit(portions)) == k)
        for side in ("a", "b"):
            portion = portion.join(classes.select(F.col("id").alias(side), F.col("class").alias(f"class_{side}")), side)
        links = _links(portion.where("class_a <> class_b"), checked)
        if not links.isEmpty():
            classes = stored(_renamed(classes, _merged(links)), "classes")
    return classes


def _merged(links: DataFrame) -> DataFrame:
    """The ``component`` of every linked ``class``."""
    return stored(components(links).select(F.col("node").alias("class"), "component"), "merged-classes")


def _renamed(rows: DataFrame, merged: DataFrame) -> DataFrame:
    return rows.join(merged, "class", "left").withColumn("class", F.coalesce("component", "class")).drop("component")


def _links(pairs: DataFrame, checked: DataFrame) -> DataFrame:
    """Classes ``a, b`` of those pairs that are similar by their complete shingles.

    Parities in many slots, far shorter than the shingles, rule out pairs first; they never rule out a link.
    """
    for side in ("a", "b"):
        pairs = pairs.join(checked.select(F.col("id").alias(side), F.col("odd_slots").alias(f"odd_{side}"), (F.octet_length("shingles") / 8).alias(f"size_{side}")), side)
    near = pairs.where(_room_for_link(_different_slots("odd_a", "odd_b"), F.col("size_a"), F.col("size_b")))
    return stored(
        near.select("a", "b", "class_a", "class_b").join(checked.select(F.col("id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .join(checked.select(F.col("id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .select("class_a", "class_b", "of_a", "of_b")
        .mapInArrow(_similar, "a long, b long")
        .distinct(),
        "links",
    )


def _classes(shared: DataFrame, checked: DataFrame) -> DataFrame:
    """``id, class`` for all members of shared buckets; a class is named by its smallest id."""
    classes = shared.select("id", F.col("id").alias("class")).distinct()
    placed = shared.withColumn("class", F.col("id"))
    for attempt in range(SPLIT_PASSES + 1):
        links = _links(_leader_pairs(_split(placed, attempt) if attempt else placed, attempt), checked)
        if links.isEmpty():
            continue
        merged = _merged(links)
        classes = stored(_renamed(classes, merged), "classes")
        placed = _renamed(placed, merged)
        several = placed.groupBy("key").agg(F.min("class").alias("first"), F.max("class").alias("last")).where("first <> last")
        placed = stored(placed.join(several.select("key"), "key", "left_semi"), "open-buckets")
    return _finished(classes, placed, checked)


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The class of near duplicates of every document: ``doc_id, class_id, class_size, kept``.

    ``class_id`` is the smallest id in the class, whose document is kept.  A text
    of one to four words is a single shingle.  Texts without words, null and
    empty ones too, are alike to none: each is a class of its own.  Ids are integers
    and never null; rows that repeat an id are one document and share its outcome.
    """
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    signed = stored(texts.mapInArrow(_sign, ", ".join(["id long", "words_key binary", "bands array<long>", *(f"{t} long" for t in TRAITS)])), "signatures")
    traits = F.struct("id", "bands", *TRAITS)
    first = stored(signed.where("words_key is not null").groupBy("words_key").agg(F.min_by(traits, "id").alias("of")).select("words_key", "of.*"), "distinct-texts")

    entries = first.select("id", *TRAITS, F.posexplode("bands").alias("band", "key"))
    several = entries.groupBy("key").count().where("count > 1").select("key")
    shared = stored(entries.join(several, "key"), "shared-buckets")
    checked = stored(texts.join(shared.select("id").distinct(), "id", "left_semi").mapInArrow(_layered, "id long, shingles binary, odd_slots array<long>"), "shingles")
    classes = _classes(shared, checked)
    named = first.select("words_key", "id").join(classes, "id", "left").select("words_key", F.coalesce("class", "id").alias("class_id"))
    member = signed.select("id", "words_key")
    placed = stored(
        member.where("words_key is not null").join(named, "words_key").select(F.col("id").alias("doc_id"), "class_id"), "classes"
    )
    sizes = placed.groupBy("class_id").agg(F.count("*").alias("class_size"))
    alone = member.where("words_key is null").select(F.col("id").alias("doc_id"), F.col("id").alias("class_id"), F.lit(1).cast("long").alias("class_size"))
    return placed.join(sizes, "class_id").select("doc_id", "class_id", "class_size").union(alone).withColumn("kept", F.col("doc_id") == F.col("class_id"))
