"""Find collocations: phrases whose words occur together far more often than apart.

Phrases are counted in suffix trees cut off at the depth of the longest phrase, which are
built apart from each other by vertical partitioning:

1. Each part of the corpus lists its suffixes, cut to that depth, with their counts: the leaves.
2. A prefix whose leaves exceed the memory budget is divided by the next word: its subtrees are dealt to shares that meet
   the budget, and the subtrees of a share stay together.  A share that is still too large, since one of its words is very
   frequent, is extended by that word and divided again.  Prefixes and shares are then dealt to groups that meet the budget together.
3. Each group builds its subtrees from its sorted leaves alone; a phrase's count is the total of the leaves below its node.

Divided prefixes are the only nodes that spread over several groups, and their counts are known from step 2.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelsmith.llm.storage import stored
from panelsmith.llm.word_arrays import chunks, packed_texts

MOST_WORDS = 3
LEAST_COUNT = 10
ABSORBED_PERCENT = 50
#: Leaves of one group.  A leaf takes some 100 bytes while its tree is built.
GROUP_LEAVES = 500_000
SHARES = 64
PART_BYTES = 4 << 20
FRAGMENTS = "lang string, prefix string, tails string, counts binary, leaves long, n long"
FRAGMENT_NAMES = [column.split()[0] for column in FRAGMENTS.split(", ")]
#: The share of a prefix that wasn't divided.
WHOLE = -1

_SPACE, _BREAK = 1, 2
_KIND = np.zeros(256, np.uint8)
_KIND[[0x20, 0x09]] = _SPACE
_KIND[[*b".,;:!?", *range(0x0A, 0x0E)]] = _BREAK
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """All words of a chunk of texts with A-Z as a-z, and the number of the piece that each lies in."""
    kind = _KIND[data]
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = kind == 0
    first, last = inside[1:-1] & ~inside[:-2], inside[1:-1] & ~inside[2:]
    cuts = offsets[(offsets > 0) & (offsets < len(data))]
    first[cuts] |= inside[cuts + 1]
    last[cuts - 1] |= inside[cuts]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    breaks = (kind == _BREAK).astype(np.int64)
    np.add.at(breaks, cuts, 1)
    sizes = np.concatenate([[0], np.cumsum(ends - starts)])
    letters = _LOWER[data[inside[1:-1]]]
    words = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, pa.py_buffer(sizes), pa.py_buffer(letters)])
    return words, np.cumsum(breaks)[starts]


def _fragments(lang: pa.Array, prefix: pa.Array, tails: pa.Array, counts: np.ndarray, same: np.ndarray) -> pa.RecordBatch:
    """Leaves packed by prefix: ``same`` tells where leaves of another prefix begin, and ``lang`` and ``prefix`` are theirs."""
    offsets = np.append(same, len(counts)).astype(np.int32)
    packed = pa.Array.from_buffers(pa.binary(), len(same), [None, pa.py_buffer(offsets * np.int32(4)), pa.py_buffer(counts.astype("<i4"))])
    totals = np.add.reduceat(counts, same) if len(same) else counts
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(offsets), tails), "\n")
    return pa.RecordBatch.from_arrays([lang, prefix, joined, packed, pa.array(np.diff(offsets).astype(np.int64)), pa.array(totals.astype(np.int64))], names=FRAGMENT_NAMES)


def _suffixes(lang: str, words: pa.Array, piece: np.ndarray, depth: int) -> pa.RecordBatch:
    """Fragments of the distinct suffixes of all pieces, cut to ``depth`` words, by their first words."""
    coded = words.cast(pa.binary()).cast(pa.string()).dictionary_encode()
    ids, kinds = coded.indices.to_numpy().astype(np.int64) + 1, len(coded.dictionary) + 1
    columns, keys, span = [ids], ids, kinds
    for k in range(1, depth):
        later = np.zeros(len(ids), np.int64)
        later[:-k] = np.where(piece[k:] == piece[:-k], ids[k:], 0)
        columns.append(later)
        if span * kinds >= 1 << 62:
            keys = np.unique(keys, return_inverse=True)[1]
            span = int(keys.max(initial=0)) + 1
        keys, span = keys * kinds + later, span * kinds
    _, at, counts = np.unique(keys, return_index=True, return_counts=True)
    text = [coded.dictionary.take(pa.array(c[at] - 1, mask=c[at] == 0)) for c in columns[1:]]
    first = ids[at]
    same = np.flatnonzero(np.diff(first, prepend=0))
    tails = pc.ascii_rtrim(pc.binary_join_element_wise(*text, " ", null_handling="replace"), " ")
    return _fragments(pa.array([lang] * len(same), pa.string()), coded.dictionary.take(pa.array(first[same] - 1)), tails, counts, same)


def suffix_fragments(docs: DataFrame, depth: int = MOST_WORDS, text_column: str = "text", lang_column: str = "lang") -> DataFrame:
    """Suffixes of the texts' pieces, cut to ``depth`` words, with their counts in a part of the corpus: columns ``FRAGMENTS``.

    Those with the same first word share a row: ``tails`` has a line for each with the words after ``prefix``, and
    ``counts`` their numbers, packed as 32-bit integers; ``leaves`` is the number of lines and ``n`` the sum of the counts.
    Texts are cut into pieces at ``.,;:!?`` and line ends, and pieces into words at spaces and tabs.
    A null language is ``und``; a null or empty text has no words.
    """
    def list_fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0)
            for lang in langs.unique():
                data, offsets = packed_texts(batch.column(1).filter(pc.equal(langs, lang)))
                for _, _, part, starts in chunks(data, offsets, PART_BYTES):
                    yield _suffixes(lang.as_py(), *_words(part, starts), depth)

    rows = docs.select(F.coalesce(F.col(lang_column), F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    return rows.mapInArrow(list_fragments, FRAGMENTS)


def _lines(rows: pa.RecordBatch | pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """The tails of all fragments, their counts, and the row that each belongs to."""
    tails = pc.split_pattern(rows["tails"], "\n")
    tails = tails.combine_chunks() if isinstance(tails, pa.ChunkedArray) else tails
    counts = np.frombuffer(b"".join(rows["counts"].to_pylist()), "<i4").astype(np.int64)
    return tails.flatten(), counts, pc.list_parent_indices(tails).to_numpy()


def _further(batch: pa.RecordBatch) -> tuple[pa.StructArray, pa.Array, np.ndarray, np.ndarray]:
    """The lines that go on after the prefix, cut into the next ``word`` and the ``rest``; then the lines, their counts and rows."""
    lines, counts, row = _lines(batch)
    further = pc.not_equal(lines, "").to_numpy(zero_copy_only=False)
    lines = lines.filter(pa.array(further))
    return pc.extract_regex(lines, r"^(?P<word>[^ ]+) ?(?P<rest>(?s:.*))$"), lines, counts[further], row[further]


def _divide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments dealt to ``shares`` by the next word; suffixes that end with the prefix are left out."""
    for batch in batches:
        cut, lines, counts, row = _further(batch)
        word = cut.field("word").dictionary_encode()
        codes = np.array([zlib.crc32(w.encode()) for w in word.dictionary.to_pylist()], np.int64)
        share = codes[word.indices.to_numpy()] % batch["shares"].to_numpy()[row]
        # Lines keep their order within a share.
        order = np.lexsort([share, row])
        share, row = share[order], row[order]
        same = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(share, prepend=-1) != 0))
        of = pa.array(row[same])
        divided = _fragments(batch["lang"].take(of), batch["prefix"].take(of), lines.take(pa.array(order)), counts[order], same)
        yield divided.append_column("share", pa.array(share[same]))


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fragments whose prefixes are one word longer; suffixes that end with the prefix are left out."""
    for batch in batches:
        cut, _, counts, row = _further(batch)
        word, rest = cut.field("word"), cut.field("rest")
        codes = word.dictionary_encode().indices.to_numpy()
        # The lines of a fragment are sorted, so those with the same next word follow each other.
        same = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(codes, prepend=-1) != 0))
        of = pa.array(row[same])
        prefix = pc.binary_join_element_wise(batch["prefix"].take(of), word.take(pa.array(same)), " ")
        yield _fragments(batch["lang"].take(of), prefix, rest, counts, same)


def _grow(depth: int, least: int):
    """Counts of all nodes from a group's prefixes down, without the divided prefixes themselves."""
    def grow(rows: pa.Table) -> pa.Table:
        lines, counts, row = _lines(rows)
        roots = pc.binary_join_element_wise(rows["lang"], rows["prefix"], "\n").combine_chunks().dictionary_encode()
        tails = lines.dictionary_encode()
        words = pc.split_pattern(tails.dictionary, " ")
        length = np.where(pc.equal(tails.dictionary, "").to_numpy(zero_copy_only=False), 0, pc.list_value_length(words).to_numpy())
        starts = [pc.binary_join(pc.list_slice(words, 0, k), " ").dictionary_encode() for k in range(1, depth)]
        tail = tails.indices.to_numpy()
        levels = [roots.indices.to_numpy()[row], *(s.indices.to_numpy()[tail] for s in starts)]
        order = np.lexsort(levels[::-1])
        levels, counts, length = [x[order] for x in levels], counts[order], length[tail[order]]
        whole = rows["share"].to_numpy()[row[order]] == WHOLE
        new, found = np.zeros(len(order), bool), []
        for k, level in enumerate(levels):
            new = new | (np.diff(level, prepend=-1) != 0)
            at = np.flatnonzero(new)
            totals = np.add.reduceat(counts, at)
            often = (totals >= least) & (length[at] >= k) & (whole[at] | (k > 0))
            kept = at[often]
            phrase = roots.dictionary.take(pa.array(levels[0][kept]))
            if k:
                phrase = pc.binary_join_element_wise(phrase, starts[k - 1].dictionary.take(pa.array(level[kept])), " ")
            named = pc.extract_regex(phrase, r"^(?P<lang>[^\n]*)\n(?P<phrase>(?s:.*))$")
            found.append(pa.table({"lang": named.field("lang"), "phrase": named.field("phrase"), "words": pc.add(pc.count_substring(phrase, " "), pa.scalar(1, pa.int32())), "count": totals[often]}))
        return pa.concat_tables(found)
    return grow


def phrase_counts(fragments: DataFrame, depth: int = MOST_WORDS, least: int = LEAST_COUNT, budget: int = GROUP_LEAVES) -> DataFrame:
    """``lang, phrase, words, count`` of all phrases of up to ``depth`` words that occur at least ``least`` times.

    ``fragments`` are written :func:`suffix_fragments`.
    """
    total = fragments.agg(F.sum("leaves")).first()[0] or 0
    ready, known, node, part = [], [], ["lang", "prefix"], ["lang", "prefix", "share"]
    for words in range(1, depth):
        # At most total / budget prefixes exceed the budget.  Shares are half full on average.
        sizes = fragments.groupBy(*node).agg(F.sum("leaves").alias("leaves"), F.sum("n").alias("count"))
        shares = F.ceil(F.col("leaves") * 2 / budget).alias("shares")
        large = stored(sizes.where(F.col("leaves") > budget).select(*node, "count", shares), "large-prefixes")
        if large.isEmpty():
            break
        known.append(large.where(F.col("count") >= least).select("lang", F.col("prefix").alias("phrase"), F.lit(words).alias("words"), "count"))
        ready.append(fragments.join(large, node, "left_anti").withColumn("share", F.lit(WHOLE).cast("long")))
        divided = fragments.join(large.select(*node, "shares"), node).select(*FRAGMENT_NAMES, "shares")
        divided = stored(divided.mapInArrow(_divide, f"{FRAGMENTS}, share long"), "divided-prefixes")
        full = stored(divided.groupBy(*part).agg(F.sum("leaves").alias("leaves")).where(F.col("leaves") > budget).select(*part), "full-shares")
        if words == depth - 1 or full.isEmpty():  # a share of single words can't be divided further
            ready.append(divided)
            fragments = None
            break
        ready.append(divided.join(full, part, "left_anti"))
        fragments = stored(divided.join(full, part, "left_semi").select(*FRAGMENT_NAMES).mapInArrow(_extend, FRAGMENTS), "longer-prefixes")
    if fragments is not None:
        ready.append(fragments.withColumn("share", F.lit(WHOLE).cast("long")))
    group = F.pmod(F.xxhash64(*part), F.lit(max(1, -(-total // budget))))
    trees = reduce(DataFrame.unionByName, ready).select(group.alias("tree_group"), *part, "tails", "counts").groupBy("tree_group")
    counts = trees.applyInArrow(_grow(depth, least), "lang string, phrase string, words int, count long")
    return stored(reduce(DataFrame.union, known, counts), "phrase-counts")


def scored_phrases(counts: DataFrame, absorbed: int = ABSORBED_PERCENT) -> DataFrame:
    """``lang, phrase, a, l, r, score`` of the phrases of ``counts`` that stand on their own.

    A phrase is cut in two where its parts explain it best: ``a``, ``l`` and ``r`` count the phrase and its
    parts, and the score is a million times a² / (l r), rounded down.  One that has ``absorbed`` percent or more
    of its occurrences inside a single longer phrase is left out.
    """
    words = F.split("phrase", " ")
    cuts = (
        counts.where("words > 1")
        .select("lang", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut"))
        .withColumn("left", F.array_join(F.slice(words, 1, F.col("cut")), " "))
        .withColumn("right", F.array_join(F.slice(words, F.col("cut") + 1, F.size(words)), " "))
    )
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(side), F.col("count").alias(name)), ["lang", side])
    score = F.expr("cast(1000000 as decimal(7,0)) * cast(a as decimal(15,0)) * cast(a as decimal(15,0)) div (cast(l as decimal(19,0)) * cast(r as decimal(19,0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("of"))
    # Counts never rise with length, so the phrases one word longer decide.
    longer = counts.where("words > 2").select("lang", F.col("count").alias("longer"), F.explode(F.array(
        F.array_join(F.slice(words, 1, F.size(words) - 1), " "), F.array_join(F.slice(words, 2, F.size(words) - 1), " "))).alias("phrase"))
    largest = longer.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    alone = best.join(largest, ["lang", "phrase"], "left").where(F.col("longer").isNull() | (F.col("longer") * 100 < F.col("a") * absorbed))
    return alone.select("lang", "phrase", "a", "of.l", "of.r", "of.score")


def best_phrases(scored: DataFrame, most: int) -> DataFrame:
    """The first ``most`` phrases of each language with their ``rank``: by score, then count, then code points.

    Shares of a language are ranked first, so that no task sorts all of its phrases.
    """
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(SHARES))
    first = scored.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).where(F.col("rank") <= most)
    return first.drop("share").withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= most)
