"""Align the tokens of two tokenizers through sparse products of incidence matrices.

Matrix A has a row for each token of the first tokenizer and a column for each byte
of the text, and B likewise for the second.  Tokens overlap where A·Bᵀ isn't zero; each entry
is the number of bytes shared.  Bytes at which tokens of both end cut a text into groups, and a second
pair of matrices, tokens by groups, links all tokens of a group.

How often two token ids are linked anywhere in the corpus tells which id stands for which.
Links are first tallied for a block of documents, so what is shuffled grows with
the different pairs of a block, and each block gets back the counts of its own pairs only.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.bpe import _byte_letters
from panelsmith.llm.storage import stored

#: How a byte-level tokenizer splits a text into words before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = b"<|endoftext|>"
STEP_CHARACTERS = 1 << 20
BLOCK_LINKS = 4_000_000
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_group_links long, groups string, links binary, block long"


@dataclass
class Rows:
    """A sparse matrix of ones in compressed rows: where each row's columns begin, and the columns."""

    starts: np.ndarray
    columns: np.ndarray
    width: int

    def transposed(self) -> Rows:
        order = np.argsort(self.columns, kind="stable")
        owner = np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts))
        return Rows(np.concatenate([[0], np.cumsum(np.bincount(self.columns, minlength=self.width))]), owner[order], len(self.starts) - 1)

    def terms(self, other: Rows) -> np.ndarray:
        """How many terms each row of the product with ``other`` sums up."""
        sums = np.concatenate([[0], np.cumsum(np.diff(other.starts)[self.columns])])
        return np.diff(sums[self.starts])

    def times(self, other: Rows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The product's entries, row by row: their row, column and value.

        A row is the sum of those rows of ``other`` that its own columns name.
        """
        fan = np.diff(other.starts)[self.columns]
        owner = np.repeat(np.repeat(np.arange(len(self.starts) - 1), np.diff(self.starts)), fan)
        at = np.repeat(other.starts[self.columns] - np.cumsum(fan) + fan, fan) + np.arange(fan.sum())
        keys = owner * other.width + other.columns[at]
        if (keys[1:] < keys[:-1]).any():
            keys = np.sort(keys)
        first = np.flatnonzero(np.diff(keys, prepend=-1))
        return keys[first] // other.width, keys[first] % other.width, np.diff(first, append=len(keys))


def incidence(lengths: np.ndarray) -> Rows:
    """Tokens by bytes, for tokens of these lengths that follow each other."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return Rows(starts, np.arange(starts[-1]), int(starts[-1]))


def _numerals(ids: np.ndarray, separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in decimal after their separators (0: none) in one byte array, and where each one ends."""
    digits = 1 + sum((ids >= 10**k).astype(np.int64) for k in range(1, 10))
    ends = np.cumsum(digits + (separators > 0))
    text = np.empty(ends[-1] if len(ends) else 0, np.uint8)
    for k in range(int(digits.max(initial=0))):
        has = digits > k
        text[ends[has] - 1 - k] = ids[has] // 10**k % 10 + ord("0")
    marked = separators > 0
    text[(ends - digits - 1)[marked]] = separators[marked]
    return text, ends


@dataclass
class Tokenizers:
    """Both tokenizers as functions from texts to token ids, and the bytes of every id."""

    encode_a: Callable[[str], np.ndarray]
    encode_b: Callable[[list[str]], list[list[int]]]
    bytes_a: list[bytes]
    bytes_b: list[bytes]

    def tokens(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Token ids of a space and each text; none for an empty text and one whose tokens don't spell it."""
        one, other = [], []
        for text, b in zip(texts, self.encode_b(texts)):
            spaced = " " + text
            a, whole = self.encode_a(spaced), spaced.encode()
            spelt = text != "" and all(b"".join(map(known.__getitem__, ids)) == whole for known, ids in ((self.bytes_a, a.tolist()), (self.bytes_b, b)))
            one.append(a if spelt else a[:0])
            other.append(np.array(b if spelt else [], np.int64))
        return one, other


@lru_cache(maxsize=2)
def load_tokenizers(byte_level: str, pieces: bytes) -> Tokenizers:
    """A byte-level tokenizer from its definition, and a piece tokenizer, which puts a space before a text, from its model.

    Special tokens written in a text are plain text to both.
    """
    import tiktoken
    from sentencepiece import SentencePieceProcessor

    vocab, byte_of = json.loads(byte_level)["model"]["vocab"], {letter: k for k, letter in enumerate(_byte_letters())}
    ranks = {bytes(map(byte_of.__getitem__, token)): k for token, k in vocab.items() if byte_of.keys() >= set(token)}
    # A merge makes the token of its own rank, so this encoder gives the definition's tokens, several times as fast as one that runs its merges.
    one = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks={t: k for t, k in ranks.items() if t != END_OF_TEXT}, special_tokens={})
    other = SentencePieceProcessor(model_proto=pieces)
    if max(len(vocab), other.get_piece_size()) > 1 << 16:
        raise ValueError("links hold ids of up to 16 bits")
    bytes_a = [b""] * (max(vocab.values()) + 1)
    for token, k in ranks.items():
        bytes_a[k] = token
    bytes_b = [
        bytes([int(piece[3:5], 16)]) if other.is_byte(k) else piece.replace("▁", " ").encode()
        for k, piece in enumerate(map(other.id_to_piece, range(other.get_piece_size())))
    ]
    return Tokenizers(lambda text: one.encode_to_numpy(text, disallowed_special=()), lambda texts: other.encode(texts, num_threads=1), bytes_a, bytes_b)


def read_tokenizers(folder: str | None = None) -> tuple[str, bytes]:
    """Definitions of the two tokenizers in a folder, by default ``$TOKENIZER_DIR``."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as one, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as other:
        return one.read(), other.read()


def align_texts(both: Tokenizers, texts: list[str]) -> dict[str, list]:
    """Columns of ``ALIGNED``, without ``doc_id`` and ``block``, for a list of texts."""
    tokens = both.tokens(texts)
    firsts = [np.cumsum([0, *map(len, own)]) for own in tokens]
    a, b = (np.concatenate([np.empty(0, np.int64), *side]).astype(np.int64) for side in tokens)
    one, other = (incidence(np.array(list(map(len, known)))[ids]) for known, ids in ((both.bytes_a, a), (both.bytes_b, b)))
    # All texts lie end to end: a text's last tokens end together, so no link reaches into the next.
    left, right, _ = one.times(other.transposed())
    ends = [side.starts[1:] for side in (one, other)]
    edges = np.intersect1d(*ends, assume_unique=True)
    group = [np.searchsorted(edges, end) for end in ends]
    by_group = [Rows(np.arange(len(g) + 1), g, len(edges)) for g in group]
    linked = np.concatenate([[0], np.cumsum(by_group[0].terms(by_group[1].transposed()))])

    # In the listing a group's tokens of one side come before those of the other.
    sizes = [np.concatenate([[0], np.cumsum(np.bincount(g, minlength=len(edges)))]) for g in group]
    places = np.arange(len(a)) + sizes[1][group[0]], np.arange(len(b)) + sizes[0][group[1] + 1]
    ids, separators = np.empty(len(a) + len(b), np.int64), np.empty(len(a) + len(b), np.uint8)
    for side, place, g, mark in zip((a, b), places, group, ";|"):
        ids[place] = side
        separators[place] = np.where(np.diff(g, prepend=-1) > 0, ord(mark), ord(","))
    begins = firsts[0] + firsts[1]
    separators[begins[:-1][np.diff(begins) > 0]] = 0
    text, stops = _numerals(ids, separators)
    cuts = np.concatenate([[0], stops])[begins]
    groups = text.tobytes().decode("ascii")
    pairs = (a[left] << 16 | b[right]).astype("<u4")
    at = np.searchsorted(left, firsts[0])
    return {
        "n_a": np.diff(firsts[0]), "n_b": np.diff(firsts[1]),
        "n_groups": np.diff(np.concatenate([[0], group[0] + 1])[firsts[0]]), "n_links": np.diff(at), "n_group_links": np.diff(linked[firsts[0]]),
        "groups": [groups[x:y] for x, y in zip(cuts, cuts[1:])], "links": [pairs[x:y].tobytes() for x, y in zip(at, at[1:])],
    }


def align_tokens(docs: DataFrame, definitions: tuple[str, bytes], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every document's tokens aligned: columns ``ALIGNED``, one row for each row of ``docs``.

    ``groups`` lists the ids of each group, ``1,2|3;4|5,6``; ``links`` holds the linked
    ids of overlapping tokens in reading order, as packed 32-bit numbers with the first id in the upper half; ``n_group_links``
    counts the pairs of tokens in a common group.  A null or empty text has no tokens, nor has one that
    a tokenizer doesn't spell back.  ``block`` numbers documents tallied together; write the result once before using it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definitions)

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block, links = load_tokenizers(*shared.value), TaskContext.get().partitionId() << 32, 0
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                texts, characters = [], 0
                while first + len(texts) < batch.num_rows and characters < STEP_CHARACTERS:
                    texts.append(batch.column(1)[first + len(texts)].as_py() or "")
                    characters += len(texts[-1])
                columns = align_texts(both, texts)
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays(
                    [ids, *(pa.array(v, pa.string() if k == "groups" else pa.binary() if k == "links" else pa.int64()) for k, v in columns.items()), pa.array([block] * len(texts), pa.int64())],
                    names=["doc_id", *columns, "block"],
                )
                first += len(texts)
                links += int(columns["n_links"].sum())
                if links > BLOCK_LINKS:
                    block, links = block + 1, 0

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(align, ALIGNED)


def _tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``block, pair, links``: how often each pair of ids is linked in a batch's documents."""
    for batch in batches:
        blocks = batch.column(0).to_numpy()
        for block in np.unique(blocks):
            held = [np.frombuffer(x.as_buffer(), "<u4") for x in batch.column(1).filter(pa.array(blocks == block))]
            pairs, counts = np.unique(np.concatenate(held), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(pairs), block)), pa.array(pairs, pa.int64()), pa.array(counts)], names=["block", "pair", "links"])


def _look_up(aligned: pa.Table, known: pa.Table) -> pa.Table:
    """``doc_id, row, n_best, count_sum`` of a block's documents, from the counts of its pairs."""
    order = np.argsort(known["pair"].to_numpy())
    pairs, counts, best = (known[c].to_numpy()[order] for c in ("pair", "count", "best"))
    sums = []
    for packed in aligned["links"]:
        at = np.searchsorted(pairs, np.frombuffer(packed.as_buffer(), "<u4"))
        sums.append((int(best[at].sum()), int(counts[at].sum())) if len(at) else (0, 0))
    kept = aligned.drop_columns(["links", "block"])
    return kept.append_column("n_best", pa.array([x for x, _ in sums], pa.int64())).append_column("count_sum", pa.array([x for _, x in sums], pa.int64()))


def link_counts(aligned: DataFrame) -> tuple[DataFrame, DataFrame]:
    """How often each pair of ids is linked in the corpus, overall and for the pairs of each block.

    The first has ``pair, count, best``, where ``best`` tells whether no other id is linked
    more often with the pair's second id; the second has ``block`` too, and may repeat a row.
    """
    tallied = stored(aligned.select("block", "links").where("n_links > 0").mapInArrow(_tally, "block long, pair long, links long"), "block-pairs")
    counts = stored(tallied.groupBy("pair").agg(F.sum("links").alias("count")), "pair-counts")
    second = F.col("pair").bitwiseAND(F.lit((1 << 16) - 1)).alias("second")
    highest = counts.groupBy(second).agg(F.max("count").alias("highest"))
    judged = stored(counts.withColumn("second", second).join(highest, "second").select("pair", "count", (F.col("count") == F.col("highest")).cast("long").alias("best")), "judged-pairs")
    return judged, tallied.select("block", "pair").join(judged, "pair")


def with_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` and ``block`` of written, aligned documents by ``n_best`` and ``count_sum``.

    They tell how many of a document's links are their second id's most frequent ones, and sum up the corpus-wide counts of all its links.
    """
    kept = [f for f in aligned.schema.fields if f.name not in ("links", "block")]
    schema = ", ".join([*(f"{f.name} {f.dataType.simpleString()}" for f in kept), "n_best long", "count_sum long"])
    return aligned.groupBy("block").cogroup(link_counts(aligned)[1].groupBy("block")).applyInArrow(_look_up, schema)
