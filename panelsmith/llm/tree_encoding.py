"""Encode texts to token ids and back, long unsplit runs by tree concatenation.

A word of any length, such as a page of letters without a space, is halved
until its pieces are short.  All pieces are encoded at once.  Going back up the
tree, each join encodes a window around the cut anew and lets it grow until its
first token is one that the left half has there, and its last one that of the right
half.  Tokens of which all neighbours merge to themselves are the encoding of
the whole, so the result is exact while each join touches a few tokens only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelsmith.llm.bpe import Vocabulary, RunMemory, vocabulary

LEAF_SYMBOLS = 64
WINDOW_TOKENS = 4

_memories: dict[Vocabulary, RunMemory] = {}


def _merged(vocab: Vocabulary, pieces: list[np.ndarray]) -> list[np.ndarray]:
    symbols, offsets = vocab.merge(np.concatenate(pieces), np.cumsum([0, *map(len, pieces)]))
    return np.split(symbols, offsets[1:-1])


def _join(vocab: Vocabulary, halves: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
    """Join all pairs of encoded halves."""
    out: list = [None] * len(halves)
    open_, size = list(range(len(halves))), WINDOW_TOKENS
    while open_:
        windows = [[p for side in (halves[k][0][-size:], halves[k][1][:size]) for token in side.tolist() for p in vocab.parts[token]] for k in open_]
        still = []
        for k, window in zip(open_, _merged(vocab, [np.array(w) for w in windows])):
            left, right = halves[k]
            if (size >= len(left) or window[0] == left[-size]) and (size >= len(right) or window[-1] == right[size - 1]):
                out[k] = np.concatenate([left[:-size], window, right[size:]])
            else:
                still.append(k)
        open_, size = still, 2 * size
    return out


def encode_words(vocab: Vocabulary, words: list[str], leaf: int = LEAF_SYMBOLS) -> list[np.ndarray]:
    """Token ids of each word."""
    if not words:
        return []
    symbols, offsets = vocab.symbols(words)
    depth = [max(0, int(np.ceil(np.log2(n / leaf)))) for n in np.diff(offsets)]
    pieces: list[np.ndarray] = []
    for at, n, d in zip(offsets, np.diff(offsets), depth):
        cuts = at + n * np.arange((1 << d) + 1) // (1 << d)
        pieces.extend(symbols[a:b] for a, b in zip(cuts, cuts[1:]))
    encoded = _merged(vocab, pieces)
    trees, at = [], 0
    for d in depth:
        trees.append(encoded[at : at + (1 << d)])
        at += 1 << d
    while long := [k for k, tree in enumerate(trees) if len(tree) > 1]:
        joined = iter(_join(vocab, [pair for k in long for pair in zip(trees[k][::2], trees[k][1::2])]))
        for k in long:
            trees[k] = [next(joined) for _ in range(len(trees[k]) // 2)]
    return [tree[0] for tree in trees]


def encode_runs(vocab: Vocabulary, runs: list[str]) -> list[bytes]:
    """Packed token ids of each run: short runs in one go, long ones by their trees."""
    long = [len(run.encode()) > LEAF_SYMBOLS or vocab.has_special(run) for run in runs]
    words = [vocab.words(run) for run, no in zip(runs, long) if not no]
    symbols, offsets = vocab.merge(*vocab.symbols([w for own in words for w in own]))
    data, cuts = symbols.astype("<u4").tobytes(), (4 * offsets[np.cumsum([0, *map(len, words)])]).tolist()
    short = iter([data[a:b] for a, b in zip(cuts, cuts[1:])])

    def by_tree(run: str) -> bytes:
        words = vocab.words(run)
        plain = iter(encode_words(vocab, [w for w in words if w not in vocab.special]))
        return b"".join((np.array(vocab.special[w]) if w in vocab.special else next(plain)).astype("<u4").tobytes() for w in words)

    return [by_tree(run) if no else next(short) for run, no in zip(runs, long)]


def _encoder(vocab: Vocabulary) -> RunMemory:
    if vocab not in _memories:
        _memories[vocab] = RunMemory(lambda runs: encode_runs(vocab, runs))
    return _memories[vocab]


def decode(vocab: Vocabulary, ids: bytes) -> str:
    """The tokens of packed ids, special ones too, with spaces between them."""
    return " ".join(map(vocab.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_and_decode(docs: DataFrame, definition: str, text_column: str = "text") -> DataFrame:
    """Add ``token_ids`` (packed little-endian 32-bit numbers) and ``decoded`` (their text) to every row.

    ``definition`` is the text of the tokenizer's file.  A null text is read as
    empty, and gives no ids and an empty text.  Columns that already have these names are replaced.
    """
    docs = docs.drop("token_ids", "decoded")
    shared = docs.sparkSession.sparkContext.broadcast(definition)
    at = docs.columns.index(text_column)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        known = _encoder(vocab)
        for batch in batches:
            first = 0
            while first < batch.num_rows:
                held, waiting = [], 0
                while first + len(held) < batch.num_rows and waiting < 200_000:
                    held.append(vocab.runs(batch.column(at)[first + len(held)].as_py() or ""))
                    waiting += len(held[-1])
                known.learn(r for runs in held for r in runs)
                ids = [b"".join(map(known.__getitem__, runs)) for runs in held]
                part = batch.slice(first, len(held))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, pa.array(ids, pa.binary()), pa.array([decode(vocab, x) for x in ids], pa.string())],
                    names=[*part.schema.names, "token_ids", "decoded"],
                )
                first += len(held)

    schema = T.StructType([*docs.schema.fields, T.StructField("token_ids", T.BinaryType()), T.StructField("decoded", T.StringType())])
    return docs.mapInArrow(encode, schema)
