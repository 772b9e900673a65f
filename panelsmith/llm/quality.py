"""A text quality classifier: a factorisation machine.

Its features are hashed words, binned statistics of the text's structure and
binned metadata.  Every pair of features interacts through short learned vectors.
All interactions of a text are summed in linear time, as half the difference
between the square of the vectors' sum and the sum of their squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from panelsmith.llm.word_arrays import chunks, find_words, packed_texts

WORD_BUCKETS = 1 << 13
BINS = 12
FACTORS = 8
TRAINING_TEXTS = 6000
METADATA = ["n_chars"]  # columns of the documents that are read beside their text

_UPPER, _DIGIT, _SPACE, _LINE, _SYMBOL, _BEYOND = range(6)
_KIND = np.full(256, 6, np.uint8)
_KIND[0x21:0x7F] = _SYMBOL
_KIND[0x30:0x3A], _KIND[0x41:0x5B], _KIND[0x61:0x7B], _KIND[0x80:] = _DIGIT, _UPPER, 6, _BEYOND
_KIND[[0x20, 0x09, 0x0D]], _KIND[0x0A] = _SPACE, _LINE


@dataclass
class Features:
    """Distinct word buckets of all texts with their values, each text's first, and a row of statistics per text."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray
    statistics: np.ndarray


def read_features(data: np.ndarray, offsets: np.ndarray) -> Features:
    """Features of whole texts; one without words has no buckets."""
    texts, words = len(offsets) - 1, find_words(data, offsets)
    owner, counts = words.texts, np.diff(words.offsets)
    keys, repeats = np.unique(owner * WORD_BUCKETS + (words.hashes >> np.uint64(51)).astype(np.int64), return_counts=True)
    home = keys // WORD_BUCKETS
    values = 1 + np.log(repeats)
    values /= np.sqrt(np.bincount(home, values**2, texts))[home]

    size = np.maximum(np.diff(offsets), 1)
    lines = np.repeat(np.arange(texts), np.diff(offsets))
    kinds = np.bincount(lines * 7 + _KIND[data], minlength=7 * texts).reshape(texts, 7) / size[:, None]
    n = np.maximum(counts, 1)
    per_text = lambda which: np.bincount(owner[:-1][which], minlength=texts) / n
    same_text = owner[1:] == owner[:-1] if len(owner) else np.zeros(0, bool)
    gap = words.starts[1:] - words.ends[:-1]
    letters = np.bincount(owner, words.ends - words.starts, texts)
    statistics = np.column_stack([
        np.log1p(size), np.log1p(counts), letters / n, kinds[:, [_UPPER, _DIGIT, _SPACE, _LINE, _SYMBOL, _BEYOND]],
        per_text(same_text & (words.hashes[1:] == words.hashes[:-1])),  # a word right after itself
        per_text(same_text & (gap >= 3)),  # more than a mark and a space between words
        np.bincount(home, minlength=texts) / n,  # variety
        np.maximum.reduceat(np.append(repeats, 0), np.minimum(np.searchsorted(home, np.arange(texts)), len(repeats))) / n * (counts > 0),
    ])
    return Features((keys % WORD_BUCKETS).astype(np.int32), values.astype(np.float32), np.searchsorted(home, np.arange(texts + 1)), statistics)


@dataclass
class Machine:
    """Bin edges of the statistics, and the machine's bias, weights and vectors."""

    edges: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def rows(self, features: Features) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All features as ``columns, values, offsets``: a text's words, then a bin for each statistic."""
        texts, count = features.statistics.shape
        bins = np.column_stack([np.searchsorted(e, s, side="right") for e, s in zip(self.edges, features.statistics.T)])
        bins = np.where(np.isnan(features.statistics), BINS, bins) + WORD_BUCKETS + np.arange(count) * (BINS + 1)
        ends = np.repeat(features.offsets[1:], count)
        return (
            np.insert(features.buckets, ends, bins.ravel()),
            np.insert(features.values, ends, np.float32(count**-0.5)),
            features.offsets + count * np.arange(texts + 1),
        )

    def margins(self, columns: np.ndarray, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of each text, and its features' summed vectors; no text may be without features."""
        weighted = self.vectors[columns] * values[:, None]
        sums = np.add.reduceat(weighted, offsets[:-1])
        pairs = (sums**2 - np.add.reduceat(weighted**2, offsets[:-1])).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[columns] * values, offsets[:-1]) + pairs, sums

    def scores(self, features: Features) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margins(*self.rows(features))[0], -30, 30)))


def fit(features: Features, labels: np.ndarray, epochs: int = 12, batch: int = 200, rate: float = 0.1, decay: float = 1e-4, seed: int = 3) -> Machine:
    """Fit by stochastic gradient descent with a step of its own for every parameter."""
    rng, count = np.random.default_rng(seed), features.statistics.shape[1]
    size = WORD_BUCKETS + count * (BINS + 1)
    edges = np.nanquantile(features.statistics, np.arange(1, BINS) / BINS, axis=0).T
    rare = np.clip(labels.mean(), 1e-3, 1 - 1e-3)
    machine = Machine(edges, float(np.log(rare / (1 - rare))), np.zeros(size, np.float32), rng.normal(0, 0.05, (size, FACTORS)).astype(np.float32))
    columns, values, offsets = machine.rows(features)
    parameters = np.column_stack([machine.weights, machine.vectors])
    squares = np.full_like(parameters, 1e-6)
    for _ in range(epochs):
        order = rng.permutation(len(labels))
        for texts in np.array_split(order, max(1, len(labels) // batch)):
            lengths = np.diff(offsets)[texts]
            starts = np.cumsum([0, *lengths])
            at = np.arange(starts[-1]) + np.repeat(offsets[texts] - starts[:-1], lengths)
            own, x = columns[at], values[at]
            machine.weights, machine.vectors = parameters[:, 0], parameters[:, 1:]
            margin, sums = machine.margins(own, x, starts)
            slope = np.repeat((1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[texts]) / len(texts), lengths)
            step = np.column_stack([slope * x, (slope * x)[:, None] * (np.repeat(sums, lengths, axis=0) - machine.vectors[own] * x[:, None])])
            by = np.argsort(own, kind="stable")
            first = np.flatnonzero(np.diff(own[by], prepend=-1))
            touched = own[by][first]
            step = np.add.reduceat(step[by], first) + decay * parameters[touched]
            squares[touched] += step**2
            parameters[touched] -= rate * step / np.sqrt(squares[touched])
    machine.weights, machine.vectors = parameters[:, 0].copy(), parameters[:, 1:].copy()
    return machine


def _numbers(batch: pa.RecordBatch, names: list[str]) -> np.ndarray:
    """Metadata of a batch on a log scale, a column each; null is NaN, which has a bin of its own."""
    columns = [np.array(batch.column(batch.schema.get_field_index(n)).cast(pa.float64()).to_pylist(), float) for n in names]
    return np.log1p(np.maximum(np.column_stack(columns), 0)) if names else np.empty((batch.num_rows, 0))


def _features(batch: pa.RecordBatch, text: str, metadata: list[str]) -> Iterator[tuple[int, int, Features]]:
    numbers = _numbers(batch, metadata)
    for first, last, part, starts in chunks(*packed_texts(batch.column(batch.schema.get_field_index(text)))):
        found = read_features(part, starts)
        found.statistics = np.column_stack([found.statistics, numbers[first:last]])
        yield first, last, found


def train(labelled: DataFrame, metadata: list[str]) -> Machine | None:
    """Fit on ``labelled`` (``label``, ``text`` and ``metadata``), a bounded sample; None if it is empty."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, f in _features(batch, "text", metadata):
                cut = lambda x: [x[a:b].tobytes() for a, b in zip(f.offsets, f.offsets[1:])]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(batch.schema.get_field_index("label")).slice(first, last - first), *(pa.array(c, pa.binary()) for c in (cut(f.buckets), cut(f.values), [s.tobytes() for s in f.statistics]))],
                    names=["label", "buckets", "values", "statistics"],
                )

    sample = labelled.mapInArrow(read, "label int, buckets binary, values binary, statistics binary").toArrow()
    if not sample.num_rows:
        return None
    columns = [sample[name].to_pylist() for name in ("buckets", "values", "statistics")]
    buckets, values, statistics = (np.frombuffer(b"".join(c), t) for c, t in zip(columns, (np.int32, np.float32, np.float64)))
    features = Features(buckets, values, np.cumsum([0, *(len(b) // 4 for b in columns[0])]), statistics.reshape(sample.num_rows, -1))
    return fit(features, np.array(sample["label"].to_pylist(), float))


def score_quality(docs: DataFrame, machine: Machine | None, metadata: list[str], text_column: str = "text") -> DataFrame:
    """Add ``quality_score`` (0 to 1, higher is better) to every row; a column of that name is replaced.

    Null counts as an empty text, which is scored by its length like any other.  Without a model all scores are 1.
    """
    docs = docs.drop("quality_score")
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            scores = np.ones(batch.num_rows)
            if own is not None:
                for first, last, found in _features(batch, text_column, metadata):
                    scores[first:last] = own.scores(found)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], names=[*batch.schema.names, "quality_score"])

    return docs.mapInArrow(score, T.StructType([*docs.schema.fields, T.StructField("quality_score", T.DoubleType())]))
