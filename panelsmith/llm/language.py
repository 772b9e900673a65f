"""Language identification with error-correcting output codes.

Each language has a codeword of bits.  One binary classifier per bit reads a
text's letter n-grams; decoding picks the language whose codeword costs the
classifiers least, so that a few wrong bits do no harm.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.labelled import even_sample
from panelsmith.llm.word_arrays import chunks, packed_texts

BUCKETS = 4096
LONGEST_GRAM = 4
TRAINING_TEXTS = 3000
UNKNOWN = "und"

_LETTER = regex.compile(r"\p{L}")
_LETTERS = np.full(256, 32, np.uint32)
for _low, _high in ((0x61, 0x7B), (0x80, 0x100)):
    _LETTERS[_low:_high] = np.arange(_low, _high)


def gram_features(texts: list[str]) -> np.ndarray:
    """A row of hashed n-gram frequencies per text, over the whole text in lower case, of length 1 (0 if empty)."""
    data, offsets = packed_texts(pa.array([t.lower() for t in texts], pa.string()))
    out = np.zeros((len(texts), BUCKETS), np.float32)
    for first, last, part, starts in chunks(data, offsets, 1 << 20):
        letters = _LETTERS[part]
        owner = np.repeat(np.arange(last - first, dtype=np.int64) * BUCKETS, np.diff(starts))
        counts, gram = np.zeros((last - first) * BUCKETS, np.int64), np.zeros(len(part), np.uint32)
        for n in range(min(LONGEST_GRAM, len(part))):
            gram = gram[: len(part) - n] * np.uint32(0x01000193) + letters[n:]
            bucket = (gram ^ (gram >> np.uint32(15))) * np.uint32(0x85EBCA6B) >> np.uint32(20)
            whole = owner[: len(gram)] == owner[n:]
            counts += np.bincount((owner[: len(gram)] + bucket)[whole], minlength=len(counts))
        out[first:last] = np.sqrt(counts.reshape(-1, BUCKETS))
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def codewords(classes: int, seed: int = 5) -> np.ndarray:
    """A row of +1 and -1 for each class: all ways to split up to 5 classes, else the best-spaced of random codes."""
    if classes <= 5:
        splits = np.arange(1, max(2, 1 << (classes - 1)))
        return np.array([np.where((splits * 2 >> c) & 1, 1, -1) for c in range(classes)])
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(classes)))
    codes = [rng.choice([-1, 1], (classes, bits)) for _ in range(200)]
    return min(codes, key=lambda c: np.max(c @ c.T - 2 * bits * np.eye(classes)))


@dataclass
class LanguageModel:
    """Languages, their codewords, and a linear classifier per bit."""

    languages: list[str]
    code: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def predict(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Index, score (0 to 1) and lead over the second-best language for each row."""
        margins = features @ self.weights + self.bias
        losses = np.logaddexp(0, -margins[:, None, :] * self.code[None]).sum(axis=2)
        chance = np.exp(losses.min(axis=1, keepdims=True) - losses)
        chance /= chance.sum(axis=1, keepdims=True)
        order = np.sort(chance, axis=1)
        return losses.argmin(axis=1), order[:, -1], order[:, -1] - (order[:, -2] if len(self.languages) > 1 else 0)


def fit(features: np.ndarray, labels: list[str], rounds: int = 150) -> LanguageModel:
    """Fit all bits' logistic classifiers together by gradient descent with momentum."""
    languages = sorted(set(labels))
    code = codewords(len(languages))
    target = code[[languages.index(x) for x in labels]].astype(np.float32)
    share = np.bincount([languages.index(x) for x in labels], minlength=len(languages))
    weight = (1 / share[[languages.index(x) for x in labels]] / len(languages)).astype(np.float32)[:, None]
    w, b = np.zeros((BUCKETS, code.shape[1]), np.float32), np.zeros(code.shape[1], np.float32)
    speed_w, speed_b = np.zeros_like(w), np.zeros_like(b)
    for _ in range(rounds):
        slope = -target * weight / (1 + np.exp(target * (features @ w + b)))
        speed_w, speed_b = 0.9 * speed_w + features.T @ slope + 1e-5 * w, 0.9 * speed_b + slope.sum(axis=0)
        w, b = w - 8 * speed_w, b - speed_b
    return LanguageModel(languages, code, w, b)


def _texts(column: pa.Array) -> list[str]:
    return [t or "" for t in column.to_pylist()]


def train(docs: DataFrame, trains: Column, most: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Fit on about ``most`` texts with a language for which ``trains`` holds, evenly by language; None without any."""
    known = docs.where(trains & F.col("lang").isNotNull() & F.col("text").isNotNull())

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [r.astype(np.float16).tobytes() for r in gram_features(_texts(batch.column(1)))]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "features"])

    sample = even_sample(known, "lang", "doc_id", most).select("lang", "text").mapInArrow(read, "lang string, features binary").toArrow()
    if not sample.num_rows:
        return None
    features = np.frombuffer(b"".join(sample["features"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    return fit(features, sample["lang"].to_pylist())


def identify(docs: DataFrame, model: LanguageModel | None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, lang_pred, score, ambiguous`` for every row.

    A null text, one without a letter, and any text without a model get ``und``
    with score 0.  ``ambiguous`` marks texts whose two best languages are less than 0.2 apart.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                texts = _texts(part.column(1))
                readable = np.array([own is not None and _LETTER.search(t) is not None for t in texts])
                names, scores, leads = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts)), np.zeros(len(texts))
                if readable.any():
                    best, scores[readable], leads[readable] = own.predict(gram_features([t for t, r in zip(texts, readable) if r]))
                    names[readable] = np.array(own.languages, object)[best]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores), pa.array(leads < 0.2)], names=["doc_id", "lang_pred", "score", "ambiguous"]
                )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(predict, "doc_id long, lang_pred string, score double, ambiguous boolean")
