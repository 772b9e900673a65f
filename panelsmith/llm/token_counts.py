"""Count tokens by merging byte pairs of whole batches of words in step."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.bpe import Vocabulary, RunMemory, vocabulary

_memories: dict[Vocabulary, RunMemory] = {}


def read_definition(path: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A tokenizer's definition, by default ``name`` in the folder ``$TOKENIZER_DIR``."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def _counter(vocab: Vocabulary) -> RunMemory:
    if vocab not in _memories:
        def counts(runs: list[str]) -> list[int]:
            words = [vocab.words(run) for run in runs]
            flat = [w for own in words for w in own]
            tokens = np.ones(len(flat), np.int64)
            plain = [k for k, w in enumerate(flat) if w not in vocab.special]
            tokens[plain] = np.diff(vocab.merge(*vocab.symbols([flat[k] for k in plain]))[1])
            sums = np.concatenate([[0], np.cumsum(tokens)])
            return np.diff(sums[np.cumsum([0, *map(len, words)])]).tolist()
        _memories[vocab] = RunMemory(counts)
    return _memories[vocab]


def count_tokens(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` for every row; a null text counts as empty and has none.

    ``definition`` is the text of the tokenizer's file.  No begin, end or added
    tokens are counted, and special tokens written in a text count as one each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab = vocabulary(shared.value)
        known = _counter(vocab)
        for batch in batches:
            sizes, totals, held, waiting = [], [], [], 0

            def settle() -> None:
                known.learn(r for runs in held for r in runs)
                totals.extend(sum(map(known.__getitem__, runs)) for runs in held)
                held.clear()

            for text in batch.column(1):
                text = text.as_py() or ""
                runs = vocab.runs(text)
                sizes.append(len(text.encode()))
                held.append(runs)
                waiting += len(runs)
                if waiting > 200_000:
                    settle()
                    waiting = 0
            settle()
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(totals, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
