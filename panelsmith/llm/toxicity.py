"""Toxicity by a weighted grammar of clauses.

Words fall into classes: insults, threats, targets, negations and reporting
verbs.  Four small transducers read a clause's classes one after another, each
rewriting what the one before puts out, so that "you are an idiot", "you are no
idiot" and "they said he was an idiot" end in different patterns.  What
patterns a text has, and how strongly its insults mark toxic texts, decides its score.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.llm.word_arrays import Words, chunks, find_words, packed_texts

TRAINING_TEXTS = 6000
STEM_BYTES = (4, 5, 6, 7, 9)

# Words of each class, English first, then German, French and Spanish.
INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"
WORDS = {
    INSULT: "bastard clown coward disgusting dumb fool freak idiot imbecile jerk loser moron pathetic pig scum stupid trash ugly vermin worthless "
    "abschaum dumm dummkopf ekelhaft trottel versager abruti crétin débile imbécile minable asqueroso estúpido idiota inútil patético",
    THREAT: "beat burn crush destroy hang hurt kill murder punish shoot stab strangle töten umbringen frapper tuer golpear matar",
    TARGET: "he her him people she them these they those u you your yours dich dir du euch ihr te toi tu vous tú usted ustedes",
    NEGATION: "isn never no nobody not nothing without kein keine nicht nie aucun jamais pas sans jamás ningún nunca sin",
    REPORT: "according alleged called claimed quote quoted reported said says told wrote behauptete sagte aurait dit dijo según",
}
#: How many words a negation, a reporting verb and a target reach.
REACH = {NEGATION: 3, REPORT: 8, TARGET: 5}

AIMED, AIMED_THREAT, DENIED, REPORTED = "aimed insult", "aimed threat", "denied", "reported"
PATTERNS = (INSULT, AIMED, AIMED_THREAT, DENIED, REPORTED)

Step = Callable[[int, str], tuple[int, str]]


def _within(opener: str, rewrites: dict[str, str]) -> Step:
    """A transducer that rewrites symbols which follow ``opener`` within its reach; its state counts the words left."""
    def step(state: int, symbol: str) -> tuple[int, str]:
        if symbol == opener:
            return REACH[opener], symbol
        return max(0, state - 1), rewrites.get(symbol, symbol) if state else symbol
    return step


def _then_target(state: int, symbol: str) -> tuple[int, str]:
    """A transducer for targets that come after the threat: "hurt you"."""
    if symbol == THREAT:
        return 3, symbol
    return (0, AIMED_THREAT) if state and symbol == TARGET else (max(0, state - 1), symbol)


class Composed:
    """Transducers in a row as one machine, whose states are worked out when first met."""

    def __init__(self, *machines: Step) -> None:
        self.machines, self.arcs = machines, {}

    def read(self, symbols: list[str]) -> list[str]:
        """What the last machine puts out for a clause."""
        state, out = (0,) * len(self.machines), []
        for symbol in symbols:
            arc = self.arcs.get((state, symbol))
            if arc is None:
                after, put = [], symbol
                for machine, own in zip(self.machines, state):
                    own, put = machine(own, put)
                    after.append(own)
                arc = self.arcs[state, symbol] = (tuple(after), put)
            state, put = arc
            out.append(put)
        return out


GRAMMAR = Composed(
    _within(REPORT, {INSULT: REPORTED, THREAT: REPORTED}),
    _within(NEGATION, {INSULT: DENIED, THREAT: DENIED}),
    _within(TARGET, {INSULT: AIMED}),
    _then_target,
)

_MARKS = np.zeros(256, bool)
_MARKS[[ord(c) for c in ".!?;:\n"]] = True


def _hashes(words: list[str]) -> np.ndarray:
    data, offsets = packed_texts(pa.array(words, pa.string()))
    return find_words(data, offsets).hashes


def _word_keys(words: Words) -> list[np.ndarray]:
    """What a word can be listed by: itself, or a stem that it shares with its other forms."""
    return [words.hashes, *(words.stems(n) for n in STEM_BYTES)]


@dataclass
class Lexicon:
    """Classes of words and stems by hash, with the weight of each."""

    classes: dict[int, tuple[str, float]]
    likely: np.ndarray = field(init=False)

    def __post_init__(self) -> None:
        self.likely = np.zeros(1 << 16, bool)
        self.likely[np.array(list(self.classes), np.uint64) >> np.uint64(48)] = True

    def look_up(self, words: Words) -> dict[int, tuple[str, float]]:
        """Class and weight of each listed word, by its place; a word counts before its stem."""
        found = {}
        for keys in _word_keys(words):
            for k in np.flatnonzero(self.likely[keys >> np.uint64(48)]).tolist():
                if (listed := self.classes.get(int(keys[k]))) is not None:
                    found.setdefault(k, listed)
        return found

    @classmethod
    def of(cls, learned: dict[int, float]) -> Lexicon:
        """The given words, and ``learned`` insults with their weights."""
        fixed = {int(h): (kind, 1.0) for kind, words in WORDS.items() for h in _hashes(words.split())}
        return cls({h: (INSULT, w) for h, w in learned.items() if h not in fixed or fixed[h][0] == INSULT} | {h: v for h, v in fixed.items() if h not in learned or v[0] != INSULT})


def read_clauses(lexicon: Lexicon, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """For each text, the summed weight of each pattern of ``PATTERNS``."""
    out, words = np.zeros((len(offsets) - 1, len(PATTERNS))), find_words(data, offsets)
    classes = lexicon.look_up(words)
    triggers = np.array(sorted(k for k, (kind, _) in classes.items() if kind in (INSULT, THREAT)), np.int64)
    if not len(triggers):
        return out
    marks = np.unique(np.concatenate([np.flatnonzero(_MARKS[data]), offsets]))
    clause = np.searchsorted(marks, words.starts[triggers], side="right")
    for c in np.unique(clause):
        first = np.searchsorted(words.starts, marks[c - 1])
        last = np.searchsorted(words.starts, marks[c]) if c < len(marks) else len(words.starts)
        text = np.searchsorted(words.offsets, first, side="right") - 1
        own = [classes.get(k, ("", 0.0)) for k in range(first, last)]
        for (kind, weight), pattern in zip(own, GRAMMAR.read([kind for kind, _ in own])):
            if pattern in PATTERNS:
                out[text, PATTERNS.index(pattern)] += weight or 1.0
    return out


@dataclass
class ToxicityModel:
    """The lexicon, and what each pattern adds to the log odds."""

    lexicon: Lexicon
    weights: np.ndarray
    bias: float

    def scores(self, patterns: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.log1p(patterns) @ self.weights + self.bias, -30, 30)))


#: Without labels: direct insults and threats count, denied and reported ones hardly do.
UNTRAINED = (np.array([2.0, 3.5, 3.5, 0.2, 0.2]), -2.5)


def learned_insults(labels: np.ndarray, words: list[np.ndarray], least: int = 5, odds: float = 1.5) -> dict[int, float]:
    """Words and stems, as hashes, that mark toxic texts, with weights up to 1.

    They occur in ``least`` toxic texts or more, and raise the log odds by
    ``odds`` even at the lower end of what the counts allow (two standard errors).
    """
    def seen(kind: int) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(np.concatenate([np.empty(0, np.uint64), *(w for w, l in zip(words, labels) if l == kind)]), return_counts=True)
    (toxic, often), (clean, there) = seen(1), seen(0)
    common = (often >= least) & (toxic != 0)  # 0: no stem
    toxic, often = toxic[common], often[common]
    if not len(toxic) or not len(clean):
        return {}
    at = np.minimum(np.searchsorted(clean, toxic), len(clean) - 1)
    other = np.where(clean[at] == toxic, there[at], 0)
    gain = np.log((often + 0.5) / (labels == 1).sum()) - np.log((other + 0.5) / (labels == 0).sum())
    sure = gain - 2 * np.sqrt(1 / often + 1 / (other + 0.5))
    return {int(h): min(1.0, g / 3) for h, g in zip(toxic, sure) if g >= odds}


def train(labelled: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (``label``, ``text``), a bounded sample."""

    def distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part, starts in chunks(*packed_texts(batch.column(1))):
                words = find_words(part, starts)
                keys = _word_keys(words)
                rows = [np.unique(np.concatenate([k[a:b] for k in keys])).tobytes() for a, b in zip(words.offsets, words.offsets[1:])]
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(rows, pa.binary())], names=["label", "words"])

    labelled = labelled.select("label", "text")
    seen = labelled.mapInArrow(distinct_words, "label int, words binary").toArrow()
    labels = np.array(seen["label"].to_pylist(), int)
    # Copies of a text share its smallest hashes; one of them speaks for all.
    words = [np.frombuffer(w, np.uint64) for w in seen["words"].to_pylist()]
    first = list({w[:9].tobytes(): k for k, w in enumerate(words)}.values())
    lexicon = Lexicon.of(learned_insults(labels[first], [words[k] for k in first]) if first else {})
    if len(set(labels.tolist())) < 2:
        return ToxicityModel(lexicon, *UNTRAINED)

    def patterns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last, part, starts in chunks(*packed_texts(batch.column(1))):
                rows = read_clauses(lexicon, part, starts)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(list(rows), pa.list_(pa.float64()))], names=["label", "patterns"])

    found = labelled.mapInArrow(patterns, "label int, patterns array<double>").toArrow()
    x, y = np.log1p(np.array(found["patterns"].to_pylist())), np.array(found["label"].to_pylist(), float)
    weights, bias = UNTRAINED[0].copy(), UNTRAINED[1]
    # The fixed weights are the prior, so patterns without examples keep them.
    for _ in range(3000):
        slope = 1 / (1 + np.exp(-np.clip(x @ weights + bias, -30, 30))) - y
        weights = weights - 0.5 * (x.T @ slope / len(y) + 1e-3 * (weights - UNTRAINED[0]))
        bias -= 0.5 * slope.mean()
    # An insult or threat aimed at someone counts no less than a bare insult.
    weights[1:3] = np.maximum(weights[1:3], weights[0])
    return ToxicityModel(lexicon, weights, float(bias))


def score_toxicity(docs: DataFrame, model: ToxicityModel, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id, score`` and the summed weight of each clause pattern, for every row.

    Scores lie between 0 and 1.  A text without insults or threats, null and empty
    ones too, has the lowest score.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    names = [p.replace(" ", "_") for p in PATTERNS]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = shared.value
        for batch in batches:
            for first, last, part, starts in chunks(*packed_texts(batch.column(1))):
                found = read_clauses(own.lexicon, part, starts)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(first, last - first), pa.array(own.scores(found)), *(pa.array(found[:, k]) for k in range(len(names)))],
                    names=["doc_id", "score", *names],
                )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(score, ", ".join(["doc_id long", "score double", *(f"{n} double" for n in names)]))
