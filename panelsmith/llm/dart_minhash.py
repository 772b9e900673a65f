"""DartMinHash: weighted minwise signatures by throwing hashed darts.

Every element owns a strip as wide as its weight.  Darts fall on it at ranks
spaced like a Poisson process, at places fixed by hashes of the element alone,
and each belongs to one of the signature's coordinates.  A text keeps the
earliest dart of each coordinate, so two texts agree in a coordinate with a
probability equal to their weighted Jaccard similarity.  The number of darts
depends on the length of the signature, not of the text.
"""

from __future__ import annotations

import numpy as np

from panelsmith.llm.word_arrays import mix

_STEP = np.uint64(0xD1342543DE82EF95)


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Hashed numbers above 0 and up to 1."""
    return ((keys >> np.uint64(11)).astype(np.float64) + 1) * 2.0**-53


def dart_signatures(elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int) -> np.ndarray:
    """Signatures of ``size`` coordinates, a row for each text.

    ``offsets`` tells where each text's elements begin; within a text each
    element occurs once with a positive weight.  A text without elements gets zeros.
    """
    texts = len(offsets) - 1
    out = np.zeros((texts, size), np.uint64)
    if not len(elements):
        return out
    owner = np.repeat(np.arange(texts), np.diff(offsets))
    total = np.bincount(owner, weights, texts)
    # Unit-wide layers: a weight of 2.5 has two whole ones and one of half the width.
    layers = np.ceil(weights).astype(np.int64)
    layer = np.arange(layers.sum()) - np.repeat(np.cumsum(layers) - layers, layers)
    width = np.minimum(1.0, np.repeat(weights, layers) - layer)
    keys = mix(np.repeat(elements, layers) + layer.astype(np.uint64) * _STEP)
    owner = np.repeat(owner, layers)
    with np.errstate(divide="ignore"):
        reach = (size * np.log(size) + 2 * size) / total
    while len(keys):
        best = np.full(texts * size, np.inf)
        alive, rank, key, found = np.arange(len(keys)), np.zeros(len(keys)), keys, []
        while len(alive):
            key = mix(key + _STEP)
            rank = rank - np.log(_uniform(key))
            near = rank <= reach[owner[alive]]
            alive, rank, key = alive[near], rank[near], key[near]
            place = mix(key ^ _STEP)
            hit = _uniform(mix(place)) <= width[alive]
            slot = owner[alive[hit]] * size + (place[hit] % np.uint64(size)).astype(np.int64)
            np.minimum.at(best, slot, rank[hit])
            found.append((slot, rank[hit], key[hit]))
        for slot, ranks, ids in found:
            first = ranks == best[slot]
            out.reshape(-1)[slot[first]] = ids[first]
        # Texts with a coordinate that no dart has reached look twice as far.
        missing = np.isinf(best.reshape(texts, size)).any(axis=1) & (total > 0)
        again = missing[owner]
        keys, owner, width = keys[again], owner[again], width[again]
        reach = reach * 2
    return out
