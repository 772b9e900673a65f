"""Byte-pair vocabularies with word ends, and their merges applied to whole batches of words."""

from __future__ import annotations

import json
import unicodedata
from collections.abc import Callable, Iterable
from functools import lru_cache

import numpy as np
import regex

NO_RANK = np.int64(1 << 40)
_RUNS = regex.compile(r"\S+").findall


def _byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(0x100, 0x200))
    return [chr(b if b in visible else next(hidden)) for b in range(256)]


class Vocabulary:
    """Splitting rules, symbols and merges of one tokenizer definition (JSON text).

    It must fold to NFC and lower case, drop white space, split by one pattern,
    map bytes to letters, and mark the last symbol of each word.
    """

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        model, folds = spec["model"], [n["type"] for n in spec["normalizer"]["normalizers"]]
        splitter = spec["pre_tokenizer"]["pretokenizers"][0]
        if folds != ["NFC", "Replace", "Lowercase"] or splitter["behavior"] != "Removed" or spec.get("decoder") or not model["end_of_word_suffix"]:
            raise ValueError("this kind of tokenizer definition is not supported")
        vocab, end = model["vocab"], model["end_of_word_suffix"]
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens = [""] * (max([*vocab.values(), *self.special.values()]) + 1)
        for token, k in [*vocab.items(), *self.special.items()]:
            self.tokens[k] = token
        letters = _byte_letters()
        self.inner = np.array([vocab[c] for c in letters])
        self.final = np.array([vocab[c + end] for c in letters])
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        keys = np.array([vocab[a] * len(self.tokens) + vocab[b] for a, b in merges])
        self.rank_of = np.argsort(keys)
        self.keys = keys[self.rank_of]
        self.merged = np.array([vocab[a + b] for a, b in merges])
        #: The single-byte symbols that each token is made of.
        self.parts: dict[int, list[int]] = {k: [k] for k in [*self.inner.tolist(), *self.final.tolist()]}
        for (a, b), k in zip(merges, self.merged.tolist()):
            self.parts[k] = self.parts[vocab[a]] + self.parts[vocab[b]]
        self.find_words = regex.compile(splitter["pattern"]["Regex"]).findall
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    @staticmethod
    def runs(text: str) -> list[str]:
        """A text's runs of characters without white space; no token reaches beyond one."""
        # Python also splits at four control characters, which aren't white space to a tokenizer.
        return _RUNS(text) if any(c in text for c in "\x1c\x1d\x1e\x1f") else text.split()

    def words(self, run: str) -> list[str]:
        """Words of a run in order; special tokens written in it stand on their own."""
        if self.has_special(run):
            return [w for k, part in enumerate(self.cut_special(run)) for w in ([part] if k % 2 else self.find_words(self._fold(part)))]
        return self.find_words(self._fold(run))

    def has_special(self, run: str) -> bool:
        return any(s in run for s in self.special)

    @staticmethod
    def _fold(text: str) -> str:
        # Letter by letter, a capital sigma becomes the same small one everywhere.
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def symbols(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Single-byte symbols of all words in one array, and where each word begins."""
        encoded = [w.encode() for w in words]
        offsets = np.cumsum([0, *map(len, encoded)])
        data = np.frombuffer(b"".join(encoded), np.uint8)
        symbols = self.inner[data]
        symbols[offsets[1:] - 1] = self.final[data[offsets[1:] - 1]]
        return symbols, offsets

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair's merge, or ``NO_RANK``."""
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.rank_of[at], NO_RANK)

    def merge(self, symbols: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all sequences in step: each round joins every sequence's lowest-ranked pair, wherever it occurs in it.

        A merge makes only pairs of higher rank, so this gives the same tokens as
        one merge at a time.  Sequences without a pair left drop out.
        """
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        symbols, rank = symbols.copy(), np.full(len(symbols), NO_RANK)

        def look_up(at: np.ndarray) -> None:
            at = at[at + 1 < len(symbols)]
            pair = owner[at] == owner[at + 1]
            rank[at[~pair]] = NO_RANK
            at = at[pair]
            rank[at] = self.ranks(symbols[at], symbols[at + 1])

        look_up(np.arange(len(symbols)))
        done: list[tuple[np.ndarray, np.ndarray]] = []
        while len(symbols):
            starts = np.flatnonzero(np.diff(owner, prepend=-1))
            lowest = np.repeat(np.minimum.reduceat(rank, starts), np.diff(starts, append=len(owner)))
            live = lowest < NO_RANK
            if not live.all():
                done.append((owner[~live], symbols[~live]))
                owner, symbols, rank, lowest = owner[live], symbols[live], rank[live], lowest[live]
            at = np.flatnonzero(rank == lowest)
            if not len(at):
                continue
            # In a run such as "aaa" pairs overlap: take every other one from the left.
            fresh = np.diff(at, prepend=-2) != 1
            place = np.arange(len(at))
            at = at[(place - place[fresh][np.cumsum(fresh) - 1]) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            owner, symbols, rank = owner[keep], symbols[keep], rank[keep]
            at = at - np.arange(len(at))
            rank[at] = NO_RANK
            look_up(at)
            look_up(at[at > 0] - 1)
        if not done:
            return symbols, np.zeros(len(offsets), np.int64)
        owner, symbols = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(owner, kind="stable")
        return symbols[order], np.searchsorted(owner[order], np.arange(len(offsets)))


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    """The vocabulary of a definition, built once in each Python worker."""
    return Vocabulary(definition)


class RunMemory(dict):
    """What has been worked out for runs of text seen before; starts anew once it holds ``most`` of them."""

    def __init__(self, work_out: Callable[[list[str]], Iterable], most: int = 400_000) -> None:
        super().__init__()
        self.work_out, self.most = work_out, most

    def learn(self, runs: Iterable[str]) -> None:
        """Make sure that all of ``runs`` are known, the new ones worked out together."""
        if len(self) > self.most:
            self.clear()
        new = [r for r in set(runs) if r not in self]
        if new:
            self.update(zip(new, self.work_out(new)))
