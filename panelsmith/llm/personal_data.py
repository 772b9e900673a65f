"""Find e-mail addresses, IP addresses, card and phone numbers, disguised ones too.

Plain spans follow fixed patterns.  Disguised ones are found in three steps: a
transducer rewrites look-alike letters, spelled digits and "at"/"dot" words and
notes for each character it puts out which source characters it stands for; the
same patterns then read the rewritten text; and their matches are mapped
back to the source.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")

# The look-behinds keep runs that fail from being tried again at each of their characters.
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NAME_CHARACTERS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_NO_DIGIT = re.compile(r"[^0-9]+")


def luhn(digits: str) -> bool:
    """Whether the last digit is the right check digit."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def plain_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all plain identifiers, by kind as in ``KINDS``, then by start."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _NAME_CHARACTERS:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
            done = domain.end()
        at = text.find("@", max(done, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        digits = _NO_DIGIT.sub("", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 9 <= len(_NO_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found


# Cyrillic and Greek letters that look like the Latin ones below them; full-width forms follow by rule.
_LOOK_ALIKE = dict(zip(
    "аеорсухіјѕԁԛԝһАВЕКМНОРСТУХІЈЅαορνικΑΒΕΖΗΙΚΜΝΟΡΤΥΧ",
    "aeopcyxijsdqwhABEKMHOPCTYXIJSaopvikABEZHIKMNOPTYX",
)) | {chr(c + 0xFEE0): chr(c) for c in range(0x21, 0x7F)} | {"。": ".", "∙": ".", "•": "."}
# Only these very letters: their other case may look like no Latin letter, as with "В" and "Μ".
_LOOK = "(?-i:[" + "".join(map(re.escape, _LOOK_ALIKE)) + "])"

_DIGIT_WORDS = ("zero|oh", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine")
_DIGIT_WORD = f"(?:{'|'.join(_DIGIT_WORDS)})"
# Long enough runs of spelled digits; shorter ones are ordinary prose.
_DIGITS = rf"\b{_DIGIT_WORD}(?:[ \t,-]+(?:{_DIGIT_WORD}|[0-9]))+\b"
# Spaces before a bracket belong to it, but are tried from the first one only: a long run of them costs one pass.
_OPEN, _CLOSE = r"(?:(?<![ \t])[ \t]+)?[\[({<][ \t]*", r"[ \t]*[\])}>][ \t]*"
_RULES = (
    ("look", _LOOK),
    ("at", f"{_OPEN}(?:at|@){_CLOSE}"),
    ("dot", rf"{_OPEN}(?:dot|punkt|point|punto|\.){_CLOSE}"),
    # Bare words count only in the frame of an address: name at host dot domain.
    ("spoken", r"(?<=[a-z0-9])[ \t]+at[ \t]+(?=[a-z0-9-]+(?:[ \t]+dot[ \t]+|\.)[a-z0-9-])(?=[a-z0-9.-]+[ \t]+dot[ \t])"),
    ("spoken_dot", r"(?<=[a-z0-9])[ \t]+dot[ \t]+(?=[a-z0-9])"),
    ("digits", _DIGITS),
)
_TRANSDUCER = re.compile("|".join(f"(?P<{name}>{rule})" for name, rule in _RULES), re.IGNORECASE)
# No rule applies without one of these; most texts have none and are done.
_TRIGGER = re.compile(
    _LOOK + "|[\\[({<][ \\t]*(?:at|@|dot|punkt|point|punto|\\.)[ \\t]*[\\])}>]"
    rf"|[ \t]dot[ \t]|{_DIGITS}", re.IGNORECASE,
)
# A group for each digit's words, in order; figures are in none.
_DIGIT = re.compile("|".join(f"({words})" for words in _DIGIT_WORDS) + "|[0-9]", re.IGNORECASE)


@dataclass
class Rewritten:
    """A normalised text; character ``k`` of it stands for ``source[k]`` to ``source_end[k]``; ``changed`` lists rewritten ones."""

    text: str
    source: list[int]
    source_end: list[int]
    changed: list[int]


def normalise(text: str, start: int = 0, end: int | None = None) -> Rewritten:
    """Undo disguises between ``start`` and ``end``, remembering where every character comes from."""
    end = len(text) if end is None else end
    out, source, source_end, changed, at = [], [], [], [], start

    def copy(upto: int) -> None:
        out.append(text[at:upto])
        source.extend(range(at, upto))
        source_end.extend(range(at + 1, upto + 1))

    def put(letter: str, first: int, last: int) -> None:
        changed.append(len(source))
        out.append(letter)
        source.append(first)
        source_end.append(last)

    for m in _TRANSDUCER.finditer(text, start, end):
        copy(m.start())
        if m.lastgroup == "digits":
            for d in _DIGIT.finditer(m[0]):
                put(str(d.lastindex - 1) if d.lastindex else d[0], m.start() + d.start(), m.start() + d.end())
        else:
            put(_LOOK_ALIKE[m[0]] if m.lastgroup == "look" else "@" if m.lastgroup in ("at", "spoken") else ".", *m.span())
        at = m.end()
    copy(end)
    return Rewritten("".join(out), source, source_end, changed)


def disguised_spans(text: str) -> list[tuple[str, int, int]]:
    """Identifiers that show only once disguises are undone, by their place in ``text``.

    Lines without a disguise are left out; identifiers don't reach beyond a line.
    """
    found, done = [], 0
    for trigger in _TRIGGER.finditer(text):
        if trigger.start() < done:
            continue
        first, last = text.rfind("\n", 0, trigger.start()) + 1, text.find("\n", trigger.end())
        done = len(text) if last < 0 else last
        clear = normalise(text, max(first, 0), done)
        for kind, start, end in sorted(plain_spans(clear.text), key=lambda s: s[1]):
            if bisect_left(clear.changed, start) < bisect_left(clear.changed, end):
                found.append((kind, clear.source[start], clear.source_end[end - 1]))
    return found


def _listed(spans: list[tuple[str, int, int]]) -> str:
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Spans of personal data in every text: ``doc_id, n_email, n_ip, n_card, n_phone, plain, spans``.

    ``plain`` lists what the fixed patterns find, as ``kind:start:end`` in code
    points with an exclusive end; the counts are theirs.  ``spans`` also has the
    disguised ones that no plain span of their kind covers completely; such a
    span may overlap a plain one that is only a part of it.  Null counts as empty; texts without a find have empty lists.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, plain, every = {k: [] for k in KINDS}, [], []
            for text in batch.column(1):
                text = text.as_py() or ""
                base = plain_spans(text)
                more = [s for s in dict.fromkeys(disguised_spans(text)) if not any(s[0] == b[0] and b[1] <= s[1] and s[2] <= b[2] for b in base)]
                for k in KINDS:
                    counts[k].append(sum(b[0] == k for b in base))
                plain.append(_listed(base))
                every.append(_listed(sorted(base + more, key=lambda s: (KINDS.index(s[0]), s[1]))) if more else plain[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(counts[k], pa.int64()) for k in KINDS), pa.array(plain, pa.string()), pa.array(every, pa.string())],
                names=["doc_id", *(f"n_{k}" for k in KINDS), "plain", "spans"],
            )

    return docs.select(F.col(id_column).cast("long"), F.col(text_column)).mapInArrow(
        find, "doc_id long, n_email long, n_ip long, n_card long, n_phone long, plain string, spans string"
    )
