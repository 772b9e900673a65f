"""Text cleanup and parsing expressions.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen; none of them needs Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters (tabs, line breaks, no-break and the
# other space separators), as code points: U+0009-000D, U+0020, U+0085,
# U+00A0, U+1680, U+2000-200A, U+2028, U+2029, U+202F, U+205F, U+3000.
WHITE_SPACE = "".join(
    chr(c)
    for c in (
        0x09, 0x0A, 0x0B, 0x0C, 0x0D, 0x20, 0x85, 0xA0, 0x1680,
        *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000,
    )
)
# A plain decimal: optional minus, digits, optional fraction.
PLAIN_DECIMAL = r"^-?[0-9]+(\.[0-9]+)?$"
# An unsigned decimal low/high pair separated by a hyphen or an en dash.
INTERVAL = r"(?U)^([0-9]+(?:\.[0-9]+)?)\s*[-–]\s*([0-9]+(?:\.[0-9]+)?)"
# The texts that mean "no value" in a cleaned cell.
NULL_WORDS = ("nan", "None", "")
# The texts a CSV reader treats as missing, as pandas does by default.
CSV_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def unicode_trim(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (tabs, NBSP, ...).

    A character-set trim, not a regular expression, so it stays cheap on
    the hot path of every parsed cell.
    """
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def collapse_space(c: Column | str) -> Column:
    """Turn every run of Unicode white space into one plain space."""
    return F.regexp_replace(_col(c), r"(?U)\s+", " ")


def plain_decimal(c: Column | str) -> Column:
    """Read trimmed text as a plain decimal; anything else gives null."""
    t = unicode_trim(c)
    return F.when(t.rlike(PLAIN_DECIMAL), t.try_cast("double"))


def strict_date(c: Column | str) -> Column:
    """Read text that is exactly ``yyyy-MM-dd`` naming a real day, else null.

    The pattern fixes the layout; the cast then rejects days that do not
    exist (``2021-02-30``).  A cast is several times cheaper than a
    formatter-based parse.  Year 0 names no calendar day and gives null.
    """
    c = _col(c)
    return F.when(
        c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z") & ~c.startswith("0000"),
        c.try_cast("date"),
    )


def interval_half_width(c: Column | str) -> Column:
    """Half width ``(high - low) / 2`` of text that begins ``low - high``.

    The separator is a hyphen or an en dash with optional spaces around it;
    the numbers are unsigned and their order is not checked.  Anything else
    gives null.
    """
    t = unicode_trim(c)
    low = F.regexp_extract(t, INTERVAL, 1).try_cast("double")
    high = F.regexp_extract(t, INTERVAL, 2).try_cast("double")
    return F.when(t.rlike(INTERVAL), (high - low) / F.lit(2.0))


def normalize_report_label(c: Column | str) -> Column:
    """Report label key: dot runs to a space, spaces collapsed, trimmed, lower."""
    return F.lower(unicode_trim(collapse_space(F.regexp_replace(_col(c), r"\.+", " "))))


def normalize_sheet_label(c: Column | str) -> Column:
    """Worksheet label key: cut at the first dot, collapsed, trimmed, lower."""
    return normalize_name(F.substring_index(_col(c), ".", 1))


def normalize_name(c: Column | str) -> Column:
    """Name key: spaces collapsed, trimmed and lower-cased; dots are kept."""
    return F.lower(unicode_trim(collapse_space(_col(c))))


def clean_cell(c: Column | str) -> Column:
    """Trimmed cell text, or null for a null cell and the null words."""
    t = unicode_trim(c)
    return F.when(~t.isin(*NULL_WORDS), t)


def csv_null(c: Column | str) -> Column:
    """Null for the texts a CSV reader treats as missing, else the text."""
    c = _col(c)
    return F.when(~c.isin(*CSV_NULL_TOKENS), c)


def whole_number(c: Column | str) -> tuple[Column, Column]:
    """Parse a period number.

    Returns ``(value, fractional)``: ``value`` is the integer for a decimal
    text with a whole value (``2010`` or ``2010.0``), else null;
    ``fractional`` is true for a decimal text with a fractional part.
    """
    t = unicode_trim(c)
    is_dec = t.rlike(PLAIN_DECIMAL)
    d = t.try_cast("double")
    whole = is_dec & (d == F.floor(d))
    value = F.when(whole, d.try_cast("int"))
    fractional = F.coalesce(is_dec & (d != F.floor(d)), F.lit(False))
    return value, fractional
