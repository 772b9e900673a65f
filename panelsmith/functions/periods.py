"""Period arithmetic: calendar parts, period-end dates and indices, rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quarter_of_month(month: Column | str) -> Column:
    """Quarter 1-4 of a month 1-12: ``(month - 1) div 3 + 1``."""
    return F.floor((_col(month) - 1) / 3).cast("int") + 1


def month_end(year: Column | str, month: Column | str) -> Column:
    """Last day of a month; null unless the month is 1-12."""
    m = _col(month)
    return F.last_day(F.make_date(_col(year), F.when(m.between(1, 12), m), F.lit(1)))


def quarter_end(year: Column | str, quarter: Column | str) -> Column:
    """Last day of a quarter; null unless the quarter is 1-4."""
    q = _col(quarter)
    return F.last_day(F.make_date(_col(year), F.when(q.between(1, 4), q * 3), F.lit(1)))


def round4(x: Column | str) -> Column:
    """Round to 4 decimals half to even on the double ``x * 1e4``."""
    return F.rint(_col(x) * F.lit(1e4)) / F.lit(1e4)


def quarter_label(quarter: Column | str) -> Column:
    """``Q1`` .. ``Q4`` from a quarter number."""
    return F.concat(F.lit("Q"), _col(quarter).cast("string"))


def quarter_from_label(label: Column | str) -> Column:
    """Quarter number from a ``Qn`` label, null for anything else."""
    c = _col(label)
    return F.when(c.rlike(r"^Q[1-4]$"), F.substring(c, 2, 1).cast("int"))


def year_month_label(d: Column | str) -> Column:
    """``yyyy-MM`` text of a date."""
    return F.date_format(_col(d), "yyyy-MM")
