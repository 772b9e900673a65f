"""Annual text reports: clean lines, year columns, label/number rows.

Reports are landed as one row per line (``file``, ``line_no``, ``line``).
Each report is a wide table paginated by groups of year columns: a title
line, a header of years, then a label and decimal numbers per entity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.text import normalize_report_label, unicode_trim

DECIMAL = r"[0-9]+\.[0-9]+"


def scan_report_lines(report_lines: DataFrame) -> DataFrame:
    """Lines with one trailing carriage return removed, tagged with the
    release year read from the file name (``hvs<year>...``)."""
    return report_lines.select(
        "file",
        F.regexp_extract("file", r"hvs([0-9]{4})", 1).try_cast("int").alias("release_year"),
        "line_no",
        F.regexp_replace("line", r"\r\z", "").alias("text"),
    )


def _starts_title(t) -> F.Column:
    return t.startswith("Table")


def is_page_break(text) -> F.Column:
    """A line that ends a page of a report: a title or a continuation."""
    t = unicode_trim(text)
    return t.startswith("Table") | t.contains("Continued")


def header_tokens(lines: DataFrame) -> DataFrame:
    """Tokens of header lines with their index; a header is a line not
    starting ``Table`` with at least two tokens that begin with four digits."""
    toks = F.regexp_extract_all("text", F.lit(r"\S+"), 0)
    yearish = F.size(F.filter(toks, lambda x: x.rlike("^[0-9]{4}")))
    heads = lines.where(~_starts_title(unicode_trim("text")) & (yearish >= 2))
    return heads.select(
        "file", "release_year", "line_no", F.posexplode(toks).alias("pos", "token")
    )


def locate_year_column(lines: DataFrame, year: int | None = None) -> DataFrame:
    """Header line and 0-based column of a target year in each report.

    The target is ``year`` or, by default, each file's release year.  Among
    all header tokens of the file whose first four characters are the year
    (so ``2002/r`` counts), the last by line and position wins.
    """
    target = F.col("release_year") if year is None else F.lit(year)
    toks = header_tokens(lines).where(F.substring("token", 1, 4) == target.cast("string"))
    return (
        toks.withColumn("year", target.cast("int"))
        .groupBy("file", "year")
        .agg(F.max(F.struct("line_no", "pos")).alias("_h"))
        .select(
            "file", "year", F.col("_h.line_no").alias("header_line"),
            F.col("_h.pos").cast("int").alias("column"),
        )
    )


def extract_report_rows(lines: DataFrame) -> DataFrame:
    """Label and decimal numbers of each data line.

    Skips blank lines, titles, continuation lines, the revision note and the
    national line.  Numbers are all matches of digits-dot-digits, so an
    integer or a placeholder does not count and later numbers shift left.
    """
    t = unicode_trim("text")
    skip = (
        (t == "") | t.startswith("Table") | t.startswith("/r")
        | t.startswith("United States") | t.contains("Continued")
    )
    nums = F.regexp_extract_all(t, F.lit(DECIMAL), 0)
    label = unicode_trim(F.regexp_extract(t, r"^(.*?)" + DECIMAL, 1))
    rows = lines.where(~skip).select(
        "file", "line_no",
        label.alias("label"),
        F.transform(nums, lambda x: x.cast("double")).alias("numbers"),
    )
    return rows.where((F.col("label") != "") & (F.size("numbers") > 0))


def normalize_labels(rows: DataFrame) -> DataFrame:
    """Distinct labels with their matching key."""
    return rows.select("label").distinct().withColumn("norm", normalize_report_label("label"))
