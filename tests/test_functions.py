"""Column functions: parsing, trimming, intervals, labels, periods, rounding."""

from __future__ import annotations

import datetime as dt

import numpy as np

from pyspark.sql import functions as F

from panelsmith.functions.periods import month_end, quarter_end, quarter_of_month, round4
from panelsmith.functions.text import (
    clean_cell, csv_null, interval_half_width, normalize_name, normalize_report_label,
    normalize_sheet_label, plain_decimal, strict_date, unicode_trim, whole_number,
)


def _one(spark, values, expr, schema="x string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_strict_date_accepts_only_real_iso_days(spark):
    got = _one(spark, ["2020-03-31", "2024-02-29", "2023-02-29", "2021-02-30", "2020",
                       "TBD", "01/03/2020", "", None, "2020-3-1", " 2020-03-01"], strict_date)
    assert got == [dt.date(2020, 3, 31), dt.date(2024, 2, 29), None, None, None,
                   None, None, None, None, None, None]


def test_plain_decimal_trims_unicode_space_and_rejects_junk(spark):
    nbsp = " "
    got = _one(spark, ["4.5", " 4.5", f"4.5{nbsp}", "\t-3", ".", "", "n/a", "NaN", "#VALUE!",
                       "--", "1e3", "1d", "0", "5.", ".5", None], plain_decimal)
    assert got == [4.5, 4.5, 4.5, -3.0, None, None, None, None, None,
                   None, None, None, 0.0, None, None, None]


def test_unicode_trim_keeps_inner_space(spark):
    got = _one(spark, ["  a b\t", " x　", "", None], unicode_trim)
    assert got == ["a b", "x", "", None]


def test_interval_half_width(spark):
    got = _one(spark, ["3.0 – 4.0", "3-5 pts", "5-3", "n/a", "-1-2", " 2.4-3.0 ", "3.1 –4.3", None],
               interval_half_width)
    assert got[0] == 0.5 and got[1] == 1.0 and got[2] == -1.0
    assert got[3] is None and got[4] is None and got[7] is None
    assert abs(got[5] - 0.3) < 1e-12 and abs(got[6] - 0.6) < 1e-12


def test_label_normalization(spark):
    assert _one(spark, ["Northern Highlan..", "West  Avalon.....", "ÉLAN  Bay"], normalize_report_label) == [
        "northern highlan", "west avalon", "élan bay"]
    # Workbook labels are cut at the first dot, so a dotted name never matches.
    assert _one(spark, ["Avalon......", "St. Lolobe County...."], normalize_sheet_label) == ["avalon", "st"]
    assert _one(spark, ["  St.  Lolobe\tCounty "], normalize_name) == ["st. lolobe county"]


def test_null_words(spark):
    assert _one(spark, [" nan ", "None", "", "NA", " x "], clean_cell) == [None, None, None, "NA", "x"]
    assert _one(spark, ["NA", "N/A", "null", "-nan", "x", ""], csv_null) == [None, None, None, None, "x", None]


def test_whole_number(spark):
    df = spark.createDataFrame([(v,) for v in ["2010", "2010.0", "2010.5", "20x5", None, " 7 "]], "x string")
    value, fractional = whole_number("x")
    got = [tuple(r) for r in df.select(value, fractional).collect()]
    assert got == [(2010, False), (2010, False), (None, True), (None, False), (None, False), (7, False)]


def test_period_ends(spark):
    df = spark.createDataFrame([(2024, 2, 1), (2023, 2, 1), (2020, 13, 5)], "y int, m int, q int")
    got = [tuple(r) for r in df.select(month_end("y", "m"), quarter_end("y", "q"), quarter_of_month("m")).collect()]
    assert got == [(dt.date(2024, 2, 29), dt.date(2024, 3, 31), 1),
                   (dt.date(2023, 2, 28), dt.date(2023, 3, 31), 1),
                   (None, None, 5)]


def test_round4_is_half_even_on_the_scaled_double(spark):
    xs = [0.00005, 0.00015, 0.00025, 4.13333333, 0.59375, 1.23445, None]
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    got = [r[0] for r in df.select(round4("x")).collect()]
    # Ties go to the even neighbour of the scaled double: 0.5 -> 0, 2.5 -> 2;
    # 0.00015 * 1e4 is just under 1.5 as a double, so it rounds down.
    want = [None if x is None else float(np.rint(x * 1e4) / 1e4) for x in xs]
    assert got == want
    assert got[:5] == [0.0, 0.0001, 0.0002, 4.1333, 0.5938]


def test_dates_and_report_lines_end_where_the_text_ends(spark):
    from panelsmith.functions.text import strict_date
    from panelsmith.sources.reports import scan_report_lines

    texts = spark.createDataFrame([("2020-01-01",), ("2020-01-01\n",), ("2020-01-01\r",)], "t string")
    assert [r[0] is not None for r in texts.select(strict_date("t")).collect()] == [True, False, False]
    lines = spark.createDataFrame([("hvs2001t13_s000.txt", 1, "x\r\r")], "file string, line_no int, line string")
    assert scan_report_lines(lines).first()["text"] == "x\r"
