"""Rejected lines, revisions, windows that end mid-year, and merged panels, worked by hand on small made-up tables."""

from __future__ import annotations

import datetime as dt

import pytest

from panelsmith.config import PanelWindow
from panelsmith.operators.grid import complete_grid, interpolate_inside
from panelsmith.plans.finalize import in_window
from panelsmith.plans.rejects import panel_rejects
from panelsmith.sources.revisions import revision_log

FILE = "raw_001/unemployment_rate_by_state.csv"
HEAD = ["state", "state_abbr", "year", "quarter", "date", "unemployment_rate", "margin_of_error"]
FULL = PanelWindow()


def panel_lines(spark, table, file=FILE):
    return spark.createDataFrame([(k, file, k + 1, f) for k, f in enumerate(table)], "line_id long, file string, line_no int, fields array<string>")


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame(
        [(0, "TT", "Union", None, "total"), (1, "AV1", "Avalon", "R1", "area"), (2, "BO1", "Boreas", "R1", "area"), (3, "CY1", "Avalon", "R2", "area"), (4, "DU1", "Dune", None, "area")],
        "area_id long, code string, name string, region string, kind string",
    )


def test_a_missing_date_column_takes_the_period(spark, areas):
    head = ["state_abbr", "year", "month", "unemployment_rate"]
    lines = panel_lines(spark, [head, ["AV1", "2010", "2", "1"], ["AV1", "2010", "3", "1"], ["AV1", "2010", "2", "2"], ["AV1", "2010", "13", "2"]], "a/monthly_unemployment_rate_by_state.csv")
    assert {r.line_no: r.reason for r in panel_rejects(lines, areas, FULL).collect()} == {2: "superseded", 5: "bad_period"}


def test_revisions_compare_with_the_nearest_landing_that_holds_the_date(spark):
    def landing(day, name, values, wide=None):
        at = dt.datetime(2025, 11, day)
        return [(name, at, "KQ1UR", k + 2, date, value, wide) for k, (date, value) in enumerate(values)]
    data = [
        *landing(1, "a", [("2020-01-01", "5.0"), ("2020-02-01", "6"), ("2020-03-01", "."), ("1999-01-01", "1")]),
        *landing(2, "b", [("2020-01-01", " 5"), ("2020-01-01", "5.1"), ("2020-03-01", "n/a")]),
        *landing(3, "c", [("2020-02-01", "9"), ("2020-01-01", "9")], wide=""),
        *landing(4, "e", [("2020-02-01", "6.5"), ("2020-01-01", "."), ("2020-03-01", "7"), ("1999-01-01", "2")]),
        *landing(4, "d", [("2020-02-01", "6.4"), ("2020-04-01", "1")]),
    ]
    obs = spark.createDataFrame(data, "file string, landed_at timestamp, series_id string, row_no int, date_text string, value_text string, extra_text string")
    found = revision_log(obs).orderBy("date", "landed_at", "file").select("date", "file", "old_value", "new_value").collect()
    assert [(r.date.month, r.file, r.old_value, r.new_value) for r in found] == [
        (1, "b", 5.0, 5.1), (1, "e", 5.1, None), (2, "d", 6.0, 6.4), (2, "e", 6.4, 6.5), (3, "e", None, 7.0),
    ]


def test_a_window_can_end_inside_a_year(spark):
    window = PanelWindow(2001, 2025, last_quarter=3, last_month=9)
    assert (window.quarters, window.months) == (99, 297) and (FULL.quarters, FULL.months) == (100, 300)
    for wrong in ({"last_quarter": 0}, {"last_month": 13}, {"start_year": 2026}):
        with pytest.raises(ValueError):
            PanelWindow(**wrong)
    quarters = spark.createDataFrame([(2024, 4), (2025, 3), (2025, 4)], "year int, quarter int")
    assert [tuple(r) for r in in_window(quarters, window).collect()] == [(2024, 4), (2025, 3)]
    rates = spark.createDataFrame([("A", dt.date(2025, 7, 1), 3.0), ("A", dt.date(2025, 10, 1), 9.0)], "state_abbr string, date date, value double")
    grid = complete_grid(rates.select("state_abbr").distinct(), rates, 2025, 2025, last_month=9)
    filled = {r.month: r.value for r in interpolate_inside(grid).collect()}
    assert filled == {m: 3.0 if m == 7 else None for m in range(1, 10)}, "October is no anchor for August and September"


QUARTER = "state_abbr string, year int, quarter int"
