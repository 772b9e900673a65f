"""Sources on small hand-made tables: landed series, fallback documents,
worksheet blocks and text reports.  All names, codes and figures are made up
for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from panelsmith.plans.ownership import report_year_values
from panelsmith.sources import series as S
from panelsmith.sources import sheets as W

from conftest import rows

OBS_SCHEMA = (
    "obs_id long, file string, series_id string, row_no int, date_text string, value_text string, "
    "extra_text string, run_at timestamp, landed_at timestamp"
)
T1, T2, T3 = dt.datetime(2025, 11, 3, 1), dt.datetime(2025, 12, 1, 1), dt.datetime(2026, 1, 5, 1)


def _obs(spark, lines):
    out = []
    for i, (file, sid, row_no, d, v, extra, landed) in enumerate(lines):
        out.append((i, file, sid, row_no, d, v, extra, landed, landed))
    return spark.createDataFrame(out, OBS_SCHEMA)


@pytest.fixture(scope="module")
def landed(spark):
    return _obs(spark, [
        # AA01UR: an older landing, then a newer one that lacks March and
        # repeats February (the later line wins).
        ("run=1/AA01UR.csv", "AA01UR", 2, "2001-01-01", "4.0", None, T1),
        ("run=1/AA01UR.csv", "AA01UR", 3, "2001-02-01", "4.1", None, T1),
        ("run=1/AA01UR.csv", "AA01UR", 4, "2001-03-01", "4.2", None, T1),
        ("run=2/AA01UR.csv", "AA01UR", 2, "2000-12-01", "3.9", None, T2),
        ("run=2/AA01UR.csv", "AA01UR", 3, "2001-01-01", " 5.0 ", None, T2),
        ("run=2/AA01UR.csv", "AA01UR", 4, "2001-02-01", ".", None, T2),
        ("run=2/AA01UR.csv", "AA01UR", 5, "2001-02-01", "5.2", None, T2),
        ("run=2/AA01UR.csv", "AA01UR", 6, "2021-02-30", "9.9", None, T2),
        # BB02UR: the newest landing has a third field, so the older one stays current.
        ("run=1/BB02UR.csv", "BB02UR", 2, "2001-01-01", "6.0", None, T1),
        ("run=3/BB02UR.csv", "BB02UR", 2, "2001-01-01", "7.0", "", T3),
        # CC03POP: only junk dates, so the documents are used instead.
        ("run=1/CC03POP.csv", "CC03POP", 2, "TBD", "100", None, T1),
        ("run=1/CC03POP.csv", "CC03POP", 3, "01/03/2020", "100", None, T1),
        # DD04XYZ: no known measure suffix.
        ("run=1/DD04XYZ.csv", "DD04XYZ", 2, "2001-01-01", "1", None, T1),
        # EE05UR: two landings at the same instant; the greater file wins.
        ("run=4/EE05UR.csv", "EE05UR", 2, "2001-01-01", "1.0", None, T2),
        ("run=5/EE05UR.csv", "EE05UR", 2, "2001-01-01", "2.0", None, T2),
    ])


@pytest.fixture(scope="module")
def measures(spark):
    return spark.createDataFrame(
        [("POP", "A"), ("UR", "M"), ("RQGSP", "Q"), ("RGSP", "A")], "measure string, frequency string"
    )


def _doc(obs):
    return json.dumps({"units": "lin", "count": len(obs), "observations": [
        {"realtime_start": "2026-01-09", "realtime_end": "2026-01-09", "date": d, "value": v} for d, v in obs
    ]})


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(
        [
            (1, "run=1/CC03POP.json", "CC03POP", T1, _doc([("2001-01-01", "10"), ("2002-01-01", ".")])),
            (2, "run=2/CC03POP.json", "CC03POP", T2, _doc([("2001-01-01", "11"), ("2001-01-01", "12"),
                                                          ("bad", "1"), ("1999-01-01", "9")])),
            (3, "run=3/CC03POP.json", "CC03POP", T3, _doc([])),
            (4, "run=1/AA01UR.json", "AA01UR", T3, _doc([("2001-01-01", "99")])),
        ],
        "doc_id long, file string, series_id string, landed_at timestamp, body string",
    )


def test_landing_quarantine(landed):
    got = rows(S.landing_quarantine(landed))
    assert got == [("run=1/CC03POP.csv", T1, "CC03POP", "no_rows", 2),
                   ("run=3/BB02UR.csv", T3, "BB02UR", "wrong_width", 1)]


def test_scan_series_csv_keeps_all_usable_landings(landed):
    got = S.scan_series_csv(landed)
    assert got.count() == 3 + 3 + 1 + 1 + 1 + 1  # the 2000 and 2021-02-30 rows are dropped
    vals = {(r["file"], r["row_no"]): r["value"] for r in got.collect()}
    assert vals[("run=2/AA01UR.csv", 3)] == 5.0 and vals[("run=2/AA01UR.csv", 4)] is None


def test_ingest_takes_each_series_whole_from_its_latest_usable_landing(landed, measures):
    got = rows(S.ingest_series_files(landed, measures).select("series_id", "code", "measure", "date", "value"))
    assert got == [
        ("AA01UR", "AA01", "UR", dt.date(2001, 1, 1), 5.0),
        ("AA01UR", "AA01", "UR", dt.date(2001, 2, 1), 5.2),
        ("BB02UR", "BB02", "UR", dt.date(2001, 1, 1), 6.0),
        ("EE05UR", "EE05", "UR", dt.date(2001, 1, 1), 2.0),
    ]


def test_series_are_packed_whatever_the_order_of_their_lines(spark, measures):
    lines = [
        (f"run=1/{sid}.csv", sid, n, f"2001-{month:02d}-01", str(10 * n + k), None, T1)
        for n, month in ((2, 1), (3, 2), (4, 2), (5, 3)) for k, sid in enumerate(("AA01UR", "BB02UR"))
    ]
    obs = _obs(spark, lines[::-1]).repartition(3)
    packed = S.landed_series(obs, S.split_series_id(S.current_landings(obs), measures))
    # One row a series; February is repeated, and its later line counts.
    assert {r["series_id"]: [(p["date"].month, p["value"]) for p in r["points"]] for r in packed.collect()} == {
        "AA01UR": [(1, 20.0), (2, 40.0), (3, 50.0)], "BB02UR": [(1, 21.0), (2, 41.0), (3, 51.0)],
    }
    assert packed.count() == 2


def test_partitions_of_packed_series_grow_with_the_landed_lines(spark, measures, monkeypatch):
    monkeypatch.setattr(S, "PARTITION_LINES", 10, raising=False)
    lines = [(f"run=1/{a:04d}UR.csv", f"{a:04d}UR", n, f"2001-{n - 1:02d}-01", str(a + n), None, T1) for a in range(20) for n in range(2, 8)]
    obs = _obs(spark, lines)
    packed = S.landed_series(obs, S.split_series_id(S.current_landings(obs), measures))
    assert packed.rdd.getNumPartitions() == 12
    assert {r["code"]: [p["value"] for p in r["points"]] for r in packed.collect()} == {f"{a:04d}": [float(a + n) for n in range(2, 8)] for a in range(20)}


def test_series_summary_combines_rows_without_sorting_them(spark):
    obs = spark.createDataFrame(
        [("A1UR", dt.date(2001, 2, 1), None, "csv"), ("A1UR", dt.date(2001, 1, 1), 2.0, "csv")], "series_id string, date date, value double, source string"
    )
    summary = S.series_summary(obs)
    assert rows(summary) == [("A1UR", "csv", 2, 1, "2001-01", "2001-02")]
    plan = summary._jdf.queryExecution().sparkPlan().toString()
    assert "HashAggregate" in [line for line in plan.splitlines() if "Aggregate" in line][-1]


def test_scan_series_json(docs):
    got = rows(S.scan_series_json(docs).where(F.col("doc_id") == 2))
    assert got == [(2, "CC03POP", 0, dt.date(2001, 1, 1), 11.0), (2, "CC03POP", 1, dt.date(2001, 1, 1), 12.0)]


def test_fallback_uses_latest_usable_document_only_when_no_file(landed, docs, measures):
    got = rows(S.fallback_source(landed, docs, measures).select("series_id", "date", "value", "source"))
    assert ("CC03POP", dt.date(2001, 1, 1), 12.0, "json") in got
    # The file landing of AA01UR is usable, so its document is ignored.
    assert [r for r in got if r[0] == "AA01UR"] == [
        ("AA01UR", dt.date(2001, 1, 1), 5.0, "csv"), ("AA01UR", dt.date(2001, 2, 1), 5.2, "csv")]


def test_split_series_id_takes_the_longest_measure(spark, measures):
    ids = spark.createDataFrame([("KQ1RQGSP",), ("KQ1RGSP",), ("KQ1XX",)], "series_id string")
    got = rows(S.split_series_id(ids, measures).select("series_id", "code", "measure"))
    assert got == [("KQ1RGSP", "KQ1", "RGSP"), ("KQ1RQGSP", "KQ1", "RQGSP")]


SHEET_SCHEMA = "row_id long, book string, sheet string, row_no int, cells array<struct<s:string,n:double>>"


def _cells(*vals):
    return [(v, None) if isinstance(v, str) else (None, v) for v in vals]


@pytest.fixture(scope="module")
def workbook(spark):
    _ = None
    own = [
        _cells("Table 3. Rates"),
        _cells("State", "First Quarter 2021", "Margin", "Second Quarter 2021", "Margin"),
        _cells("Avalon......", 61.0, 1.5, 62.0, _, _, _, 63.5, 1.4),
        _cells("Table 3. Rates"),
        _cells("State", "First Quarter", "Margin", "Second Quarter", "Margin"),
        _cells(_, 2012.0, _, 2012.0, _, 2012.0, _, 2012.0, _),
        _cells("Avalon......", 58.0, 1.1, 58.5, 1.2, 59.0, 1.1, 59.5, 1.3),
        _cells("Nowhere.....", 50.0, 1.0),
    ]
    allow = [_cells("code"), _cells(" av000001 "), _cells("ZZ999999"), _cells(_)]
    data = [(i, "ownership_s000.xlsx", "Table 3", i + 1, c) for i, c in enumerate(own)]
    data += [(100 + i, "target_areas_s000.xlsx", "Sheet1", i + 1, c) for i, c in enumerate(allow)]
    return spark.createDataFrame(data, SHEET_SCHEMA)


@pytest.fixture(scope="module")
def areas(spark):
    return spark.createDataFrame(
        [(0, "TT", "Union Total", None, "total"), (1, "AV000001", "Avalon", "R1", "area"),
         (2, "NH000002", "Northern Highlands", "R2", "area"), (3, "WA000003", "West Avalon", "R3", "other")],
        "area_id long, code string, name string, region string, kind string",
    )


def test_workbook_blocks_and_pairs(workbook, areas):
    assert rows(W.blocks_inline_header(workbook).select("book", "row_no", "year")) == [
        ("ownership_s000.xlsx", 3, 2021)]
    assert rows(W.blocks_subheader(workbook).select("book", "row_no", "year")) == [
        ("ownership_s000.xlsx", 7, 2012), ("ownership_s000.xlsx", 8, 2012)]
    tidy = rows(W.tidy_workbook(workbook, areas))
    assert tidy == [
        ("AV000001", "Avalon", 2012, "Q1", 58.0, 1.1), ("AV000001", "Avalon", 2012, "Q2", 58.5, 1.2),
        ("AV000001", "Avalon", 2012, "Q3", 59.0, 1.1), ("AV000001", "Avalon", 2012, "Q4", 59.5, 1.3),
        ("AV000001", "Avalon", 2021, "Q1", 61.0, 1.5), ("AV000001", "Avalon", 2021, "Q2", 62.0, None),
        ("AV000001", "Avalon", 2021, "Q4", 63.5, 1.4),
    ]


def test_allow_list_and_error_reference(spark, areas):
    book = [
        _cells("Rates and intervals"), _cells("Area", "Rate", "90% interval"),
        _cells("Avalon", 4.0, "3.5 – 4.5"), _cells("Avalon", 6.0, "5-7"),
        _cells("Northern Highlands", 0.0, "1-2"), _cells("northern highlands", 3.0, "1-2"),
    ]
    sheet = spark.createDataFrame(
        [(i, "rate_errors_s000.xlsx", "Sheet1", i + 1, c) for i, c in enumerate(book)], SHEET_SCHEMA
    )
    # Zero rates and names that differ in case are dropped; the last row wins.
    assert rows(W.error_reference(sheet, areas)) == [("AV000001", 6.0, 1.0)]


REPORT = [
    "Table 13.  Rates by Area: 2000 to 2003",
    "                    2000     2001",
    "Avalon..........    50.1     50.2",
    "Northern Highlan    40.1     40.2",
    "",
    "Table 13.  Rates by Area: 2000 to 2003 - Continued",
    "                    2002   2002/r     2003",
    "Avalon..........    50.3     50.4     50.5",
    "Northern Highlands40.3       40.4     40.5",
    "West Avalon.....    70.3     70.4     70.5",
    "/r Revised.",
]


@pytest.mark.parametrize("ending", ["", "\r"])
def test_report_year_values_reads_the_revised_column(spark, areas, ending):
    lines = spark.createDataFrame(
        [(i, "hvs2002t13_s000.txt", i + 1, t + ending) for i, t in enumerate(REPORT)],
        "line_id long, file string, line_no int, line string",
    )
    got = rows(report_year_values(lines, areas))
    # West Avalon is not a target; Avalon's label does not prefix-match it.
    assert got == [("AV000001", 2002, 50.4), ("NH000002", 2002, 40.4)]
