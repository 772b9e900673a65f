"""Publishing whole sets, refreshing stored tables, and checks of the sources before and after a build."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from panelsmith.config import PRESETS
from panelsmith.operators.spells import recession_spells
from panelsmith.plans import build as B
from panelsmith.plans import preflight as P
from panelsmith.plans import queries as jobs
from panelsmith.plans import refresh as N
from panelsmith.plans.measures import SeriesSet
from panelsmith.plans.reconcile import reconcile_sources
from panelsmith.sources import series as S
from panelsmith.sources.tables import Inputs

from conftest import rows

FULL = PRESETS["full"]


def areas_of(spark, *codes):
    table = [(0, "TT", "Union", None, "total"), *[(k, c, f"Area {c}", "R1", "area") for k, c in enumerate(codes, 1)]]
    return spark.createDataFrame(table, "area_id long, code string, name string, region string, kind string")


def test_compared_windows_load_the_series_once(spark, data_dir, monkeypatch):
    loads, load = [], B.fallback_series
    monkeypatch.setattr(B, "fallback_series", lambda *args, **kw: loads.append(1) or load(*args, **kw))

    def summary(build, out):
        assert build.series.columns
        status = spark.createDataFrame([("ownership", 1, "ok" if build.window.name == "standard" else "error")], "file string, rows long, status string")
        return B.BuildOutput(out, status)

    monkeypatch.setattr(B, "write_panel_set", summary)
    got = rows(jobs.compare_panel_coverage(spark, os.path.join(data_dir, "sf0.001")))
    assert got == [("ownership", "extended", "error", False), ("ownership", "standard", "ok", True)]
    assert len(loads) == 1


@pytest.fixture(scope="module")
def whole_build(spark, data_dir, tmp_path_factory):
    """The series-based tables built from all landings at once."""
    i, path = Inputs(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path_factory.mktemp("whole"))
    N.write_series_tables(i, i.areas, S.chosen_sources(S.latest_arrivals(i.series_obs, i.series_docs), i.measures), FULL, path)
    return i, {name: rows(spark.read.parquet(f"{path}/{name}")) for name in N.SERIES_TABLES}


def test_a_series_without_recent_dates_in_its_landing_takes_its_document(spark):
    at = [dt.datetime(2025, 11, d) for d in range(1, 5)]
    obs = spark.createDataFrame(
        [("a", at[0], "KQ1POP", 2, "2020-01-01", "1", None), ("b", at[1], "KQ1POP", 2, "1999-01-01", "2", None),
         ("c", at[1], "KQ2GSP", 2, "2020-01-01", "3", None), ("d", at[1], "KQ3XX", 2, "2020-01-01", "4", None)],
        "file string, landed_at timestamp, series_id string, row_no int, date_text string, value_text string, extra_text string",
    )
    body = '{"observations": [{"date": "%s", "value": "%s"}]}'
    docs = spark.createDataFrame(
        [(1, "KQ1POP", at[0], body % ("2021-01-01", "7")), (2, "KQ1POP", at[2], body % ("2021-02-30", "8")),
         (3, "KQ2GSP", at[3], body % ("2021-01-01", "9")), (4, "KQ4GSP", at[3], "no document")],
        "doc_id long, series_id string, landed_at timestamp, body string",
    )
    measures = spark.createDataFrame([("POP",), ("GSP",), ("2GSP",), (None,), ("",)], "measure string")
    day = dt.date(2021, 1, 1)
    found = rows(S.fallback_source(obs, docs, measures))
    assert found == [("KQ1POP", "KQ1", "POP", day, 7.0, "json"), ("KQ2GSP", "KQ", "2GSP", dt.date(2020, 1, 1), 3.0, "csv")]


def test_preflight_lists_every_gap_and_its_severity(spark):
    areas = areas_of(spark, "AV1", "BO1")
    measures = spark.createDataFrame([("UR",), ("POP",), ("OTOT",), ("OPCI",)], "measure string")
    loaded = spark.createDataFrame(
        [("AV1", "UR", None), ("AV1", "POP", 1.0), ("AV1", "POP", 2.0), ("TT", "OTOT", 1.0)], "code string, measure string, value double"
    )
    reports = spark.createDataFrame([("AV1", 2001, 60.0), ("BO1", 2001, 61.0), ("AV1", 2002, 62.0)], "state_abbr string, year int, rate double")
    reference = spark.createDataFrame([("BO1", None)], "state_abbr string, ref_rate double")
    gaps = P.source_gaps(areas.where("kind = 'area'"), measures, loaded, reports, reference, years=(2001, 2002, 2003))
    assert rows(gaps) == [
        ("error_reference", "AV1", "warning"), ("report 2002", "BO1", "error"), ("report 2003", "AV1", "error"), ("report 2003", "BO1", "error"),
        ("series OTOT", "AV1", "error"), ("series OTOT", "BO1", "error"), ("series POP", "BO1", "warning"), ("series UR", "BO1", "error"),
    ]
    with pytest.raises(P.IncompleteSourcesError, match="6 in all"):
        P.require_sources(gaps)
    P.require_sources(gaps.where("severity = 'warning'"))


def spells_by_hand(rates):
    """Month numbers of first, last and peak month of each spell, and the peak."""
    average = {m: sum(rates[m - 2:m + 1]) / 3 for m in range(2, len(rates)) if None not in rates[m - 2:m + 1]}
    rise = {m: round(average[m] - min(average[k] for k in range(m - 12, m)), 6) for m in average if all(k in average for k in range(m - 12, m))}
    spells = []
    for m in sorted(m for m in rise if rise[m] >= 0.5):
        if spells and spells[-1][-1] == m - 1:
            spells[-1].append(m)
        else:
            spells.append([m])
    return [(s[0], s[-1], max(s, key=lambda m: (rise[m], -m)), max(rise[m] for m in s)) for s in spells]


def test_spells_of_high_unemployment(spark):
    flat = [4.0] * 20
    paths = {
        "STEP": [*flat, *[5.0] * 28], "GAPS": [*flat, 5.0, 5.0, None, *[6.0] * 25], "OPEN": [*[4.0] * 40, *[6.0] * 8],
        "TWICE": [*flat, 6.0, 6.0, 4.0, 4.0, 4.0, 4.0, 7.0, 7.0, *[4.0] * 20], "NONE": [*flat, *[4.4] * 28], "EDGE": [*[4.0] * 14, *[4.5] * 34],
    }
    table = [
        (code, 2001 + m // 12, m % 12 + 1, dt.date(2001 + (m + 1) // 12, (m + 1) % 12 + 1, 1) - dt.timedelta(days=1), rate)
        for code, path in paths.items() for m, rate in enumerate(path)
    ]
    monthly = spark.createDataFrame(table, "state_abbr string, year int, month int, date date, unemployment_rate double")
    number = {date: (year - 2001) * 12 + month - 1 for _, year, month, date, _ in table}
    found = [
        (r.state_abbr, number[r.first_month], number[r.last_month], number[r.peak_month], r.peak_rise, r.months, r.is_open)
        for r in recession_spells(monthly).orderBy("state_abbr", "first_month").collect()
    ]
    expected = [(c, a, z, top, rise, z - a + 1, z == 47) for c in sorted(paths) for a, z, top, rise in spells_by_hand(paths[c])]
    assert found == expected and {"STEP", "OPEN", "TWICE", "EDGE"} <= {f[0] for f in found} and "NONE" not in {f[0] for f in found}


def test_sources_are_compared_where_both_have_the_year(spark):
    def quarters(code, measure, year, values):
        return [(code, measure, dt.date(year, 3 * q + 1, 1), v) for q, v in enumerate(values)]
    observations = [
        ("AV1", "RGSP", dt.date(2005, 1, 1), 100.0), ("AV1", "RGSP", dt.date(2005, 6, 1), None), *quarters("AV1", "RQGSP", 2005, [80.0, 90.0, 100.0, 110.0]),
        ("AV1", "RQGSP", dt.date(2005, 2, 1), 100.0), ("AV1", "RQGSP", dt.date(2005, 3, 1), None),
        ("AV1", "RGSP", dt.date(2006, 1, 1), 100.0), *quarters("AV1", "RQGSP", 2006, [80.0, None, 100.0, 110.0]),
        ("BO1", "RGSP", dt.date(2005, 1, 1), 0.0), *quarters("BO1", "RQGSP", 2005, [1.0] * 4),
        *quarters("AV1", "OPCI", 2005, [50.0] * 4), *quarters("AV1", "OTOT", 2005, [0.1] * 4), ("AV1", "POP", dt.date(2005, 1, 1), 2.0),
        *quarters("BO1", "OPCI", 2005, [50.0] * 4), *quarters("BO1", "OTOT", 2005, [0.1] * 4), ("BO1", "POP", dt.date(2005, 1, 1), 0.0),
    ]
    areas = areas_of(spark, "AV1", "BO1")
    src = SeriesSet(spark.createDataFrame(observations, "code string, measure string, date date, value double"), areas)
    reports = spark.createDataFrame([("AV1", 2006, 60.0), ("BO1", 2006, 60.0), ("TT", 2006, 1.0)], "state_abbr string, year int, rate double")
    book = [("AV1", 2006, f"Q{q}", 66.0) for q in range(1, 5)] + [("BO1", 2006, f"Q{q}", 66.0) for q in range(1, 4)]
    workbook = spark.createDataFrame(book, "state_abbr string, year int, quarter string, homeownership_rate_pct double")
    found = reconcile_sources(src, reports, workbook, areas.where("kind = 'area'"), 2001, 2025)
    assert rows(found) == [
        ("gdp", "AV1", 2005, 100.0, 100.0, 1.0), ("gdp", "BO1", 2005, 0.0, 1.0, None),
        ("income", "AV1", 2005, 50.0, 50.0, 1.0), ("ownership", "AV1", 2006, 60.0, 66.0, 1.1),
    ]
