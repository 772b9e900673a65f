"""Every job with a plain SQL statement of its result is compared with that
statement, run by DuckDB over the same sample tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd
import pytest

from panelsmith.plans import queries as jobs
from panelsmith.plans.reference_sql import REFERENCE_SQL

TABLES = ("areas", "measures", "series_obs", "series_docs", "report_lines", "sheet_rows", "panel_lines")
# Jobs whose function name differs from the job name.
FUNCTION = {"write_panel_csv": "write_panel_csv_roundtrip"}
SCALE = "sf0.001"


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, SCALE)


@pytest.fixture(scope="module")
def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    yield con
    con.close()


def _plain(v):
    if v is None or v is pd.NaT or v is pd.NA or (isinstance(v, float) and math.isnan(v)):
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_plain(x) for x in v)
    if isinstance(v, (pd.Timestamp, dt.date)):
        # Dates arrive as dates from Spark and as timestamps from pandas.
        return str(pd.Timestamp(v))
    return v


def _key(v):
    return (v is None, str(type(v)), v if v is not None else 0)


def _close(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1e-9 * max(1.0, abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_sql(spark, duck, tables_dir, name):
    df = getattr(jobs, FUNCTION.get(name, name))(spark, tables_dir)
    got_rows = [tuple(_plain(x) for x in r) for r in df.collect()]
    want_df = duck.execute(REFERENCE_SQL[name]).df()
    assert list(want_df.columns) == df.columns
    want_rows = [tuple(_plain(x) for x in r) for r in want_df.itertuples(index=False)]
    got_rows.sort(key=lambda t: tuple(_key(x) for x in t))
    want_rows.sort(key=lambda t: tuple(_key(x) for x in t))
    assert len(got_rows) == len(want_rows)
    bad = [(g, w) for g, w in zip(got_rows, want_rows) if not _close(g, w)]
    assert not bad, bad[:5]
