"""Panel operators on small hand-made inputs: grid, interpolation, annual
values, per-capita, overlays, quarterly means and keep-last dedupe."""

from __future__ import annotations

import datetime as dt

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelsmith.operators import annual as A
from panelsmith.operators import grid as G
from panelsmith.operators.combine import dedupe_keep_last, overlay_preferred
from panelsmith.operators.resample import quarterly_mean
from panelsmith.plans.unemployment import quarterly_rate_panel

from conftest import rows


def test_interpolate_inside_fills_between_known_months_only(spark):
    vals = [None, 4.0, None, None, 7.0, None]
    grid = spark.createDataFrame(
        [("A", 2001, m + 1, v) for m, v in enumerate(vals)], "state_abbr string, year int, month int, value double"
    )
    got = G.interpolate_inside(grid).orderBy("month").select("value").collect()
    assert [r[0] for r in got] == [None, 4.0, 5.0, 6.0, 7.0, None]


def test_complete_grid_covers_every_entity_and_month(spark):
    ents = spark.createDataFrame([("A",), ("B",)], "state_abbr string")
    obs = spark.createDataFrame(
        [("A", dt.date(2000, 12, 1), 1.0), ("A", dt.date(2001, 2, 1), 2.0), ("A", dt.date(2003, 1, 1), 3.0)],
        "state_abbr string, date date, value double",
    )
    g = G.complete_grid(ents, obs, 2001, 2002)
    assert g.count() == 2 * 24
    known = [tuple(r) for r in g.where(F.col("value").isNotNull()).collect()]
    # Observations outside the window are not used.
    assert known == [("A", 2001, 2, 2.0)]


def test_complete_grid_joins_entities_not_cells(spark):
    ents = spark.createDataFrame([("A",), ("B",)], "state_abbr string")
    obs = spark.createDataFrame(
        [("A", dt.date(2001, 1, 1), 1.0), ("A", dt.date(2001, 12, 9), 2.0), ("A", dt.date(2001, 12, 1), 3.0)],
        "state_abbr string, date date, value double",
    )
    g = G.complete_grid(ents, obs, 2001, 2001)
    assert rows(g.where(F.col("value").isNotNull())) == [("A", 2001, 1, 1.0), ("A", 2001, 12, 2.0)]
    assert rows(g.groupBy("state_abbr").agg(F.count_distinct("month"), F.count("*"))) == [("A", 12, 12), ("B", 12, 12)]
    joins = [line for line in g._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Join " in line]
    assert len(joins) == 1 and " AND " not in joins[0]


def test_audit_and_unfilled_gaps(spark):
    grid = spark.createDataFrame(
        [("A", 2001, 1, None), ("A", 2001, 2, 1.0), ("A", 2001, 3, None), ("A", 2001, 4, 3.0),
         ("B", 2001, 1, None), ("B", 2001, 2, None), ("B", 2001, 3, None), ("B", 2001, 4, None)],
        "state_abbr string, year int, month int, value double",
    )
    filled = G.interpolate_inside(grid)
    audit = {r["state_abbr"]: tuple(r)[1:] for r in G.imputation_audit(grid, filled).collect()}
    assert audit == {"A": (1, 1, "2001-03"), "B": (0, 4, None)}
    gaps = [tuple(r) for r in G.unfilled_gaps(filled, n=3).collect()]
    assert gaps == [("A", 2001, 1), ("B", 2001, 1), ("B", 2001, 2)]


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.floats(0, 30, allow_nan=False)), min_size=1, max_size=30))
def test_interpolation_matches_pandas_and_ignores_partitioning(spark, values):
    grid = spark.createDataFrame(
        [("A", 2001 + i // 12, i % 12 + 1, v) for i, v in enumerate(values)],
        "state_abbr string, year int, month int, value double",
    )
    one = [r[0] for r in G.interpolate_inside(grid).orderBy("year", "month").select("value").collect()]
    many = [r[0] for r in G.interpolate_inside(grid.repartition(7)).orderBy("year", "month").select("value").collect()]
    want = pd.Series(values, dtype="float64").interpolate(method="linear", limit_area="inside")
    for a, b, w in zip(one, many, want):
        assert (a is None and pd.isna(w)) or abs(a - w) <= 1e-9 * max(1.0, abs(w))
        assert a == b


def test_annual_last_forward_fill_and_join(spark):
    obs = spark.createDataFrame(
        [("A", dt.date(2001, 1, 1), 10.0), ("A", dt.date(2001, 7, 1), None),
         ("A", dt.date(2002, 1, 1), None), ("B", dt.date(2001, 1, 1), None),
         ("B", dt.date(2002, 1, 1), 5.0)],
        "state_abbr string, date date, value double",
    )
    last = A.annual_last(obs)
    assert rows(last) == [("A", 2001, 10.0), ("A", 2002, None), ("B", 2001, None), ("B", 2002, 5.0)]
    filled = A.forward_fill(last, "state_abbr", "year")
    assert rows(filled) == [("A", 2001, 10.0), ("A", 2002, 10.0), ("B", 2001, None), ("B", 2002, 5.0)]
    quarters = spark.createDataFrame(
        [("A", 2002, 1, 30.0), ("A", 2003, 1, 40.0)], "state_abbr string, year int, quarter int, value double"
    )
    joined = A.join_annual(quarters, filled.withColumnRenamed("value", "population"), ["state_abbr"], "population")
    got = {(r["year"], r["quarter"]): r["population"] for r in joined.collect()}
    # 2002 joins the carried value; 2003 has no row and joins null.
    assert got == {(2002, 1): 10.0, (2003, 1): None}


def test_per_capita_guards_zero_and_null(spark):
    df = spark.createDataFrame([(150000.0, 3_000_000.0), (1.0, 0.0), (None, 5.0), (2.0, None)],
                               "value double, population double")
    got = [r[0] for r in df.select(A.per_capita()).collect()]
    assert got == [50000.0, None, None, None]


def test_overlay_keeps_computed_periods(spark):
    computed = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 20.0)], "k string, q int, value double")
    published = spark.createDataFrame([("A", 2, 21.0), ("A", 3, 31.0)], "k string, q int, value double")
    got = rows(overlay_preferred(computed, published, ["k", "q"]))
    assert got == [("A", 1, 10.0), ("A", 2, 21.0)]


def test_quarterly_mean_of_complete_quarters(spark):
    monthly = spark.createDataFrame(
        [("S", "A", 2001, m, dt.date(2001, m, 28), v, 0.5) for m, v in zip(range(1, 6), [4.0, 4.1, 4.3, 5.0, 5.0])],
        "state string, state_abbr string, year int, month int, date date, "
        "unemployment_rate double, margin_of_error double",
    )
    got = [tuple(r) for r in quarterly_rate_panel(monthly).collect()]
    assert got == [("S", "A", 2001, 1, dt.date(2001, 3, 31), 4.1333, 0.5)]
    means = quarterly_mean(monthly.withColumn("quarter", F.lit(1)), ["state_abbr"], ["unemployment_rate"])
    assert means.select("months").first()[0] == 5


def test_dedupe_keep_last_keeps_null_values_and_null_keys(spark):
    df = spark.createDataFrame(
        [("A", None, 1, 1.0), ("A", None, 2, None), ("A", "d", 3, 3.0), ("A", "d", 1, 9.0)],
        "k string, d string, line int, v double",
    )
    got = rows(dedupe_keep_last(df, ["k", "d"], ["line"]))
    assert got == [("A", "d", 3, 3.0), ("A", None, 2, None)]
