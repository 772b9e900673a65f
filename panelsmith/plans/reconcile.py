"""Compare the sources of a spliced panel in the years that two of them cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.periods import quarter_from_label
from panelsmith.operators.annual import annual_last, per_capita, with_year_quarter
from panelsmith.plans.measures import MILLIONS, SeriesSet, population_panel

KEYS = ["state_abbr", "year"]


def mean_of_quarters(rows: DataFrame, order: str) -> DataFrame:
    """Mean ``value`` of an entity's year, null unless all four quarters have one.

    The last non-null value by ``order`` counts for a quarter.
    """
    known = F.col("value").isNotNull()
    quarters = [f"_q{q}" for q in range(1, 5)]
    wide = rows.groupBy(*KEYS).agg(
        *[F.max_by("value", F.when(known & (F.col("quarter") == q), F.col(order))).alias(name) for q, name in enumerate(quarters, 1)]
    )
    return wide.select(*KEYS, (sum((F.col(q) for q in quarters[1:]), F.col(quarters[0])) / 4).alias("value"))


def reconcile_sources(
    src: SeriesSet, report_values: DataFrame, workbook: DataFrame, targets: DataFrame, first_year: int, last_year: int,
) -> DataFrame:
    """One row per pair of sources, target entity and year for which both have a value.

    Pairs: annual and quarterly output; published and computed income per person; the homeownership rates of
    reports and workbook.  ``ratio`` is the second value over the first, null if that is 0.
    """
    def quarterly(measure: str) -> DataFrame:
        return mean_of_quarters(with_year_quarter(src.load(measure)), "date")

    computed = quarterly("OTOT").join(population_panel(src), KEYS).select(*KEYS, per_capita("value", "population", MILLIONS).alias("value"))
    rates = workbook.select(
        *KEYS, quarter_from_label("quarter").alias("quarter"), F.col("homeownership_rate_pct").alias("value")
    )
    pairs = {
        "gdp": (annual_last(src.load("RGSP")), quarterly("RQGSP")),
        "income": (quarterly("OPCI"), computed),
        "ownership": (report_values.withColumnRenamed("rate", "value"), mean_of_quarters(rates, "quarter")),
    }
    sides = [
        side.select(F.lit(pair).alias("pair"), *KEYS, F.lit(k).alias("_side"), "value")
        for pair, both in pairs.items() for k, side in enumerate(both)
    ]
    rows = sides[0]
    for side in sides[1:]:
        rows = rows.unionByName(side)
    value = [F.max(F.when(F.col("_side") == k, F.col("value"))) for k in (0, 1)]
    first, second = F.col("first_value"), F.col("second_value")
    return (
        rows.where(F.col("year").between(first_year, last_year) & F.col("value").isNotNull())
        .join(targets.select(F.col("code").alias("state_abbr")), "state_abbr", "left_semi")
        .groupBy("pair", *KEYS).agg(value[0].alias("first_value"), value[1].alias("second_value"))
        .where(first.isNotNull() & second.isNotNull())
        .withColumn("ratio", F.when(first != 0, second / first))
    )
