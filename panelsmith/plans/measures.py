"""Per-capita panels: population, real output and personal income."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.config import PanelWindow
from panelsmith.operators.annual import (
    annual_last, annual_to_quarters, forward_fill, join_annual, per_capita, with_year_quarter,
)
from panelsmith.operators.combine import overlay_preferred, splice_sources
from panelsmith.plans.finalize import finalize_panel
from panelsmith.sources.series import load_entity_series, target_areas

# Population is landed in thousands of persons; totals in millions.
POPULATION_SCALE = 1000.0
MILLIONS = 1e6


def entities(areas: DataFrame) -> DataFrame:
    """Target entities as ``state_abbr``, ``state``."""
    return target_areas(areas).select(
        F.col("code").alias("state_abbr"), F.col("name").alias("state")
    )


@dataclass
class SeriesSet:
    """The loaded observations of all series, and the entity dimension."""

    observations: DataFrame  # output of fallback_series or fallback_source
    areas: DataFrame

    def load(self, measure: str) -> DataFrame:
        return load_entity_series(self.observations, self.areas, measure)


def population_panel(src: SeriesSet, measure: str = "POP") -> DataFrame:
    """Annual persons per entity and observed year: the latest non-null value
    of the year, else carried forward from the nearest earlier year."""
    annual = forward_fill(annual_last(src.load(measure)), "state_abbr", "year")
    return annual.select(
        "state_abbr", F.col("year").cast("int").alias("year"),
        (F.col("value") * F.lit(POPULATION_SCALE)).alias("population"),
    )


def quarterly_with_population(src: SeriesSet, measure: str, population: DataFrame) -> DataFrame:
    rows = with_year_quarter(src.load(measure)).select(
        "state_abbr", "year", "quarter", "value", "date"
    )
    return join_annual(rows, population, ["state_abbr"], "population")


def splice_output(
    src: SeriesSet, window: PanelWindow, annual: str = "RGSP", quarterly: str = "RQGSP",
    annual_start: int | None = None,
) -> DataFrame:
    """Annual output copied to quarters before the cutover, native quarterly
    output from it on; the quarterly row wins a shared quarter."""
    first = window.start_year if annual_start is None else annual_start
    q = with_year_quarter(src.load(quarterly)).select("state_abbr", "year", "quarter", "value", "date")
    a = (
        src.load(annual)
        .withColumn("year", F.year("date"))
        .where(F.col("year").between(first, window.cutover - 1))
        .transform(annual_to_quarters)
        .select("state_abbr", "year", "quarter", "value", "date")
    )
    return splice_sources(
        a, q.where(F.col("year") >= window.cutover), ["state_abbr", "year", "quarter"],
        "annual", "quarterly",
    )


def gdp_per_capita_panel(src: SeriesSet, window: PanelWindow) -> DataFrame:
    """Quarterly real output per person, backfilled from annual output before
    the cutover year when the window asks for it."""
    if window.backfill:
        output = splice_output(src, window)
    else:
        output = with_year_quarter(src.load("RQGSP")).select(
            "state_abbr", "year", "quarter", "value", "date"
        )
    pop = population_panel(src)
    joined = join_annual(output, pop, ["state_abbr"], "population").select(
        "state_abbr", "year", "quarter", "date",
        per_capita("value", "population", MILLIONS).alias("real_gdp_per_capita"),
        F.col("value").alias("real_gdp_millions_chained_2017_dollars"),
        "population",
    )
    return finalize_panel(
        joined, entities(src.areas), window, "Q",
        ["real_gdp_per_capita", "real_gdp_millions_chained_2017_dollars", "population"],
        order=["date"],
    )


def route_source(
    src: SeriesSet, window: PanelWindow, preferred: str = "OPCI",
    threshold: int = 4, switch_year: int = 2010,
) -> DataFrame:
    """Per target entity, how income per person is obtained.

    ``hybrid``: a usable published series and a window starting before the
    switch year; ``direct``: a usable published series otherwise;
    ``computed``: no usable published series.  ``n_preferred`` counts the
    published rows, null values included.
    """
    counts = src.load(preferred).groupBy("state_abbr").agg(F.count(F.lit(1)).alias("n_preferred"))
    n = F.coalesce(F.col("n_preferred"), F.lit(0)).cast("long")
    method = (
        F.when((n >= threshold) & F.lit(window.start_year < switch_year), F.lit("hybrid"))
        .when(n >= threshold, F.lit("direct"))
        .otherwise(F.lit("computed"))
    )
    return entities(src.areas).select("state_abbr").join(counts, "state_abbr", "left").select(
        "state_abbr", n.alias("n_preferred"), method.alias("method")
    )


def computed_income(src: SeriesSet, total: str = "OTOT") -> DataFrame:
    """Income per person from totals (millions) and population."""
    pop = population_panel(src)
    return quarterly_with_population(src, total, pop).select(
        "state_abbr", "year", "quarter", "date",
        per_capita("value", "population", MILLIONS).alias("value"),
    )


def published_income(src: SeriesSet, preferred: str = "OPCI") -> DataFrame:
    return with_year_quarter(src.load(preferred)).select(
        "state_abbr", "year", "quarter", "date", "value"
    )


def income_per_capita_panel(
    src: SeriesSet, window: PanelWindow, routes: DataFrame | None = None
) -> DataFrame:
    """Quarterly personal income per person: published, computed or a blend,
    chosen per entity by :func:`route_source`."""
    routes = route_source(src, window) if routes is None else routes
    keys = ["state_abbr", "year", "quarter"]
    computed = computed_income(src)
    published = published_income(src)
    by = routes.select("state_abbr", "method")
    comp_rows = computed.join(by.where(F.col("method") == "computed"), "state_abbr", "left_semi")
    direct_rows = published.join(by.where(F.col("method") == "direct"), "state_abbr", "left_semi")
    hybrid_rows = overlay_preferred(
        computed.join(by.where(F.col("method") == "hybrid"), "state_abbr", "left_semi"),
        published.drop("date"), keys,
    )
    rows = comp_rows.unionByName(direct_rows).unionByName(hybrid_rows).withColumnRenamed(
        "value", "personal_income_per_capita"
    )
    return finalize_panel(
        rows, entities(src.areas), window, "Q", ["personal_income_per_capita"], order=["date"]
    )


def method_counts(routes: DataFrame) -> DataFrame:
    """Number of entities per income method."""
    return routes.groupBy("method").agg(F.count(F.lit(1)).alias("areas"))
