"""What the sources of a build fail to give, known before the build starts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.plans.failures import fail_if_any

REPORT_YEARS = tuple(range(2001, 2006))


class IncompleteSourcesError(ValueError):
    """A strict build would stop on what its sources lack."""


def source_gaps(
    targets: DataFrame, measures: DataFrame, observations: DataFrame, report_values: DataFrame, reference: DataFrame,
    years: tuple[int, ...] = REPORT_YEARS, optional: tuple[str, ...] = ("OPCI",),
) -> DataFrame:
    """One row per source and target entity without a row there; a row with a null value counts as given.

    Sources are the series of every measure that isn't ``optional``, the report of each year, and the error
    reference.  A gap is an ``error`` in any report, in the unemployment rate, and in a series that no target has,
    since a strict build stops there; else it is a ``warning``.
    """
    codes = targets.select(F.col("code").alias("state_abbr")).distinct()
    series = F.concat(F.lit("series "), "measure")
    given = (
        observations.select(series.alias("source"), F.col("code").alias("state_abbr"))
        .unionByName(report_values.select(F.concat(F.lit("report "), F.col("year").cast("string")).alias("source"), "state_abbr"))
        .unionByName(reference.select(F.lit("error_reference").alias("source"), "state_abbr"))
        .distinct()
    )
    # The sources are a short fixed list, so each entity carries it as one array.
    names = measures.where(~F.col("measure").isin(*optional)).select(F.collect_set(series)).scalar()
    others = F.array(*[F.lit(f"report {y}") for y in years], F.lit("error_reference"))
    wanted = codes.select("state_abbr", F.explode(F.concat(names, others)).alias("source"))
    matched = wanted.join(given.withColumn("given", F.lit(True)), ["source", "state_abbr"], "left")
    used = matched.groupBy("source").agg(F.count("given").alias("entities"))
    stops = F.col("source").startswith("report ") | (F.col("source") == "series UR") | (
        F.col("source").startswith("series ") & (F.col("entities") == 0)
    )
    return matched.where(F.col("given").isNull()).join(used, "source").select(
        "source", "state_abbr", F.when(stops, F.lit("error")).otherwise(F.lit("warning")).alias("severity")
    )


def require_sources(gaps: DataFrame) -> None:
    """Fail if any gap would stop a strict build."""
    fail_if_any(gaps.where(F.col("severity") == "error"), "source-errors", IncompleteSourcesError, "sources lack target areas")
