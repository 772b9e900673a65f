"""Worksheet rows: typed cells in row order, block layouts and value pairs.

Workbooks are landed as one row per sheet row: ``book``, ``sheet``,
``row_no`` and ``cells`` (``ARRAY<STRUCT<s STRING, n DOUBLE>>``, text in
``s``, number in ``n``), formulas already replaced by their stored results.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.text import interval_half_width, normalize_sheet_label, unicode_trim
from panelsmith.operators.entities import canonical_code, resolve_names_exact, unique_names
from panelsmith.operators.scan import carry_last

QUARTER_PAIRS = ((1, 1, 2), (2, 3, 4), (3, 5, 6), (4, 7, 8))


def cell_text(i: int) -> Column:
    return F.get("cells", i)["s"]


def cell_number(i: int) -> Column:
    return F.get("cells", i)["n"]


def books(sheet_rows: DataFrame, prefix: str) -> DataFrame:
    return sheet_rows.where(F.col("book").startswith(prefix))


def _cell_empty(i: int) -> Column:
    s, n = cell_text(i), cell_number(i)
    return (s.isNull() | (unicode_trim(s) == "")) & n.isNull()


def _inline_header_year() -> Column:
    c0, c1 = cell_text(0), cell_text(1)
    is_head = (c0 == "State") & c1.contains("Quarter") & c1.rlike("20[0-9]{2}")
    return F.when(is_head, F.regexp_extract(c1, "(20[0-9]{2})", 1).cast("int"))


def _subheader_year() -> Column:
    n1, n3, n5, n7 = (cell_number(i) for i in (1, 3, 5, 7))
    ok = (
        _cell_empty(0) & n1.isNotNull() & (n1 == n3) & (n1 == n5) & (n1 == n7)
        & (n1 == F.floor(n1)) & n1.between(2000, 2030)
    )
    return F.when(ok, n1.cast("int"))


def _tag_blocks(rows: DataFrame, header_year: Column, closes: Column, layout: str) -> DataFrame:
    """Rows with four dots in cell 0 that lie inside a block, with its year.

    A block opens at the first header after a closing row (later headers in
    an open block are ignored) and lasts until the next closing row.
    """
    marked = rows.select(
        "book", "row_no", "cells",
        header_year.alias("_hyear"),
        F.when(closes, F.col("row_no")).alias("_close"),
        cell_text(0).contains("....").alias("_data"),
    ).where(F.col("_hyear").isNotNull() | F.col("_close").isNotNull() | F.col("_data"))
    seg = carry_last(marked, ["book"], "row_no", {"_seg": "_close"}).withColumn(
        "_seg", F.coalesce("_seg", F.lit(-1))
    )
    opens = (
        seg.where(F.col("_hyear").isNotNull())
        .groupBy("book", "_seg")
        .agg(F.min(F.struct("row_no", "_hyear")).alias("_open"))
    )
    data = seg.where(F.col("_data") & F.col("_hyear").isNull())
    return (
        data.join(opens, ["book", "_seg"])
        .where(F.col("_open.row_no") < F.col("row_no"))
        .select(
            "book", "row_no", F.col("_open._hyear").alias("year"), F.lit(layout).alias("layout"),
            "cells",
        )
    )


def blocks_inline_header(sheet_rows: DataFrame, prefix: str = "ownership") -> DataFrame:
    """Entity rows of inline-header blocks (``State | First Quarter 2021``),
    tagged with the block's year; a row starting ``Table 3`` closes a block."""
    rows = books(sheet_rows, prefix)
    return _tag_blocks(rows, _inline_header_year(), cell_text(0).startswith("Table 3"), "inline")


def blocks_subheader(sheet_rows: DataFrame, prefix: str = "ownership") -> DataFrame:
    """Entity rows of sub-header blocks (an empty first cell and the same
    year in cells 1, 3, 5 and 7), tagged with the year; a row starting
    ``Table 3`` or a ``State`` header closes a block."""
    rows = books(sheet_rows, prefix)
    c0 = cell_text(0)
    closes = c0.startswith("Table 3") | (c0 == "State")
    return _tag_blocks(rows, _subheader_year(), closes, "sub")


def unpivot_value_pairs(tagged: DataFrame) -> DataFrame:
    """One row per quarter from cell pairs (1,2), (3,4), (5,6), (7,8).

    No number in the rate cell means no row; no number in the margin cell
    gives a null margin.  A generator, with no shuffle.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(q).alias("quarter"),
                cell_number(r).alias("rate"),
                cell_number(m).alias("margin"),
            )
            for q, r, m in QUARTER_PAIRS
        ]
    )
    return (
        tagged.select(
            "book", "row_no", "layout", cell_text(0).alias("label"), "year",
            F.inline(pairs),
        )
        .where(F.col("rate").isNotNull())
    )


def tagged_rows(sheet_rows: DataFrame, prefix: str = "ownership") -> DataFrame:
    return blocks_inline_header(sheet_rows, prefix).unionByName(blocks_subheader(sheet_rows, prefix))


def resolve_sheet_labels(sheet_rows: DataFrame, areas: DataFrame, prefix: str = "ownership") -> DataFrame:
    """Distinct entity-row labels resolved by exact normalized name."""
    labels = (
        books(sheet_rows, prefix)
        .select(cell_text(0).alias("label"))
        .where(F.col("label").contains("...."))
        .distinct()
    )
    return resolve_names_exact(labels, areas, normalize_sheet_label("label")).select(
        "label", F.col("code").alias("state_abbr"), F.col("name").alias("state")
    )


def entity_allow_list(sheet_rows: DataFrame, areas: DataFrame, prefix: str = "target_areas") -> DataFrame:
    """Distinct known codes from the first column of the allow-list books,
    trimmed and upper-cased, with their names."""
    cand = (
        books(sheet_rows, prefix)
        .select(canonical_code(cell_text(0)).alias("state_abbr"))
        .where(F.col("state_abbr").isNotNull() & (F.col("state_abbr") != ""))
        .distinct()
    )
    return cand.join(
        areas.select(F.col("code").alias("state_abbr"), F.col("name").alias("state")), "state_abbr"
    )


class EmptyAllowListError(ValueError):
    """The allow-list books name no known entity."""


def require_allow_list(allowed: DataFrame) -> None:
    if not allowed.limit(1).collect():
        raise EmptyAllowListError("the allow-list names no known entity")


def tidy_workbook(sheet_rows: DataFrame, areas: DataFrame, allowed: DataFrame | None = None) -> DataFrame:
    """Long, deduplicated quarterly rows of the allowed entities.

    Per entity, year and quarter one row survives: sub-header rows beat
    inline-header rows, then the later row wins.
    """
    vals = unpivot_value_pairs(tagged_rows(sheet_rows))
    names = resolve_names_exact(
        vals.select("label").distinct(), areas, normalize_sheet_label("label")
    ).select("label", F.col("code").alias("state_abbr"), F.col("name").alias("state_name"))
    allowed = entity_allow_list(sheet_rows, areas) if allowed is None else allowed
    rows = vals.join(names, "label").join(allowed.select("state_abbr"), "state_abbr", "left_semi")
    rank = F.when(F.col("layout") == "sub", 1).otherwise(0)
    best = (
        rows.groupBy("state_abbr", "year", "quarter")
        .agg(
            F.max_by(
                F.struct("state_name", "rate", "margin"), F.struct(rank, F.col("row_no"), F.col("book"))
            ).alias("_b")
        )
    )
    return best.select(
        "state_abbr", F.col("_b.state_name").alias("state_name"), F.col("year").cast("int").alias("year"),
        F.concat(F.lit("Q"), F.col("quarter").cast("string")).alias("quarter"),
        F.col("_b.rate").alias("homeownership_rate_pct"),
        F.col("_b.margin").alias("margin_of_error"),
    )


def interval_widths(sheet_rows: DataFrame, prefix: str = "rate_errors") -> DataFrame:
    """Half width of the interval text in cell 2 of each error-book row."""
    return (
        books(sheet_rows, prefix)
        .where((F.col("row_no") >= 2) & cell_text(2).isNotNull())
        .select(
            "row_no", "book", cell_text(2).alias("interval_text"),
            interval_half_width(cell_text(2)).alias("half_width"),
        )
    )


def error_reference(sheet_rows: DataFrame, areas: DataFrame, prefix: str = "rate_errors") -> DataFrame:
    """One reference rate and 90 percent margin per entity.

    Rows whose first cell is exactly an entity name (shared names go to the
    smallest ``area_id``); rows without a non-zero rate or a readable
    interval are dropped; the last row wins.
    """
    names = unique_names(areas, F.col("name")).select(
        F.col("_key").alias("_name"), F.col("code").alias("state_abbr")
    )
    rows = books(sheet_rows, prefix).where(F.col("row_no") >= 2).select(
        "book", "row_no", cell_text(0).alias("_name"),
        cell_number(1).alias("ref_rate"),
        interval_half_width(cell_text(2)).alias("ref_moe"),
    )
    kept = rows.where(
        F.col("ref_rate").isNotNull() & (F.col("ref_rate") != 0) & F.col("ref_moe").isNotNull()
    ).join(names, "_name")
    return kept.groupBy("state_abbr").agg(
        F.max_by(F.struct("ref_rate", "ref_moe"), F.struct("row_no", "book")).alias("_r")
    ).select("state_abbr", "_r.ref_rate", "_r.ref_moe")
