"""Entity resolution: names and codes to the entity dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelsmith.functions.text import normalize_name, normalize_report_label, unicode_trim

# Alias prefixes of names that reports cut short, with the full name each
# stands for (normalized: lower case, single spaces).
DEFAULT_ALIASES = {"district of colu": "district of columbia"}
# Report labels match a name by its first this many characters.
PREFIX_CHARS = 12


def unique_names(areas: DataFrame, key) -> DataFrame:
    """One row per name key: the code and name of the smallest ``area_id``."""
    return (
        areas.withColumn("_key", key)
        .groupBy("_key")
        .agg(F.min_by(F.struct("code", "name"), "area_id").alias("_a"))
        .select("_key", F.col("_a.code").alias("code"), F.col("_a.name").alias("name"))
    )


def resolve_names_exact(labels: DataFrame, areas: DataFrame, label_key) -> DataFrame:
    """Join ``labels`` to area codes where ``label_key`` equals a name key
    (trimmed, collapsed, lower-cased, dots kept).  Unmatched rows drop."""
    names = unique_names(areas, normalize_name("name"))
    return labels.withColumn("_key", label_key).join(names, "_key").drop("_key")


def resolve_names_prefix(
    norms: DataFrame, areas: DataFrame, aliases: dict[str, str] | None = None,
    prefix_chars: int = PREFIX_CHARS,
) -> DataFrame:
    """Resolve normalized report labels (column ``norm``) to area codes.

    Tier 1: the label starts with an alias of a name.  Tier 2: it equals a
    name.  Tier 3: it starts with the first ``prefix_chars`` characters of a
    name.  The lowest tier wins, then the smallest ``area_id``.  Names are
    normalized like labels and matched against every area.

    Prefix tests are equi-joins: each label is expanded to its prefixes of
    the lengths in use (at most ``prefix_chars`` plus the alias lengths), and
    each name side is first reduced to one area per key, so a label meets at
    most one candidate per prefix length.
    """
    aliases = DEFAULT_ALIASES if aliases is None else aliases
    named = areas.select("area_id", "code", normalize_report_label("name").alias("_n"))

    def best(key_col, tier: int) -> DataFrame:
        return (
            named.withColumn("_key", key_col)
            .groupBy("_key")
            .agg(F.min_by(F.struct("area_id", "code"), "area_id").alias("_a"))
            .select("_key", F.lit(tier).alias("tier"), "_a.area_id", "_a.code")
        )

    cands = [
        best(F.col("_n"), 2).withColumn("_len", F.lit(None).cast("int")),
        best(F.substring("_n", 1, prefix_chars), 3).withColumn("_len", F.length("_key")),
    ]
    if aliases:
        alias_df = areas.sparkSession.createDataFrame(
            list(aliases.items()), "alias string, full string"
        )
        a = (
            named.join(F.broadcast(alias_df), named["_n"] == alias_df["full"])
            .groupBy(F.col("alias").alias("_key"))
            .agg(F.min_by(F.struct("area_id", "code"), "area_id").alias("_a"))
            .select("_key", F.lit(1).alias("tier"), "_a.area_id", "_a.code")
            .withColumn("_len", F.length("_key"))
        )
        cands.append(a)
    lengths = sorted(set(range(1, prefix_chars + 1)) | {len(k) for k in aliases})
    labels = norms.select("norm").distinct()
    exact = labels.join(cands[0].drop("_len"), labels["norm"] == cands[0]["_key"]).drop("_key")
    prefixed = labels.select(
        "norm", F.explode(F.array(*[F.lit(n) for n in lengths])).alias("_len")
    ).where(F.length("norm") >= F.col("_len")).withColumn(
        "_key", F.expr("substring(norm, 1, _len)")
    )
    by_prefix = [prefixed.join(c, ["_key", "_len"]).drop("_key", "_len") for c in cands[1:]]
    matches = exact
    for m in by_prefix:
        matches = matches.unionByName(m)
    return matches.groupBy("norm").agg(
        F.min_by(F.struct("code", "tier"), F.struct("tier", "area_id")).alias("_m")
    ).select("norm", F.col("_m.code").alias("state_abbr"), F.col("_m.tier").alias("tier"))


def canonical_code(c) -> F.Column:
    """Entity code as written, trimmed of Unicode white space and upper-cased."""
    return F.upper(unicode_trim(c))
