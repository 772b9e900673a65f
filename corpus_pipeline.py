"""Clean a document corpus and encode it for training, stage by stage.

Each stage takes all documents that the one before it kept.  Its result is
written as Parquet to the cluster's shared work folder, so a stage can be rerun
alone.  Documents have an integer ``doc_id``, which is unique and never null;
text and all other columns may be null and pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm import quality
from panelsmith.llm.decontamination import find_contamination
from panelsmith.llm.exact_dedup import exact_duplicates
from panelsmith.llm.labelled import held_out, labelled_texts
from panelsmith.llm.near_dedup import near_duplicates
from panelsmith.llm.storage import stored
from panelsmith.llm.token_counts import read_definition
from panelsmith.llm.tree_encoding import encode_and_decode
from panelsmith.sources.tables import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    return docs.join(dropped.select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier scores under 0.5.

    It reads their text and ``n_chars``, and learns from the table ``labels``;
    without labels all documents stay.
    """
    metadata = quality.METADATA
    sample = labelled_texts(docs, read_table(spark, sf_dir, "labels"), "quality", ~held_out("doc_id", 3, 1), quality.TRAINING_TEXTS, ["text", *metadata])
    return quality.score_quality(docs, quality.train(sample, metadata), metadata).where("quality_score >= 0.5").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of each group of documents whose texts are equal but for white space."""
    return _without(docs, exact_duplicates(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share ten words in a row, or a whole shorter item, with the table ``benchmark``."""
    return _without(docs, find_contamination(docs, read_table(spark, sf_dir, "benchmark")).where("contaminated"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text by its token ids, their number and the text they decode to."""
    coded = encode_and_decode(docs, read_definition())
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long")).drop("text")


STAGES = [
    ("quality", keep_good_quality),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark copies", drop_benchmark_copies),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents`` under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
