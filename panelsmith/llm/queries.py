"""Corpus jobs over a folder of tables: each applies one operator to all documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelsmith.llm import language, quality, toxicity
from panelsmith.llm.decontamination import find_contamination
from panelsmith.llm.exact_dedup import exact_duplicates
from panelsmith.llm.labelled import held_out, labelled_texts
from panelsmith.llm.mixing import mix_sources, shuffled_queues, sized_documents, source_targets
from panelsmith.llm.near_dedup import near_duplicates
from panelsmith.llm.personal_data import find_personal_data
from panelsmith.llm.phrases import best_phrases, phrase_counts, scored_phrases, suffix_fragments
from panelsmith.llm.sharding import shuffled_shards
from panelsmith.llm.storage import stored
from panelsmith.llm.token_alignment import align_tokens, read_tokenizers, with_link_counts
from panelsmith.llm.token_counts import count_tokens, read_definition
from panelsmith.llm.tree_encoding import encode_and_decode
from panelsmith.sources.tables import read_table


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Deal all documents to 16 shards in random order, their row counts at most one apart."""
    text = F.coalesce("text", F.lit(""))
    return shuffled_shards(read_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def exact_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, which one of its group of equal texts stays."""
    return exact_duplicates(read_table(spark, root, "documents"))


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """For every document, its class of near duplicates and whether it is the one kept."""
    return near_duplicates(read_table(spark, root, "documents"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document occurs in the benchmark, and in which items."""
    found = find_contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated"
    )


def encoded_documents(spark: SparkSession, root: str) -> DataFrame:
    """Encode every document to token ids and decode them again; digests stand for both."""
    coded = encode_and_decode(read_table(spark, root, "documents").select("doc_id", "text"), read_definition())
    return coded.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def document_token_counts(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds a context of ``limit`` tokens."""
    return count_tokens(read_table(spark, root, "documents"), read_definition()).withColumn("over_limit", F.col("n_tokens") > limit)


def personal_data(spark: SparkSession, root: str) -> DataFrame:
    """Personal data in every document, disguised forms included."""
    found = find_personal_data(read_table(spark, root, "documents"))
    return found.select(
        "doc_id", "n_email", "n_ip", "n_card", "n_phone", F.sha2(F.col("plain").cast("binary"), 256).alias("base_sha256"), "spans"
    )


def _judged(scored: DataFrame, folds: int, fold: int) -> DataFrame:
    return scored.select("doc_id", held_out("doc_id", folds, fold).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = read_table(spark, root, "documents")
    sample = labelled_texts(docs, read_table(spark, root, "labels"), "toxic", ~held_out("doc_id", 5, 0), toxicity.TRAINING_TEXTS, ["text"])
    return _judged(toxicity.score_toxicity(docs, toxicity.train(sample)), 5, 0)


def quality_machine(spark: SparkSession, root: str, metadata: list[str]) -> quality.Machine | None:
    """The quality classifier, learned from two thirds of the labels."""
    docs, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    return quality.train(labelled_texts(docs, labels, "quality", ~held_out("doc_id", 3, 1), quality.TRAINING_TEXTS, ["text", *metadata]), metadata)


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality of every document."""
    metadata = quality.METADATA
    docs = read_table(spark, root, "documents").select("doc_id", "text", *metadata)
    scored = quality.score_quality(docs, quality_machine(spark, root, metadata), metadata)
    return _judged(scored.withColumnRenamed("quality_score", "score"), 3, 1)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, learned from three quarters of them."""
    docs = read_table(spark, root, "documents")
    found = language.identify(docs, language.train(docs, ~held_out("doc_id", 4, 2)))
    return found.select("doc_id", held_out("doc_id", 4, 2).alias("held_out"), "lang_pred", "score", "ambiguous")


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of all sources to target weights takes, repeats counted."""
    sized = sized_documents(read_table(spark, root, "documents"))
    targets = stored(source_targets(sized), "source-targets")
    queues = shuffled_queues(sized)
    mix = mix_sources(queues, targets)
    parts = queues.select("source", "turn", "doc_id", "size", F.lit(0).cast("long").alias("taken")).union(
        mix.select("source", "turn", "doc_id", "size", F.col("size").alias("taken"))
    )
    taken = parts.groupBy("source", "turn", "doc_id", "size").agg(F.sum("taken").alias("taken"))
    of = targets.select(F.col("source").alias("of"), "source_size", "target")
    return taken.join(of, F.col("source").eqNullSafe(F.col("of"))).select("doc_id", "size", "source_size", "target", "taken")


def aligned_tokens(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document, and how usual its links are in the corpus."""
    aligned = align_tokens(read_table(spark, root, "documents"), read_tokenizers())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256)).alias("groups_sha256")
    written = stored(aligned.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_group_links", digest, "links", "block"), "aligned-tokens")
    return with_link_counts(written)


def collocations(spark: SparkSession, root: str, most: int = 2000) -> DataFrame:
    """The ``most`` telling phrases of two or three words in every language of the documents."""
    fragments = stored(suffix_fragments(read_table(spark, root, "documents")), "suffix-fragments")
    words = fragments.groupBy("lang").agg(F.sum("n").alias("n"))
    found = best_phrases(scored_phrases(phrase_counts(fragments)), most)
    return found.join(words, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")
