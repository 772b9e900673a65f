"""The corpus pipeline on a small folder of tables, all texts made up."""

from __future__ import annotations

import random


def test_pipeline_keeps_one_clean_copy_each(spark, tmp_path):
    import corpus_pipeline

    words = [a + b for a in "ba de fi go ku la me no pi ru".split() for b in "bel dor fan gim hus".split()]
    prose = lambda seed, n=80: " ".join(random.Random(seed).choices(words, k=n))
    noise = lambda seed: " ".join(w + "$$$" for w in prose(seed).split())
    texts = [prose(k) if k % 2 else noise(k) for k in range(200)]
    leak = prose(5000, 20)
    texts += [prose(1), prose(1) + " extra", prose(6000) + " " + leak]
    docs = [(k, t, None, "s", len(t)) for k, t in enumerate(texts)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(k, k % 2, 0) for k in range(200)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept == set(range(1, 200, 2))


def test_quality_stage_reads_metadata(spark, tmp_path):
    import corpus_pipeline

    # All texts are the same, so only n_chars tells good from bad.
    docs = spark.createDataFrame([(k, "amber birch cedar", 5000 if k % 2 else 10) for k in range(300)], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(k, k % 2) for k in range(300)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.keep_good_quality(spark, docs, str(tmp_path)).collect()}
    assert kept == set(range(1, 300, 2))
