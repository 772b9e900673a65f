"""Operators that prepare text corpora for training language models.

Every operator takes and returns DataFrames and works on whole texts.  Those
that need per-character work run on Arrow batches inside Spark's tasks; Spark
partitions, shuffles and retries everything.
"""
