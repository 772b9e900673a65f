"""Tables written between the steps of a corpus job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelsmith.session import fresh_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the cluster's shared work folder and read back.

    Later steps then start from files that every executor can read, so a lost
    executor costs its running tasks only, and Spark knows the table's size.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
