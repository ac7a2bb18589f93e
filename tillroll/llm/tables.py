"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillroll.plans.storage import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and return it as read back.

    Later steps then read files that every executor sees: a lost executor costs
    no recomputation, and a table that several steps use is computed once.
    """
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
