"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from verdelake.config import fresh_folder


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to a new folder every executor can read, and read it back.

    This cuts the lineage: what follows reads files, so a lost executor costs a
    reread and never the work before. Values that depend on partitioning, such
    as generated row numbers, are fixed from here on.
    """
    path = fresh_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)  # mostly text, written once and read once or twice
    return df.sparkSession.read.schema(df.schema).parquet(path)
