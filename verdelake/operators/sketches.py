"""Approximate distinct customers with HyperLogLog registers.

A cell keeps a few kilobytes of registers whatever its size. A register holds a
maximum, so the estimate is the same for any partitioning and row order, and a
customer with a large share of the requests is one update per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ERROR = 0.01


def approx_active_customers(view: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Estimated distinct customers per (zone, period), bounded by [1, request_count]."""
    keys = keys or ["zone", "period"]
    cells = view.groupBy(*keys).agg(
        F.approx_count_distinct("customer_id", ERROR).cast("double").alias("estimate"),
        F.count(F.lit(1)).alias("request_count"),
    )
    bounded = F.least(F.greatest("estimate", F.lit(1.0)), F.col("request_count").cast("double"))
    return cells.select(*keys, bounded.alias("approx_customers"), "request_count")


def approx_distinct_total(df: DataFrame, column: str = "customer_id") -> DataFrame:
    """One row: estimated distinct values of `column` over the whole table."""
    return df.agg(F.approx_count_distinct(column, ERROR).cast("double").alias("approx_customers"))
