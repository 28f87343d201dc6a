"""Distributed numbering and prefix sums within groups.

A window `row_number() over (partition by g order by k)` sends a whole group to
one task, which breaks down when one group holds a large share of the rows.
These helpers range-partition on (group, order) instead, so a large group is
spread over many partitions. Each row's position inside its partition comes
from the partition-local counter of monotonically_increasing_id (the lower 33
bits count rows within a partition); a small table of per-(group, partition)
counts or sums, at most one row per group and partition, supplies the offsets.
The tagged rows are checkpointed once, so both uses see the same partitioning
and survive the loss of an executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from verdelake.config import ensure_checkpoint_dir


def _null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(right[f"__r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(right, cond, "inner").drop(*[f"__r_{k}" for k in keys])


def prefix_sums(
    df: DataFrame,
    group_cols: list[str],
    order_cols: list[str],
    weight: Column | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Add `cum_lo` (sum of weights of earlier rows in the group), `weight` and `total` (group sum).

    Rows are ordered by `order_cols` inside each group; those keys should be
    unique within a group. With no weight every row weighs 1, so `cum_lo` is
    the 0-based row number and `total` the group size.
    """
    w = (weight if weight is not None else F.lit(1)).cast("bigint")
    keys = group_cols + order_cols
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.withColumn("weight", w).repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ordered.withColumn("__pid", F.spark_partition_id()).withColumn("__mid", F.monotonically_increasing_id())
    ensure_checkpoint_dir(df.sparkSession)
    tagged = tagged.checkpoint(eager=True)
    chunks = tagged.groupBy(*group_cols, "__pid").agg(
        F.sum("weight").alias("__chunk"), F.min("__mid").alias("__first"), F.count(F.lit(1)).alias("__rows")
    )
    per_group = Window.partitionBy(*group_cols).orderBy("__pid")
    whole_group = Window.partitionBy(*group_cols)
    offsets = chunks.select(
        *[F.col(c).alias(f"__r_{c}") for c in group_cols],
        F.col("__pid").alias("__r___pid"),
        (F.sum("__chunk").over(per_group) - F.col("__chunk")).alias("__offset"),
        F.sum("__chunk").over(whole_group).alias("total"),
        "__first",
    )
    joined = _null_safe_join(tagged, offsets, group_cols + ["__pid"])
    # Running sum of weights inside the partition chunk: a window over one
    # (group, partition) chunk, whose size is bounded by a partition.
    chunk_window = Window.partitionBy(*group_cols, "__pid").orderBy("__mid").rowsBetween(Window.unboundedPreceding, -1)
    inner = F.coalesce(F.sum("weight").over(chunk_window), F.lit(0))
    if weight is None:
        inner = F.col("__mid") - F.col("__first")
    return joined.withColumn("cum_lo", (F.col("__offset") + inner).cast("bigint")).drop(
        "__pid", "__mid", "__first", "__offset"
    )


def dense_index(df: DataFrame, group_cols: list[str], order_cols: list[str], name: str = "idx") -> DataFrame:
    """Add `name`, the 0-based position of each row in its group ordered by `order_cols`, and `group_size`."""
    out = prefix_sums(df, group_cols, order_cols)
    return out.withColumnRenamed("cum_lo", name).withColumnRenamed("total", "group_size").drop("weight")
