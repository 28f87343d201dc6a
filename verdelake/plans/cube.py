"""The KPIs of every choice that the dashboard's filters allow, computed once and stored.

A returning rate cannot be put together from other rates, as a customer may
return across months or zones only. So every choice gets its own figures, from
one pass over the requests; picking a slice then reads a single stored row.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdelake.operators.kpis import dashboard_figures, kpi_partials, kpi_totals
from verdelake.sources.publishing import new_run, newest_run, publish

#: What each filter is set to when it lets everything pass.
ALL = {"zone": "Tutte", "period": "Tutti", "activity": "Tutte"}


def kpi_cube(view: DataFrame) -> DataFrame:
    """One row for each choice of zone, period and activity, `ALL` included, whose slice has a request.

    The requests are first summed by customer within each zone, period and
    activity, and only these sums are repeated for the eight choices that they
    belong to. They are dealt out by customer before that, so the repeated sums are
    never moved. A zone or activity called like its `ALL` has no rows of its own.
    """
    keys = list(ALL)
    partials = kpi_partials(view, keys).repartition("customer_id")
    for key, every in ALL.items():
        partials = partials.withColumn(key, F.explode(F.array_distinct(F.array(F.col(key), F.lit(every)))))
    sums = ["n", "live_n", "revenue", "dur_sum", "dur_n"]
    per_customer = partials.groupBy(*keys, "customer_id").agg(*[F.sum(c).alias(c) for c in sums])
    return dashboard_figures(kpi_totals(per_customer, keys), keys)


def store_cube(view: DataFrame, target: str) -> None:
    """Write the cube of `view` as the newest one in `target`; readers keep the last until it is complete."""
    run = new_run(target)
    kpi_cube(view).write.parquet(os.path.join(run, "kpis"))
    publish(view.sparkSession, run)


def read_cube(spark: SparkSession, target: str) -> DataFrame:
    run = newest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no stored KPIs in {target}")
    return spark.read.parquet(os.path.join(run, "kpis"))


def stored_kpis(
    spark: SparkSession, target: str, zone: str | None = None, period: str | None = None, activity: str | None = None
) -> DataFrame:
    """One row: the four KPIs of a slice, zeros when it is empty, without reading a request."""
    cube = read_cube(spark, target)
    for key, value in {"zone": zone, "period": period, "activity": activity}.items():
        cube = cube.where(F.col(key) == F.lit(ALL[key] if value is None else value))
    figures = [f for f in cube.schema.fields if f.name not in ALL]
    empty = F.count(F.lit(1)) == 0
    return cube.agg(*[F.when(empty, F.lit(0).cast(f.dataType)).otherwise(F.max(f.name)).alias(f.name) for f in figures])
