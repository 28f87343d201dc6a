"""The requests table partitioned by month.

Each run writes a complete copy under `<target>/runs/<run_id>/` with one
folder per period and publishes it with a marker written last, so readers
(`read_requests_by_period`) switch from one complete copy to the next and a
month filter reads only that month's folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from verdelake.operators.dates import period
from verdelake.schema import REQUESTS_SCHEMA
from verdelake.sources.publishing import new_run, newest_run, publish


def write_requests_by_period(spark: SparkSession, requests: DataFrame, target: str) -> tuple[DataFrame, str]:
    """Write every request once into the folder of its period; return rows written per period."""
    run = new_run(target)
    data = os.path.join(run, "requests")
    # A range shuffle on (period, request_id) gives each task a contiguous
    # slice of one or two months: a month folder holds a few large files, and
    # a large month is still written by many tasks, never by one.
    with_period = requests.withColumn("period", period("requested_at"))
    ranged = with_period.repartitionByRange("period", "request_id")
    ranged.write.partitionBy("period").mode("errorifexists").parquet(data)
    publish(spark, run)
    # The schema is given, as a copy without requests has no file to take it from.
    report = spark.read.schema(with_period.schema).parquet(data).groupBy("period").agg(F.count(F.lit(1)).alias("rows_written"))
    return report, run


def read_requests_by_period(spark: SparkSession, target: str) -> DataFrame:
    """The newest published copy; filter on `period` to read single month folders."""
    run = newest_run(spark, target)
    if run is None:
        raise FileNotFoundError(f"no published copy in {target}")
    fields = StructType([*REQUESTS_SCHEMA.fields, StructField("period", StringType())])
    return spark.read.schema(fields).parquet(os.path.join(run, "requests"))
