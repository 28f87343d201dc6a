"""Writing and publishing the star schema.

A load writes every table of one run into its own folder,
`<warehouse>/runs/<run_id>/<table>`, and publishes the run last (see
`verdelake.sources.publishing`). A crash or a rejected load leaves the previously
published tables untouched, and no file of an earlier run is ever deleted.
Parquet has no multi-table transaction; publishing by marker gives one.

The requests table has a folder for each month, so a month's figures read that
month alone.

The cleaned rows are written once to the run's `_stage` folder and read back,
which cuts the lineage of the cleaning plan: a lost executor re-reads them
instead of recomputing the cleaning. They are cleaned in order of visit month, so
the loaded requests go into their folders without being shuffled again. The
stage folder is removed once the run is published.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from verdelake.config import fresh_folder, remove_folder
from verdelake.operators.cleaning import excluded
from verdelake.operators.dates import build_date_dimension, period
from verdelake.plans.load import Extracts, Load, clean_extracts, plan_load_from, violation_counts
from verdelake.schema import REQUEST_FIELDS, STAR_SCHEMA
from verdelake.sources.extracts import extracts_version
from verdelake.sources.publishing import newest_run, new_run, publish

#: The requests table as stored: the month of its folder comes last.
STORED_REQUESTS = StructType([*STAR_SCHEMA["requests"].fields, StructField("period", StringType())])
TABLES = ["customers", "suppliers", "operators", "dates", "requests", "quarantine"]


class LoadRejected(RuntimeError):
    """Raised when a strict load finds rule violations; nothing is published."""

    def __init__(self, violations: list[tuple[str, str, int]]):
        self.violations = violations
        detail = ", ".join(f"{t}.{r}={n}" for t, r, n in violations)
        super().__init__(f"load rejected, nothing published: {detail}")


def _conform(df: DataFrame, table: str) -> DataFrame:
    """Cast to the fixed schema of a star-schema table, columns in schema order."""
    schema = STAR_SCHEMA.get(table)
    if schema is None:
        return df
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def _write(df: DataFrame, path: str, by: str | None = None, **figures: Column) -> dict[str, int]:
    """Write a new table; returns its `rows` and the given figures, counted while it is written."""
    seen = Observation()
    writer = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[c.alias(n) for n, c in figures.items()]).write.option("compression", "zstd")
    (writer.partitionBy(by) if by else writer).mode("errorifexists").parquet(path)
    return seen.get


def build_warehouse(
    spark: SparkSession, source: str | Extracts, warehouse: str, strict: bool = False
) -> tuple[DataFrame, str]:
    """Load the extracts of `source`, a folder of tables or the extracts themselves, into a new run of `warehouse` and publish it.

    Rows that break a rule go to the quarantine table with their reason. With
    `strict=True` the load is refused (LoadRejected) unless every violation
    count of `validate_load` is zero, and nothing is written. Returns the
    report (table_name, rows_written) and the path of the published run.
    """
    cleaned = clean_extracts(Extracts.read(spark, source) if isinstance(source, str) else source, by_month=True)
    if strict:
        bad = [(r.table_name, r.rule, int(r.violations)) for r in violation_counts(cleaned).collect()]
        if bad:
            raise LoadRejected(sorted(bad))

    run_dir = new_run(warehouse)
    written: dict[str, int] = {}

    def stage(df: DataFrame, name: str) -> DataFrame:
        if name == "classified_requests":  # With the stored sets of ids at hand, deciding a row again is cheaper than storing it.
            return df
        # Loaded dimensions are final tables; other results go to _stage.
        path = os.path.join(run_dir, *(() if name in TABLES else ("_stage",)), name)
        figures = {}
        if name == "request_groups":
            figures["excluded"] = F.coalesce(F.sum(F.when(excluded(), F.col("copies"))), F.lit(0))
            figures["cleaned"] = F.count_if(~excluded() & F.coalesce(*[F.col(c).cast("string") for c in REQUEST_FIELDS]).isNotNull())
        found = _write(_conform(df, name), path, **figures)
        written[name] = found["rows"]
        written.update((n, found[n]) for n in figures)
        return spark.read.parquet(path)

    load = plan_load_from(cleaned, stage)
    of_requests = F.count_if(F.col("table_name") == "requests")
    quarantined = _write(load.quarantine, os.path.join(run_dir, "quarantine"), requests=of_requests)
    written["quarantine"] = quarantined["rows"]
    requests = _conform(load.requests, "requests").withColumn("period", period("requested_at"))
    path = os.path.join(run_dir, "requests")
    written["requests"] = _write(requests, path, by="period")["rows"]
    stage(build_date_dimension(spark.read.schema(STORED_REQUESTS).parquet(path)), "dates")

    # Every cleaned request row (and every row excluded for an unparseable
    # amount or duration) must be either loaded or quarantined.
    if written["requests"] + quarantined["requests"] != written["cleaned"] + written["excluded"]:
        raise RuntimeError("request rows do not reconcile; run not published: " + run_dir)

    publish(spark, run_dir)
    remove_folder(spark, os.path.join(run_dir, "_stage"))
    report = spark.createDataFrame(
        [(t, int(written[t])) for t in TABLES], "table_name string, rows_written bigint"
    )
    return report, run_dir


def latest_run(spark: SparkSession, warehouse: str) -> str | None:
    """Path of the newest published run of `warehouse`, or None."""
    return newest_run(spark, warehouse)


def read_run(spark: SparkSession, run_dir: str) -> Load:
    """The tables of one published run as a Load."""
    tables = {t: spark.read.parquet(os.path.join(run_dir, t)) for t in TABLES if t != "requests"}
    return Load(requests=spark.read.schema(STORED_REQUESTS).parquet(os.path.join(run_dir, "requests")), **tables)


def read_published(spark: SparkSession, warehouse: str) -> Load:
    run = latest_run(spark, warehouse)
    if run is None:
        raise FileNotFoundError(f"no published load in {warehouse}")
    return read_run(spark, run)


_LOADED: dict[tuple[str, str], tuple[int, str]] = {}


def loaded(spark: SparkSession, root: str) -> Load:
    """The loaded star schema of the extracts in `root` as they are now.

    The first call runs build_warehouse into a fresh folder under the cluster's
    shared folder (spark.checkpoint.dir). Later calls in the same application
    read that run, so a dashboard's many figures share one load, until a file of
    the extracts changes; then they are loaded anew.
    """
    key, version = (spark.sparkContext.applicationId, root), extracts_version(spark, root)
    known = _LOADED.get(key)
    if known is None or known[0] != version:
        _, run = build_warehouse(spark, root, fresh_folder(spark, "warehouse"))
        known = _LOADED[key] = version, run
    return read_run(spark, known[1])
