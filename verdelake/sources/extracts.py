"""Raw extracts as all-text DataFrames.

The extracts arrive as tables of text columns named by their header. They are
read with their own schema (Parquet carries it) and every extract column is
kept as a string so that nothing is parsed before cleaning.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from verdelake.schema import (
    ACTIVITY_SETTINGS,
    CUSTOMER_FIELDS,
    EXTRACTS,
    LANDING_FIELDS,
    OPERATOR_FIELDS,
    REQUEST_FIELDS,
    SERVICE_ZONES,
    SUPPLIER_FIELDS,
)

FIELDS = {
    "requests": REQUEST_FIELDS,
    "customers": CUSTOMER_FIELDS,
    "suppliers": SUPPLIER_FIELDS,
    "operators": OPERATOR_FIELDS,
}


def table_path(root: str, name: str) -> str:
    """Path of a Parquet table named `name` inside the folder `root`."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(root, name))


def read_extract(spark: SparkSession, root: str, table: str, landing: bool = False) -> DataFrame:
    """The raw extract feeding star-schema table `table` (requests, customers, ...).

    Columns are selected by name and cast to text. For requests, `landing=True`
    also keeps received_at and source_file.
    """
    df = read_table(spark, root, EXTRACTS[table])
    cols = [F.col(c).cast("string").alias(c) for c in FIELDS[table]]
    if landing and table == "requests":
        cols += [F.col(c) for c in LANDING_FIELDS]
    return df.select(*cols)


def read_service_zones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, SERVICE_ZONES).select("zone", "area")


def read_activity_settings(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, ACTIVITY_SETTINGS).select(
        "activity", "min_minutes", "max_minutes", "preferred_categories"
    )


def extracts_version(spark: SparkSession, root: str) -> int:
    """A number that changes when a file of the four extracts is added, removed or replaced.

    It comes from the files' names, sizes and times of change; their content is not read.
    """
    paths = [table_path(root, name) for name in EXTRACTS.values()]
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    mark = F.xxhash64("path", "length", F.unix_micros("modificationTime")).cast("decimal(38,0)")
    return int(files.agg(F.sum(mark)).first()[0] or 0)
