"""Session settings and shared work folders."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the jobs are designed for: adaptive execution re-plans joins and
# partition counts from measured sizes, splits skewed join partitions, and
# turns a sort-merge join into a broadcast join when one side proves small.
RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "verdelake", **conf: str) -> SparkSession:
    """A session with the recommended settings; `conf` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for job state, named by spark.checkpoint.dir.

    Where that is unset, a local session uses its SQL warehouse folder. On a
    cluster that folder may be the driver's own disk, so an error is raised.
    """
    conf = spark.sparkContext.getConf()
    root = conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root and not spark.sparkContext.master.split("[")[0] == "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    if not root:
        root = os.path.join(spark.conf.get("spark.sql.warehouse.dir"), "_verdelake")
    return root


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return os.path.join(shared_root(spark), "verdelake", purpose, uuid.uuid4().hex)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job itself has written in this run."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(place, True)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder: the cluster's setting, or one under the shared folder when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = os.path.join(shared_root(spark), "verdelake", "checkpoints")
    sc.setCheckpointDir(folder)
    return folder
