"""Runs of a job, each in a folder of its own, published by a marker written last.

A run's files lie in `<target>/runs/<run_id>`. Readers take the run whose marker
was written last, by the clock of the file system that holds it, so of two
overlapping runs the one published later wins whichever began first. A run that
fails has no marker and is never seen.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARKER = "_published"


def new_run(target: str) -> str:
    """Path of a new run of `target`; nothing is created yet."""
    return os.path.join(target, "runs", uuid.uuid4().hex)


def publish(spark: SparkSession, run: str) -> None:
    """Make `run` the newest for readers."""
    marker = spark.createDataFrame([(os.path.basename(run),)], "run_id string").coalesce(1)
    marker.write.mode("errorifexists").text(os.path.join(run, MARKER))


def published_runs(spark: SparkSession, target: str) -> list[str]:
    """Paths of all published runs of `target`, in no order that means anything."""
    markers = _markers(spark, target)
    return sorted(os.path.join(target, "runs", r.value) for r in markers.collect()) if markers else []


def _markers(spark: SparkSession, target: str) -> DataFrame | None:
    """The markers of all published runs. Only a missing path means that there are none; any other error is raised."""
    try:
        return spark.read.text(os.path.join(target, "runs", "*", MARKER))
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise


def newest_run(spark: SparkSession, target: str) -> str | None:
    """Path of the run of `target` published last, or None if there is none."""
    markers = _markers(spark, target)
    if markers is None:
        return None
    order = F.struct("_metadata.file_modification_time", "value")
    last = markers.agg(F.max(order).alias("last")).first()["last"]
    return os.path.join(target, "runs", last["value"]) if last else None
