"""Materialization of intermediate results in the cluster's shared checkpoint folder."""

import tempfile
from pathlib import Path
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hooplake.errors import Refusal
from hooplake.sources.files import Location, WorkFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def create_work_folder(spark: SparkSession) -> WorkFolder:
    """Create a temporary folder that all executors can access and that survives executor loss."""
    context = spark.sparkContext
    shared_folder = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if not shared_folder:
        if not context.master.startswith("local"):
            raise Refusal(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        shared_folder = Path(tempfile.gettempdir()).as_uri()
    return WorkFolder(Location.of(spark, shared_folder))


def materialize(rows: DataFrame, folder: WorkFolder | None = None) -> DataFrame:
    """Compute the DataFrame once, write it to shared storage as Parquet, and read it back.

    This truncates lineage like a checkpoint. It also enables column pruning downstream,
    and lets Spark choose join strategies from the actual size instead of an estimate.
    """
    spark = rows.sparkSession
    path = str((folder or create_work_folder(spark)) / uuid4().hex)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def observe_metrics(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that the next action on the DataFrame computes without an extra pass.

    Observe only after the last shuffle, where retried tasks are not double-counted.
    """
    observation = Observation()
    aliased_metrics = [metric.alias(name) for name, metric in metrics.items()]
    return rows.observe(observation, *aliased_metrics), observation


def materialize_with_metrics(
    rows: DataFrame, folder: WorkFolder | None = None, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Call :func:`materialize` and also return the given aggregate metrics."""
    observed, observation = observe_metrics(rows, **metrics)
    return materialize(observed, folder), observation.get


def materialize_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Call :func:`materialize` and also return the row count."""
    materialized, metrics = materialize_with_metrics(rows, count=F.count("*"))
    return materialized, metrics["count"]


class IterationStateStore:
    """Stores only the latest state of an iterative computation, so storage does not grow with each iteration."""

    def __init__(self) -> None:
        self._folder: WorkFolder | None = None

    def advance(
        self, rows: DataFrame, /, **metrics: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Call :func:`materialize_with_metrics`, then delete the previous state, invalidating its DataFrame."""
        previous_folder, self._folder = self._folder, create_work_folder(
            rows.sparkSession
        )
        state = materialize_with_metrics(rows, self._folder, **metrics)
        if previous_folder:
            previous_folder.remove()
        return state
