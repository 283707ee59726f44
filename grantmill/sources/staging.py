"""Intermediate tables in the shared folder that ``spark.checkpoint.dir`` names.

A staged table outlives any executor, cuts the lineage of iterative jobs, and gives the planner
true sizes and column pruning for the steps that read it.
"""

import hashlib
import tempfile
import uuid
from collections.abc import Callable
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession

from grantmill.sources.files import hadoop_path
from grantmill.sources.parquet import write_with_metric, write_table

# A staging function: ``stage``, or ``Scratch.stage`` for a short-lived table.
Store = Callable[[DataFrame, str], DataFrame]

_RUN = uuid.uuid4().hex


def run_folder(spark: SparkSession) -> str:
    """Return this process's randomly named subdirectory of the staging directory.

    A local session with no checkpoint directory uses a temporary one, deleted on process exit.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        root = f"file:{_temporary_folder().name}"
    return f"{root.rstrip('/')}/grantmill-{sc.applicationId}-{_RUN}"


def remove_run_folder(spark: SparkSession) -> None:
    """Delete this process's staged data. Call only once no staged DataFrame is still needed."""
    file_system, run_dir = hadoop_path(spark, run_folder(spark))
    file_system.delete(run_dir, True)


def new_staging_path(spark: SparkSession, label: str) -> str:
    """Return a new, unique path in the staging directory."""
    return f"{run_folder(spark)}/{_unique_name(label)}"


def results_folder(spark: SparkSession, tables_dir: str) -> str:
    """Return this process's default output directory for a release."""
    release_hash = hashlib.sha256(tables_dir.encode()).hexdigest()[:16]
    return f"{run_folder(spark)}/results-{release_hash}"


def stage(rows: DataFrame, label: str) -> DataFrame:
    """Materialize ``rows`` in the staging directory and return the staged table."""
    return write_table(rows, new_staging_path(rows.sparkSession, label))


def unstaged(rows: DataFrame, label: str) -> DataFrame:
    """Return ``rows`` unchanged. With this no-op ``Store``, each consumer recomputes them."""
    return rows


def stage_measured(
    rows: DataFrame, label: str, metric: Column
) -> tuple[DataFrame, Any]:
    """Like ``stage``, but also compute the aggregate ``metric`` in the same pass."""
    return write_with_metric(rows, new_staging_path(rows.sparkSession, label), metric)


class Scratch:
    """A context manager for temporary staged tables.

    Tables are written to a new, randomly named directory. Only that directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, label: str):
        self._spark = spark
        self._folder = new_staging_path(spark, label)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *error: object) -> None:
        file_system, scratch_dir = hadoop_path(self._spark, self._folder)
        file_system.delete(scratch_dir, True)

    def new_path(self, label: str) -> str:
        return f"{self._folder}/{_unique_name(label)}"

    def stage(self, rows: DataFrame, label: str) -> DataFrame:
        return write_table(rows, self.new_path(label))

    def stage_measured(
        self, rows: DataFrame, label: str, metric: Column
    ) -> tuple[DataFrame, Any]:
        return write_with_metric(rows, self.new_path(label), metric)


@cache
def _temporary_folder() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="grantmill-", ignore_cleanup_errors=True)


def _unique_name(label: str) -> str:
    return f"{label}-{uuid.uuid4().hex}"
