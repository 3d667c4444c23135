"""Intermediate tables in the cluster's shared checkpoint folder.

Writing an intermediate result as Parquet truncates its lineage in a way that survives executor
loss, enables column pruning downstream, and gives the optimizer accurate size statistics.
"""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from matchcast.errors import InputError
from matchcast.sources import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_RUN_ID = uuid.uuid4().hex
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint folder shared by all executors. Only local mode may leave it unset."""
    context = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or context.getCheckpointDir()
    if not folder:
        if context.master.partition("[")[0] != "local":
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="matchcast-")
    if not context.getCheckpointDir():
        context.setCheckpointDir(folder)
    return folder


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path that is cleaned up when the enclosing scope or the application ends."""
    return files.join_path(
        _scope_folder.get() or get_run_folder(spark), uuid.uuid4().hex
    )


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate tables to a new folder and delete it on exit."""
    folder = new_scratch_path(spark)
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        _delete_scratch_folder(spark, folder)


def materialize(table: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and return a scan of the result."""
    spark = table.sparkSession
    path = new_scratch_path(spark)
    table.write.parquet(path, partitionBy=partition_by)
    return spark.read.schema(table.schema).parquet(path)


def materialize_measured(
    table: DataFrame, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and collect aggregate metrics in the same pass."""
    observation = Observation()
    aggregates = [measure.alias(name) for name, measure in measures.items()]
    return materialize(table.observe(observation, *aggregates)), observation.get


class IterationCheckpointer:
    """Checkpoints the state of an iterative algorithm, retaining only the latest checkpoint."""

    def __init__(self):
        self._folder: str | None = None

    def store(
        self, table: DataFrame, **measures: Column
    ) -> tuple[DataFrame, dict[str, Any]]:
        """Checkpoint with `materialize_measured`. Earlier checkpoints can no longer be read."""
        previous_folder, self._folder = self._folder, new_scratch_path(
            table.sparkSession
        )
        with _use_scratch_folder(self._folder):
            result = materialize_measured(table, **measures)
        if previous_folder:
            _delete_scratch_folder(table.sparkSession, previous_folder)
        return result


def get_run_folder(spark: SparkSession) -> str:
    """Return this run's folder on shared storage, which is deleted when the application exits."""
    folder = files.join_path(get_shared_folder(spark), f"matchcast-scratch-{_RUN_ID}")
    file_system, path = files.resolve_path(spark, folder)
    if not file_system.exists(path):
        file_system.mkdirs(path)
        file_system.deleteOnExit(path)
    return folder


@contextmanager
def _use_scratch_folder(folder: str) -> Iterator[None]:
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    file_system, path = files.resolve_path(spark, scratch_folder)
    file_system.delete(path, True)
