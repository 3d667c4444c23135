"""Run streaming queries with exactly-once semantics.

Spark may replay a micro-batch after a failure, with the same batch ID and rows. Every table write
is versioned by that ID, so it is idempotent: a replay either skips the write or overwrites it.

No job sets a watermark, because a result can be corrected at any time and late data must not be
dropped. State therefore grows with the number of keys and is stored on disk in RocksDB.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.sources import files
from matchcast.sources.keyed_table import RangePartitioning
from matchcast.sources.outputs import Outputs, write_table
from matchcast.sources.scratch import new_scratch_path, scratch_scope

_STATE_ON_DISK = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Version 0 is reserved for a table's initial load, and version 1 for a stream with no input files.
_EMPTY_VERSION = 1
_FIRST_BATCH_VERSION = 2


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger, batch size and partitioning settings for a stream.

    With an `interval` such as '30 seconds' the stream runs until stopped. Without one it processes
    the available files and returns. Match-level tables are created with range partitions of
    `matches_per_partition` consecutive IDs, and a batch reads only the partitions it affects.
    """

    files_per_batch: int | None = None
    interval: str | None = None
    matches_per_partition: int = 250_000

    @property
    def by_match(self) -> RangePartitioning:
        """Range partitioning on `match_id` for match-level tables."""
        return RangePartitioning("match_id", self.matches_per_partition)


class BatchTable:
    """An append-only Parquet table with one partition per batch."""

    def __init__(self, outputs: Outputs, name: str):
        self._spark = outputs.spark
        self._folder = outputs.path(name)

    def append(self, rows: DataFrame, version: int) -> None:
        """Write a batch's partition, overwriting the output of any earlier attempt."""
        write_table(rows, files.join_path(self._folder, f"batch={version}"))

    def read(self, before: int | None = None) -> DataFrame:
        """Return all rows, or only those written before the given version."""
        rows = self._spark.read.parquet(self._folder)
        return (rows if before is None else rows.filter(F.col("batch") < before)).drop(
            "batch"
        )


def run_stream(
    name: str,
    stream: DataFrame,
    apply_batch: Callable[[DataFrame, int], None],
    outputs: Outputs,
    pace: TriggerConfig,
) -> None:
    """Call `apply_batch` with each micro-batch of new or updated rows and its version number.

    The checkpoint is stored in the output folder, so a later run resumes where this one ended. If
    no file has ever arrived, an empty batch is applied so that the job's tables exist.
    """
    spark = outputs.spark
    checkpoint_path = outputs.path(f"{name}_checkpoint")

    def process_batch(batch: DataFrame, version: int) -> None:
        with scratch_scope(spark):
            # Materialize the batch so its stateful operators run once, however often it is read.
            # Reading it back through the outer session enables adaptive query execution downstream.
            batch_path = new_scratch_path(spark)
            batch.write.parquet(batch_path)
            apply_batch(spark.read.schema(batch.schema).parquet(batch_path), version)

    trigger = (
        {"processingTime": pace.interval} if pace.interval else {"availableNow": True}
    )
    with _use_disk_state_store(spark):
        query = (
            stream.writeStream.outputMode("update")
            .option("checkpointLocation", checkpoint_path)
            .foreachBatch(
                lambda batch, batch_id: process_batch(
                    batch, _FIRST_BATCH_VERSION + batch_id
                )
            )
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if not files.list_names(spark, files.join_path(checkpoint_path, "offsets")):
        process_batch(spark.createDataFrame([], stream.schema), _EMPTY_VERSION)


@contextmanager
def _use_disk_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB state store settings that are not already configured.

    A query copies the session config when it starts, so the session can be restored afterwards.
    """
    unset_keys = [key for key in _STATE_ON_DISK if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_ON_DISK[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
