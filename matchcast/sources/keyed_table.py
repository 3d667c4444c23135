"""Upserts and deletes on a table stored as plain Parquet.

Each change is written to a new versioned subfolder, which becomes visible only once committed. An
interrupted run therefore leaves the previous version readable, and the cost of a merge scales with
the size of its changes rather than the size of the table.
"""

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchcast.operators.joins import BroadcastBloomFilter
from matchcast.operators.ordering import get_latest_per_key
from matchcast.sources import files
from matchcast.sources.outputs import Outputs, write_table
from matchcast.sources.scratch import materialize

DELETED = "deleted"

# Compact a partition into a new snapshot after this many merges to keep reads fast.
MAX_CHANGE_SETS = 50

_WHOLE = "whole"
_CHANGES = "changes"
_RANGE = "range"
_LAYOUT = "layout.json"

# JSON serialization would otherwise reduce timestamps to millisecond precision.
_EXACT_TIMES = {
    "timestampFormat": "yyyy-MM-dd HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
}


@dataclass(frozen=True)
class RangePartitioning:
    """Partitioning into ranges of `width` values of an id `column` that is immutable per key."""

    column: str
    width: int

    @property
    def number(self) -> Column:
        """The expression for a row's partition number."""
        return F.expr(f"coalesce({self.column} div {self.width}, 0)")


class KeyedTable:
    """A versioned table with one row per `key`. Concurrent writers are not supported.

    Range partitioning (`ranges`) is fixed when the table is created. Lookups and merges on a
    partitioned table read and rewrite only the affected partitions.
    """

    def __init__(
        self,
        outputs: Outputs,
        name: str,
        key: list[str],
        ranges: RangePartitioning | None = None,
    ):
        self.name = name
        self._spark = outputs.spark
        self._folder = outputs.path(name)
        self._key = key
        self._ranges = None if self.exists() else ranges
        self._schema = None
        if files.exists(self._spark, files.join_path(self._folder, _LAYOUT)):
            layout = json.loads(
                files.read_text(self._spark, files.join_path(self._folder, _LAYOUT))
            )
            self._schema = StructType.fromJson(layout.pop("schema"))
            self._ranges = RangePartitioning(**layout)

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, key: list[str]
    ) -> "KeyedTable | None":
        """Open the keyed table at `location`, or return None if there is no committed snapshot."""
        if not files.list_committed_names(spark, location, f"*-{_WHOLE}"):
            return None
        folder, separator, name = location.rstrip("/").rpartition("/")
        return cls(Outputs(spark, folder if separator else "."), name, key)

    def exists(self, before: float = math.inf) -> bool:
        """Return whether a committed version exists, optionally one earlier than `before`."""
        return any(version < before for version in self._versions())

    def read(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> DataFrame:
        """Read the current rows, or the table's state prior to version `before`.

        If `near` is given, partitions that cover none of its ids are pruned.
        """
        return self._combined(self._live_folders(before, near))

    def matching(self, rows: DataFrame, before: float = math.inf) -> DataFrame:
        """Return the stored rows whose keys appear in `rows`."""
        keys = rows.select(self._key).distinct()
        return self.read(before, near=rows).join(keys, self._key, "left_semi")

    def added_to(self, increments: DataFrame, before: float = math.inf) -> DataFrame:
        """Return `increments` (one row per key) summed with the stored values for the same keys."""
        if not self.exists(before):
            return increments
        increments = materialize(increments)
        existing_df = self.matching(increments, before).select(increments.columns)
        sums = [
            F.sum(name).alias(name)
            for name in increments.columns
            if name not in self._key
        ]
        return increments.union(existing_df).groupBy(self._key).agg(*sums)

    def merge(self, changes: DataFrame, version: int | None = None) -> None:
        """Upsert rows, at most one per key, and delete the keys whose `deleted` column is true.

        The first merge creates the table. A merge is a no-op if its `version` has already been
        reached, which makes replaying a streaming batch idempotent.
        """
        committed_versions = self._versions()
        next_version = max(committed_versions, default=-1) + 1
        if version is None:
            version = next_version
        if version < next_version:
            return
        if DELETED not in changes.columns:
            changes = changes.withColumn(DELETED, F.lit(False))
        if not committed_versions:
            self._write(changes, version, _WHOLE)
            return
        if len(committed_versions) > MAX_CHANGE_SETS:
            changes = materialize(changes)
            affected_partitions = self._live_folders(near=changes)
            if any(len(folders) > MAX_CHANGE_SETS for folders in affected_partitions):
                unchanged_df = self._untouched(
                    self._combined(affected_partitions), changes
                )
                merged_df = unchanged_df.withColumn(DELETED, F.lit(False)).unionByName(
                    changes
                )
                self._write(merged_df, version, _WHOLE)
                return
        self._write(changes, version, _CHANGES)

    def make_equal(
        self,
        desired_df: DataFrame,
        among: DataFrame | None = None,
        replacing: DataFrame | None = None,
    ) -> None:
        """Sync the table to `desired_df`, inserting, updating and deleting only rows that differ.

        If the schemas differ, `desired_df` is written as a full snapshot. If only certain keys can
        differ, pass them as `among` to skip comparing other rows. If a subset of the stored rows
        is already available, pass it as `replacing`: `desired_df` then replaces only that subset,
        and the table is not read.
        """
        if replacing is not None:
            existing_df = replacing
        elif (
            not self.exists()
            or (existing_df := self.read()).dtypes != desired_df.dtypes
        ):
            version = max(self._versions(), default=-1) + 1
            self._write(desired_df.withColumn(DELETED, F.lit(False)), version, _WHOLE)
            return
        if among is not None:
            bloom_filter = BroadcastBloomFilter(among, self._key)
            (existing_df, _), (desired_df, _) = bloom_filter.split(
                existing_df
            ), bloom_filter.split(desired_df)
        row_hash = F.unhex(F.md5(F.to_json(F.struct("*"), _EXACT_TIMES)))
        existing_hashes = existing_df.select(*self._key, row_hash.alias("_before"))
        joined_df = desired_df.withColumn("_after", row_hash).join(
            existing_hashes, self._key, "full"
        )
        changed_df = joined_df.filter(~F.col("_before").eqNullSafe(F.col("_after")))
        self.merge(
            changed_df.withColumn(DELETED, F.isnull("_after")).drop("_before", "_after")
        )

    def _combined(self, partitions: list[list[str]]) -> DataFrame:
        """Read the given partitions, applying their change sets on top of their snapshots."""
        snapshots, change_sets = (
            [name for names in partitions for name in names if kind in name]
            for kind in (_WHOLE, _CHANGES)
        )
        rows = _drop_tombstones(self._scan(snapshots))
        if not change_sets:
            return rows
        changes = self._scan(change_sets)
        if len({name.partition("/")[0] for name in change_sets}) > 1:
            # Folder names sort in version order.
            changes_with_path = changes.withColumn(
                "_path", F.col("_metadata.file_path")
            )
            changes = get_latest_per_key(changes_with_path, self._key, ["_path"]).drop(
                "_path"
            )
        return self._untouched(rows, changes).unionByName(_drop_tombstones(changes))

    def _untouched(self, rows: DataFrame, changes: DataFrame) -> DataFrame:
        changed_keys = changes.select(
            *[F.col(name).alias(f"_changed_{name}") for name in self._key]
        )
        join_condition = [
            F.col(name) == F.col(f"_changed_{name}") for name in self._key
        ]
        return rows.join(changed_keys, join_condition, "left_anti")

    def _versions(self) -> dict[int, str]:
        names = files.list_committed_names(self._spark, self._folder)
        return {int(name.partition("-")[0]): name for name in names}

    def _live_folders(
        self, before: float = math.inf, near: DataFrame | None = None
    ) -> list[list[str]]:
        """Return each partition's latest snapshot folder followed by its subsequent change sets."""
        versions = {
            name for version, name in self._versions().items() if version < before
        }
        if not versions:
            raise FileNotFoundError(f"no complete version of {self._folder}")
        folders = sorted(versions)
        if self._ranges:
            partition_glob = "*"
            if near is not None:
                affected_partitions = (
                    near.select(self._ranges.number).distinct().collect()
                )
                partition_glob = (
                    "{"
                    + ",".join(str(number) for (number,) in affected_partitions)
                    + "}"
                )
            folders = files.list_nested_names(
                self._spark, self._folder, f"{_RANGE}={partition_glob}"
            )
        folders_by_partition: dict[str, list[str]] = {}
        for folder in folders:
            version, _, partition = folder.partition("/")
            if version in versions:
                previous_folders = (
                    []
                    if version.endswith(_WHOLE)
                    else folders_by_partition.get(partition, [])
                )
                folders_by_partition[partition] = [*previous_folders, folder]
        return list(folders_by_partition.values())

    def _scan(self, names: list[str]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        return reader.parquet(*[files.join_path(self._folder, name) for name in names])

    def _write(self, rows: DataFrame, version: int, kind: str) -> None:
        location = files.join_path(self._folder, f"{version:010d}-{kind}")
        if not self._ranges:
            write_table(rows, location)
            return
        if not self._schema:
            layout = json.dumps(
                vars(self._ranges) | {"schema": rows.schema.jsonValue()}
            )
            files.write_text(
                self._spark, files.join_path(self._folder, _LAYOUT), layout
            )
            self._schema = rows.schema
        partitioned_df = rows.withColumn(_RANGE, self._ranges.number)
        write_table(partitioned_df.hint("rebalance", _RANGE), location, _RANGE)


def _drop_tombstones(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(~F.col(DELETED)).drop(DELETED) if DELETED in rows.columns else rows
    )
