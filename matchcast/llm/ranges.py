"""Global row numbering, lag and sorting by an integer key, for rows too wide to shuffle twice.

Range boundaries are precomputed from key quantiles, so a row's range is determined by its key. One
counting pass then gives each range's row offset, and the rows are shuffled only once.
"""

import json
import uuid
from collections import Counter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.session import get_shuffle_partitions
from matchcast.sources.scratch import materialize, materialize_measured

# A range is never split across tasks, so each task needs several for the load to balance.
_RANGES_PER_TASK = 8
_MIN_KEY = -(2**63)

# The low bits of a range id are reserved for the subranges of a hot key at its upper bound.
_SUBRANGE_BITS = 32


class KeyOrder:
    """A global ordering by `key`, nulls first, with ties broken by a hash of `tie_break_cols`.

    A hot key that spans several ranges is split into that many subranges, even if all its rows are
    identical. Range metadata has only a few rows per task for any input, so it is safe to broadcast.
    """

    def __init__(self, rows: DataFrame, key: str, *tie_break_cols: Column | str):
        suffix = uuid.uuid4().hex[:8]
        self._rank = f"_rank_{suffix}"
        self._range = f"_range_{suffix}"
        self._extra = f"_extra_{suffix}"
        self._tasks = get_shuffle_partitions(rows.sparkSession)
        self._all_ranges = Window.orderBy(self._range)

        long_key = F.col(key).cast("long")
        range_key = F.coalesce(long_key, F.lit(_MIN_KEY))
        sort_key = F.struct(
            long_key.alias("key"),
            F.xxhash64(*tie_break_cols).alias("tie"),
            F.lit(0).cast("long").alias("copy"),
        )
        bounds, hot_keys = _compute_range_bounds(
            rows, range_key, _RANGES_PER_TASK * self._tasks
        )
        self._rows = rows.withColumns(
            {self._rank: sort_key, self._range: _range_index(range_key, bounds)}
        )
        if hot_keys:
            is_hot = range_key.isin(*hot_keys)
            hot_rows = _split_hot_ranges(
                self._rows.filter(is_hot), sum(hot_keys.values())
            )
            self._rows = self._rows.filter(~is_hot).union(hot_rows)

    def numbered(self, output_col: str) -> tuple[DataFrame, int]:
        """Return the rows with a 0-based row number in `output_col`, and the total row count."""
        rows, total = self._with_earlier_rows()
        local_row_number = F.row_number().over(
            Window.partitionBy(self._range).orderBy(self._rank)
        )
        return (
            self._bare(
                rows.withColumn(output_col, F.col(self._extra) + local_row_number - 1)
            ),
            total,
        )

    def in_parts(self) -> DataFrame:
        """Return the rows globally sorted, in partitions of roughly equal size."""
        rows, total = self._with_earlier_rows()
        partition_id = F.expr(f"int({self._extra} * {self._tasks} div {max(total, 1)})")
        partitioned = rows.repartitionById(self._tasks, partition_id)
        return self._bare(
            partitioned.sortWithinPartitions(f"{self._rank}.key", f"{self._rank}.tie")
        )

    def with_previous(self, value_col: str, output_col: str) -> DataFrame:
        """Add the previous row's `value_col` as `output_col`. The first row gets the last row's."""
        last_keys = self._rows.groupBy(self._range).agg(
            F.max(self._rank).alias(self._rank)
        )
        next_range = F.coalesce(
            F.lead(self._range).over(self._all_ranges),
            F.first(self._range).over(self._all_ranges),
        )
        boundaries = materialize(
            last_keys.select(self._rank, next_range.alias(self._extra))
        )
        # Copy each range's last row into the next range, where it sorts first and feeds the lag.
        boundary_rows = self._rows.join(F.broadcast(boundaries), self._rank)
        boundary_rows = boundary_rows.withColumn(self._range, F.col(self._extra))
        combined = self._rows.unionByName(boundary_rows, allowMissingColumns=True)
        is_original = F.col(self._extra).isNull()
        previous = F.lag(value_col).over(
            Window.partitionBy(self._range).orderBy(is_original, self._rank)
        )
        return self._bare(combined.withColumn(output_col, previous).filter(is_original))

    def _with_earlier_rows(self) -> tuple[DataFrame, int]:
        """Return the rows with their range's row offset, and the total count. Scans only keys."""
        range_counts = self._rows.groupBy(self._range).agg(F.count("*").alias("rows"))
        offset = F.sum("rows").over(self._all_ranges) - F.col("rows")
        range_offsets, metrics = materialize_measured(
            range_counts.withColumn(self._extra, offset), total=F.sum("rows")
        )
        return (
            self._rows.join(F.broadcast(range_offsets.drop("rows")), self._range),
            metrics["total"] or 0,
        )

    def _bare(self, rows: DataFrame) -> DataFrame:
        return rows.drop(self._rank, self._range, self._extra)


def _compute_range_bounds(
    rows: DataFrame, range_key: Column, num_ranges: int
) -> tuple[list[int], dict[int, int]]:
    """Return the inclusive range upper bounds, and the number of ranges ending at each hot key.

    A key is hot if it fills at least one whole range.
    """
    quantiles = _array_literal([i / num_ranges for i in range(1, num_ranges)], "double")
    bounds, total = rows.agg(
        F.percentile_approx(range_key, quantiles, 10 * num_ranges), F.count("*")
    ).first()
    # With fewer rows than ranges, even a single row repeats as a bound, so check the row count too.
    hot_keys = {
        key: count
        for key, count in Counter(bounds).items()
        if (count - 1) * total > num_ranges
    }
    return bounds or [], hot_keys


def _range_index(range_key: Column, bounds: list[int]) -> Column:
    """Compute the range id by binary search for the number of bounds below `range_key`."""
    bounds_array = _array_literal(bounds, "bigint")
    strides = _array_literal(
        [2**power for power in reversed(range(len(bounds).bit_length()))], "int"
    )

    def advance(count: Column, stride: Column) -> Column:
        is_below_key = F.try_element_at(bounds_array, count + stride) < range_key
        return F.when(is_below_key, count + stride).otherwise(count)

    return F.shiftleft(
        F.aggregate(strides, F.lit(0), advance).cast("long"), _SUBRANGE_BITS
    )


def _split_hot_ranges(rows: DataFrame, num_subranges: int) -> DataFrame:
    """Give hot-key rows unique sort keys and split them into subranges.

    The last two columns must be the sort key and the range id. Both steps are materialized because
    a retried task could number or sample the rows differently.
    """
    *_, sort_key_col, range_col = temp_cols = [
        f"_{index}" for index in range(len(rows.columns))
    ]
    unique_sort_key = F.col(sort_key_col).withField(
        "copy", F.monotonically_increasing_id()
    )
    keyed_rows = materialize(
        rows.toDF(*temp_cols).withColumn(sort_key_col, unique_sort_key)
    )
    subrange_id = F.col(range_col) + 1 + F.spark_partition_id()
    partitioned = keyed_rows.repartitionByRange(num_subranges, sort_key_col).withColumn(
        range_col, subrange_id
    )
    return materialize(partitioned).toDF(*rows.columns)


def _array_literal(values: list, element_type: str) -> Column:
    """Build a large array literal via JSON so that it reaches the JVM in a single call."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
