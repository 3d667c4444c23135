"""Row numbering, ranking and top-N selection without shuffling a whole group to one task.

A plain window sorts each group in a single task. Here rows are range-partitioned into similarly
sized partitions, numbered within each one, and offset by their group's total in earlier partitions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.sources.scratch import materialize

_GROUP = "_group"
_RANGE = "_range"


def get_latest_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return each key's last row by `order_by`, using partial aggregation to reduce the shuffle."""
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by))
    return df.groupBy(*key_cols).agg(latest.alias("_last")).select(*key_cols, "_last.*")


def get_top_n_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first `limit` rows per key, with their row number in the `place` column.

    Spark pushes a small limit down to every input task, so a hot key shuffles few rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= limit)


def with_row_number(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per `within` group. `order_by` must not produce ties."""
    partitioned_df = _partition_by_range(df, within, order_by)
    local_row_number = F.row_number().over(
        Window.partitionBy(_RANGE, _GROUP).orderBy(*order_by)
    )
    numbered_df = _with_earlier_rows(
        partitioned_df.withColumn(output_col, local_row_number),
        partitioned_df,
        [_GROUP],
        "_earlier",
    )
    return numbered_df.select(
        *df.columns, (F.col(output_col) + F.col("_earlier")).alias(output_col)
    )


def with_group_rank(
    df: DataFrame,
    rank_cols: Sequence[str],
    row_id: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Rank the rows of each `within` group by `rank_cols` descending, with gaps after ties.

    `row_id` only lets a large set of ties span several partitions; tied rows get the same rank.
    """
    order_by = [F.desc(column) for column in rank_cols]
    partitioned_df = _partition_by_range(df, within, [*order_by, row_id])
    local_rank = F.rank().over(Window.partitionBy(_RANGE, _GROUP).orderBy(*order_by))
    ranked_df = _with_earlier_rows(
        partitioned_df.withColumn(output_col, local_rank),
        partitioned_df,
        [_GROUP],
        "_earlier",
    )
    ranked_df = _with_earlier_rows(
        ranked_df, partitioned_df, [_GROUP, *rank_cols], "_earlier_ties"
    )
    group_rank = F.col(output_col) + F.col("_earlier") - F.col("_earlier_ties")
    return ranked_df.select(*df.columns, group_rank.alias(output_col))


def with_running_total(
    df: DataFrame,
    value_col: str,
    order_by: Sequence[str],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the cumulative sum of `value_col` per `within` group. `order_by` must not produce ties."""
    partitioned_df = _partition_by_range(df, within, order_by)
    local_sum = F.sum(value_col).over(
        Window.partitionBy(_RANGE, _GROUP).orderBy(*order_by)
    )
    summed_df = _with_earlier_rows(
        partitioned_df.withColumn(output_col, local_sum),
        partitioned_df,
        [_GROUP],
        "_earlier",
        value_col,
    )
    return summed_df.select(
        *df.columns, (F.col(output_col) + F.col("_earlier")).alias(output_col)
    )


def _partition_by_range(
    df: DataFrame, within: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Range-partition and materialize the rows, since resampling could move the range boundaries."""
    group_key = F.struct(*within) if within else F.lit(0)
    partitioned_df = df.repartitionByRange(*within, *order_by)
    return materialize(
        partitioned_df.withColumns({_GROUP: group_key, _RANGE: F.spark_partition_id()})
    )


def _with_earlier_rows(
    df: DataFrame,
    partitioned_df: DataFrame,
    key_cols: Sequence[str],
    output_col: str,
    value_col: str | None = None,
) -> DataFrame:
    """Add the row count, or the sum of `value_col`, for the same key in earlier partitions."""
    preceding_window = (
        Window.partitionBy("_keys")
        .orderBy(_RANGE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets_df = (
        partitioned_df.groupBy(_RANGE, F.struct(*key_cols).alias("_keys"))
        .agg(F.sum(value_col or F.lit(1)).alias("amount"))
        .select(
            _RANGE, "_keys", F.sum("amount").over(preceding_window).alias(output_col)
        )
        .filter(F.col(output_col) > 0)
    )
    # Only a partition's first key can start earlier, so `offsets_df` has at most one row per partition.
    keyed_df = df.withColumn("_keys", F.struct(*key_cols))
    return (
        keyed_df.join(F.broadcast(offsets_df), [_RANGE, "_keys"], "left")
        .fillna(0, output_col)
        .drop("_keys")
    )
