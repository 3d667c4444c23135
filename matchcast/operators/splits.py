"""Seeded random splits of an exact size, without sorting or shuffling the rows.

Each row is assigned a 64-bit hash of its ID. Distinct IDs give distinct hashes, so using the k-th
smallest hash as a threshold selects exactly k rows, regardless of their order or partitioning.
"""

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.ordering import with_row_number
from matchcast.settings import SEED
from matchcast.sources.scratch import materialize

HOLDOUT_SHARE = Fraction(1, 5)

_DRAW_BITS = 64
_BITS_PER_PASS = 10
_MAX_COLLECTED_DRAWS = 50_000


@dataclass(frozen=True)
class Split:
    """A training set and a holdout set."""

    training: DataFrame
    holdout: DataFrame


def with_holdout_flag(
    rows: DataFrame, row_id: str, share: Fraction = HOLDOUT_SHARE, seed: int = SEED
) -> DataFrame:
    """Set `is_test` on a random `share` of the rows, rounded up. `row_id` must be unique."""
    return rows.withColumn(
        "is_test", _in_lowest_fraction(rows, _draw(row_id, seed), share)
    )


def split_holdout(
    rows: DataFrame,
    row_id: str = "match_id",
    seed: int = SEED,
    materialize_input: bool = True,
) -> Split:
    """Hold out a random 20% of `rows`. `materialize_input` can be disabled for a plain scan."""
    flagged_df = with_holdout_flag(
        materialize(rows) if materialize_input else rows, row_id, seed=seed
    )
    return Split(
        training=flagged_df.filter(~F.col("is_test")).drop("is_test"),
        holdout=flagged_df.filter(F.col("is_test")).drop("is_test"),
    )


def with_folds(
    rows: DataFrame, row_id: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Assign each row a random `fold` from 0 to `num_folds` - 1. Fold sizes differ by at most one."""
    row_hash = _draw(row_id, seed)
    below_thresholds = [
        _in_lowest_fraction(rows, row_hash, Fraction(i, num_folds))
        for i in range(1, num_folds)
    ]
    return rows.withColumn(
        "fold", sum((is_below.cast("int") for is_below in below_thresholds), F.lit(0))
    )


def with_shuffled_columns(
    rows: DataFrame, columns: list[str], row_id: str, seed: int = SEED
) -> DataFrame:
    """Add `shuffled`, a struct of `columns` randomly permuted so each row's values go to another row."""
    numbered_df = with_row_number(rows, [F.xxhash64(_draw(row_id, seed))], "_place")
    shifted_df = numbered_df.select(
        (F.col("_place") % rows.count() + 1).alias("_place"),
        F.struct(*columns).alias("shuffled"),
    )
    return numbered_df.join(shifted_df, "_place").drop("_place")


def _draw(row_id: str, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), F.col(row_id).cast("long"))


def _in_lowest_fraction(rows: DataFrame, draw: Column, share: Fraction) -> Column:
    """Return a predicate that selects the `share` of rows with the smallest `draw` values.

    Uses radix selection: each pass counts the candidates by a longer bit prefix and keeps only the
    bucket that contains the threshold.
    """
    candidates_df = rows.select(draw.alias("draw"))
    target_position = None
    for ignored_bits in range(_DRAW_BITS - _BITS_PER_PASS, 0, -_BITS_PER_PASS):
        bucket = F.shiftright("draw", ignored_bits)
        bucket_counts = sorted(candidates_df.groupBy(bucket).count().collect())
        if target_position is None:
            target_position = math.ceil(
                share * sum(count for _, count in bucket_counts)
            )
        if target_position == 0:
            return F.lit(False)
        target_bucket, bucket_size, target_position = _find_bucket_for_position(
            bucket_counts, target_position
        )
        candidates_df = candidates_df.filter(bucket == target_bucket)
        if bucket_size <= _MAX_COLLECTED_DRAWS:
            break
    return draw <= candidates_df.orderBy("draw").take(target_position)[-1].draw


def _find_bucket_for_position(
    bucket_counts: list[tuple[int, int]], position: int
) -> tuple[int, int, int]:
    """Return the bucket containing the 1-based `position`, its size, and the position within it."""
    for bucket, bucket_size in bucket_counts:
        if position <= bucket_size:
            return bucket, bucket_size, position
        position -= bucket_size
    raise ValueError("cannot select more rows than there are")
