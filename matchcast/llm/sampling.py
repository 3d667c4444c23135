"""Deterministic hash-based sampling, including bounded-size samples for model fitting."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.joins import Lookup
from matchcast.operators.ordering import get_top_n_per_key

# The pre-filter targets twice the sample size plus this margin, so it almost never undersamples.
_OVERSAMPLE_ROWS = 50


def hash_to_unit_interval(hash_value: Column) -> Column:
    """Map a 64-bit hash to the open interval (0, 1), preserving order."""
    return (F.shiftright(hash_value, 12) + 0.5) / float(2**52) + 0.5


def bounded_sample(
    df: DataFrame, limit: int, group_col: str | None = None
) -> DataFrame:
    """Return the `limit` distinct rows with the smallest hashes, per non-null `group_col` value.

    The sample depends only on row content. A counting pass sets a hash threshold for pre-filtering,
    so only about twice the sample size is shuffled regardless of group size.
    """
    group_key = F.col(group_col) if group_col else F.lit(0)
    hashed = df.withColumns({"_group": group_key, "_draw": F.xxhash64(*df.columns)})
    group_sizes = hashed.groupBy("_group").agg(
        F.approx_count_distinct("_draw").alias("_size")
    )
    with_sizes = Lookup.of(group_sizes).attach(
        hashed, {"_group": "_group"}, "_draw", "inner"
    )
    candidates = with_sizes.filter(
        hash_to_unit_interval(F.col("_draw")) * F.col("_size")
        <= 2 * limit + _OVERSAMPLE_ROWS
    )
    return get_top_n_per_key(
        candidates.distinct(), ["_group"], ["_draw"], limit
    ).select(*df.columns)
