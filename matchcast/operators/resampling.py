"""Single-pass confidence intervals using the Poisson bootstrap.

Sampling n rows with replacement selects each row approximately Poisson(1) times, so each row's
weight in each resample can be derived independently from a hash (Chamandy et al., "Estimating
uncertainty for massive data streams", 2012).
"""

import math
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.statistics import weighted_mean
from matchcast.session import get_shuffle_partitions
from matchcast.settings import SEED

RESAMPLES = 200

_MAX_POISSON_COUNT = 16
_DRAW_BITS = 53


def bootstrap_mean_intervals(
    df: DataFrame,
    metrics: Mapping[str, Column],
    row_id: str,
    num_resamples: int = RESAMPLES,
    confidence_level: float = 0.95,
    seed: int = SEED,
) -> DataFrame:
    """Return each metric's `name`, count of `rows`, exact `mean` and `low`/`high` confidence bounds."""
    resample_id = F.col("resample")
    is_original = resample_id == 0
    means_df = (
        df.select(row_id, *[metric.alias(name) for name, metric in metrics.items()])
        # The explode multiplies the row count, so repartition the narrow rows across all tasks first.
        .repartition(get_shuffle_partitions(df.sparkSession), row_id)
        .withColumn("resample", F.explode(F.sequence(F.lit(0), F.lit(num_resamples))))
        .withColumn("draw", F.xxhash64(F.lit(seed), row_id, resample_id))
        .withColumn(
            "picks",
            F.when(is_original, 1).otherwise(_poisson_count_from_hash(F.col("draw"))),
        )
        .groupBy(resample_id)
        .agg(
            F.count("*").alias("rows"),
            *[
                weighted_mean(F.col(name), F.col("picks")).alias(name)
                for name in metrics
            ],
        )
        .unpivot(["resample", "rows"], list(metrics), "name", "mean")
    )
    resampled_mean = F.when(~is_original, F.col("mean"))
    return means_df.groupBy("name", "rows").agg(
        F.max(F.when(is_original, F.col("mean"))).alias("mean"),
        F.percentile(resampled_mean, (1 - confidence_level) / 2).alias("low"),
        F.percentile(resampled_mean, (1 + confidence_level) / 2).alias("high"),
    )


def _poisson_count_from_hash(row_hash: Column) -> Column:
    """Convert a uniform 64-bit hash to a Poisson(1) count by inverse transform sampling."""
    uniform = F.shiftrightunsigned(row_hash, 64 - _DRAW_BITS)
    probabilities = (
        math.exp(-1) / math.factorial(k) for k in range(_MAX_POISSON_COUNT)
    )
    cases = [
        F.when(uniform < int(cumulative_prob * 2**_DRAW_BITS), k)
        for k, cumulative_prob in enumerate(accumulate(probabilities))
    ]
    return F.coalesce(*cases, F.lit(_MAX_POISSON_COUNT))
