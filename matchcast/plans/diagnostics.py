"""Feature profiling reports, plus coverage and data leakage metrics for the rank lookups."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import match_year, rank_gap
from matchcast.functions.statistics import correlation
from matchcast.operators import ranks
from matchcast.operators.features import LABELS, NETWORK_INPUTS
from matchcast.operators.joins import Lookup
from matchcast.operators.summaries import summarize
from matchcast.plans import datasets
from matchcast.session import run_concurrently
from matchcast.settings import DEFAULT_AS_OF, NEURAL_SINCE, SIDES
from matchcast.sources.inputs import Inputs, Source

PERCENTS = (1, 5, 25, 50, 75, 95, 99)

# The relative rank error of an approximate quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 5_000


def rank_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Count, per year, the matches missing a match-day rank and those using the default rank.

    The networks silently drop the former; the boosted models impute a rank of 200 for the latter.
    """
    inputs = Inputs(spark, source)
    return compute_coverage_by_year(inputs.matches(), inputs)


def compute_coverage_by_year(
    matches: DataFrame, inputs: Inputs, *group_cols: str
) -> DataFrame:
    """Compute `rank_coverage` for `matches` per year and group, using the rankings in `inputs`."""
    matches = _with_latest_and_match_day_ranks(
        matches.filter(F.col("date").isNotNull()), inputs
    )
    ranked_side_count = _count_non_null(ranks.MATCH_DAY_RANK_COLUMNS)
    return matches.groupBy(match_year(), *group_cols).agg(
        F.count("*").alias("matches"),
        F.count_if(ranked_side_count == 2).alias("both_ranked"),
        F.count_if(ranked_side_count == 1).alias("one_ranked"),
        F.count_if(ranked_side_count == 0).alias("none_ranked"),
        F.count_if(_count_non_null(ranks.LATEST_RANK_COLUMNS) < 2).alias("defaulted"),
    )


def latest_rank_leakage(spark: SparkSession, source: Source) -> DataFrame:
    """Measure the gap between teams' latest and match-day ranks, per year since 2000.

    The boosted models use the latest rank for historical matches, so this measures look-ahead bias.
    """
    inputs = Inputs(spark, source)
    rank_diffs = [
        F.abs(F.col(f"{side}_fifa_rank").cast("long") - F.col(f"{side}_team_rank"))
        for side in SIDES
    ]
    return (
        _with_latest_and_match_day_ranks(datasets.load_recent_matches(inputs), inputs)
        .select(match_year(), F.explode(F.array(*rank_diffs)).alias("gap"))
        .filter(F.col("gap").isNotNull())
        .groupBy("year")
        .agg(
            F.count("*").alias("sides"),
            F.count_if(F.col("gap") > 0).alias("differing"),
            F.avg("gap").alias("mean_abs_gap"),
            F.max("gap").cast("int").alias("max_abs_gap"),
        )
    )


def feature_label_correlations(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute the correlation of each network feature with home goals and with away goals."""
    correlation_aggs = [
        {
            "feature": F.lit(feature),
            "label": F.lit(label),
            "matches": F.count("*"),
            "correlation": correlation(F.col(feature), F.col(label)),
        }
        for feature in NETWORK_INPUTS
        for label in LABELS
    ]
    return summarize(
        datasets.load_network_matches(Inputs(spark, source), as_of, NEURAL_SINCE),
        correlation_aggs,
    )


def training_serving_shift(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compare network feature distributions between 'training' matches and 'serving' fixtures."""
    inputs = Inputs(spark, source)
    profile_aggs = [
        {
            "feature": F.lit(feature),
            "row_count": F.count("*"),
            "mean": F.avg(feature),
            "stddev": F.stddev_pop(feature),
            "minimum": F.min(feature),
            "maximum": F.max(feature),
        }
        for feature in NETWORK_INPUTS
    ]

    def profile_features(dataset_name: str, df: DataFrame) -> DataFrame:
        return summarize(df, profile_aggs).select(
            F.lit(dataset_name).alias("dataset"), "*"
        )

    training_profile = profile_features(
        "training", datasets.load_network_matches(inputs, as_of, NEURAL_SINCE)
    )
    serving_profile = profile_features(
        "serving", datasets.load_scorable_fixtures(inputs, as_of)
    )
    return training_profile.unionByName(serving_profile).filter(F.col("row_count") > 0)


def approx_feature_quantiles(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute approximate quantiles of ranks, rank gap and match age to guide binning and scaling."""
    matches = datasets.load_network_matches(Inputs(spark, source), as_of, NEURAL_SINCE)
    probabilities = [percent / 100 for percent in PERCENTS]
    quantile_aggs = [
        {
            "feature": F.lit(feature),
            "matches": F.count("*"),
            "quantiles": F.percentile_approx(
                feature, probabilities, _QUANTILE_ACCURACY
            ),
        }
        for feature in (*ranks.MATCH_DAY_RANK_COLUMNS, "rank_gap", "days_since")
    ]
    quantiles_by_percent = F.map_from_arrays(F.lit(list(PERCENTS)), "quantiles")
    return (
        summarize(matches.withColumn("rank_gap", rank_gap().cast("int")), quantile_aggs)
        .select(
            "feature",
            "matches",
            F.explode(quantiles_by_percent).alias("percent", "value"),
        )
        .select("feature", "percent", "matches", "value")
    )


def _with_latest_and_match_day_ranks(matches: DataFrame, inputs: Inputs) -> DataFrame:
    history_lookup, latest_lookup = run_concurrently(
        matches.sparkSession,
        lambda: datasets.rank_history(inputs),
        lambda: Lookup.of(ranks.latest_ranks(inputs.rankings())),
    )
    return ranks.with_match_day_ranks(
        ranks.with_latest_ranks(matches, latest_lookup), history_lookup
    )


def _count_non_null(columns: list[str]) -> Column:
    return sum(F.col(name).isNotNull().cast("int") for name in columns)
