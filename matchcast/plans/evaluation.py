"""Model evaluation on matches with known results."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import match_year, time_decay_weight
from matchcast.functions.scores import is_exact_score, outcome
from matchcast.functions.statistics import squared_error
from matchcast.models.boosted import TreeSettings, fit_boosted, score_boosted
from matchcast.models.network_training import NetworkSettings, fit_networks
from matchcast.models.networks import load_networks, score_all_versions, score_networks
from matchcast.operators import features, predictions
from matchcast.operators.predictions import (
    PREDICTED_SCORES,
    RAW_GOALS,
    compute_errors_per_side,
)
from matchcast.operators.resampling import bootstrap_mean_intervals
from matchcast.operators.splits import split_holdout
from matchcast.plans import datasets
from matchcast.session import map_concurrently
from matchcast.settings import (
    DEFAULT_AS_OF,
    TEAM_STATS_SINCE,
    SAVED_NETWORKS_SINCE,
    SIDES,
)
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs


def score_neural(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Score ranked matches since 1900 with the current networks, keeping features and labels."""
    inputs = Inputs(spark, source)
    networks = load_networks(inputs.networks(model_dir))
    return score_networks(
        networks, datasets.load_network_matches(inputs, as_of, SAVED_NETWORKS_SINCE)
    )


def saved_network_backtest(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute error metrics per saved model version, side and year on ranked matches since 1900."""
    inputs = Inputs(spark, source)
    matches = datasets.load_network_matches(inputs, as_of, SAVED_NETWORKS_SINCE)
    scored_df = score_all_versions(
        inputs.networks(model_dir), matches.select("*", match_year())
    )
    metrics_df = compute_errors_per_side(
        scored_df, "model_version", "year", count_as="matches"
    )
    return metrics_df.select(
        "model_version",
        "side",
        "year",
        "matches",
        "raw_mse",
        "rounded_mse",
        "rounded_mae",
    )


def predicted_outcome_confusion(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Build the current networks' outcome confusion matrix, with exact-score counts.

    Predicted outcomes are derived from the rounded scores.
    """
    predicted_scores = [F.col(name) for name in PREDICTED_SCORES]
    return (
        score_neural(spark, source, as_of, model_dir)
        .groupBy(
            outcome(*predicted_scores).alias("predicted_outcome"),
            outcome(F.col("home_score"), F.col("away_score")).alias("actual_outcome"),
        )
        .agg(
            F.count("*").alias("matches"),
            F.count_if(is_exact_score(*predicted_scores)).alias("exact_scores"),
        )
    )


def error_confidence_intervals(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Compute a 95% bootstrap confidence interval for the current networks' MSE per side.

    The interval helps distinguish real improvements from sampling noise.
    """
    inputs = Inputs(spark, source)
    networks = load_networks(inputs.networks(model_dir))
    scored_df = score_networks(networks, datasets.load_network_matches(inputs, as_of))
    squared_errors = {
        side: squared_error(F.col(f"{side}_score"), F.col(f"raw_{side}"))
        for side in SIDES
    }
    intervals_df = bootstrap_mean_intervals(scored_df, squared_errors, "match_id")
    return intervals_df.withColumnsRenamed(
        {"name": "side", "rows": "matches", "mean": "mse"}
    )


def model_comparison(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    trees: TreeSettings = TreeSettings(),
    network: NetworkSettings = NetworkSettings(),
) -> DataFrame:
    """Compare error metrics for the 'boosted', 'neural' and 'mean' models on a shared holdout set.

    All models are trained on the same ranked matches since 2000. Writes one row per model and
    holdout match to `holdout_predictions`.
    """
    inputs = Inputs(spark, source)
    outputs = Outputs(spark, output_dir)
    features_df = features.with_match_inputs(
        datasets.load_ranked_matches(inputs, TEAM_STATS_SINCE), as_of
    )
    split = split_holdout(features_df)
    training, holdout = split.training, split.holdout

    def fit_and_score_boosted() -> DataFrame:
        boosted_inputs = datasets.load_boosted_inputs(inputs)
        weighted_df = boosted_inputs.attach(training, "match_id").withColumn(
            "weight", time_decay_weight(as_of)
        )
        model = fit_boosted(weighted_df, settings=trees)
        return score_boosted(model, boosted_inputs.attach(holdout, "match_id"))

    model_runners = {
        "boosted": fit_and_score_boosted,
        "neural": lambda: score_networks(
            fit_networks(training, network).networks, holdout
        ),
        "mean": lambda: _predict_mean_baseline(training, holdout),
    }
    scored_by_model = map_concurrently(
        spark, lambda name: model_runners[name](), model_runners
    )
    columns = ["match_id", *features.LABELS, *RAW_GOALS, *PREDICTED_SCORES]
    model_dfs = [
        scored_by_model[name].select(F.lit(name).alias("model"), *columns)
        for name in scored_by_model
    ]
    predictions_df = outputs.write(
        "holdout_predictions", reduce(DataFrame.union, model_dfs)
    )
    return compute_errors_per_side(predictions_df, "model", count_as="holdout_rows")


def _predict_mean_baseline(training: DataFrame, rows: DataFrame) -> DataFrame:
    mean_scores = predictions.compute_mean_scores(training)
    baseline_df = rows.withColumns(
        {f"raw_{side}": F.lit(mean_scores[side]) for side in SIDES}
    )
    return predictions.with_predicted_scores(baseline_df)
