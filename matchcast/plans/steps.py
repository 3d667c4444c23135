"""Individual steps of the forecasting pipelines, exposed as jobs for inspecting their output."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession

from matchcast.functions import matches as measures
from matchcast.functions import scores
from matchcast.models.networks import load_networks, score_networks
from matchcast.operators import features, ranks, team_stats
from matchcast.operators.predictions import (
    PREDICTED_SCORES,
    compute_errors_per_side,
    paginate,
    render_report_text,
)
from matchcast.operators.tips import filter_complete_tips
from matchcast.plans import datasets
from matchcast.plans.evaluation import score_neural
from matchcast.plans.rankings import asof_rank, join_latest_rank
from matchcast.settings import DEFAULT_AS_OF, TEAM_STATS_SINCE, SIDES
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs


def filter_since(
    spark: SparkSession, source: Source, since: date = TEAM_STATS_SINCE
) -> DataFrame:
    """Return the matches dated on or after `since`."""
    return Inputs(spark, source).matches().filter(measures.is_on_or_after(since))


def goal_difference(spark: SparkSession, source: Source) -> DataFrame:
    """Return each match's home score minus away score."""
    return _select_match_columns(
        spark, source, goal_difference=measures.goal_difference()
    )


def days_since(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the number of days from each match to `as_of`."""
    return _select_match_columns(spark, source, days_since=measures.days_since(as_of))


def time_weight(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each match's time-decayed training weight relative to `as_of`."""
    return _select_match_columns(
        spark, source, weight=measures.time_decay_weight(as_of)
    )


def home_advantage(spark: SparkSession, source: Source) -> DataFrame:
    """Return each match's home advantage flag, treating an unknown venue as neutral."""
    return _select_match_columns(
        spark, source, home_advantage=measures.home_advantage()
    )


def team_key(spark: SparkSession, source: Source) -> DataFrame:
    """Return each match's lowercase join keys for looking up both teams' latest ranks."""
    join_keys = {f"{side}_key": measures.team_key(f"{side}_team") for side in SIDES}
    return _select_match_columns(spark, source, **join_keys)


def rename_by_side(spark: SparkSession, source: Source) -> DataFrame:
    """Unpivot each match to one row per side, with team, opponent, goals for and goals against."""
    return team_stats.unpivot_by_side(Inputs(spark, source).matches(), "match_id")


def fill_missing_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Return zero-filled statistics for teams with only home or only away matches since 2000."""
    stats = team_stats.team_stats(datasets.load_recent_matches(Inputs(spark, source)))
    return stats.filter("home_matches_played = 0 OR away_matches_played = 0")


def fill_missing_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return every match since 2000 with both latest ranks, filling nulls with the default rank."""
    return ranks.with_default_ranks(
        join_latest_rank(spark, source), ranks.LATEST_RANK_COLUMNS
    )


def drop_unranked(spark: SparkSession, source: Source) -> DataFrame:
    """Return the matches where both teams were ranked on the match date, with those ranks."""
    return asof_rank(spark, source).filter(ranks.both_ranked())


def select_features(spark: SparkSession, source: Source) -> DataFrame:
    """Select the boosted models' ten features, in model input order, and both labels."""
    training_df = datasets.load_boosted_inputs(Inputs(spark, source)).training_rows(
        DEFAULT_AS_OF
    )
    return training_df.select("match_id", *features.BOOSTED_FEATURES, *features.LABELS)


def serving_constants(spark: SparkSession, source: Source) -> DataFrame:
    """Return every fixture with the constant match age and venue features used at inference."""
    return features.with_fixture_inputs(Inputs(spark, source).fixtures())


def round_score(spark: SparkSession, source: Source) -> DataFrame:
    """Round each complete tip to the integer scores used for evaluation."""
    rounded_cols = [
        scores.round_score(f"{side}_goals").alias(f"{side}_score") for side in SIDES
    ]
    return filter_complete_tips(Inputs(spark, source).tips()).select(
        "tip_id", *rounded_cols
    )


def mse(spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the latest networks' raw and rounded MSE per side over the match history."""
    errors = compute_errors_per_side(
        score_neural(spark, source, as_of), count_as="matches"
    )
    return errors.drop("rounded_mae")


def mae(spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute the MAE of the latest networks' rounded scores per side over the match history."""
    errors = compute_errors_per_side(
        score_neural(spark, source, as_of), count_as="matches"
    )
    return errors.drop("raw_mse", "rounded_mse")


def attach_predictions(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Return each scorable fixture with the latest networks' predicted home and away scores."""
    inputs = Inputs(spark, source)
    networks = load_networks(inputs.networks(model_dir))
    scored = score_networks(networks, datasets.load_scorable_fixtures(inputs, as_of))
    return scored.select(*datasets.FIXTURE_COLUMNS, *PREDICTED_SCORES)


def score_line(
    spark: SparkSession,
    source: Source,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Format each scorable fixture's prediction as a line of text."""
    predictions = attach_predictions(spark, source, as_of, model_dir)
    return predictions.select("fixture_id", scores.format_score_line().alias("line"))


def write_predictions(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the latest networks' scores to `predictions`, with a CSV export for spreadsheets."""
    outputs = Outputs(spark, output_dir)
    predictions = outputs.write(
        "predictions", attach_predictions(spark, source, as_of, model_dir)
    )
    outputs.write_csv("predictions", predictions.orderBy("fixture_id"))
    return predictions


def write_report(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    model_dir: str | None = None,
) -> DataFrame:
    """Write the latest networks' scores as `report_lines` and as printable `report_text`."""
    outputs = Outputs(spark, output_dir)
    pages = paginate(attach_predictions(spark, source, as_of, model_dir))
    lines = outputs.write("report_lines", pages.select("page", "line_no", "line"))
    outputs.write_text("report_text", render_report_text(lines))
    return lines


def _select_match_columns(
    spark: SparkSession, source: Source, **columns: Column
) -> DataFrame:
    return (
        Inputs(spark, source)
        .matches()
        .withColumns(columns)
        .select("match_id", *columns)
    )
