"""Baseline forecasts for comparison with the boosted tree and neural network models."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import has_scores, has_valid_scores, opposite_side
from matchcast.functions.rows import explode_variants
from matchcast.functions.scores import outcome
from matchcast.models.linear import fit_goal_rates, outcome_chances
from matchcast.operators.predictions import compute_mean_scores
from matchcast.operators.splits import split_holdout
from matchcast.operators.team_stats import with_side_stats
from matchcast.plans import datasets
from matchcast.session import run_concurrently
from matchcast.settings import DEFAULT_AS_OF, NEURAL_SINCE, SIDES
from matchcast.sources.inputs import Inputs, Source


def team_mean_forecast(spark: SparkSession, source: Source) -> DataFrame:
    """Forecast goals per fixture from the home team's home means and the away team's away means.

    A team with no matches on that side since 2000 falls back to the overall mean, and `fallbacks`
    counts these teams. The forecast therefore also covers fixtures that the models drop.
    """
    inputs = Inputs(spark, source)
    history = datasets.load_recent_matches(inputs).filter(has_scores())
    fixtures, overall_means = run_concurrently(
        spark,
        lambda: with_side_stats(inputs.fixtures(), history),
        lambda: compute_mean_scores(history),
    )
    has_no_history = {side: F.col(f"{side}_matches_played") == 0 for side in SIDES}

    def expected_goals(side: str) -> Column:
        overall_mean = F.lit(overall_means[side])
        opponent_side = opposite_side(side)
        scored = F.when(has_no_history[side], overall_mean).otherwise(
            F.col(f"{side}_goals_for")
        )
        conceded = F.when(has_no_history[opponent_side], overall_mean).otherwise(
            F.col(f"{opponent_side}_goals_against")
        )
        return ((scored + conceded) / 2).alias(f"expected_{side}")

    fallback_count = sum(has_no_history[side].cast("int") for side in SIDES)
    return fixtures.select(
        "fixture_id", *map(expected_goals, SIDES), fallback_count.alias("fallbacks")
    )


def outcome_probabilities(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Predict expected goals and home win, draw and away win probabilities per scorable fixture.

    Each side's goals are modeled by a Poisson regression on the network features, fitted on ranked
    matches since 1970. The two sides are assumed to be independent.
    """
    inputs = Inputs(spark, source)
    fixtures = datasets.load_scorable_fixtures(inputs, as_of)
    goal_rates = fit_goal_rates(_load_valid_score_matches(inputs, as_of))
    return _with_outcome_probabilities(fixtures, goal_rates).select(
        "fixture_id", "expected_home", "expected_away", "chances.*"
    )


def outcome_calibration(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Measure the calibration of `outcome_probabilities` on a random 20% holdout set.

    For each outcome and 10% probability bin, report the mean predicted probability (`mean_chance`)
    and the observed frequency (`observed_share`). The holdout set is excluded from training.
    """
    split = split_holdout(_load_valid_score_matches(Inputs(spark, source), as_of))
    actual_outcome = outcome(F.col("home_score"), F.col("away_score"))
    outcome_predictions = explode_variants(
        {
            "outcome": F.lit(name),
            "chance": F.col(f"chances.p_{name}"),
            "came_true": actual_outcome == name,
        }
        for name in ("home", "draw", "away")
    )
    probability_bin = F.least(F.floor(F.col("chance") * 10), F.lit(9)).cast("int") * 10
    return (
        _with_outcome_probabilities(split.holdout, fit_goal_rates(split.training))
        .select(outcome_predictions)
        .groupBy("outcome", probability_bin.alias("percent_from"))
        .agg(
            F.count("*").alias("matches"),
            F.avg("chance").alias("mean_chance"),
            F.avg(F.col("came_true").cast("int")).alias("observed_share"),
        )
    )


def _load_valid_score_matches(inputs: Inputs, as_of: date) -> DataFrame:
    return datasets.load_network_matches(inputs, as_of, NEURAL_SINCE).filter(
        has_valid_scores()
    )


def _with_outcome_probabilities(
    rows: DataFrame, goal_rates: dict[str, Column]
) -> DataFrame:
    expected_goals_df = rows.withColumns(
        {f"expected_{side}": rate for side, rate in goal_rates.items()}
    )
    return expected_goals_df.withColumn(
        "chances", outcome_chances("expected_home", "expected_away")
    )
