"""Operators for tips, the score predictions that entrants submit to a prediction league."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.scores import is_exact_score, is_finite, is_correct_outcome
from matchcast.operators.joins import salted_join
from matchcast.operators.ordering import get_latest_per_key


def filter_complete_tips(tips: DataFrame) -> DataFrame:
    """Keep the tips whose home and away goals are both finite."""
    return tips.filter(is_finite("home_goals") & is_finite("away_goals"))


def with_results(tips: DataFrame, results: DataFrame) -> DataFrame:
    """Inner join tips to `results`. The join is salted because one match may receive most tips."""
    return salted_join(tips, results, {"match_id": "match_id"}, "tip_id", "inner")


def is_before_deadline() -> Column:
    """Return whether the tip was submitted before the match date."""
    return F.col("submitted_at").cast("date") < F.col("date")


def round_tip_scores() -> tuple[Column, Column]:
    """Return the tip's home and away goals, rounded half to even."""
    return F.rint("home_goals"), F.rint("away_goals")


def get_latest_valid_tips(tips: DataFrame, results: DataFrame) -> DataFrame:
    """Return the latest complete, on-time tip per league, entrant and match, with its result."""
    valid_df = with_results(filter_complete_tips(tips), results).filter(
        is_before_deadline()
    )
    return get_latest_per_key(
        valid_df, ["league_id", "entrant_id", "match_id"], ["submitted_at", "tip_id"]
    )


def hits(predicted_home: Column, predicted_away: Column) -> Column:
    """Aggregate `exact_scores` and `right_outcomes` into a struct. A greater struct ranks higher."""
    return F.struct(
        F.count_if(is_exact_score(predicted_home, predicted_away)).alias(
            "exact_scores"
        ),
        F.count_if(is_correct_outcome(predicted_home, predicted_away)).alias(
            "right_outcomes"
        ),
    )


def verdict() -> Column:
    """Classify a tip joined to its result as 'late', 'exact', 'outcome' or 'miss', in that order."""
    return (
        F.when(~is_before_deadline(), "late")
        .when(is_exact_score(*round_tip_scores()), "exact")
        .when(is_correct_outcome(*round_tip_scores()), "outcome")
        .otherwise("miss")
    )
