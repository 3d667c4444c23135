"""Team strength ratings computed from match results only, so unranked teams are covered too."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import is_on_or_before, has_valid_scores, is_played
from matchcast.models import ratings
from matchcast.operators.graph import connected_components
from matchcast.operators.joins import Lookup
from matchcast.operators.team_stats import unpivot_by_side
from matchcast.plans.datasets import load_recent_matches
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources.inputs import Inputs, Source


def schedule_adjusted_ratings(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Rate every team by recent goal margins, adjusted for opponent strength and home advantage.

    Ratings average 100, and one point corresponds to one goal.
    """
    return ratings.fit_margin_ratings(
        _load_played_matches(spark, source).filter(is_on_or_before(as_of)), as_of
    )


def attack_defence_strengths(spark: SparkSession, source: Source) -> DataFrame:
    """Fit opponent-adjusted attack and defence ratings for each team on matches since 2000.

    Both are multipliers of the average goal rate, so a lower defence rating is better.
    """
    return ratings.fit_attack_defence_ratings(
        _load_played_matches(spark, source).filter(has_valid_scores())
    )


def yearly_elo_ratings(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's year-end Elo ratings since 2000, as a fallback for missing rankings."""
    return ratings.elo_by_year(_load_played_matches(spark, source))


def comparable_team_groups(spark: SparkSession, source: Source) -> DataFrame:
    """Group teams by connected component of the graph of matches since 2000.

    Each group is named after its alphabetically first team. Records and ratings are only
    comparable within a group.
    """
    components = connected_components(
        unpivot_by_side(_load_played_matches(spark, source))
    )
    groups = components.groupBy("group").agg(
        F.min("team").alias("group_name"), F.count("*").alias("group_teams")
    )
    return (
        Lookup.of(groups).attach(components, {"group": "group"}, "team").drop("group")
    )


def _load_played_matches(spark: SparkSession, source: Source) -> DataFrame:
    return load_recent_matches(Inputs(spark, source)).filter(is_played())
