"""Jobs that compute team scoring statistics, recent form and opponent statistics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import (
    is_on_or_before,
    goal_difference,
    has_scores,
    is_played,
)
from matchcast.operators import form
from matchcast.operators import team_stats as stats
from matchcast.operators.joins import Lookup
from matchcast.plans.datasets import load_recent_matches
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources.inputs import Inputs, Source

# 2^14 registers give a standard error of 0.8%; small sets stay sparse and nearly exact.
_SKETCH_BITS = 14


def team_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute each team's home and away scoring statistics since 2000.

    `goal_diff` is home minus away for both sides, so a positive `away_goal_diff` means that the
    team is outscored in away matches. Statistics are zero for a side the team never played on.
    """
    return stats.team_stats(load_recent_matches(Inputs(spark, source)))


def home_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute home statistics since 2000 for each team with at least one home match."""
    return stats.compute_side_stats(load_recent_matches(Inputs(spark, source)), "home")


def away_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute away statistics since 2000 for each team with at least one away match."""
    return stats.compute_side_stats(load_recent_matches(Inputs(spark, source)), "away")


def join_team_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Join both teams' statistics to every match since 2000.

    The away team's columns have the suffix `_away`.
    """
    matches = load_recent_matches(Inputs(spark, source))
    stats_lookup = Lookup.of(stats.team_stats(matches))
    df = matches.select(
        "match_id",
        "home_team",
        "away_team",
        goal_difference().cast("int").alias("goal_difference"),
    )
    df = stats.with_team_stats(df, stats_lookup, "home_team", "match_id")
    df = stats.with_team_stats(
        df, stats_lookup, "away_team", "match_id", suffix="_away"
    )
    return df.drop("home_team", "away_team")


def pre_match_team_stats(spark: SparkSession, source: Source) -> DataFrame:
    """Compute point-in-time statistics for every match since 2000.

    Each row has the home team's home statistics and the away team's away statistics. Data from the
    match date or later is excluded, so the columns can be used for training without leakage.
    """
    matches = load_recent_matches(Inputs(spark, source))
    return stats.with_pre_match_stats(matches).select("match_id", *stats.STAT_COLUMNS)


def recency_weighted_team_stats(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute time-decayed goal averages per team and side from the matches since 2000."""
    scored_matches = load_recent_matches(Inputs(spark, source)).filter(has_scores())
    return stats.compute_weighted_team_stats(scored_matches, as_of)


def recent_form(spark: SparkSession, source: Source) -> DataFrame:
    """Compute both teams' five-match form and rest days before each played match."""
    return form.form_before_matches(Inputs(spark, source).matches().filter(is_played()))


def fixture_head_to_head(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Compute each fixture's head-to-head record up to `as_of` from the home team's perspective."""
    inputs = Inputs(spark, source)
    played_matches = inputs.matches().filter(is_played() & is_on_or_before(as_of))
    return form.head_to_head(inputs.fixtures(), played_matches)


def approx_distinct_opponents(spark: SparkSession, source: Source) -> DataFrame:
    """Estimate each team's distinct opponent count, per decade and overall (period 'all').

    One HyperLogLog sketch is built per decade and the sketches are merged for the total, which
    avoids shuffling lists of opponents.
    """
    played_matches = Inputs(spark, source).matches().filter(is_played())
    decade_sketches = (
        stats.unpivot_by_side(
            played_matches, (F.floor(F.year("date") / 10) * 10).alias("decade")
        )
        .groupBy("team", "decade")
        .agg(
            F.count("*").alias("matches"),
            # Hash the name first, because the sketch ignores empty strings.
            F.hll_sketch_agg(F.xxhash64("opponent"), _SKETCH_BITS).alias("sketch"),
        )
    )
    periods = F.explode(F.array(F.col("decade").cast("string"), F.lit("all")))
    return (
        decade_sketches.withColumn("period", periods)
        .groupBy("team", "period")
        .agg(
            F.sum("matches").alias("matches"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("opponents"),
        )
    )
