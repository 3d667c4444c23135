"""Reports on how venue and rank relate to historical match outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import (
    goal_difference,
    has_scores,
    home_advantage,
    match_year,
    rank_gap,
)
from matchcast.functions.scores import outcome
from matchcast.models.linear import fit_lines
from matchcast.operators.features import ranked_results
from matchcast.operators.joins import Lookup
from matchcast.operators.ordering import get_top_n_per_key
from matchcast.plans.datasets import rank_history, load_ranked_matches
from matchcast.sources.inputs import Inputs, Source

GAP_BAND = 10
UPSETS_PER_YEAR = 10
MIN_TOURNAMENT_MATCHES = 30


def home_advantage_trend(spark: SparkSession, source: Source) -> DataFrame:
    """Aggregate outcome counts and mean scores by year and venue type (home or neutral)."""
    return (
        Inputs(spark, source)
        .matches()
        .filter(F.col("date").isNotNull() & has_scores())
        .groupBy(match_year(), home_advantage().alias("home_advantage"))
        .agg(
            *_outcome_counts(F.lit(1)),
            F.avg("home_score").alias("mean_home_score"),
            F.avg("away_score").alias("mean_away_score"),
            F.avg(goal_difference()).alias("mean_goal_difference"),
        )
    )


def rank_gap_outcomes(spark: SparkSession, source: Source) -> DataFrame:
    """Return outcome counts and the most common scoreline by venue type and rank gap.

    The match-day rank gap is grouped into bins of ten.
    """
    gap_from = (F.floor(rank_gap() / GAP_BAND) * GAP_BAND).cast("int")
    scoreline_counts = (
        load_ranked_matches(Inputs(spark, source))
        .withColumns({"gap_from": gap_from, "home_advantage": home_advantage()})
        .groupBy("gap_from", "home_advantage", "home_score", "away_score")
        .count()
    )
    top_scoreline = F.min(F.struct(-F.col("count"), "home_score", "away_score"))
    return scoreline_counts.groupBy("gap_from", "home_advantage").agg(
        *_outcome_counts(F.col("count")),
        top_scoreline["home_score"].alias("top_home_score"),
        top_scoreline["away_score"].alias("top_away_score"),
    )


def biggest_upsets(spark: SparkSession, source: Source) -> DataFrame:
    """Return each year's ten biggest upsets by rank gap, which a rank-based forecast misses."""
    is_home_win = F.col("home_score") > F.col("away_score")

    def select_by_winner(home_win_column: str, away_win_column: str) -> Column:
        return F.when(is_home_win, F.col(home_win_column)).otherwise(
            F.col(away_win_column)
        )

    wins = (
        load_ranked_matches(Inputs(spark, source))
        .filter(F.col("home_score") != F.col("away_score"))
        .select(
            match_year(),
            "match_id",
            select_by_winner("home_team", "away_team").alias("winner"),
            select_by_winner("away_team", "home_team").alias("loser"),
            select_by_winner("home_team_rank", "away_team_rank").alias("winner_rank"),
            select_by_winner("away_team_rank", "home_team_rank").alias("loser_rank"),
        )
    )
    rank_diff = F.col("winner_rank").cast("long") - F.col("loser_rank")
    upsets = wins.filter(rank_diff > 0)
    top_upsets = get_top_n_per_key(
        upsets, ["year"], [rank_diff.desc(), "match_id"], UPSETS_PER_YEAR
    )
    return top_upsets.select("year", "place", *wins.drop("year").columns)


def tournament_margin_models(spark: SparkSession, source: Source) -> DataFrame:
    """Regress goal margin on rank gap for each tournament, to show where ranks predict well."""
    inputs = Inputs(spark, source)
    tournament_matches = inputs.matches(tournament="string").filter(
        F.col("tournament").isNotNull()
    )
    # Use a numeric surrogate key so the rank lookups do not shuffle the tournament names.
    tournaments = tournament_matches.select("tournament").distinct()
    tournament_ids = Lookup.of(
        tournaments.withColumn("number", F.monotonically_increasing_id())
    )
    keyed_matches = tournament_ids.attach(
        tournament_matches, {"tournament": "tournament"}, "match_id"
    )
    matches = ranked_results(keyed_matches, rank_history(inputs))
    regressions = fit_lines(
        matches, "number", rank_gap(), goal_difference(), MIN_TOURNAMENT_MATCHES
    )
    return (
        tournament_ids.table.join(regressions, "number")
        .drop("number")
        .withColumnRenamed("rows", "matches")
    )


def _outcome_counts(matches: Column) -> list[Column]:
    """Return aggregate expressions that sum the per-row `matches` count, overall and by outcome."""
    match_outcome = outcome(F.col("home_score"), F.col("away_score"))
    aliases = {"home": "home_wins", "draw": "draws", "away": "away_wins"}
    counts_by_outcome = [
        F.sum(F.when(match_outcome == value, matches).otherwise(0)).alias(name)
        for value, name in aliases.items()
    ]
    return [F.sum(matches).alias("matches"), *counts_by_outcome]
