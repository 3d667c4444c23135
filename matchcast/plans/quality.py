"""Data quality checks for invalid, duplicate and conflicting model inputs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchcast.functions.matches import (
    has_scores,
    has_distinct_teams,
    match_quality_issues,
)
from matchcast.operators import ranks
from matchcast.session import run_concurrently
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs
from matchcast.sources.schemas import MATCH_RESULTS


def validate_results(
    spark: SparkSession,
    source: Source,
    output_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
) -> DataFrame:
    """Split the history into `clean_matches` and `quarantined_matches`, and return every issue.

    An invalid match is quarantined once with all its issues. `problem_counts` holds the number of
    matches per issue.
    """
    is_valid = F.size(match_quality_issues(as_of)) == 0
    matches = Inputs(spark, source).table(MATCH_RESULTS.whole())
    outputs = Outputs(spark, output_dir)
    invalid = matches.filter(~is_valid).withColumn(
        "problems", match_quality_issues(as_of)
    )
    quarantined, _ = run_concurrently(
        spark,
        lambda: outputs.write("quarantined_matches", invalid),
        lambda: outputs.write("clean_matches", matches.filter(is_valid)),
    )
    issues = quarantined.select("match_id", F.explode("problems").alias("problem"))
    outputs.report(
        "problem_counts", issues.groupBy("problem").agg(F.count("*").alias("matches"))
    )
    return issues


def repeated_matches(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate matches by date and team pair, even with swapped sides or different scores.

    Duplicates are double-counted in team statistics and training.
    """
    team_a_is_home = F.col("home_team") < F.col("away_team")
    scoreline = F.when(team_a_is_home, F.array("home_score", "away_score")).otherwise(
        F.array("away_score", "home_score")
    )
    return (
        Inputs(spark, source)
        .matches()
        .filter(F.col("date").isNotNull() & has_distinct_teams())
        .groupBy(
            "date",
            F.least("home_team", "away_team").alias("team_a"),
            F.greatest("home_team", "away_team").alias("team_b"),
        )
        .agg(
            F.count("*").alias("listings"),
            F.min("match_id").alias("first_match_id"),
            F.count_distinct(F.when(has_scores(), scoreline)).alias("scorelines"),
            (F.bool_or(team_a_is_home) & F.bool_or(~team_a_is_home)).alias(
                "sides_swapped"
            ),
        )
        .filter(F.col("listings") > 1)
    )


def ranking_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find duplicate rankings by team and date, along with the row that deduplication keeps."""
    is_partially_null = F.count("rank").between(1, F.count("*") - 1)
    return (
        ranks.filter_valid_rankings(Inputs(spark, source).rankings())
        .groupBy(ranks.RANKING_KEY)
        .agg(
            F.count("*").alias("listings"),
            F.min("ranking_id").alias("used_ranking_id"),
            F.min_by("rank", "ranking_id").alias("used_rank"),
            F.min("rank").alias("best_rank"),
            F.max("rank").alias("worst_rank"),
            (is_partially_null | ~F.min("rank").eqNullSafe(F.max("rank"))).alias(
                "conflicting"
            ),
        )
        .filter(F.col("listings") > 1)
    )
