"""Jobs that query the ranking history and join ranks to matches and fixtures."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchcast.functions.matches import has_scores, team_key
from matchcast.models.linear import fit_least_squares
from matchcast.operators import ranks
from matchcast.operators.joins import Lookup
from matchcast.operators.ordering import with_row_number
from matchcast.operators.team_stats import team_stats
from matchcast.plans import datasets
from matchcast.settings import DEFAULT_AS_OF
from matchcast.sources.inputs import Inputs, Source
from matchcast.sources.outputs import Outputs
from matchcast.sources.scratch import materialize

MIN_MATCHES_PER_ROLE = 5

_RANK_PREDICTORS = [
    "home_goals_for",
    "home_goals_against",
    "away_goals_for",
    "away_goals_against",
]


def latest_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return the latest rank and lowercase join key for each team name.

    A `spellings` value above 1 indicates a key collision.
    """
    latest = ranks.get_latest_rankings(Inputs(spark, source).rankings())
    keyed = latest.select(
        "country_full", team_key("country_full").alias("team"), "rank_date", "rank"
    )
    return keyed.withColumn("spellings", F.count("*").over(Window.partitionBy("team")))


def most_recent_rank(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ranking row in effect on `as_of` for each team name."""
    return ranks.get_rankings_as_of(Inputs(spark, source).rankings(), as_of)


def rank_history_until(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return the ranking history up to `as_of` for every team with a fixture.

    The row with `recency` 1 is the one in effect on that date.
    """
    inputs = Inputs(spark, source)
    teams = inputs.fixtures().select(
        F.explode(F.array("home_team", "away_team")).alias("team")
    )
    rankings = Lookup.of(teams.distinct()).attach(
        ranks.filter_published_until(inputs.rankings(), as_of),
        on={"team": "country_full"},
        row_id="ranking_id",
        how="inner",
    )
    newest_first = [F.desc("rank_date"), "ranking_id"]
    numbered = with_row_number(
        rankings, newest_first, "recency", within=["country_full"]
    )
    return numbered.withColumn("recency", F.col("recency").cast("int"))


def rank_validity_periods(
    spark: SparkSession, source: Source, output_dir: str | None = None
) -> DataFrame:
    """Write each team's periods of unchanged rank to `rank_periods` for point-in-time lookups.

    `valid_to` is exclusive and null for the last period, so there are no overlaps or gaps.
    """
    periods = ranks.build_validity_periods(Inputs(spark, source).rankings())
    return Outputs(spark, output_dir).write("rank_periods", periods)


def asof_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Return each side's rank as of the match date, along with its publication date."""
    inputs = Inputs(spark, source)
    return ranks.with_match_day_ranks(
        inputs.matches(), datasets.rank_history(inputs)
    ).select(
        "match_id",
        "home_team_rank",
        "home_rank_date",
        "away_team_rank",
        "away_rank_date",
    )


def join_latest_rank(spark: SparkSession, source: Source) -> DataFrame:
    """Join both teams' latest ranks to every match since 2000 on a case-insensitive key."""
    inputs = Inputs(spark, source)
    rank_lookup = Lookup.of(ranks.latest_ranks(inputs.rankings()))
    matches = datasets.load_recent_matches(inputs).select(
        "match_id", "home_team", "away_team"
    )
    return ranks.with_latest_ranks(matches, rank_lookup)


def rank_on_date(
    spark: SparkSession, source: Source, as_of: date = DEFAULT_AS_OF
) -> DataFrame:
    """Return each fixture's network features and `scorable` flag, using the ranks on `as_of`."""
    return datasets.load_network_fixtures(Inputs(spark, source), as_of)


def estimate_missing_ranks(spark: SparkSession, source: Source) -> DataFrame:
    """Impute ranks for unranked teams from their goal averages, improving on the default of 200.

    A linear regression of latest rank on mean goals is fitted on the ranked teams. Only teams with
    at least five scored home matches and five scored away matches since 2000 are included.
    """
    inputs = Inputs(spark, source)
    home_count = F.col("home_matches_played")
    away_count = F.col("away_matches_played")
    stats = team_stats(datasets.load_recent_matches(inputs).filter(has_scores()))
    eligible = stats.filter(F.least(home_count, away_count) >= MIN_MATCHES_PER_ROLE)
    latest = ranks.latest_ranks(inputs.rankings()).withColumnRenamed("team", "key")
    teams = materialize(
        eligible.withColumn("key", team_key("team")).join(latest, "key", "left")
    )

    is_ranked = F.col("rank").isNotNull()
    predicted_rank = fit_least_squares(
        teams.filter(is_ranked), _RANK_PREDICTORS, "rank"
    )
    return teams.filter(~is_ranked).select(
        "team",
        (home_count + away_count).alias("matches"),
        F.when(predicted_rank < 1, 1.0)
        .otherwise(predicted_rank)
        .alias("estimated_rank"),
    )
