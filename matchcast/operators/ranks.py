"""Ranking history and the two ways to look up a team's rank.

The *as-of rank* comes from the latest record on or before a given date, matching the name exactly.
The *latest rank* comes from the latest record overall, even a future-dated one, and ignores case.
In both, the lowest `ranking_id` wins a tie and a null rank never falls back to an older one.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.matches import team_key
from matchcast.operators.asof import AsOfLookup
from matchcast.operators.joins import JoinKeys, Lookup, Salting
from matchcast.operators.ordering import get_latest_per_key
from matchcast.settings import DEFAULT_RANK, SIDES

RANKING_KEY = ["country_full", "rank_date"]
MATCH_DAY_RANK_COLUMNS = ["home_team_rank", "away_team_rank"]
LATEST_RANK_COLUMNS = ["home_fifa_rank", "away_fifa_rank"]

_DEFAULT_TIEBREAKER = ("ranking_id",)


def filter_valid_rankings(rankings_df: DataFrame) -> DataFrame:
    """Drop records with a null name or date, since no lookup can match them."""
    return rankings_df.filter(
        F.col("country_full").isNotNull() & F.col("rank_date").isNotNull()
    )


def filter_published_until(rankings_df: DataFrame, as_of_date: date) -> DataFrame:
    """Keep the records dated on or before `as_of_date`."""
    return rankings_df.filter(F.col("rank_date") <= F.lit(as_of_date))


def publications(
    rankings_df: DataFrame, first_by: Column | str = "ranking_id"
) -> DataFrame:
    """Deduplicate to one rank per name and date, keeping the record with the lowest `first_by`."""
    first_rank = F.min_by("rank", first_by).alias("rank")
    return filter_valid_rankings(rankings_df).groupBy(RANKING_KEY).agg(first_rank)


def snapshot_to_rankings(
    snapshot_df: DataFrame, rank_date: date
) -> tuple[DataFrame, DataFrame]:
    """Return an undated snapshot's best rank per team, dated `rank_date`, and its incomplete rows."""
    reject_reason = F.when(F.col("team").isNull(), "no_team").when(
        F.col("rank").isNull(), "no_rank"
    )
    rankings_df = (
        snapshot_df.filter(reject_reason.isNull())
        .groupBy(
            F.col("team").alias("country_full"), F.lit(rank_date).alias("rank_date")
        )
        .agg(F.min("rank").alias("rank"))
    )
    return rankings_df, snapshot_df.withColumn("reason", reject_reason).dropna(
        subset=["reason"]
    )


def get_latest_rankings(
    rankings_df: DataFrame,
    key_col: str = "country_full",
    first_by: Sequence[str] = _DEFAULT_TIEBREAKER,
) -> DataFrame:
    """Return the latest record for each `key_col`, breaking ties by the lowest `first_by` IDs."""
    order_by = ["rank_date", *map(F.bitwise_not, first_by)]
    return get_latest_per_key(filter_valid_rankings(rankings_df), [key_col], order_by)


def get_rankings_as_of(
    rankings_df: DataFrame,
    as_of_date: date,
    first_by: Sequence[str] = _DEFAULT_TIEBREAKER,
) -> DataFrame:
    """Return the latest record for each name on or before `as_of_date`."""
    return get_latest_rankings(
        filter_published_until(rankings_df, as_of_date), first_by=first_by
    )


def get_rankings_as_of_dates(
    rankings_df: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Return the records in effect on any of `as_of_dates`, in a single pass."""
    date_bucket = sum(
        (F.col("rank_date") > F.lit(as_of_date)).cast("int")
        for as_of_date in as_of_dates
    )
    bucketed_df = filter_valid_rankings(
        filter_published_until(rankings_df, max(as_of_dates))
    ).withColumn("_span", date_bucket)
    order_by = ["rank_date", *map(F.bitwise_not, _DEFAULT_TIEBREAKER)]
    return get_latest_per_key(bucketed_df, ["country_full", "_span"], order_by).drop(
        "_span"
    )


def latest_ranks(rankings_df: DataFrame) -> DataFrame:
    """Return the latest `rank` for each lowercased `team`."""
    # Deduplicate by exact name first so that each spelling is lowercased only once.
    keyed_df = get_latest_rankings(rankings_df).withColumn(
        "team", team_key("country_full")
    )
    return get_latest_rankings(keyed_df, "team").select("team", "rank")


def build_validity_periods(rankings_df: DataFrame) -> DataFrame:
    """Collapse each name's consecutive equal ranks into [`valid_from`, `valid_to`) periods."""
    # `publications` leaves at most one row per name and date, which bounds the window size.
    history_window = Window.partitionBy("country_full").orderBy("rank_date")
    numbered_df = publications(rankings_df).withColumns(
        {
            "number": F.row_number().over(history_window),
            "past_last": F.count("*").over(Window.partitionBy("country_full")) + 1,
            "unchanged": F.col("rank").eqNullSafe(F.lag("rank").over(history_window)),
        }
    )
    next_start = F.coalesce(F.lead("number").over(history_window), "past_last")
    return numbered_df.filter((F.col("number") == 1) | ~F.col("unchanged")).select(
        "country_full",
        F.col("rank_date").alias("valid_from"),
        F.lead("rank_date").over(history_window).alias("valid_to"),
        "rank",
        (next_start - F.col("number")).alias("publications"),
    )


def rank_history(publications_df: DataFrame) -> AsOfLookup:
    """Build an as-of lookup by match date from the output of `publications`."""
    return AsOfLookup(publications_df, "country_full", "rank_date")


def build_rank_history_lookup(rankings_df: DataFrame) -> AsOfLookup:
    """Build the `rank_history` lookup from all ranking records.

    A single aggregation by name sorts the records and breaks ties. If any name is a hot key, the
    records are first deduplicated by name and date.
    """
    valid_df = filter_valid_rankings(rankings_df)
    if Salting(valid_df, {"country_full": "country_full"}, "ranking_id").has_hot_keys:
        return rank_history(publications(valid_df))
    # As in `publications`, a record with a null ID provides no rank.
    rank = F.when(F.col("ranking_id").isNotNull(), F.col("rank")).alias("rank")
    return AsOfLookup(
        valid_df.select(*RANKING_KEY, *_DEFAULT_TIEBREAKER, rank),
        *RANKING_KEY,
        first_by=_DEFAULT_TIEBREAKER,
    )


def with_match_day_ranks(
    matches_df: DataFrame,
    history_lookup: AsOfLookup,
    row_id: str = "match_id",
    teams_like: DataFrame | None = None,
) -> DataFrame:
    """Add each side's rank as of the match date and its publication date, or nulls if unranked.

    `teams_like` is a cheaper-to-scan table with roughly the same IDs and teams. If given, it is
    sampled for hot keys so that `matches_df` is scanned only once. It does not affect the result.
    """
    sample_source_df = matches_df if teams_like is None else teams_like
    history_lookup = history_lookup.prepared(
        sample_source_df, [f"{side}_team" for side in SIDES], row_id
    )
    for side in SIDES:
        column_mapping = {"rank": f"{side}_team_rank", "rank_date": f"{side}_rank_date"}
        matches_df = history_lookup.attach(
            matches_df, f"{side}_team", "date", row_id, column_mapping
        )
    return matches_df


def build_rank_lookup_as_of(
    rankings_df: DataFrame,
    as_of_date: date,
    first_by: Sequence[str] = _DEFAULT_TIEBREAKER,
) -> Lookup:
    """Build a lookup of each name's rank on `as_of_date`, for use with `with_ranks_as_of`."""
    return Lookup.of(
        get_rankings_as_of(rankings_df, as_of_date, first_by).select(
            "country_full", "rank"
        )
    )


def with_ranks_as_of(
    fixtures_df: DataFrame, rank_lookup: Lookup, row_id: str = "fixture_id"
) -> DataFrame:
    """Add home and away ranks from `build_rank_lookup_as_of`, or nulls if unranked."""
    join_keys = [{"country_full": f"{side}_team"} for side in SIDES]
    return _join_home_away_ranks(
        fixtures_df, rank_lookup, join_keys, MATCH_DAY_RANK_COLUMNS, row_id
    )


def with_latest_ranks(
    df: DataFrame, rank_lookup: Lookup, row_id: str = "match_id"
) -> DataFrame:
    """Add home and away ranks from a lookup of `latest_ranks`, or nulls if unranked."""
    join_keys = [{"team": team_key(f"{side}_team")} for side in SIDES]
    return _join_home_away_ranks(
        df, rank_lookup, join_keys, LATEST_RANK_COLUMNS, row_id
    )


def with_default_ranks(
    df: DataFrame, columns: list[str], default_rank: int = DEFAULT_RANK
) -> DataFrame:
    """Fill null ranks with a default near the bottom of the ranking."""
    return df.fillna(default_rank, subset=columns)


def both_ranked() -> Column:
    """Return a predicate for rows where both teams have a match-day rank."""
    return F.col("home_team_rank").isNotNull() & F.col("away_team_rank").isNotNull()


def _join_home_away_ranks(
    df: DataFrame,
    rank_lookup: Lookup,
    join_keys: Sequence[JoinKeys],
    output_cols: Sequence[str],
    row_id: str,
) -> DataFrame:
    rank_lookup = rank_lookup.prepared(df, join_keys, row_id)
    for on, output_col in zip(join_keys, output_cols, strict=True):
        df = rank_lookup.renamed({"rank": output_col}).attach(df, on, row_id)
    return df
