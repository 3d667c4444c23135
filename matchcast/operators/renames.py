"""Detect teams that were renamed to an unrelated name.

String similarity cannot detect these renames, so activity is used instead: one name stops playing,
and another starts soon after in one of its home cities and takes over its place in the ranking.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matches import home_advantage, team_key
from matchcast.operators.asof import AsOfLookup
from matchcast.operators.graph import connected_components
from matchcast.operators.joins import Lookup
from matchcast.operators.ordering import get_latest_per_key
from matchcast.operators.ranks import filter_valid_rankings
from matchcast.operators.team_stats import unpivot_by_side
from matchcast.sources.scratch import materialize


@dataclass(frozen=True)
class RenameRules:
    """Thresholds for accepting a rename candidate."""

    # An unranked name with fewer matches is more likely a typo than a team.
    min_matches: int = 8
    # Minimum fraction of a team's home matches that a city must host to count as a home city.
    min_city_share: float = 0.25
    # Maximum gap between the last match under the former name and the first under the new one.
    max_pause_days: int = 3 * 365
    # Maximum change in ranking points across the rename, as a fraction of the former points.
    max_points_change: float = 0.2
    # Minimum edit distance per character of the shorter name. Closer names are spelling variants.
    min_name_distance: float = 0.4


def detect_renames(
    matches_df: DataFrame, rankings_df: DataFrame, rules: RenameRules = RenameRules()
) -> DataFrame:
    """Return one row per rename, with its evidence and the `current_name` at the end of its chain.

    `matches_df` requires a `city` column; `rankings_df` requires `confederation` and `total_points`.
    """
    dated_matches_df = matches_df.filter(F.col("date").isNotNull())
    team_spans_df = _get_activity_spans(dated_matches_df).join(
        _get_ranking_spans(rankings_df), "team", "left"
    )
    is_established = (F.col("matches") >= rules.min_matches) | F.col(
        "first_rank_date"
    ).isNotNull()
    team_cities_df = materialize(
        _join_home_cities(team_spans_df.filter(is_established), dated_matches_df, rules)
    )
    candidates_df = _find_rename_candidates(team_cities_df).filter(_is_plausible(rules))
    successor_order = [-F.unix_date("first_match"), "matches", "team", "city"]
    earliest_successors_df = get_latest_per_key(
        candidates_df, ["former_team"], successor_order
    )
    renames_df = get_latest_per_key(
        earliest_successors_df, ["team"], ["former_last_match", "former_team"]
    ).select(
        F.col("former_team").alias("former_name"),
        F.col("team").alias("new_name"),
        "city",
        F.col("former_last_match").alias("last_match_before"),
        F.col("first_match").alias("first_match_after"),
        F.col("former_last_rank").alias("rank_before"),
        F.col("first_rank").alias("rank_after"),
        _both_names_ranked().alias("confirmed_by_ranking"),
    )
    return _with_current_name(materialize(renames_df))


def _get_activity_spans(matches_df: DataFrame) -> DataFrame:
    return (
        unpivot_by_side(matches_df, "date", _is_home_with_known_city().alias("at_home"))
        .groupBy("team")
        .agg(
            F.count("*").alias("matches"),
            F.count_if(F.col("at_home") & (F.col("side") == "home")).alias(
                "home_matches"
            ),
            F.min("date").alias("first_match"),
            F.max("date").alias("last_match"),
        )
    )


def _get_ranking_spans(rankings_df: DataFrame) -> DataFrame:
    """Return the first and last ranking record for each name."""
    fields = ["rank_date", "rank", "total_points", "confederation"]
    bounds = {"first": F.min(F.struct(*fields)), "last": F.max(F.struct(*fields))}
    agg_exprs = [
        bounds[bound][field].alias(f"{bound}_{field}")
        for bound in bounds
        for field in fields
    ]
    return (
        filter_valid_rankings(rankings_df)
        .groupBy(F.col("country_full").alias("team"))
        .agg(*agg_exprs)
    )


def _join_home_cities(
    team_spans_df: DataFrame, matches_df: DataFrame, rules: RenameRules
) -> DataFrame:
    """Join each team's spans to its home cities, returning one row per team and city."""
    home_matches_by_city = matches_df.filter(_is_home_with_known_city()).groupBy(
        F.col("home_team").alias("team"), "city"
    )
    city_counts_df = Lookup.of(team_spans_df).attach(
        home_matches_by_city.count(), {"team": "team"}, "city", "inner"
    )
    is_home_city = F.col("count") >= rules.min_city_share * F.col("home_matches")
    return city_counts_df.filter(is_home_city).drop("count", "home_matches")


def _is_home_with_known_city() -> Column:
    return (home_advantage() == 1) & F.col("city").isNotNull()


def _find_rename_candidates(team_cities_df: DataFrame) -> DataFrame:
    """As-of join each name to the last one in its city that stopped playing before its first match."""
    predecessors_df = get_latest_per_key(
        team_cities_df, ["city", "last_match"], ["matches", "team"]
    )
    column_mapping = {
        column: f"former_{column}"
        for column in team_cities_df.columns
        if column != "city"
    }
    successors_df = team_cities_df.withColumn("eve", F.date_sub("first_match", 1))
    return AsOfLookup(predecessors_df, "city", "last_match").attach(
        successors_df, "city", "eve", "team", column_mapping
    )


def _both_names_ranked() -> Column:
    return (
        F.col("former_last_rank_date").isNotNull()
        & F.col("first_rank_date").isNotNull()
    )


def _is_plausible(rules: RenameRules) -> Column:
    within_max_gap = (
        F.datediff("first_match", "former_last_match") <= rules.max_pause_days
    )
    former_name = F.trim(team_key("former_team"))
    new_name = F.trim(team_key("team"))
    min_length = F.least(F.length(former_name), F.length(new_name))
    is_dissimilar = (
        F.levenshtein(former_name, new_name) >= rules.min_name_distance * min_length
    )
    points_before = F.col("former_last_total_points")
    points_change = F.abs(F.col("first_total_points") - points_before)
    has_ranking_conflict = (
        (F.col("former_last_rank_date") >= F.col("first_rank_date"))
        | (F.col("former_last_confederation") != F.col("first_confederation"))
        | (points_change > rules.max_points_change * F.abs(points_before))
    )
    return (
        within_max_gap & is_dissimilar & ~F.coalesce(has_ranking_conflict, F.lit(False))
    )


def _with_current_name(renames_df: DataFrame) -> DataFrame:
    edges_df = renames_df.select(
        F.col("former_name").alias("team"), F.col("new_name").alias("opponent")
    )
    component_lookup = Lookup.of(
        connected_components(edges_df.union(edges_df.select("opponent", "team")))
    )
    with_component_df = component_lookup.attach(
        renames_df, {"team": "new_name"}, "former_name"
    )
    current_name = F.max_by("new_name", "first_match_after").alias("current_name")
    current_name_lookup = Lookup.of(
        with_component_df.groupBy("group").agg(current_name)
    )
    evidence_cols = renames_df.drop("former_name", "new_name").columns
    return current_name_lookup.attach(
        with_component_df, {"group": "group"}, "former_name"
    ).select("former_name", "new_name", "current_name", *evidence_cols)
