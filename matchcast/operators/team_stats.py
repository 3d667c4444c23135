"""Home and away scoring statistics per team.

For each side, `goals_for` and `goals_against` are the mean goals scored and conceded, `goal_diff`
is the mean of home score minus away score for *both* sides, and `matches_played` is the row count.
Means ignore nulls, and missing statistics default to 0.

Statistics are derived from sums and counts, so they can be updated incrementally and a match can
be retracted when its result is corrected.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions.matches import (
    goal_difference,
    opposite_side,
    time_decay_weight,
)
from matchcast.functions.rows import explode_variants
from matchcast.functions.statistics import weighted_mean
from matchcast.operators.joins import SALT, Lookup, Salting
from matchcast.settings import SIDES

_MEAN_STATS = ("goals_for", "goals_against", "goal_diff")

STAT_COLUMNS = [
    f"{side}_{name}" for side in SIDES for name in (*_MEAN_STATS, "matches_played")
]


def unpivot_by_side(matches: DataFrame, *keep_cols: Column | str) -> DataFrame:
    """Unpivot each match into one row per side, retaining `keep_cols`."""
    side_projections = [
        {
            "side": F.lit(side),
            "team": F.col(f"{side}_team"),
            "opponent": F.col(f"{opposite_side(side)}_team"),
            "goals_for": F.col(f"{side}_score"),
            "goals_against": F.col(f"{opposite_side(side)}_score"),
        }
        for side in SIDES
    ]
    return matches.select(*keep_cols, explode_variants(side_projections))


def is_win() -> Column:
    """Return whether the team in an unpivoted match row won."""
    return F.col("goals_for") > F.col("goals_against")


def is_draw() -> Column:
    """Return whether the team in an unpivoted match row drew."""
    return F.col("goals_for") == F.col("goals_against")


def compute_side_stats(matches: DataFrame, side: str) -> DataFrame:
    """Compute the four statistics for `side`, for each team that has played on that side."""
    return _aggregate_side_totals(matches, side).select("team", *_stat_columns(side))


def team_stats(matches: DataFrame) -> DataFrame:
    """Compute all eight statistics for every team in `matches` with a single scan and shuffle."""
    return with_stats_from_totals(compute_team_totals(matches)).select(
        "team", *STAT_COLUMNS
    )


def compute_team_totals(
    matches: DataFrame, multiplier: Column | None = None
) -> DataFrame:
    """Compute the sums and counts used by `team_stats`. A `multiplier` of -1 retracts a match."""
    multiplier = F.lit(1) if multiplier is None else multiplier
    unpivoted_df = unpivot_by_side(
        matches, "home_score", "away_score", multiplier.alias("times")
    )
    agg_exprs = [
        agg_expr
        for side in SIDES
        for agg_expr in _total_aggregates(
            side, F.when(F.col("side") == side, F.col("times"))
        )
    ]
    return (
        unpivoted_df.filter(F.col("team").isNotNull()).groupBy("team").agg(*agg_exprs)
    )


def with_stats_from_totals(totals: DataFrame) -> DataFrame:
    """Add the eight statistics derived from the output of `compute_team_totals`."""
    return totals.select(
        *totals.drop(*STAT_COLUMNS).columns,
        *_stat_columns("home"),
        *_stat_columns("away"),
    )


def with_team_stats(
    df: DataFrame,
    stats_lookup: Lookup,
    team_col: str,
    row_id_col: str,
    suffix: str = "",
) -> DataFrame:
    """Join all eight statistics for the team in `team_col`. Unknown teams get nulls."""
    suffixed_lookup = stats_lookup.renamed(
        {name: f"{name}{suffix}" for name in STAT_COLUMNS}
    )
    return suffixed_lookup.attach(df, {"team": team_col}, row_id_col)


def with_pre_match_stats(matches: DataFrame) -> DataFrame:
    """Add the home team's home stats and the away team's away stats from prior days in `matches`.

    Matches are shuffled once per side for a window partitioned by team. Matches of skewed teams
    (hot keys) are salted and get their stats from a lookup with one row per team and date instead.
    """
    df = matches
    for side in SIDES:
        team_col = f"{side}_team"
        salting = Salting(matches, {"team": team_col}, "match_id")
        team_window = Window.partitionBy(team_col, SALT).orderBy("_day")
        prior_days_window = team_window.rangeBetween(Window.unboundedPreceding, -1)
        has_team_and_date = F.col(team_col).isNotNull() & F.col("date").isNotNull()
        running_totals = {
            name: F.when(has_team_and_date, F.sum(contribution).over(prior_days_window))
            for name, contribution in _row_contributions(side, F.lit(1)).items()
        }
        stats_struct = F.struct(*_stat_columns(side))
        enriched_df = (
            salting.salt(df)
            .withColumn("_day", F.unix_date("date"))
            .withColumns(running_totals)
        )
        if salting.has_hot_keys:
            hot_key_lookup = Lookup.of(
                _prior_stats_by_day(matches.filter(salting.is_hot()), side)
            )
            join_keys = {"team": team_col, "date": "date"}
            hot_key_lookup = hot_key_lookup.prepared(matches, [join_keys], "match_id")
            enriched_df = hot_key_lookup.attach(enriched_df, join_keys, "match_id")
            stats_struct = F.coalesce("_record", stats_struct)
        df = enriched_df.withColumn("_record", stats_struct).select(
            *df.columns, "_record.*"
        )
    return df.fillna(0, STAT_COLUMNS)


def with_side_stats(fixtures: DataFrame, history: DataFrame) -> DataFrame:
    """Add the home team's home stats and the away team's away stats over all of `history`."""
    stats_lookup = Lookup.of(team_stats(history))
    for side in SIDES:
        side_lookup = stats_lookup.select(
            "team", *[name for name in STAT_COLUMNS if name.startswith(side)]
        )
        fixtures = side_lookup.attach(fixtures, {"team": f"{side}_team"}, "fixture_id")
    return fixtures.fillna(0, STAT_COLUMNS)


def compute_weighted_team_stats(matches: DataFrame, as_of: date) -> DataFrame:
    """Compute mean goals for and against per team and side, weighted by time decay."""
    weight = F.col("weight")
    return (
        unpivot_by_side(matches, time_decay_weight(as_of).alias("weight"))
        .filter(F.col("team").isNotNull())
        .groupBy("team", "side")
        .agg(
            F.count("*").alias("matches"),
            F.sum(weight).alias("total_weight"),
            weighted_mean(F.col("goals_for"), weight).alias("goals_for"),
            weighted_mean(F.col("goals_against"), weight).alias("goals_against"),
        )
    )


def _prior_stats_by_day(matches: DataFrame, side: str) -> DataFrame:
    """Return a `_record` struct per `team` and `date` with the stats for `side` over prior days."""
    prior_days_window = (
        Window.partitionBy("team")
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_df = _aggregate_side_totals(matches, side, "date")
    total_cols = [name for name in daily_df.columns if name.startswith(side)]
    cumulative_df = daily_df.withColumns(
        {name: F.sum(name).over(prior_days_window) for name in total_cols}
    )
    return cumulative_df.select(
        "team", "date", F.struct(*_stat_columns(side)).alias("_record")
    )


def _aggregate_side_totals(
    matches: DataFrame, side: str, *group_cols: str
) -> DataFrame:
    team = F.col(f"{side}_team")
    valid_df = matches.filter(team.isNotNull())
    return valid_df.groupBy(team.alias("team"), *group_cols).agg(
        *_total_aggregates(side, F.lit(1))
    )


def _total_aggregates(side: str, multiplier: Column) -> list[Column]:
    """Build the aggregate expressions for `side`, weighting each row by `multiplier`."""
    return [
        F.sum(contribution).alias(name)
        for name, contribution in _row_contributions(side, multiplier).items()
    ]


def _row_contributions(side: str, multiplier: Column) -> dict[str, Column]:
    """Return a row's contribution to each sum and count for `side`."""
    values = {
        "goals_for": F.col(f"{side}_score").cast("long"),
        "goals_against": F.col(f"{opposite_side(side)}_score").cast("long"),
        "goal_diff": goal_difference(),
    }
    contributions = {"matches_played": multiplier}
    for name, value in values.items():
        contributions[f"{name}_sum"] = value * multiplier
        contributions[f"{name}_count"] = F.when(value.isNotNull(), multiplier)
    return {
        f"{side}_{name}": contribution for name, contribution in contributions.items()
    }


def _stat_columns(side: str) -> list[Column]:
    stats = {
        name: F.try_divide(f"{side}_{name}_sum", f"{side}_{name}_count")
        for name in _MEAN_STATS
    }
    stats["matches_played"] = F.col(f"{side}_matches_played")
    return [
        F.zeroifnull(value).alias(f"{side}_{name}") for name, value in stats.items()
    ]
