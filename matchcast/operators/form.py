"""Recent form and head-to-head records."""

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.operators.joins import salted_join
from matchcast.operators.ordering import get_top_n_per_key
from matchcast.operators.team_stats import unpivot_by_side, is_draw, is_win

FORM_MATCHES = 5


def form_before_matches(played: DataFrame, last_n: int = FORM_MATCHES) -> DataFrame:
    """For each match and side, aggregate the team's `last_n` most recent matches on earlier days.

    Only the latest `last_n` matches of a day can affect a later day's form, so a team's window
    partition holds at most that many rows per day, however often the team plays.
    """
    sides = unpivot_by_side(played, "match_id", "date").drop("opponent")
    latest_per_day = get_top_n_per_key(
        sides.drop("side"), ["team", "date"], [F.desc("match_id")], last_n
    )
    team_window = Window.partitionBy("team").orderBy("date", "match_id")
    trailing_window = team_window.rowsBetween(-last_n, -1)

    def rolling_sum(value: Column) -> Column:
        return F.zeroifnull(F.sum(value.cast("long")).over(trailing_window))

    form = latest_per_day.select(
        "team",
        "date",
        rolling_sum(F.lit(1)).cast("int").alias("matches"),
        rolling_sum(is_win()).cast("int").alias("wins"),
        rolling_sum(is_draw()).cast("int").alias("draws"),
        rolling_sum(F.col("goals_for")).alias("goals_for"),
        rolling_sum(F.col("goals_against")).alias("goals_against"),
        F.datediff("date", F.lag("date").over(team_window)).alias("rest_days"),
    )
    start_of_day_form = form.filter(~F.col("rest_days").eqNullSafe(0))
    match_sides = sides.select("match_id", "side", "team", "date")
    join_keys = {"team": "team", "date": "date"}
    return salted_join(
        match_sides, start_of_day_form, join_keys, "match_id", "inner"
    ).drop("date")


def head_to_head(fixtures: DataFrame, played: DataFrame) -> DataFrame:
    """Return each fixture's head-to-head record from the home team's perspective.

    Each pair is aggregated once, from the perspective of the team whose name sorts first.
    """
    agg_exprs = {
        "meetings": F.count("*"),
        "wins": F.count_if(is_win()),
        "draws": F.count_if(is_draw()),
        "losses": F.count_if(~is_win() & ~is_draw()),
        "goals_for": F.sum("goals_for"),
        "goals_against": F.sum("goals_against"),
    }
    records = (
        unpivot_by_side(played, "date")
        .filter(F.col("team") < F.col("opponent"))
        .groupBy("team", "opponent")
        .agg(
            *[expr.alias(name) for name, expr in agg_exprs.items()],
            F.max("date").alias("last_meeting"),
        )
    )
    # If one team is null, both join keys resolve to the same name, which matches no record.
    team_cols = ["home_team", "away_team"]
    join_keys = {"team": F.least(*team_cols), "opponent": F.greatest(*team_cols)}
    away_sorts_first = F.col("away_team") < F.col("home_team")
    home_perspective_cols = {
        name: F.when(away_sorts_first, F.col(opposite)).otherwise(F.col(name))
        for column_pair in (("wins", "losses"), ("goals_for", "goals_against"))
        for name, opposite in permutations(column_pair)
    }
    joined_df = salted_join(fixtures, records, join_keys, "fixture_id").withColumns(
        home_perspective_cols
    )
    return joined_df.select("fixture_id", *agg_exprs, "last_meeting").fillna(
        0, list(agg_exprs)
    )
