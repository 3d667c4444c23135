"""Feature engineering for historical matches and fixtures."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions.matches import (
    is_on_or_after,
    days_since,
    has_scores,
    home_advantage,
    time_decay_weight,
)
from matchcast.operators import ranks, team_stats
from matchcast.operators.asof import AsOfLookup
from matchcast.operators.joins import Lookup
from matchcast.session import run_concurrently
from matchcast.settings import TEAM_STATS_SINCE
from matchcast.sources.scratch import materialize

LABELS = ["home_score", "away_score"]

NETWORK_INPUTS = [*ranks.MATCH_DAY_RANK_COLUMNS, "days_since", "home_advantage"]

# All eight statistics describe the home team; the away team contributes only its rank.
BOOSTED_FEATURES = [*team_stats.STAT_COLUMNS, *ranks.LATEST_RANK_COLUMNS]

# An alternative feature set that adds the away team's eight statistics.
AWAY_STATS = [f"{name}_away" for name in team_stats.STAT_COLUMNS]
BOTH_TEAMS_FEATURES = [*BOOSTED_FEATURES, *AWAY_STATS]

# Here the `home_` statistics describe the home team and the `away_` statistics the away team.
LEAK_FREE_FEATURES = [*team_stats.STAT_COLUMNS, *ranks.MATCH_DAY_RANK_COLUMNS]


def ranked_results(
    matches: DataFrame,
    rank_history: AsOfLookup,
    row_id: str = "match_id",
    teams_like: DataFrame | None = None,
) -> DataFrame:
    """Add match-day ranks, keeping only matches that have both scores and both ranks.

    See `ranks.with_match_day_ranks` for `teams_like`.
    """
    scored_df = matches.filter(has_scores() & rank_history.has_begun("date"))
    ranked_df = ranks.with_match_day_ranks(scored_df, rank_history, row_id, teams_like)
    return ranked_df.filter(ranks.both_ranked()).select(
        *matches.columns, *ranks.MATCH_DAY_RANK_COLUMNS
    )


def with_match_inputs(ranked_df: DataFrame, as_of: date) -> DataFrame:
    """Add the `days_since` and `home_advantage` network inputs to historical matches."""
    return ranked_df.withColumns(
        {"days_since": days_since(as_of), "home_advantage": home_advantage()}
    )


def with_fixture_inputs(fixtures: DataFrame) -> DataFrame:
    """Add the remaining network inputs to fixtures, treated as played today with home advantage."""
    return fixtures.withColumns({"days_since": F.lit(0), "home_advantage": F.lit(1)})


def network_fixture_rows(
    fixtures: DataFrame, rank_lookup: Lookup, row_id: str = "fixture_id"
) -> DataFrame:
    """Return every fixture with its network inputs, flagged as `scorable` if they are complete."""
    ranked_df = ranks.with_ranks_as_of(fixtures, rank_lookup, row_id)
    return with_fixture_inputs(ranked_df).withColumn("scorable", ranks.both_ranked())


@dataclass(frozen=True)
class BoostedInputs:
    """Team statistics and latest ranks, computed once and shared by training and scoring.

    The statistics cover the whole history and old matches get the latest ranks. This leaks future
    data, so errors measured on a hold-out set from the same history are optimistic.
    """

    history: DataFrame
    stats: Lookup
    latest_ranks: Lookup
    features: list[str]

    @classmethod
    def of(
        cls,
        matches: DataFrame,
        rankings: DataFrame,
        features: list[str] = BOOSTED_FEATURES,
        since: date = TEAM_STATS_SINCE,
    ) -> "BoostedInputs":
        """Build lookups for any subset of `BOTH_TEAMS_FEATURES` from matches on or after `since`."""
        history = matches.filter(is_on_or_after(since))
        stats, latest_ranks = run_concurrently(
            matches.sparkSession,
            lambda: Lookup.of(team_stats.team_stats(history)),
            lambda: Lookup.of(ranks.latest_ranks(rankings)),
        )
        return cls(history, stats, latest_ranks, features)

    def attach(self, df: DataFrame, row_id: str) -> DataFrame:
        """Add the feature columns. Statistics are null for teams that are not in the history."""
        # Join the ranks first, so that their lookups shuffle the rows while they are still narrow.
        df = ranks.with_latest_ranks(df, self.latest_ranks, row_id)
        df = ranks.with_default_ranks(df, ranks.LATEST_RANK_COLUMNS)
        df = team_stats.with_team_stats(df, self.stats, "home_team", row_id)
        if set(self.features) & set(AWAY_STATS):
            df = team_stats.with_team_stats(
                df, self.stats, "away_team", row_id, "_away"
            )
        return df.select(
            *df.drop(*ranks.LATEST_RANK_COLUMNS).columns, *ranks.LATEST_RANK_COLUMNS
        )

    def usable_matches(self) -> DataFrame:
        """Return matches with both scores and all features available, without joining the features.

        Every non-null team in the history has statistics, and missing ranks get a default.
        """
        is_usable = has_scores()
        for team_col, stat_cols in (
            ("home_team", team_stats.STAT_COLUMNS),
            ("away_team", AWAY_STATS),
        ):
            if set(self.features) & set(stat_cols):
                is_usable &= F.col(team_col).isNotNull()
        return self.history.filter(is_usable)

    def training_rows(self, as_of: date, matches: DataFrame | None = None) -> DataFrame:
        """Return features, sample weights and labels for `usable_matches` or the given subset."""
        features_df = self.attach(
            self.usable_matches() if matches is None else matches, "match_id"
        )
        return features_df.select(
            "match_id",
            *self.features,
            days_since(as_of).alias("days_since"),
            time_decay_weight(as_of).alias("weight"),
            *LABELS,
        )


def leak_free_training_rows(
    history: DataFrame, rankings: DataFrame, as_of: date
) -> DataFrame:
    """Build point-in-time training rows for the matches in `history` with both teams and scores."""
    # Join the ranks first, so that their lookups shuffle the rows while they are still narrow.
    ranked_df = ranks.with_match_day_ranks(
        history, ranks.build_rank_history_lookup(rankings)
    )
    required_cols = [
        "match_id",
        "date",
        "home_team",
        "away_team",
        *LABELS,
        *ranks.MATCH_DAY_RANK_COLUMNS,
    ]
    features_df = team_stats.with_pre_match_stats(
        materialize(ranked_df.select(required_cols))
    )
    complete_df = features_df.filter(has_scores()).dropna(
        subset=["home_team", "away_team"]
    )
    return ranks.with_default_ranks(complete_df, ranks.MATCH_DAY_RANK_COLUMNS).select(
        "match_id",
        *LEAK_FREE_FEATURES,
        time_decay_weight(as_of).alias("weight"),
        *LABELS,
    )


def leak_free_fixture_rows(
    fixtures: DataFrame, history: DataFrame, rankings: DataFrame, as_of: date
) -> DataFrame:
    """Build features for every fixture as if it were played on `as_of`, after all of `history`."""
    features_df = team_stats.with_side_stats(fixtures, history)
    ranked_df = ranks.with_ranks_as_of(
        features_df, ranks.build_rank_lookup_as_of(rankings, as_of)
    )
    return ranks.with_default_ranks(ranked_df, ranks.MATCH_DAY_RANK_COLUMNS)
