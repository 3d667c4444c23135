"""Loaders for datasets shared by multiple jobs."""

from datetime import date

from pyspark.sql import DataFrame

from matchcast.functions.matches import is_on_or_after
from matchcast.operators import features, ranks
from matchcast.operators.asof import AsOfLookup
from matchcast.settings import TEAM_STATS_SINCE
from matchcast.sources.inputs import Inputs

FIXTURE_COLUMNS = ["fixture_id", "home_team", "away_team"]


def load_recent_matches(inputs: Inputs) -> DataFrame:
    """Load all matches since 2000 for team stats, including future matches and missing scores."""
    return inputs.matches().filter(is_on_or_after(TEAM_STATS_SINCE))


def rank_history(inputs: Inputs) -> AsOfLookup:
    """Build an as-of lookup of rankings by match date."""
    return ranks.build_rank_history_lookup(inputs.rankings())


def load_ranked_matches(
    inputs: Inputs, since: date | None = None, **extra_columns: str
) -> DataFrame:
    """Load matches that have both scores and both teams' match-day ranks, including those ranks."""
    matches = inputs.matches(**extra_columns)
    if since:
        matches = matches.filter(is_on_or_after(since))
    return features.ranked_results(matches, rank_history(inputs))


def load_network_matches(
    inputs: Inputs, as_of: date, since: date | None = None
) -> DataFrame:
    """Load ranked matches with their ID, date, the four network features and both scores."""
    features_df = features.with_match_inputs(load_ranked_matches(inputs, since), as_of)
    return features_df.select(
        "match_id", "date", *features.NETWORK_INPUTS, *features.LABELS
    )


def load_network_fixtures(inputs: Inputs, as_of: date) -> DataFrame:
    """Load all fixtures with their network features on `as_of` and a `scorable` flag."""
    rank_lookup = ranks.build_rank_lookup_as_of(inputs.rankings(), as_of)
    return features.network_fixture_rows(inputs.fixtures(), rank_lookup)


def load_scorable_fixtures(inputs: Inputs, as_of: date) -> DataFrame:
    """Load fixtures where both teams are ranked on `as_of`, with their network features."""
    return load_network_fixtures(inputs, as_of).filter("scorable").drop("scorable")


def load_boosted_inputs(
    inputs: Inputs, feature_names: list[str] = features.BOOSTED_FEATURES
) -> features.BoostedInputs:
    """Load team stats since 2000 and the latest ranks for the boosted models."""
    return features.BoostedInputs.of(inputs.matches(), inputs.rankings(), feature_names)
