"""Predicates and derived columns for match rows."""

import operator
from datetime import date
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from matchcast.settings import DECAY_DAYS


def opposite_side(side: str) -> str:
    """Return 'away' for 'home' and vice versa."""
    return "away" if side == "home" else "home"


def is_on_or_after(cutoff: date) -> Column:
    """Check that the match date is on or after `cutoff`."""
    return F.col("date") >= F.lit(cutoff)


def is_on_or_before(cutoff: date) -> Column:
    """Check that the match date is on or before `cutoff`."""
    return F.col("date") <= F.lit(cutoff)


def has_scores() -> Column:
    """Check that both scores are non-null."""
    return F.col("home_score").isNotNull() & F.col("away_score").isNotNull()


def has_valid_scores() -> Column:
    """Check that both scores are non-null and non-negative."""
    return (F.col("home_score") >= 0) & (F.col("away_score") >= 0)


def has_distinct_teams() -> Column:
    """Check that the two teams are non-null and different."""
    return F.col("home_team") != F.col("away_team")


def is_played() -> Column:
    """Check that the match has a date, two different teams and both scores."""
    return F.col("date").isNotNull() & has_distinct_teams() & has_scores()


def match_quality_issues(as_of: date) -> Column:
    """Return the names of the data quality checks that the match fails on the `as_of` date."""
    checks = _quality_issue_conditions(as_of)
    return F.array_compact(
        F.array(*[F.when(failed, name) for name, failed in checks.items()])
    )


def has_quality_issue(as_of: date, besides: str) -> Column:
    """Check for any quality issue other than `besides`. Cheaper than `match_quality_issues`."""
    checks = [
        failed
        for name, failed in _quality_issue_conditions(as_of).items()
        if name != besides
    ]
    return reduce(operator.or_, checks)


def goal_difference() -> Column:
    """Return home score minus away score, as a long to avoid overflow on extreme values."""
    return F.col("home_score").cast("long") - F.col("away_score")


def rank_gap() -> Column:
    """Return away rank minus home rank, which is positive when the home team is ranked better."""
    return F.col("away_team_rank").cast("long") - F.col("home_team_rank")


def match_year() -> Column:
    """Return the calendar year of the match, aliased as `year`."""
    return F.year("date").alias("year")


def days_since(as_of: date) -> Column:
    """Return the number of days from the match to `as_of`, negative for a later match."""
    return F.datediff(F.lit(as_of), "date")


def time_decay_weight(as_of: date, decay_days: float = DECAY_DAYS) -> Column:
    """Return a weight that is 1 on `as_of` and decays exponentially with the age of the match."""
    return F.exp(-days_since(as_of) / float(decay_days))


def home_advantage() -> Column:
    """Return 1 if `neutral` is false, and 0 if it is true or null."""
    return F.when(~F.col("neutral"), 1).otherwise(0)


def team_key(name: Column | str) -> Column:
    """Return a case-insensitive lookup key. Whitespace and accents are not normalized."""
    return F.lower(name)


def _quality_issue_conditions(as_of: date) -> dict[str, Column]:
    home_team = F.col("home_team")
    away_team = F.col("away_team")
    min_score = F.least("home_score", "away_score")
    return {
        "no_date": F.col("date").isNull(),
        "no_team": home_team.isNull() | away_team.isNull(),
        "same_team": home_team == away_team,
        "no_score": ~has_scores(),
        "negative_score": min_score < 0,
        "future_result": (F.col("date") > F.lit(as_of)) & min_score.isNotNull(),
        "no_venue_flag": F.col("neutral").isNull(),
    }
