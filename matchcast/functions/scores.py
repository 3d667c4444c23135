"""Column expressions for rounding, formatting and evaluating predicted scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_score(raw_score: Column | str) -> Column:
    """Round a raw score to an integer, half to even. Negative values are not clipped."""
    return F.rint(raw_score).cast("int")


def is_finite(value: Column | str) -> Column:
    """Check that the value is not null, NaN or infinite."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def outcome(home: Column, away: Column) -> Column:
    """Return the match outcome for the given scores: 'home', 'draw' or 'away'."""
    return (
        F.when(home > away, "home").when(home < away, "away").when(home == away, "draw")
    )


def is_exact_score(home: Column, away: Column) -> Column:
    """Check that the predicted scores equal the row's `home_score` and `away_score`."""
    return (home == F.col("home_score")) & (away == F.col("away_score"))


def is_correct_outcome(home: Column, away: Column) -> Column:
    """Check that the predicted scores give the same outcome as the actual scores."""
    return outcome(home, away) == outcome(F.col("home_score"), F.col("away_score"))


def format_score_line() -> Column:
    """Format a prediction as a report line, such as 'Home vs Away - 2 : 1'."""
    return F.format_string(
        "%s vs %s - %d : %d",
        "home_team",
        "away_team",
        "predicted_home_score",
        "predicted_away_score",
    )
