"""Shared fragments for the jobs' reference SQL, written in the DuckDB dialect.

The reference queries define each job's expected output for its default arguments and are not
optimized for performance. Input tables must be registered as views under their table names.
"""

from matchcast.settings import DEFAULT_AS_OF

AS_OF = f"DATE '{DEFAULT_AS_OF}'"
HAS_SCORES = "home_score IS NOT NULL AND away_score IS NOT NULL"
AT_HOME = "CASE WHEN neutral = false THEN 1 ELSE 0 END"
YEAR = "year(date)::INT"

RECENT_MATCHES = "(SELECT * FROM match_results WHERE date >= DATE '2000-01-01')"

PLAYED_MATCHES = f"""(
    SELECT * FROM match_results WHERE date IS NOT NULL AND home_team <> away_team AND {HAS_SCORES}
)"""

VALID_RANKINGS = """(
    SELECT * FROM team_rankings WHERE country_full IS NOT NULL AND rank_date IS NOT NULL
)"""

DEDUPLICATED_RANKINGS = f"""(
    SELECT country_full, rank_date, rank FROM {VALID_RANKINGS}
    QUALIFY row_number() OVER (PARTITION BY country_full, rank_date ORDER BY ranking_id) = 1
)"""

LATEST_RANKS = f"""(
    SELECT lower(country_full) AS team, rank FROM {VALID_RANKINGS}
    QUALIFY row_number() OVER (
        PARTITION BY lower(country_full) ORDER BY rank_date DESC, ranking_id) = 1
)"""

CURRENT_RANKINGS = f"""(
    SELECT * FROM {VALID_RANKINGS} WHERE rank_date <= {AS_OF}
    QUALIFY row_number() OVER (PARTITION BY country_full ORDER BY rank_date DESC, ranking_id) = 1
)"""

LATEST_FEED_MESSAGES = """(
    SELECT * FROM result_feed
    QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY sent_at DESC, message_id DESC) = 1
)"""

CURRENT_NETWORK_UNITS = """(
    SELECT * FROM saved_networks
    WHERE model_version = (SELECT max(model_version) FROM saved_networks)
)"""


def with_match_day_ranks(matches: str, rankings: str = DEDUPLICATED_RANKINGS) -> str:
    """Return SQL that adds both match-day ranks and the other two network features to `matches`."""
    return f"""(
        SELECT m.*,
               h.rank AS home_team_rank, h.rank_date AS home_rank_date,
               a.rank AS away_team_rank, a.rank_date AS away_rank_date,
               ({AS_OF} - m.date)::INT AS days_since, {AT_HOME} AS home_advantage
        FROM {matches} m
        ASOF LEFT JOIN {rankings} h ON h.country_full = m.home_team AND m.date >= h.rank_date
        ASOF LEFT JOIN {rankings} a ON a.country_full = m.away_team AND m.date >= a.rank_date
    )"""


def ranked_matches(since_year: int = 1, matches: str = "match_results") -> str:
    """Return SQL for matches from `since_year` onward with both scores and both match-day ranks."""
    return f"""(
        SELECT * FROM {with_match_day_ranks(matches)}
        WHERE year(date) >= {since_year} AND {HAS_SCORES}
          AND home_team_rank IS NOT NULL AND away_team_rank IS NOT NULL
    )"""


def with_latest_ranks(relation: str) -> str:
    """Return SQL that adds each side's latest rank to `relation`, or null if unranked."""
    return f"""(
        SELECT r.*, h.rank AS home_fifa_rank, a.rank AS away_fifa_rank
        FROM {relation} r
        LEFT JOIN {LATEST_RANKS} h ON h.team = lower(r.home_team)
        LEFT JOIN {LATEST_RANKS} a ON a.team = lower(r.away_team)
    )"""


def unpivot_by_side(matches: str) -> str:
    """Return SQL that unpivots each match into one row per side."""
    return f"""(
        SELECT *, 'home' AS side, home_team AS team, away_team AS opponent,
               home_score AS goals_for, away_score AS goals_against
        FROM {matches}
        UNION ALL
        SELECT *, 'away', away_team, home_team, away_score, home_score FROM {matches}
    )"""


def with_network_predictions(relation: str, units: str = CURRENT_NETWORK_UNITS) -> str:
    """Return SQL that adds predictions per model version in `units`. Input rows must be distinct."""
    return f"""(
        SELECT *, round_even(raw_home, 0)::INT AS predicted_home_score,
                  round_even(raw_away, 0)::INT AS predicted_away_score
        FROM (
            SELECT * EXCLUDE (side, goals),
                   sum(goals) FILTER (side = 'home') AS raw_home,
                   sum(goals) FILTER (side = 'away') AS raw_away
            FROM (
                SELECT r.*, model_version, side,
                       w_out * greatest(0, bias
                           + w_home_rank * home_team_rank + w_away_rank * away_team_rank
                           + w_days_since * days_since + w_home_advantage * home_advantage) AS goals
                FROM {relation} r, {units}
            )
            GROUP BY ALL
        )
    )"""


def error_metrics(actual: str, raw_prediction: str) -> str:
    """Return SQL aggregates for the raw MSE, rounded MSE and rounded MAE of a prediction."""
    return f"""
        avg(pow({raw_prediction} - {actual}, 2)) AS raw_mse,
        avg(pow(round_even({raw_prediction}, 0) - {actual}, 2)) AS rounded_mse,
        avg(abs(round_even({raw_prediction}, 0) - {actual})) AS rounded_mae"""


NETWORK_FIXTURES = f"""(
    SELECT fixture_id, home_team, away_team, h.rank AS home_team_rank, a.rank AS away_team_rank,
           0 AS days_since, 1 AS home_advantage,
           h.rank IS NOT NULL AND a.rank IS NOT NULL AS scorable
    FROM fixtures
    LEFT JOIN {CURRENT_RANKINGS} h ON h.country_full = home_team
    LEFT JOIN {CURRENT_RANKINGS} a ON a.country_full = away_team
)"""

SCORABLE_FIXTURES = f"(SELECT * FROM {NETWORK_FIXTURES} WHERE scorable)"
SCORED_FIXTURES = with_network_predictions(SCORABLE_FIXTURES)
SCORED_MATCHES = with_network_predictions(ranked_matches(1900))
