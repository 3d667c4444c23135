"""SQL equivalents of the team statistics jobs."""

from matchcast.plans.datasets_sql import (
    AS_OF,
    HAS_SCORES,
    PLAYED_MATCHES,
    RECENT_MATCHES,
    unpivot_by_side,
)


def _side_stat_aggregates(side: str, other_side: str, condition: str = "true") -> str:
    return f"""
        coalesce(avg(m.{side}_score) FILTER ({condition}), 0) AS {side}_goals_for,
        coalesce(avg(m.{other_side}_score) FILTER ({condition}), 0) AS {side}_goals_against,
        coalesce(avg(m.home_score - m.away_score) FILTER ({condition}), 0) AS {side}_goal_diff,
        count(m.match_id) FILTER ({condition}) AS {side}_matches_played"""


def team_stats_query(matches: str) -> str:
    """Build a query for the four home and four away statistics of each team in `matches`."""
    home_aggregates = _side_stat_aggregates("home", "away", "side = 'home'")
    away_aggregates = _side_stat_aggregates("away", "home", "side = 'away'")
    return f"""
        SELECT team, {home_aggregates}, {away_aggregates}
        FROM {unpivot_by_side(matches)} m WHERE team IS NOT NULL GROUP BY team"""


def _pre_match_stats_query(side: str, other_side: str) -> str:
    return f"""(
        SELECT this.match_id, {_side_stat_aggregates(side, other_side)}
        FROM {RECENT_MATCHES} this
        LEFT JOIN {RECENT_MATCHES} m ON m.{side}_team = this.{side}_team AND m.date < this.date
        GROUP BY this.match_id
    )"""


TEAM_STATS = team_stats_query(RECENT_MATCHES)

HOME_STATS = f"""
SELECT home_team AS team, {_side_stat_aggregates("home", "away")}
FROM {RECENT_MATCHES} m WHERE home_team IS NOT NULL GROUP BY home_team
"""

AWAY_STATS = f"""
SELECT away_team AS team, {_side_stat_aggregates("away", "home")}
FROM {RECENT_MATCHES} m WHERE away_team IS NOT NULL GROUP BY away_team
"""

JOIN_TEAM_STATS = f"""
WITH stats AS ({TEAM_STATS})
SELECT match_id, home_score - away_score AS goal_difference, h.* EXCLUDE (team),
       a.home_goals_for AS home_goals_for_away, a.home_goals_against AS home_goals_against_away,
       a.home_goal_diff AS home_goal_diff_away, a.home_matches_played AS home_matches_played_away,
       a.away_goals_for AS away_goals_for_away, a.away_goals_against AS away_goals_against_away,
       a.away_goal_diff AS away_goal_diff_away, a.away_matches_played AS away_matches_played_away
FROM {RECENT_MATCHES}
LEFT JOIN stats h ON h.team = home_team
LEFT JOIN stats a ON a.team = away_team
"""

PRE_MATCH_TEAM_STATS = f"""
SELECT * FROM {_pre_match_stats_query("home", "away")} h
JOIN {_pre_match_stats_query("away", "home")} a USING (match_id)
"""

RECENCY_WEIGHTED_TEAM_STATS = f"""
SELECT team, side, count(*) AS matches, sum(weight) AS total_weight,
       sum(weight * goals_for) / sum(weight) AS goals_for,
       sum(weight * goals_against) / sum(weight) AS goals_against
FROM (SELECT *, exp((date - {AS_OF}) / 365) AS weight FROM {unpivot_by_side(RECENT_MATCHES)})
WHERE team IS NOT NULL AND {HAS_SCORES}
GROUP BY team, side
"""

RECENT_FORM = f"""
WITH sides AS (
    SELECT match_id, side, team, date, goals_for, goals_against,
           row_number() OVER (PARTITION BY team ORDER BY date, match_id) AS number,
           rank() OVER (PARTITION BY team ORDER BY date) AS first_of_day
    FROM {unpivot_by_side(PLAYED_MATCHES)}
), wanted AS (
    SELECT *, first_of_day - unnest([1, 2, 3, 4, 5]) AS earlier FROM sides
)
SELECT w.match_id, w.side, w.team, count(e.number)::INT AS matches,
       count(*) FILTER (e.goals_for > e.goals_against)::INT AS wins,
       count(*) FILTER (e.goals_for = e.goals_against)::INT AS draws,
       coalesce(sum(e.goals_for), 0)::BIGINT AS goals_for,
       coalesce(sum(e.goals_against), 0)::BIGINT AS goals_against,
       min(w.date - e.date)::INT AS rest_days
FROM wanted w LEFT JOIN sides e ON e.team = w.team AND e.number = w.earlier
GROUP BY w.match_id, w.side, w.team
"""

FIXTURE_HEAD_TO_HEAD = f"""
SELECT fixture_id, count(match_id) AS meetings,
       count(*) FILTER (m.goals_for > m.goals_against) AS wins,
       count(*) FILTER (m.goals_for = m.goals_against) AS draws,
       count(*) FILTER (m.goals_for < m.goals_against) AS losses,
       coalesce(sum(m.goals_for), 0)::BIGINT AS goals_for,
       coalesce(sum(m.goals_against), 0)::BIGINT AS goals_against,
       max(date) AS last_meeting
FROM fixtures f
LEFT JOIN (SELECT * FROM {unpivot_by_side(PLAYED_MATCHES)} WHERE date <= {AS_OF}) m
       ON m.team = f.home_team AND m.opponent = f.away_team
GROUP BY fixture_id
"""

EXACT_DISTINCT_OPPONENTS = f"""
SELECT team, coalesce(decade::VARCHAR, 'all') AS period, count(*) AS matches,
       count(DISTINCT opponent) AS opponents
FROM (SELECT *, year(date) // 10 * 10 AS decade FROM {unpivot_by_side(PLAYED_MATCHES)})
GROUP BY GROUPING SETS ((team, decade), (team))
"""
