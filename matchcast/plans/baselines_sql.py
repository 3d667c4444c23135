"""Reference SQL for the team mean baseline forecast."""

from matchcast.plans.datasets_sql import HAS_SCORES, RECENT_MATCHES

TEAM_MEAN_FORECAST = f"""
WITH history AS (SELECT * FROM {RECENT_MATCHES} WHERE {HAS_SCORES}),
overall AS (SELECT avg(home_score) AS home, avg(away_score) AS away FROM history),
hosts AS (
    SELECT home_team, avg(home_score) AS home, avg(away_score) AS away FROM history GROUP BY 1
), visitors AS (
    SELECT away_team, avg(home_score) AS home, avg(away_score) AS away FROM history GROUP BY 1
)
SELECT fixture_id,
       (coalesce(h.home, o.home) + coalesce(v.home, o.home)) / 2 AS expected_home,
       (coalesce(h.away, o.away) + coalesce(v.away, o.away)) / 2 AS expected_away,
       (h.home IS NULL)::INT + (v.home IS NULL)::INT AS fallbacks
FROM fixtures LEFT JOIN hosts h USING (home_team) LEFT JOIN visitors v USING (away_team), overall o
"""
