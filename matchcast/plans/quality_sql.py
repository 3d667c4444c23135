"""SQL equivalents of the data quality checks."""

from matchcast.plans.datasets_sql import (
    AS_OF,
    VALID_RANKINGS,
    HAS_SCORES,
    unpivot_by_side,
)

VALIDATE_RESULTS = f"""
SELECT * FROM (
    SELECT match_id, unnest([
        CASE WHEN date IS NULL THEN 'no_date' END,
        CASE WHEN home_team IS NULL OR away_team IS NULL THEN 'no_team' END,
        CASE WHEN home_team = away_team THEN 'same_team' END,
        CASE WHEN home_score IS NULL OR away_score IS NULL THEN 'no_score' END,
        CASE WHEN home_score < 0 OR away_score < 0 THEN 'negative_score' END,
        CASE WHEN date > {AS_OF} AND coalesce(home_score, away_score) IS NOT NULL
             THEN 'future_result' END,
        CASE WHEN neutral IS NULL THEN 'no_venue_flag' END
    ]) AS problem
    FROM match_results
)
WHERE problem IS NOT NULL
"""

REPEATED_MATCHES = f"""
SELECT date, team AS team_a, opponent AS team_b, count(*) AS listings,
       min(match_id) AS first_match_id,
       count(DISTINCT (goals_for, goals_against)) FILTER ({HAS_SCORES}) AS scorelines,
       count(DISTINCT side) = 2 AS sides_swapped
FROM {unpivot_by_side("match_results")}
WHERE date IS NOT NULL AND team < opponent
GROUP BY date, team, opponent HAVING count(*) > 1
"""

RANKING_CONFLICTS = f"""
SELECT country_full, rank_date, count(*) AS listings, min(ranking_id) AS used_ranking_id,
       first(rank ORDER BY ranking_id) AS used_rank, min(rank) AS best_rank,
       max(rank) AS worst_rank, count(DISTINCT [rank]) > 1 AS conflicting
FROM {VALID_RANKINGS}
GROUP BY country_full, rank_date HAVING count(*) > 1
"""
