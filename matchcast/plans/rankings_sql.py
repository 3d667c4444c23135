"""SQL equivalents of the ranking tables and rank lookups."""

from matchcast.plans.datasets_sql import (
    AS_OF,
    VALID_RANKINGS,
    CURRENT_RANKINGS,
    NETWORK_FIXTURES,
    DEDUPLICATED_RANKINGS,
    RECENT_MATCHES,
    with_latest_ranks,
    with_match_day_ranks,
)

LATEST_RANK = f"""
SELECT *, count(*) OVER (PARTITION BY team) AS spellings
FROM (
    SELECT country_full, lower(country_full) AS team, rank_date, rank FROM {VALID_RANKINGS}
    QUALIFY row_number() OVER (PARTITION BY country_full ORDER BY rank_date DESC, ranking_id) = 1
)
"""

MOST_RECENT_RANK = (
    f"SELECT country_full, ranking_id, rank_date, rank FROM {CURRENT_RANKINGS}"
)

RANK_HISTORY_UNTIL = f"""
SELECT ranking_id, country_full, rank_date, rank,
       row_number() OVER (
           PARTITION BY country_full ORDER BY rank_date DESC, ranking_id)::INT AS recency
FROM team_rankings
WHERE rank_date <= {AS_OF}
  AND country_full IN (SELECT home_team FROM fixtures UNION SELECT away_team FROM fixtures)
"""

RANK_VALIDITY_PERIODS = f"""
WITH runs AS (
    SELECT *, row_number() OVER (PARTITION BY country_full ORDER BY rank_date)
              - row_number() OVER (PARTITION BY country_full, rank ORDER BY rank_date) AS run
    FROM {DEDUPLICATED_RANKINGS}
)
SELECT country_full, min(rank_date) AS valid_from,
       lead(min(rank_date)) OVER (PARTITION BY country_full ORDER BY min(rank_date)) AS valid_to,
       rank, count(*) AS publications
FROM runs GROUP BY country_full, rank, run
"""

ASOF_RANK = f"""
SELECT match_id, home_team_rank, home_rank_date, away_team_rank, away_rank_date
FROM {with_match_day_ranks("match_results")}
"""

JOIN_LATEST_RANK = f"""
SELECT match_id, home_team, away_team, home_fifa_rank, away_fifa_rank
FROM {with_latest_ranks(RECENT_MATCHES)}
"""

RANK_ON_DATE = f"SELECT * FROM {NETWORK_FIXTURES}"
