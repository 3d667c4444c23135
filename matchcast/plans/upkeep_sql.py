"""SQL equivalents of the results returned by the maintenance jobs."""

from matchcast.plans.datasets_sql import (
    AS_OF,
    LATEST_FEED_MESSAGES,
    DEDUPLICATED_RANKINGS,
    with_match_day_ranks,
)
from matchcast.plans.ingestion_sql import INGEST_RANKING_FILES

MERGE_RESULT_FEED = f"""
SELECT match_id, date, home_team, away_team, home_score, away_score, neutral, tournament,
       'kept' AS change
FROM match_results WHERE match_id NOT IN (SELECT match_id FROM result_feed)
UNION ALL
SELECT d.match_id, d.date, d.home_team, d.away_team, d.home_score, d.away_score, d.neutral,
       m.tournament, CASE WHEN m.match_id IS NULL THEN 'inserted' ELSE 'updated' END
FROM {LATEST_FEED_MESSAGES} d LEFT JOIN match_results m ON m.match_id = d.match_id
WHERE NOT withdrawn
"""

MERGE_RANK_SNAPSHOT = f"""
SELECT country_full, rank_date, coalesce(s.rank, h.rank) AS rank,
       CASE WHEN h.rank_date IS NULL THEN 'inserted'
            WHEN s.rank IS NOT NULL AND s.rank IS DISTINCT FROM h.rank THEN 'updated'
            ELSE 'kept' END AS change
FROM {DEDUPLICATED_RANKINGS} h
FULL JOIN (
    SELECT team AS country_full, {AS_OF} AS rank_date, min(rank) AS rank
    FROM rank_snapshot WHERE team IS NOT NULL AND rank IS NOT NULL GROUP BY team
) s USING (country_full, rank_date)
"""

_CORRECTED_RANKINGS = f"""(
    SELECT country_full, rank_date, rank
    FROM (SELECT * FROM team_rankings UNION ALL BY NAME ({INGEST_RANKING_FILES}))
    WHERE country_full IS NOT NULL AND rank_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY country_full, rank_date ORDER BY file_id NULLS LAST, line_no, ranking_id) = 1
)"""

BACKFILL_MATCH_RANKS = f"""
SELECT * FROM (
    SELECT match_id, unnest(['home', 'away']) AS side,
           unnest([o.home_team_rank, o.away_team_rank]) AS old_rank,
           unnest([n.home_team_rank, n.away_team_rank]) AS new_rank
    FROM {with_match_day_ranks("match_results")} o
    JOIN {with_match_day_ranks("match_results", _CORRECTED_RANKINGS)} n USING (match_id)
)
WHERE old_rank IS DISTINCT FROM new_rank
"""
