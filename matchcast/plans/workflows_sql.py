"""SQL queries for the consolidated match history and the published forecast pages."""

from matchcast.plans.datasets_sql import AS_OF, with_network_predictions
from matchcast.plans.ingestion_sql import INGEST_RANKING_FILES, INGEST_RESULT_FILES
from matchcast.plans.serving_sql import REPORT_LINE_N
from matchcast.plans.upkeep_sql import MERGE_RESULT_FEED

CONSOLIDATE_MATCH_HISTORY = f"""
SELECT date, home_team, away_team, home_score, away_score, neutral, source,
       count(*) OVER same AS listings,
       count(DISTINCT if(home_team < away_team, [home_score, away_score], [away_score, home_score]))
           OVER same > 1 AS disputed
FROM (
    SELECT *, if(change = 'kept', 'stored', 'feed') AS source FROM ({MERGE_RESULT_FEED})
    UNION ALL BY NAME
    SELECT *, 'file' AS source FROM ({INGEST_RESULT_FILES})
)
WHERE date <= {AS_OF} AND home_team <> away_team AND home_score >= 0 AND away_score >= 0
WINDOW same AS (PARTITION BY date, least(home_team, away_team), greatest(home_team, away_team))
QUALIFY row_number() OVER (
    same ORDER BY source <> 'feed', match_id NULLS LAST, file_id, line_no) = 1
"""

PUBLISH_CURRENT_FORECAST = f"""
WITH ranks AS (
    SELECT country_full, rank
    FROM (
        SELECT team AS country_full, {AS_OF} AS rank_date, rank, rank AS snapshot_rank
        FROM rank_snapshot WHERE rank IS NOT NULL
        UNION ALL BY NAME ({INGEST_RANKING_FILES})
        UNION ALL BY NAME SELECT * FROM team_rankings
    )
    WHERE rank_date <= {AS_OF}
    QUALIFY row_number() OVER (
        PARTITION BY country_full
        ORDER BY rank_date DESC, snapshot_rank NULLS LAST, file_id NULLS LAST, line_no, ranking_id
    ) = 1
), scorable AS (
    SELECT fixture_id, home_team, away_team,
           h.rank AS home_team_rank, a.rank AS away_team_rank, 0 AS days_since, 1 AS home_advantage
    FROM fixtures
    JOIN ranks h ON h.country_full = home_team AND h.rank IS NOT NULL
    JOIN ranks a ON a.country_full = away_team AND a.rank IS NOT NULL
), report_lines AS (
    SELECT {REPORT_LINE_N}
    FROM (
        SELECT *, row_number() OVER (ORDER BY fixture_id) AS n FROM {with_network_predictions("scorable")}
    )
    UNION ALL
    VALUES (1, -1, 'Predikerte resultater for kommende kamper'), (1, 0, repeat('-', 80))
)
SELECT page, count(*) FILTER (line_no > 0)::INT AS score_lines,
       string_agg(line, chr(10) ORDER BY line_no) AS text
FROM report_lines GROUP BY page
"""
