"""DuckDB reference queries for each stream's output table after all input has been processed."""

from matchcast.plans.datasets_sql import (
    VALID_RANKINGS,
    LATEST_FEED_MESSAGES,
    HAS_SCORES,
    SCORED_FIXTURES,
    ranked_matches,
    with_network_predictions,
)
from matchcast.plans.ingestion_sql import FILE_LINES, INGEST_RESULT_FILES
from matchcast.plans.leagues_sql import COMPLETE_TIPS
from matchcast.plans.records_sql import team_stats_query
from matchcast.plans.upkeep_sql import MERGE_RESULT_FEED

_STANDING_RESULTS = f"(SELECT * FROM {LATEST_FEED_MESSAGES} WHERE NOT withdrawn)"
_REPORTS = "(SELECT DISTINCT * FROM result_feed WHERE NOT withdrawn)"

STREAM_RESULT_FILES = f"""
SELECT file_id, count(a.line_no) AS accepted_lines,
       count(*) FILTER (l.line_no > 1 AND l.line <> '' AND a.line_no IS NULL) AS rejected_lines,
       min(date) AS first_date, max(date) AS last_date
FROM {FILE_LINES} l LEFT JOIN ({INGEST_RESULT_FILES}) a USING (file_id, line_no)
WHERE kind = 'results' GROUP BY file_id
"""

STREAM_CURRENT_RESULTS = f"""
SELECT match_id, message_id, date, home_team, away_team, home_score, away_score, neutral, messages
FROM {_STANDING_RESULTS} r
JOIN (SELECT match_id, count(DISTINCT message_id) AS messages FROM result_feed GROUP BY 1) c
USING (match_id)
"""

STREAM_TEAM_STATS = team_stats_query(
    f"(SELECT * FROM ({MERGE_RESULT_FEED}) WHERE date >= DATE '2000-01-01')"
)

STREAM_LATEST_RANK = f"""
WITH per_date AS (
    SELECT lower(country_full) AS team, rank_date, first(rank ORDER BY ranking_id) AS rank
    FROM {VALID_RANKINGS} GROUP BY ALL
)
SELECT team, rank_date, rank, lead(rank_date) OVER newest_first AS previous_date,
       lead(rank) OVER newest_first AS previous_rank,
       lead(rank) OVER newest_first - rank AS places_gained
FROM per_date
WINDOW newest_first AS (PARTITION BY team ORDER BY rank_date DESC)
QUALIFY row_number() OVER newest_first = 1
"""

STREAM_NEURAL_FEATURES = f"""
SELECT match_id, home_team_rank, away_team_rank, days_since, home_advantage, home_score, away_score
FROM {ranked_matches(1970, _STANDING_RESULTS)}
"""

STREAM_FIXTURE_SCORING = f"""
SELECT fixture_id, home_team, away_team, model_version, raw_home, raw_away,
       predicted_home_score, predicted_away_score
FROM {SCORED_FIXTURES}
"""

STREAM_ERROR_MONITOR = f"""
SELECT date_trunc('week', sent_at)::DATE AS week_start, count(*) AS messages,
       avg(pow(raw_home - home_score, 2)) AS home_mse,
       avg(pow(raw_away - away_score, 2)) AS away_mse
FROM {with_network_predictions(ranked_matches(matches=_REPORTS))} GROUP BY ALL
"""

STREAM_TIP_SETTLEMENT = f"""
SELECT tip_id, match_id, message_id,
       CASE WHEN submitted_at >= date THEN 'late'
            WHEN home_tip = home_score AND away_tip = away_score THEN 'exact'
            WHEN sign(home_tip - away_tip) = sign(home_score - away_score) THEN 'outcome'
            ELSE 'miss' END AS verdict
FROM {COMPLETE_TIPS} t JOIN {_STANDING_RESULTS} r USING (match_id)
WHERE date IS NOT NULL AND {HAS_SCORES}
"""
