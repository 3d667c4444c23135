"""SQL equivalents of the batch inference jobs."""

from matchcast.plans.datasets_sql import (
    AS_OF,
    SCORABLE_FIXTURES,
    SCORED_FIXTURES,
    unpivot_by_side,
    with_network_predictions,
)
from matchcast.plans.ingestion_sql import INGEST_FIXTURE_FILES, INGEST_RANKING_FILES

REPORT_LINE_N = """
    if(n <= 35, 1, 2 + (n - 36) // 37)::INT AS page,
    if(n <= 35, n, 1 + (n - 36) % 37)::INT AS line_no,
    home_team || ' vs ' || away_team || ' - '
        || predicted_home_score || ' : ' || predicted_away_score AS line
"""

LOAD_AND_PREDICT = f"""
SELECT fixture_id, home_team, away_team, predicted_home_score, predicted_away_score,
       {REPORT_LINE_N}
FROM (SELECT *, row_number() OVER (ORDER BY fixture_id) AS n FROM {SCORED_FIXTURES})
"""

PREDICT_FROM_FILES = f"""
WITH ranks AS (
    SELECT country_full, rank FROM ({INGEST_RANKING_FILES}) WHERE rank_date <= {AS_OF}
    QUALIFY row_number() OVER (
        PARTITION BY country_full ORDER BY rank_date DESC, file_id, line_no) = 1
), scorable AS (
    SELECT file_id, line_no AS source_line, home_team, away_team,
           h.rank AS home_team_rank, a.rank AS away_team_rank, 0 AS days_since, 1 AS home_advantage
    FROM ({INGEST_FIXTURE_FILES})
    JOIN ranks h ON h.country_full = home_team AND h.rank IS NOT NULL
    JOIN ranks a ON a.country_full = away_team AND a.rank IS NOT NULL
)
SELECT file_id, source_line, {REPORT_LINE_N}
FROM (
    SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY source_line) AS n
    FROM {with_network_predictions("scorable")}
)
"""

LOAD_MODELS = f"""
SELECT fixture_id, model_version, raw_home, raw_away, predicted_home_score, predicted_away_score
FROM {with_network_predictions(SCORABLE_FIXTURES, "saved_networks")}
"""

MODEL_VERSION_CHANGES = f"""
WITH scored AS (
    SELECT *, dense_rank() OVER (ORDER BY model_version DESC) AS age FROM ({LOAD_MODELS})
)
SELECT fixture_id,
       o.predicted_home_score AS old_home_score, o.predicted_away_score AS old_away_score,
       n.predicted_home_score AS new_home_score, n.predicted_away_score AS new_away_score
FROM scored o JOIN scored n USING (fixture_id)
WHERE o.age = 2 AND n.age = 1
  AND (old_home_score <> new_home_score OR old_away_score <> new_away_score)
"""

PREDICTED_STANDINGS = f"""
WITH results AS (
    SELECT home_team, away_team,
           predicted_home_score AS home_score, predicted_away_score AS away_score
    FROM {SCORED_FIXTURES} WHERE home_team <> away_team
), totals AS (
    SELECT team, count(*) AS played, count(*) FILTER (goals_for > goals_against) AS wins,
           count(*) FILTER (goals_for = goals_against) AS draws,
           sum(goals_for)::BIGINT AS goals_for, sum(goals_against)::BIGINT AS goals_against,
           3 * wins + draws AS points
    FROM {unpivot_by_side("results")} GROUP BY team
)
SELECT *, rank() OVER (ORDER BY points DESC, goals_for - goals_against DESC, goals_for DESC)
          AS position
FROM totals
"""
