"""Reference SQL for the feature profiling and rank lookup diagnostics."""

from matchcast.plans.datasets_sql import (
    RECENT_MATCHES,
    SCORABLE_FIXTURES,
    YEAR,
    ranked_matches,
    with_latest_ranks,
    with_match_day_ranks,
)

_NETWORK_FEATURES = ["home_team_rank", "away_team_rank", "days_since", "home_advantage"]
_UNPIVOTED_FEATURES = f"unnest({_NETWORK_FEATURES}) AS feature, unnest([{', '.join(_NETWORK_FEATURES)}]) AS value"

RANK_COVERAGE = f"""
SELECT {YEAR} AS year, count(*) AS matches,
       count(home_team_rank + away_team_rank) AS both_ranked,
       count(*) FILTER ((home_team_rank IS NULL) <> (away_team_rank IS NULL)) AS one_ranked,
       count(*) FILTER (home_team_rank IS NULL AND away_team_rank IS NULL) AS none_ranked,
       count(*) FILTER (home_fifa_rank IS NULL OR away_fifa_rank IS NULL) AS defaulted
FROM {with_latest_ranks(with_match_day_ranks("match_results"))}
WHERE date IS NOT NULL GROUP BY ALL
"""

LATEST_RANK_LEAKAGE = f"""
SELECT year, count(*) AS sides, count(*) FILTER (gap <> 0) AS differing,
       avg(abs(gap)) AS mean_abs_gap, max(abs(gap)) AS max_abs_gap
FROM (
    SELECT {YEAR} AS year,
           unnest([home_fifa_rank - home_team_rank, away_fifa_rank - away_team_rank]) AS gap
    FROM {with_latest_ranks(with_match_day_ranks(RECENT_MATCHES))}
)
WHERE gap IS NOT NULL GROUP BY year
"""

FEATURE_LABEL_CORRELATIONS = f"WITH used AS {ranked_matches(1970)}" + "UNION ALL".join(
    f"""
    SELECT '{feature}' AS feature, '{label}' AS label, count(*) AS matches,
           nullif(corr({feature}, {label}), 'NaN'::DOUBLE) AS correlation
    FROM used
    """ for feature in _NETWORK_FEATURES for label in ("home_score", "away_score")
)

TRAINING_SERVING_SHIFT = f"""
SELECT dataset, feature, count(*) AS row_count, avg(value) AS mean, stddev_pop(value) AS stddev,
       min(value) AS minimum, max(value) AS maximum
FROM (
    SELECT 'training' AS dataset, {_UNPIVOTED_FEATURES} FROM {ranked_matches(1970)}
    UNION ALL
    SELECT 'serving', {_UNPIVOTED_FEATURES} FROM {SCORABLE_FIXTURES}
)
GROUP BY dataset, feature
"""
