"""SQL equivalent of the unmatched team names report."""

UNMATCHED_TEAM_NAMES = """
SELECT team, count(*) FILTER (in_match) AS match_uses,
       count(*) FILTER (NOT in_match) AS fixture_uses,
       EXISTS (FROM team_rankings WHERE lower(country_full) = lower(team)) AS found_in_lower_case
FROM (
    SELECT unnest([home_team, away_team]) AS team, true AS in_match FROM match_results
    UNION ALL
    SELECT unnest([home_team, away_team]), false FROM fixtures
)
WHERE team IS NOT NULL AND NOT EXISTS (FROM team_rankings WHERE country_full = team)
GROUP BY team
"""
