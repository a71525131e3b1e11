-- needs: fact_matches, dim_teams
-- Choice lists: canonical teams and non-NULL raw venues of decided matches.
SELECT DISTINCT 'team' AS kind, team_canonical AS value FROM dim_teams
UNION ALL
SELECT DISTINCT 'venue', venue FROM fact_matches WHERE venue IS NOT NULL
