-- needs: match_set, dim_teams, fact_matches
-- Encoder categories (labelled train rows, NULL counting) against warehouse totals.
WITH train AS (SELECT * FROM match_set WHERE split = 'train' AND batting_first_won IS NOT NULL)
SELECT (SELECT count(DISTINCT team_home) + coalesce(max(CASE WHEN team_home IS NULL THEN 1 ELSE 0 END), 0) FROM train)::BIGINT
         AS teams_known,
       (SELECT count(DISTINCT team_canonical) FROM dim_teams)::BIGINT AS teams_total,
       (SELECT count(DISTINCT venue) + coalesce(max(CASE WHEN venue IS NULL THEN 1 ELSE 0 END), 0) FROM train)::BIGINT
         AS venues_known,
       (SELECT count(DISTINCT venue) FROM fact_matches WHERE venue IS NOT NULL)::BIGINT AS venues_total
