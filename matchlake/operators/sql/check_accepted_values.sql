-- needs: fact_matches, match_set, fact_ball_by_ball
-- Distinct values outside the declared lists, with their row counts; NULL passes.
SELECT 'silver_deliveries' AS table_name, 'innings' AS column_name, innings::VARCHAR AS value, count(*)::BIGINT AS rows
FROM silver_deliveries WHERE innings IS NOT NULL AND innings NOT IN (1, 2, 3, 4) GROUP BY innings
UNION ALL
SELECT 'fact_ball_by_ball', 'innings', innings::VARCHAR, count(*)::BIGINT
FROM fact_ball_by_ball WHERE innings IS NOT NULL AND innings NOT IN (1, 2, 3, 4) GROUP BY innings
UNION ALL
SELECT 'match_set', 'split', split, count(*)::BIGINT
FROM match_set WHERE split IS NOT NULL AND split NOT IN ('train', 'val', 'holdout') GROUP BY split
UNION ALL
SELECT 'silver_matches', 'toss_decision', toss_decision, count(*)::BIGINT
FROM silver_matches WHERE toss_decision IS NOT NULL AND toss_decision NOT IN ('bat', 'field') GROUP BY toss_decision
