-- needs: dim_teams
-- Team history after one run at 2027-01-01 00:00:00 UTC.
WITH run AS (SELECT TIMESTAMPTZ '2027-01-01 00:00:00+00' AS ts),
cur AS (SELECT team_canonical AS k, max(team_short_name) AS s FROM dim_teams GROUP BY team_canonical),
open_rows AS (SELECT * FROM team_history WHERE dbt_valid_to IS NULL),
changed AS (
  SELECT o.*, c.s AS new_short FROM open_rows o JOIN cur c ON c.k = o.team_canonical
  WHERE o.team_short_name IS DISTINCT FROM c.s
),
fresh AS (
  SELECT k, s FROM cur WHERE k NOT IN (SELECT team_canonical FROM open_rows)
  UNION ALL SELECT team_canonical, new_short FROM changed
)
SELECT team_canonical, team_short_name, dbt_scd_id, dbt_updated_at, dbt_valid_from,
       CASE WHEN dbt_scd_id IN (SELECT dbt_scd_id FROM changed) THEN (SELECT ts FROM run) ELSE dbt_valid_to END
         AS dbt_valid_to
FROM team_history
UNION ALL
SELECT k, s, md5(k || '|' || '2027-01-01 00:00:00.000000'), (SELECT ts FROM run), (SELECT ts FROM run), NULL
FROM fresh
