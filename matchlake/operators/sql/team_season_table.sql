-- needs: fact_ball_by_ball
-- Matches, wins, no-results and net run rate per season and canonical team.
WITH played AS (
  SELECT DISTINCT m.match_id, m.season, t.team_canonical AS team, m.winner
  FROM silver_matches m JOIN team_lookup t ON t.team_variant IN (m.team_home, m.team_away)
), results AS (
  SELECT p.season, p.team, count(*) AS matches, count(*) FILTER (w.team_canonical = p.team) AS wins,
         count(*) FILTER (p.winner IS NULL) AS no_results
  FROM played p LEFT JOIN team_lookup w ON w.team_variant = p.winner GROUP BY 1, 2
), balls AS (
  SELECT season, batting_team, bowling_team, runs_total,
         CASE WHEN extras_type IN ('wides', 'noballs') THEN 0 ELSE 1 END AS legal FROM fact_ball_by_ball
), made AS (
  SELECT season, team_canonical AS team, sum(runs_total) AS runs, sum(legal) AS n
  FROM balls JOIN team_lookup ON team_variant = batting_team GROUP BY 1, 2
), given AS (
  SELECT season, team_canonical AS team, sum(runs_total) AS runs, sum(legal) AS n
  FROM balls JOIN team_lookup ON team_variant = bowling_team GROUP BY 1, 2
)
SELECT r.season, r.team, r.matches, r.wins, r.no_results,
       coalesce(f.runs, 0)::BIGINT AS runs_for, coalesce(f.n, 0)::BIGINT AS balls_for,
       coalesce(a.runs, 0)::BIGINT AS runs_against, coalesce(a.n, 0)::BIGINT AS balls_against,
       6 * (f.runs::DOUBLE / nullif(f.n, 0) - a.runs::DOUBLE / nullif(a.n, 0)) AS net_run_rate
FROM results r LEFT JOIN made f USING (season, team) LEFT JOIN given a USING (season, team)
