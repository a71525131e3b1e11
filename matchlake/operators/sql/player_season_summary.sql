-- needs: fact_ball_by_ball
-- Batting and bowling figures per player (composed spelling) and season.
WITH roles AS (
  SELECT *, unnest([batter, non_striker, bowler]) AS name, unnest(['bat', 'end', 'bowl']) AS role FROM fact_ball_by_ball
), sums AS (
  SELECT nfc_normalize(name) AS player_name, season, count(DISTINCT encode(name)) AS spellings,
         coalesce(sum(runs_batter) FILTER (role = 'bat'), 0)::BIGINT AS runs,
         count(*) FILTER (role = 'bat') AS balls_faced,
         count(*) FILTER (role = 'bowl' AND wicket_kind IN
           ('bowled', 'caught', 'caught and bowled', 'lbw', 'stumped', 'hit wicket')) AS wickets,
         coalesce(sum(runs_total - CASE WHEN extras_type IN ('byes', 'legbyes', 'penalty') THEN runs_extras ELSE 0 END)
           FILTER (role = 'bowl'), 0)::BIGINT AS runs_conceded,
         count(*) FILTER (role = 'bowl' AND coalesce(extras_type, '') NOT IN ('wides', 'noballs')) AS legal_balls
  FROM roles WHERE name IS NOT NULL GROUP BY 1, 2
)
SELECT player_name, season, spellings, runs, balls_faced, 100.0::DOUBLE * runs / nullif(balls_faced, 0) AS strike_rate,
       wickets, runs_conceded, legal_balls, 6.0::DOUBLE * runs_conceded / nullif(legal_balls, 0) AS economy
FROM sums
