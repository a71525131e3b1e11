-- needs: fact_matches
-- The ten features for each request from decided matches strictly before its date.
SELECT r.request_id,
  (SELECT avg(CASE WHEN x.winner = r.team_home THEN 1.0 ELSE 0.0 END)::DOUBLE FROM (
     SELECT h.winner FROM fact_matches h WHERE h.match_date < r.target_date
       AND (h.team_home = r.team_home OR h.team_away = r.team_home)
     ORDER BY h.match_date DESC, h.match_id DESC LIMIT 5) x) AS team_home_form_5,
  (SELECT avg(CASE WHEN x.winner = r.team_away THEN 1.0 ELSE 0.0 END)::DOUBLE FROM (
     SELECT h.winner FROM fact_matches h WHERE h.match_date < r.target_date
       AND (h.team_home = r.team_away OR h.team_away = r.team_away)
     ORDER BY h.match_date DESC, h.match_id DESC LIMIT 5) x) AS team_away_form_5,
  p.played AS h2h_matches_played, p.wins AS team_home_h2h_wins,
  CASE WHEN p.played > 0 THEN p.wins::DOUBLE / p.played END AS team_home_h2h_win_rate,
  (SELECT count(*) FROM fact_matches h WHERE h.match_date < r.target_date AND h.venue = r.venue)::BIGINT
    AS venue_matches_played,
  (SELECT avg(CASE WHEN h.batting_first_won THEN 1.0 ELSE 0.0 END)::DOUBLE FROM fact_matches h
    WHERE h.match_date < r.target_date AND h.venue = r.venue) AS venue_bat_first_win_rate,
  (r.target_date - (SELECT max(h.match_date) FROM fact_matches h WHERE h.match_date < r.target_date
     AND (h.team_home = r.team_home OR h.team_away = r.team_home)))::INTEGER AS days_since_team_home_last_match,
  (r.target_date - (SELECT max(h.match_date) FROM fact_matches h WHERE h.match_date < r.target_date
     AND (h.team_home = r.team_away OR h.team_away = r.team_away)))::INTEGER AS days_since_team_away_last_match,
  (1 + (SELECT count(*) FROM fact_matches h WHERE h.season = CAST(year(r.target_date) AS VARCHAR)
     AND h.match_date < r.target_date))::BIGINT AS match_number_in_season
FROM match_requests r,
LATERAL (
  SELECT count(*)::BIGINT AS played,
         count(*) FILTER (WHERE h.winner = r.team_home)::BIGINT AS wins
  FROM fact_matches h WHERE h.match_date < r.target_date
    AND ((h.team_home = r.team_home AND h.team_away = r.team_away)
      OR (h.team_home = r.team_away AND h.team_away = r.team_home))
) p
