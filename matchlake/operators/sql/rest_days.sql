-- needs: fact_matches
-- Days since each side's latest strictly earlier match.
SELECT f.match_id,
  (f.match_date - (SELECT max(h.match_date) FROM fact_matches h WHERE h.match_date < f.match_date
     AND (h.team_home = f.team_home OR h.team_away = f.team_home)))::INTEGER AS days_since_team_home_last_match,
  (f.match_date - (SELECT max(h.match_date) FROM fact_matches h WHERE h.match_date < f.match_date
     AND (h.team_home = f.team_away OR h.team_away = f.team_away)))::INTEGER AS days_since_team_away_last_match
FROM fact_matches f
