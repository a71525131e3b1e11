-- needs: fact_matches
-- The latest twenty decided matches, numbered from the oldest.
SELECT (row_number() OVER (ORDER BY match_date, match_id))::INTEGER AS position, match_id, season, match_date,
       venue, city, team_home, team_away, toss_winner, toss_decision, batting_first, winner,
       batting_first_won, win_margin_type, win_margin
FROM (SELECT * FROM fact_matches ORDER BY match_date DESC, match_id DESC LIMIT 20) t
