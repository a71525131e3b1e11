-- needs: fact_matches
-- One row per NULL in a required column of the match facts.
SELECT match_id, column_name FROM (
  SELECT match_id, 'match_id' AS column_name FROM fact_matches WHERE match_id IS NULL
  UNION ALL SELECT match_id, 'season' FROM fact_matches WHERE season IS NULL
  UNION ALL SELECT match_id, 'match_date' FROM fact_matches WHERE match_date IS NULL
  UNION ALL SELECT match_id, 'team_home' FROM fact_matches WHERE team_home IS NULL
  UNION ALL SELECT match_id, 'team_away' FROM fact_matches WHERE team_away IS NULL
  UNION ALL SELECT match_id, 'winner' FROM fact_matches WHERE winner IS NULL
  UNION ALL SELECT match_id, 'batting_first' FROM fact_matches WHERE batting_first IS NULL
  UNION ALL SELECT match_id, 'batting_first_won' FROM fact_matches WHERE batting_first_won IS NULL
) v
