-- needs: match_set
-- Feature values outside their inclusive bounds; NULL passes.
SELECT match_id, column_name, value FROM (
  SELECT match_id, 'team_home_form_5' AS column_name, team_home_form_5::DOUBLE AS value FROM match_set
    WHERE team_home_form_5 < 0 OR team_home_form_5 > 1
  UNION ALL SELECT match_id, 'team_away_form_5', team_away_form_5 FROM match_set
    WHERE team_away_form_5 < 0 OR team_away_form_5 > 1
  UNION ALL SELECT match_id, 'team_home_h2h_win_rate', team_home_h2h_win_rate FROM match_set
    WHERE team_home_h2h_win_rate < 0 OR team_home_h2h_win_rate > 1
  UNION ALL SELECT match_id, 'venue_bat_first_win_rate', venue_bat_first_win_rate FROM match_set
    WHERE venue_bat_first_win_rate < 0 OR venue_bat_first_win_rate > 1
  UNION ALL SELECT match_id, 'h2h_matches_played', h2h_matches_played FROM match_set WHERE h2h_matches_played < 0
  UNION ALL SELECT match_id, 'team_home_h2h_wins', team_home_h2h_wins FROM match_set WHERE team_home_h2h_wins < 0
  UNION ALL SELECT match_id, 'venue_matches_played', venue_matches_played FROM match_set WHERE venue_matches_played < 0
  UNION ALL SELECT match_id, 'days_since_team_home_last_match', days_since_team_home_last_match FROM match_set
    WHERE days_since_team_home_last_match < 0
  UNION ALL SELECT match_id, 'days_since_team_away_last_match', days_since_team_away_last_match FROM match_set
    WHERE days_since_team_away_last_match < 0
  UNION ALL SELECT match_id, 'match_number_in_season', match_number_in_season FROM match_set
    WHERE match_number_in_season < 1
) v
