-- needs: fact_matches
-- Per season: matches, labelled matches, bat-first win percentage rounded half-to-even to one decimal.
SELECT season, count(*)::BIGINT AS matches, count(batting_first_won)::BIGINT AS labelled,
  CASE WHEN count(batting_first_won) > 0 THEN
    round_even(10.0::DOUBLE * (100.0::DOUBLE * (count(*) FILTER (WHERE batting_first_won)::DOUBLE
                                                 / count(batting_first_won))), 0) / 10.0::DOUBLE
  END AS bat_first_win_rate
FROM fact_matches GROUP BY season
