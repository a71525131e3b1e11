-- needs: fact_matches
-- Headline numbers of the decided matches.
SELECT count(*)::BIGINT AS matches, count(DISTINCT season)::BIGINT AS seasons,
  CASE WHEN count(batting_first_won) > 0
       THEN 100.0::DOUBLE * (count(*) FILTER (WHERE batting_first_won)::DOUBLE / count(batting_first_won)) END
    AS bat_first_win_pct
FROM fact_matches
