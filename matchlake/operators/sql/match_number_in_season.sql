-- needs: fact_matches
-- One plus the earlier decided matches of the same season string.
SELECT f.match_id,
  (1 + (SELECT count(*) FROM fact_matches h WHERE h.season = f.season AND h.match_date < f.match_date))::BIGINT
    AS match_number_in_season
FROM fact_matches f
