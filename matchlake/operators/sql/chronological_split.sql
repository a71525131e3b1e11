-- needs: fact_matches
-- train / val / holdout with the default boundaries.
SELECT match_id,
  CASE WHEN season IN ('2022') THEN 'train'
       WHEN season = '2023' AND match_date < DATE '2023-05-01' THEN 'val'
       ELSE 'holdout' END AS split
FROM fact_matches
