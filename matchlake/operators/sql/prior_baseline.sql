-- needs: match_set
-- Every labelled match scored with the mean label of the labelled train rows.
WITH rows AS (SELECT match_id, split, CASE WHEN batting_first_won THEN 1 ELSE 0 END AS label
              FROM match_set WHERE batting_first_won IS NOT NULL),
rate AS (SELECT avg(label)::DOUBLE AS p FROM rows WHERE split = 'train')
SELECT r.match_id, r.split, r.label::INTEGER AS label, rate.p FROM rows r, rate WHERE rate.p IS NOT NULL
