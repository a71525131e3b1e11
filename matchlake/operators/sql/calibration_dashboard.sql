-- needs: fact_matches, holdout_predictions
-- Right-closed bins of the stored holdout predictions, with Brier score and count.
WITH b AS (
  SELECT actual_outcome::DOUBLE AS y, predicted_probability AS p,
         1 + (SELECT count(*) FROM range(1, 10) r(k) WHERE k * 0.1::DOUBLE < predicted_probability) AS bin
  FROM holdout_predictions
), per AS (SELECT bin, count(*) AS n, avg(p) AS mp, avg(y) AS ar FROM b GROUP BY bin),
tot AS (SELECT avg((p - y) * (p - y)) AS brier, count(*) AS n_total FROM b)
SELECT bin::INTEGER AS bin,
  CASE WHEN bin = 1 THEN 0.0::DOUBLE ELSE (bin - 1) * 0.1::DOUBLE END AS bin_lower,
  CASE WHEN bin = 10 THEN 1.0::DOUBLE ELSE bin * 0.1::DOUBLE END AS bin_upper,
  n::BIGINT AS n_samples, mp::DOUBLE AS mean_predicted, ar::DOUBLE AS actual_rate,
  (sum(n * abs(mp - ar)) OVER () / sum(n) OVER ())::DOUBLE AS ece, tot.brier::DOUBLE AS brier_score,
  tot.n_total::BIGINT AS n_total
FROM per, tot
