-- Ten right-closed bins: bin = 1 + number of inner edges k*0.1 (doubles) below p.
WITH b AS (
  SELECT model, split, actual_outcome::DOUBLE AS y, predicted_probability AS p,
         1 + (SELECT count(*) FROM range(1, 10) r(k) WHERE k * 0.1::DOUBLE < predicted_probability) AS bin
  FROM match_predictions
), per AS (
  SELECT model, split, bin, count(*) AS n, avg(p) AS mp, avg(y) AS ar FROM b GROUP BY model, split, bin
)
SELECT model, split, bin::INTEGER AS bin,
  CASE WHEN bin = 1 THEN 0.0::DOUBLE ELSE (bin - 1) * 0.1::DOUBLE END AS bin_lower,
  CASE WHEN bin = 10 THEN 1.0::DOUBLE ELSE bin * 0.1::DOUBLE END AS bin_upper,
  n::BIGINT AS n_samples, mp::DOUBLE AS mean_predicted, ar::DOUBLE AS actual_rate,
  (sum(n * abs(mp - ar)) OVER (PARTITION BY model, split) / sum(n) OVER (PARTITION BY model, split))::DOUBLE AS ece
FROM per
