-- Five bins cut at the interpolated 20/40/60/80th percentiles; bin = edges strictly below p.
WITH e AS (
  SELECT model, split, quantile_cont(predicted_probability, [0.2, 0.4, 0.6, 0.8]) AS q
  FROM match_predictions GROUP BY model, split
), b AS (
  SELECT m.model, m.split, m.predicted_probability AS p, m.actual_outcome::DOUBLE AS y,
         (CASE WHEN e.q[1] < m.predicted_probability THEN 1 ELSE 0 END
          + CASE WHEN e.q[2] < m.predicted_probability THEN 1 ELSE 0 END
          + CASE WHEN e.q[3] < m.predicted_probability THEN 1 ELSE 0 END
          + CASE WHEN e.q[4] < m.predicted_probability THEN 1 ELSE 0 END) AS bin
  FROM match_predictions m JOIN e ON m.model = e.model AND m.split = e.split
)
SELECT model, split, bin::INTEGER AS bin, count(*)::BIGINT AS n_samples, avg(p)::DOUBLE AS mean_predicted,
       avg(y)::DOUBLE AS observed_rate
FROM b GROUP BY model, split, bin
