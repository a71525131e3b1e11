-- Accuracy at 0.5, clipped log loss, Brier score and row count per model and split.
SELECT model, split, count(*)::BIGINT AS n_samples,
  avg(CASE WHEN (p >= 0.5) = (y = 1) THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
  (-avg(y * ln(q) + (1 - y) * ln(1 - q)))::DOUBLE AS log_loss,
  avg((p - y) * (p - y))::DOUBLE AS brier_score
FROM (
  SELECT model, split, actual_outcome::DOUBLE AS y, predicted_probability AS p,
         least(greatest(predicted_probability, 2.220446049250313e-16::DOUBLE),
               1.0::DOUBLE - 2.220446049250313e-16::DOUBLE) AS q
  FROM match_predictions
) t
GROUP BY model, split
