-- needs: match_set, prior_baseline
-- Metrics of the constant training-rate forecast per split.
SELECT split, count(*)::BIGINT AS n_samples,
  avg(CASE WHEN (p >= 0.5) = (label = 1) THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy,
  (-avg(label * ln(least(greatest(p, 2.220446049250313e-16::DOUBLE), 1.0::DOUBLE - 2.220446049250313e-16::DOUBLE))
        + (1 - label) * ln(1 - least(greatest(p, 2.220446049250313e-16::DOUBLE),
                                     1.0::DOUBLE - 2.220446049250313e-16::DOUBLE))))::DOUBLE AS log_loss,
  avg((p - label) * (p - label))::DOUBLE AS brier_score,
  CASE WHEN count(*) FILTER (WHERE label = 1) > 0 AND count(*) FILTER (WHERE label = 0) > 0
       THEN 0.5::DOUBLE END AS roc_auc
FROM prior_baseline GROUP BY split
