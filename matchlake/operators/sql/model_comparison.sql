-- needs: classification_metrics, roc_auc, expected_calibration_error
-- All metrics per model and split with the Brier gap to 0.250.
SELECT c.model, c.split, c.n_samples, c.accuracy, c.log_loss, c.brier_score, a.roc_auc, e.ece,
       c.brier_score - 0.25::DOUBLE AS brier_gap
FROM classification_metrics c
JOIN roc_auc a ON a.model = c.model AND a.split = c.split
JOIN expected_calibration_error e ON e.model = c.model AND e.split = c.split
