"""Serving-side tables: stored holdout predictions, the calibration page's
data and request scoring bands."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlake.operators import metrics as mt

HOLDOUT_COLUMNS = [
    "match_id", "match_date", "team_home", "team_away", "venue", "predicted_probability", "actual_outcome",
]


def holdout_predictions(predictions: DataFrame, facts: DataFrame, model: str = "boosted_trees") -> DataFrame:
    """Each holdout prediction of ``model`` with its match's date, canonical teams and venue."""
    preds = predictions.filter((F.col("split") == "holdout") & (F.col("model") == model)).select(
        "match_id", "predicted_probability", "actual_outcome"
    )
    ctx = facts.select("match_id", "match_date", "team_home", "team_away", "venue")
    return preds.join(ctx, "match_id", "left").select(*HOLDOUT_COLUMNS)


def calibration_dashboard(holdout: DataFrame) -> DataFrame:
    """Right-closed reliability bins of the stored holdout predictions as one group,
    with the overall Brier score and prediction count on every row.

    The overall figures are sums over the (at most ten) bin rows, so the
    predictions are aggregated once.
    """
    p = F.col("predicted_probability").cast("double")
    y = F.col("actual_outcome").cast("double")
    per_bin = holdout.groupBy(mt.reliability_bin(p).alias("bin")).agg(
        F.count(F.lit(1)).alias("n_samples"),
        F.avg(p).alias("mean_predicted"),
        F.avg(y).alias("actual_rate"),
        F.sum((p - y) ** 2).alias("__sse"),
    )
    everything = Window.partitionBy(F.lit(0))
    gap = F.abs(F.col("mean_predicted") - F.col("actual_rate")) * F.col("n_samples")
    n_total = F.sum("n_samples").over(everything)
    return per_bin.select(
        F.col("bin").cast("int").alias("bin"),
        mt.bin_edge(F.col("bin") - 1).alias("bin_lower"),
        mt.bin_edge(F.col("bin")).alias("bin_upper"),
        F.col("n_samples").cast("bigint").alias("n_samples"),
        "mean_predicted",
        "actual_rate",
        (F.sum(gap).over(everything) / n_total).alias("ece"),
        (F.sum("__sse").over(everything) / n_total).alias("brier_score"),
        n_total.cast("bigint").alias("n_total"),
    )


def confidence_band(p: Column) -> Column:
    """'high' when |p - 0.5| >= 0.20, 'medium' when >= 0.10, else 'low' (computed in doubles)."""
    d = F.abs(p - F.lit(0.5))
    return F.when(d >= 0.20, "high").when(d >= 0.10, "medium").otherwise("low")
