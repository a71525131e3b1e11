"""Training, calibration, evaluation and scoring jobs.

Each job starts from the match set (the wide modelling table), encodes it
with the training vocabulary, fits on split 'train' and reports metrics per
split. Models are saved as a small JSON description (vocabulary, scaling
statistics, weights, trees, calibrator coefficients).
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.regression import IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlake.functions.asof import prior_state
from matchlake.operators import metrics as mt
from matchlake.operators import modeling as M
from matchlake.operators.boosting import Ensemble
from matchlake.operators.serving import confidence_band
from matchlake.schemas import FEATURE_COLUMNS
from matchlake.session import materialize

def training_rows(match_set: DataFrame) -> tuple[DataFrame, M.DesignSpec]:
    """Design rows with the match date kept (folds are cut in date order), computed once."""
    labelled = match_set.filter(F.col("batting_first_won").isNotNull())
    spec = M.fit_design(labelled.filter(F.col("split") == "train"))
    return materialize(M.design_rows(labelled, spec, carry=["match_id", "split", "match_date"])), spec


def split_metrics(scored: DataFrame) -> DataFrame:
    """Per split: rows, accuracy, log loss, Brier score and ROC AUC of ``p`` against ``label``."""
    cm = mt.classification_metrics(scored, ["split"], "label", "p")
    auc = mt.roc_auc(scored, ["split"], "label", "p")
    return cm.join(auc, "split", "left").select(
        "split", "n_samples", "accuracy", "log_loss", "brier_score", "roc_auc"
    )


def prior_predictions(rows: DataFrame) -> DataFrame:
    prior = M.fit_prior(rows.filter(F.col("split") == "train"))
    if prior is None:
        return rows.filter(F.lit(False)).select("match_id", "split", "label", F.lit(None).cast("double").alias("p"))
    return prior.score(rows).select("match_id", "split", "label", "p")


def _no_predictions(rows: DataFrame) -> DataFrame:
    return rows.filter(F.lit(False)).select("match_id", "split", "label", F.lit(None).cast("double").alias("p"))


def _train_classes(rows: DataFrame) -> set[int]:
    return {r[0] for r in rows.filter(F.col("split") == "train").select("label").distinct().collect()}


def logistic_predictions(rows: DataFrame) -> DataFrame:
    """Uncalibrated logistic regression fitted on 'train'; no rows without training data."""
    classes = _train_classes(rows)
    if not classes:
        return _no_predictions(rows)
    train = rows.filter(F.col("split") == "train")
    scorer = M.fit_logistic(train) if len(classes) == 2 else M.fit_prior(train)
    return scorer.score(rows).select("match_id", "split", "label", "p")


def tree_predictions(rows: DataFrame, settings: M.TreeSettings = M.TreeSettings()) -> DataFrame:
    """Uncalibrated boosted trees fitted on 'train'; no rows without training data."""
    classes = _train_classes(rows)
    if not classes:
        return _no_predictions(rows)
    train = rows.filter(F.col("split") == "train")
    scorer = M.fit_trees(train, settings) if len(classes) == 2 else M.fit_prior(train)
    return scorer.score(rows).select("match_id", "split", "label", "p")


def calibrated_predictions(rows: DataFrame, kind: str, method: str = "sigmoid",
                           settings: M.TreeSettings | None = None) -> tuple[DataFrame, M.CalibratedModel | None]:
    """Calibrated model fitted on 'train' and its predictions for every row (none without training data)."""
    try:
        model = M.fit_calibrated(rows.filter(F.col("split") == "train"), kind, method, settings)
    except M.NoTrainingRows:
        return _no_predictions(rows), None
    # Metrics read the predictions several times.
    return materialize(model.score(rows).select("match_id", "split", "label", "p")), model


def search_trees(spark: SparkSession, rows: DataFrame, grid=None) -> tuple[DataFrame, M.TreeSettings]:
    return M.grid_search(spark, rows.filter(F.col("split") == "train"), rows.filter(F.col("split") == "val"), grid)


# What the model is worth -------------------------------------------------------------

FEATURE_GROUPS = {
    "form": ["team_home_form_5", "team_away_form_5"],
    "head_to_head": ["h2h_matches_played", "team_home_h2h_wins", "team_home_h2h_win_rate"],
    "venue_effects": ["venue_matches_played", "venue_bat_first_win_rate"],
    "temporal": ["days_since_team_home_last_match", "days_since_team_away_last_match", "match_number_in_season"],
}


def feature_ablation(rows: DataFrame, spec: M.DesignSpec, settings: M.TreeSettings = M.TreeSettings()) -> DataFrame:
    """Validation Brier scores of the trees with all inputs, and without each group of them.

    An input is left out by giving every row the same value, so that no tree can split on it. Without training or
    validation rows the scores are NULL.
    """
    spark = rows.sparkSession
    train, val = rows.where("split = 'train'"), rows.where("split = 'val'")
    n_inputs, n_numeric = len(spec.names()), len(spec.numeric)
    places = {"none": set(), **{g: {spec.numeric.index(c) for c in cols} for g, cols in FEATURE_GROUPS.items()},
              "categories": set(range(n_numeric, n_inputs))}
    rate = train.agg(F.avg("label")).first()[0]
    n_val, baseline = val.agg(F.count("*"), F.avg((F.lit(rate).cast("double") - F.col("label")) ** 2)).first()

    def without(df: DataFrame, out: set[int]) -> DataFrame:
        kept = F.array(*(F.lit(i not in out) for i in range(n_inputs))) if out else None
        return df if kept is None else df.withColumn("features", F.zip_with("features", kept, lambda x, keep: F.when(~keep, 0.0).otherwise(x)))

    def brier(out: set[int]) -> float | None:
        if rate is None:
            return None
        own = without(train, out)
        scorer = M.fit_trees(own, settings) if 0 < rate < 1 else M.PriorScorer(rate)
        return scorer.score(without(val, out)).agg(F.avg((F.col("p") - F.col("label")) ** 2)).first()[0]

    with ThreadPoolExecutor(max_workers=len(places)) as pool:
        briers = dict(zip(places, pool.map(brier, places.values()), strict=True))
    change = {g: None if b is None else b - briers["none"] for g, b in briers.items()}
    return spark.createDataFrame(
        [(g, n_inputs - len(out), n_val, baseline, briers[g], change[g]) for g, out in places.items()],
        "left_out string, n_inputs bigint, n_samples bigint, baseline_brier double, val_brier double, brier_change double")


def previous_season_rates(facts: DataFrame, matches: DataFrame) -> DataFrame:
    """For each match (match_id, match_date, season, side, team), the share of its matches that the team won in the season before."""
    year = F.expr("try_cast(substring(season, 1, 4) AS int)")
    played = facts.select(F.explode(F.array_distinct(F.array("team_home", "team_away"))).alias("team"), year.alias("year"), "match_date", "winner") \
        .groupBy("team", "year", "match_date").agg(F.count("*").alias("n"), F.count_if(F.col("winner") == F.col("team")).alias("won"))
    own = matches.select("match_id", "side", "team", (year - 1).alias("year"), "match_date")
    before = prior_state(played, own, ["team", "year"], sums=["n", "won"], latest=[], day="match_date")
    return own.join(before, ["team", "year", "match_date"], "left").select(
        "match_id", "side", F.coalesce(F.col("won") / F.col("n"), F.lit(0.0)).alias("rate"))


def baseline_gate(predictions: DataFrame, facts: DataFrame, match_set: DataFrame, model: str = "boosted_trees") -> DataFrame:
    """Accuracy of stored predictions per split, beside three baselines that they have to beat.

    The baselines always name the side batting second; the side with the better last season; and what a logistic
    regression on toss and ground says. ``lead`` is how far the model is ahead of the best of them.
    """
    rows = predictions.where(F.col("model") == model).select("match_id", "split", F.col("actual_outcome").alias("y"), F.col("predicted_probability").alias("p"))
    matches = rows.select("match_id").join(facts, "match_id")
    other = F.when(F.col("batting_first") == F.col("team_home"), F.col("team_away")).otherwise(F.col("team_home"))
    sides = matches.select("match_id", "match_date", "season", F.explode(F.array(
        F.struct(F.lit("first").alias("side"), F.col("batting_first").alias("team")), F.struct(F.lit("second").alias("side"), other.alias("team")))).alias("s")) \
        .select("match_id", "match_date", "season", "s.side", "s.team")
    rates = previous_season_rates(facts, sides).groupBy("match_id").agg(
        *(F.max(F.when(F.col("side") == s, F.col("rate"))).alias(s) for s in ("first", "second")))

    toss = ["toss_winner", "toss_decision", "venue"]
    labelled = match_set.where("batting_first_won IS NOT NULL AND split = 'train'")
    spec = M.fit_design(labelled, [], toss)
    train = M.design_rows(labelled, spec)
    classes = _train_classes(train)
    scored = M.design_rows(matches, spec, label=None, carry=["match_id"])
    if classes:
        scored = (M.fit_logistic(train) if len(classes) == 2 else M.fit_prior(train)).score(scored)
    else:
        scored = scored.withColumn("p", F.lit(None).cast("double"))
    guesses = rows.join(rates, "match_id").join(scored.select("match_id", F.col("p").alias("toss")), "match_id")
    contenders = {"batting_second": F.lit(0), "previous_season": (F.col("first") > F.col("second")).cast("int"),
                  "toss_and_venue": (F.col("toss") >= 0.5).cast("int"), "shipped_model": (F.col("p") >= 0.5).cast("int")}
    shares = guesses.groupBy("split").agg(F.count("*").alias("n_samples"), *(F.avg((g == F.col("y")).cast("double")).alias(c) for c, g in contenders.items()))
    return shares.withColumn("lead", F.col("shipped_model") - F.greatest("batting_second", "previous_season", "toss_and_venue"))


# Persistence ------------------------------------------------------------------------

def save_model(spark: SparkSession, model: M.CalibratedModel, spec: M.DesignSpec, path: str) -> None:
    """Write the calibrated model: a JSON description, and the isotonic calibrators as Spark ML models."""
    members = []
    for i, (scorer, cal) in enumerate(model.members):
        entry = {"kind": scorer.kind}
        if isinstance(scorer, M.PriorScorer):
            entry["rate"] = scorer.rate
        if isinstance(scorer, M.LogisticScorer):
            entry |= {"scaler": json.loads(scorer.scaler.to_json()), "weights": scorer.weights, "intercept": scorer.intercept}
        if isinstance(scorer, M.TreeScorer):
            entry["settings"] = scorer.settings.__dict__
            entry["trees"] = scorer.model.to_json()
        if isinstance(cal, M.SigmoidCalibrator):
            entry["sigmoid"] = [cal.a, cal.b]
        elif isinstance(cal, M.IdentityCalibrator):
            entry["identity"] = True
        else:
            cal.model.write().overwrite().save(f"{path}/member-{i}/isotonic")
        members.append(entry)
    meta = {"kind": model.kind, "method": model.method, "design": json.loads(spec.to_json()), "members": members}
    spark.createDataFrame([(json.dumps(meta),)], "meta string").coalesce(1).write.mode("overwrite").text(f"{path}/meta")


def load_model(spark: SparkSession, path: str) -> tuple[M.CalibratedModel, M.DesignSpec]:
    meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
    members = []
    for i, entry in enumerate(meta["members"]):
        if entry["kind"] == "prior_baseline":
            scorer = M.PriorScorer(entry["rate"])
        elif entry["kind"] == "logistic":
            if "weights" not in entry:  # saved by an earlier version
                base = LogisticRegressionModel.load(f"{path}/member-{i}/base")
                entry |= {"weights": base.coefficients.toArray().tolist(), "intercept": base.intercept}
            scorer = M.LogisticScorer(M.ScalerSpec(**entry["scaler"]), entry["weights"], entry["intercept"])
        else:
            scorer = M.TreeScorer(Ensemble.from_json(entry["trees"]), M.TreeSettings(**entry["settings"]))
        if "sigmoid" in entry:
            cal = M.SigmoidCalibrator(*entry["sigmoid"])
        elif "identity" in entry:
            cal = M.IdentityCalibrator()
        else:
            cal = M.IsotonicCalibrator(IsotonicRegressionModel.load(f"{path}/member-{i}/isotonic"))
        members.append((scorer, cal))
    design = meta["design"]
    return M.CalibratedModel(meta["kind"], meta["method"], members), M.DesignSpec(design["numeric"], design["categories"])


# Scoring ----------------------------------------------------------------------------

SCORE_COLUMNS = ["request_id", "batting_first", "batting_second", "band", *FEATURE_COLUMNS]


def score_requests(features: DataFrame, requests: DataFrame, model, spec: M.DesignSpec) -> DataFrame:
    """Probabilities and bands for requests; requests naming the same team twice are left out.

    ``features`` has ``request_id`` and the ten features; ``requests`` the
    request's teams and venue. The home side is assumed to bat first.
    """
    valid = requests.filter(~(F.col("team_home") == F.col("team_away")))
    rows = features.join(valid.select("request_id", "team_home", "team_away", "venue"), "request_id")
    encoded = M.design_rows(rows, spec, label=None, carry=["request_id", *FEATURE_COLUMNS])
    scored = model.score(encoded)
    p = F.col("p")
    return scored.select(
        "request_id",
        p.alias("batting_first"),
        (F.lit(1.0) - p).alias("batting_second"),
        confidence_band(p).alias("band"),
        *FEATURE_COLUMNS,
    )


def rejected_requests(requests: DataFrame) -> DataFrame:
    """Requests that cannot be scored, with the reason."""
    return requests.filter(F.col("team_home") == F.col("team_away")).select(
        "request_id", F.lit("home and away are the same team").alias("reason")
    )


def walk_forward(spark: SparkSession, match_set: DataFrame, workers: int = 6) -> tuple[DataFrame, DataFrame]:
    """Retrain at each season boundary and score the next season.

    Seasons are ordered by their first match date. For season S the
    vocabulary and the calibrated trees are fitted on rows of earlier seasons
    only. Returns (per-season metrics, per-season predictions).
    """
    labelled = materialize(match_set.filter(F.col("batting_first_won").isNotNull()))
    order = labelled.groupBy("season").agg(F.min("match_date").alias("first")).orderBy("first", "season").collect()
    seasons = [r["season"] for r in order]

    def one(k: int):
        before = set(seasons[:k])
        season = seasons[k]
        fit_rows = labelled.filter(F.col("season").isin(list(before)))
        target = labelled.filter(F.col("season") == season)
        spec = M.fit_design(fit_rows)
        train = M.design_rows(fit_rows, spec, carry=["match_id", "match_date"])
        model = M.fit_calibrated(train, "boosted_trees")
        scored = model.score(M.design_rows(target, spec)).select(
            F.lit(season).alias("season"), "match_id", "label", "p"
        )
        return materialize(scored)

    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(one, range(1, len(seasons))))
    if not parts:
        empty = spark.createDataFrame([], "season string, match_id string, label int, p double")
        parts = [empty]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    n_train = labelled.groupBy("season").agg(F.count(F.lit(1)).alias("n"))
    firsts = {s: i for i, s in enumerate(seasons)}
    sizes = {r["season"]: r["n"] for r in n_train.collect()}
    before_counts = [(s, sum(sizes[x] for x in seasons[:firsts[s]])) for s in seasons[1:]]
    nt = spark.createDataFrame(before_counts, "season string, n_train bigint")
    metrics = mt.classification_metrics(preds, ["season"], "label", "p").join(nt, "season").select(
        "season", "n_train", "n_samples", "accuracy", "log_loss", "brier_score"
    )
    return metrics, preds


# Jobs over stored tables ----------------------------------------------------------

def _write(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").parquet(path)


def _stored_match_set(spark: SparkSession, match_set_path: str) -> tuple[DataFrame, M.DesignSpec]:
    return training_rows(spark.read.parquet(match_set_path))


def run_baseline_job(spark: SparkSession, match_set_path: str, out: str) -> DataFrame:
    """Fit the prior on 'train'; store the prior and the metrics per split."""
    rows, _ = _stored_match_set(spark, match_set_path)
    prior = M.fit_prior(rows.filter(F.col("split") == "train"))
    spark.createDataFrame([(None if prior is None else prior.rate,)], "train_rate double").write.mode("overwrite").json(f"{out}/prior")
    metrics = split_metrics(prior_predictions(rows))
    _write(metrics, f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def run_logistic_job(spark: SparkSession, match_set_path: str, out: str) -> DataFrame:
    """Fit the calibrated logistic regression on 'train'; save it and store predictions and metrics."""
    rows, spec = _stored_match_set(spark, match_set_path)
    preds, model = calibrated_predictions(rows, "logistic")
    if model is not None:
        save_model(spark, model, spec, f"{out}/model")
    _write(preds, f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    _write(split_metrics(stored), f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def run_trees_job(spark: SparkSession, match_set_path: str, out: str) -> DataFrame:
    """Search the grid on validation Brier score, refit the best setting with calibration,
    save it and store the ten best settings, the predictions and the metrics."""
    rows, spec = _stored_match_set(spark, match_set_path)
    top, best = search_trees(spark, rows)
    _write(top, f"{out}/grid_top10")
    preds, model = calibrated_predictions(rows, "boosted_trees", settings=best)
    if model is not None:
        save_model(spark, model, spec, f"{out}/model")
    _write(preds, f"{out}/predictions")
    stored = spark.read.parquet(f"{out}/predictions")
    metrics = split_metrics(stored).select(
        "*", F.lit(best.n_estimators).alias("n_estimators"), F.lit(best.max_depth).alias("max_depth"),
        F.lit(best.learning_rate).cast("double").alias("learning_rate"),
        F.lit(best.min_child_weight).alias("min_child_weight"),
    )
    _write(metrics, f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def run_calibration_analysis(spark: SparkSession, match_set_path: str, out: str) -> DataFrame:
    """Refit the three models with fixed settings; store holdout predictions, metrics and
    five-bin reliability curves per model."""
    rows, _ = _stored_match_set(spark, match_set_path)
    prior = prior_predictions(rows).withColumn("model", F.lit("baseline"))
    lr, _ = calibrated_predictions(rows, "logistic")
    gbt, _ = calibrated_predictions(rows, "boosted_trees", settings=M.TreeSettings())
    preds = prior.unionByName(lr.withColumn("model", F.lit("logistic_regression"))).unionByName(
        gbt.withColumn("model", F.lit("boosted_trees"))
    ).filter(F.col("split") == "holdout")
    _write(preds, f"{out}/holdout_predictions")
    stored = spark.read.parquet(f"{out}/holdout_predictions")
    _write(mt.quantile_reliability_curve(stored, ["model"], "label", "p"), f"{out}/reliability")
    cm = mt.classification_metrics(stored, ["model"], "label", "p")
    auc = mt.roc_auc(stored, ["model"], "label", "p")
    ece = mt.expected_calibration_error(stored, ["model"], "label", "p")
    metrics = cm.join(auc, "model", "left").join(ece, "model", "left").select(
        "model", "n_samples", "accuracy", "log_loss", "brier_score", "roc_auc", "ece"
    )
    _write(metrics, f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")


def run_request_scoring(spark: SparkSession, requests_path: str, facts: DataFrame, model_path: str, out: str) -> DataFrame:
    """Score requests with a saved model (never refitted); store scores and rejected requests."""
    from matchlake.operators import features as feat

    requests = spark.read.parquet(requests_path)
    model, spec = load_model(spark, model_path)
    feats = feat.request_features(facts, requests)
    _write(score_requests(feats, requests, model, spec), f"{out}/scores")
    _write(rejected_requests(requests), f"{out}/rejected")
    return spark.read.parquet(f"{out}/scores")


def run_walk_forward(spark: SparkSession, match_set_path: str, out: str) -> DataFrame:
    """Per-season retraining; store the per-season predictions and metrics."""
    metrics, preds = walk_forward(spark, spark.read.parquet(match_set_path))
    _write(preds, f"{out}/predictions")
    _write(metrics, f"{out}/metrics")
    return spark.read.parquet(f"{out}/metrics")
