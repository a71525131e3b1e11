"""Model inputs, models and calibration as Spark ML jobs.

Rows carry ``match_id``, ``split``, ``label`` (0/1) and ``features``
(``array<double>``, NULL meaning missing). The fitted state that reaches the
driver is model parameters only: the category vocabulary, per-position
scaling statistics, weights, calibrator coefficients and trees.
"""

from __future__ import annotations

import json
import math
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, field, replace
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlake.operators.boosting import Boosting, Ensemble, fit_ensembles
from matchlake.operators.logistic import minimise_log_loss
from matchlake.schemas import FEATURE_COLUMNS
from matchlake.session import materialize

CATEGORICAL = ["team_home", "team_away", "venue"]
#: Second derivatives grow with the square of the inputs, so wider rows are fitted without them.
MOST_NEWTON_INPUTS = 4096


# Design matrix ---------------------------------------------------------------------

@dataclass
class DesignSpec:
    """Ordered inputs: the numeric features, then one block per categorical column.

    ``categories[c]`` lists the values seen in training in ascending code-point
    order, with ``None`` last when training had a NULL.
    """

    numeric: list[str]
    categories: dict[str, list]

    def names(self) -> list[str]:
        out = list(self.numeric)
        for c, values in self.categories.items():
            out += [f"{c}={'NULL' if v is None else v}" for v in values]
        return out

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "DesignSpec":
        d = json.loads(text)
        return DesignSpec(d["numeric"], d["categories"])


def fit_design(train: DataFrame, numeric=FEATURE_COLUMNS, categorical=CATEGORICAL) -> DesignSpec:
    """Vocabulary of each categorical column over the training rows.

    One distinct-values aggregate per column; the result is bounded by the
    number of categories, not by the number of rows.
    """
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in categorical])
    seen = train.select(F.explode(pairs).alias("p")).select("p.column", "p.value").distinct().collect()
    cats = {}
    for c in categorical:
        values = [r["value"] for r in seen if r["column"] == c]
        cats[c] = sorted(v for v in values if v is not None) + ([None] if None in values else [])
    return DesignSpec(list(numeric), cats)


def _one_hot(col: Column, values: list) -> Column:
    n = len(values)
    if n == 0:
        return F.array().cast("array<double>")
    known = [v for v in values if v is not None]
    idx = F.lit(None).cast("int")
    if known:
        # One literal for all categories. Building a plan from one for each takes longer than running it.
        mapping = F.from_json(F.lit(json.dumps({v: i for i, v in enumerate(known)})), "map<string,int>")
        idx = F.element_at(mapping, col.cast("string"))
    if None in values:
        idx = F.when(col.isNull(), F.lit(n - 1)).otherwise(idx)
    # The category is looked up once for a row, not once for each of its places.
    return F.coalesce(F.array_insert(F.array_repeat(F.lit(0.0), n - 1), idx + 1, F.lit(1.0)), F.array_repeat(F.lit(0.0), n))


def design_rows(
    match_set: DataFrame, spec: DesignSpec, label: str | None = "batting_first_won", carry: list[str] | None = None,
) -> DataFrame:
    """Encode rows: numeric features as doubles (NULL kept), then the one-hot blocks.

    With ``label`` set, rows without a label are left out and ``label`` is 0/1.
    ``carry`` names extra columns to keep (default: ``match_id`` and ``split``).
    """
    rows = match_set
    cols = []
    if label:
        rows = rows.filter(F.col(label).isNotNull())
        cols.append(F.col(label).cast("int").alias("label"))
    numeric = F.array(*[F.col(c).cast("double") for c in spec.numeric])
    blocks = [_one_hot(F.col(c), spec.categories[c]) for c in spec.categories]
    features = F.concat(numeric, *blocks) if blocks else numeric
    keep = carry if carry is not None else [c for c in ("match_id", "split") if c in rows.columns]
    return rows.select(*keep, *cols, features.alias("features"))


def design_matrix(match_set: DataFrame) -> tuple[DataFrame, DesignSpec]:
    """Labelled rows of every split, encoded with the vocabulary of split 'train'."""
    labelled = match_set.filter(F.col("batting_first_won").isNotNull())
    spec = fit_design(labelled.filter(F.col("split") == "train"))
    return design_rows(labelled, spec), spec


# Imputation and scaling ---------------------------------------------------------

@dataclass
class ScalerSpec:
    """Kept input positions with their training mean and scale (1.0 where constant)."""

    keep: list[int]
    mean: list[float]
    scale: list[float]

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "ScalerSpec":
        d = json.loads(text)
        return ScalerSpec(d["keep"], d["mean"], d["scale"])


def fit_scaler(train: DataFrame) -> ScalerSpec:
    """Per position: mean of the non-NULL training values and the population
    standard deviation after filling NULLs with that mean.

    Filled values sit at the mean, so the filled variance is the observed
    population variance times (observed count / all rows). A position with no
    observed value is dropped.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).astype(float).reshape(batch.num_rows, -1)
                seen = ~np.isnan(x)
                k = seen.sum(axis=0)
                m = np.where(seen, x, 0.0).sum(axis=0) / np.maximum(k, 1)
                v = np.where(seen, (x - m) ** 2, 0.0).sum(axis=0)
                low, high = (f(np.where(seen, x, -limit), axis=0) for f, limit in ((np.min, -np.inf), (np.max, np.inf)))
                yield pa.record_batch({"pos": pa.array(np.arange(len(k)), pa.int32()), "n": np.full(len(k), len(x)), "k": k, "m": m, "v": v,
                                       "low": low, "high": high})

    sums = train.select("features").mapInArrow(count, "pos int, n long, k long, m double, v double, low double, high double")
    stats = sums.groupBy("pos").agg(
        F.sum("n").alias("n"), F.sum("k").alias("k"), F.sum(F.col("k") * F.col("m")).alias("total"),
        F.sum(F.col("v") + F.col("k") * F.col("m") ** 2).alias("squares"), F.min("low").alias("low"), F.max("high").alias("high")).orderBy("pos").collect()
    keep, mean, scale = [], [], []
    for r in stats:
        if r["k"] == 0:
            continue
        m = r["total"] / r["k"]
        s = math.sqrt(max(0.0, r["squares"] - r["k"] * m**2) / r["n"]) if r["low"] < r["high"] else 0.0
        keep.append(int(r["pos"]))
        mean.append(m)
        scale.append(s if s > 0 else 1.0)
    return ScalerSpec(keep, mean, scale)


def apply_scaler(rows: DataFrame, spec: ScalerSpec, out: str = "features") -> DataFrame:
    """Fill NULLs with the training mean, centre and scale; dropped positions go."""
    if not spec.keep:
        return rows.withColumn(out, F.array().cast("array<double>"))
    k = F.lit(spec.keep)
    m = F.lit(spec.mean)
    s = F.lit(spec.scale)
    scaled = F.transform(
        F.sequence(F.lit(1), F.lit(len(spec.keep))),
        lambda j: (F.coalesce(F.element_at("features", F.element_at(k, j) + 1), F.element_at(m, j))
                   - F.element_at(m, j)) / F.element_at(s, j),
    )
    return rows.withColumn(out, scaled)


def impute_and_scale(rows: DataFrame) -> tuple[DataFrame, ScalerSpec]:
    spec = fit_scaler(rows.filter(F.col("split") == "train"))
    return apply_scaler(rows, spec), spec


# Base models ------------------------------------------------------------------------

class Scorer:
    """A fitted base model: adds ``p`` (probability of label 1) and ``margin``."""

    kind = "base"

    def score(self, rows: DataFrame) -> DataFrame:
        raise NotImplementedError


class PriorScorer(Scorer):
    kind = "prior_baseline"

    def __init__(self, rate: float):
        self.rate = rate

    def score(self, rows: DataFrame) -> DataFrame:
        p = F.lit(self.rate)
        q = F.least(F.greatest(p, F.lit(1e-15)), F.lit(1 - 1e-15))
        return rows.withColumn("p", p).withColumn("margin", F.log(q / (F.lit(1.0) - q)))


class NoTrainingRows(ValueError):
    """Raised when a model is asked to fit on an empty training set."""


def fit_prior(train: DataFrame) -> PriorScorer | None:
    """The training positive rate; None when there are no training rows."""
    rate = train.agg(F.avg("label")).first()[0]
    return None if rate is None else PriorScorer(float(rate))


def _for_training(rows: DataFrame) -> DataFrame:
    """Training rows kept for an iterative fit, in partitions of even size in bytes.

    Each iteration launches several jobs, so a small training set should not be
    spread over many partitions, nor a large one over few.
    """
    return rows.hint("rebalance").persist()


class LogisticScorer(Scorer):
    """Weights of the scaled inputs, and the intercept."""

    kind = "logistic"

    def __init__(self, scaler: ScalerSpec, weights: list[float], intercept: float):
        self.scaler, self.weights, self.intercept = scaler, weights, intercept

    def score(self, rows: DataFrame) -> DataFrame:
        keep, intercept = list(self.scaler.keep), self.intercept
        mean, scale, weights = (np.array(x, float) for x in (self.scaler.mean, self.scaler.scale, self.weights))

        @F.pandas_udf("double")
        def margin(column: pd.Series) -> pd.Series:
            if not len(column):
                return pd.Series([], dtype=float)
            values = np.array([np.asarray(x, float) for x in column])[:, keep]
            # A missing input counts as the mean.
            return pd.Series(np.where(np.isnan(values), 0.0, (values - mean) / scale) @ weights + intercept)

        return rows.withColumn("margin", margin("features")).withColumn("p", _chance(F.col("margin")))


def fit_logistic(train: DataFrame) -> LogisticScorer:
    """L2 logistic regression with penalty 0.5*|w|^2 on the summed log loss (C = 1).

    The intercept is not penalised, and inputs are standardised with training statistics.
    """
    scaler = fit_scaler(train)
    if len(scaler.keep) <= MOST_NEWTON_INPUTS:
        # Centred rows would be full of numbers, so the fit gets the rows as they are.
        n_inputs = train.agg(F.max(F.size("features"))).first()[0] or 0
        centre, scale = np.zeros(n_inputs), np.ones(n_inputs)
        centre[scaler.keep], scale[scaler.keep] = scaler.mean, scaler.scale
        weights, intercept = minimise_log_loss(train, n_inputs, centre=centre, scale=scale)
        weights = weights[scaler.keep]
    else:
        scaled = _for_training(apply_scaler(train, scaler).select("label", "features"))
        # Spark minimises mean loss + regParam/2 * |w|^2, so regParam = 1/n gives the same optimum.
        lr = LogisticRegression(featuresCol="__vec", labelCol="label", maxIter=1000, tol=1e-10, regParam=1.0 / max(scaled.count(), 1),
                                elasticNetParam=0.0, standardization=False, fitIntercept=True)
        model = lr.fit(scaled.select("label", array_to_vector("features").alias("__vec")))
        weights, intercept = model.coefficients.toArray(), model.intercept
        scaled.unpersist()
    return LogisticScorer(scaler, [float(w) for w in weights], float(intercept))


@dataclass(frozen=True)
class TreeSettings:
    n_estimators: int = 50
    max_depth: int = 3
    learning_rate: float = 0.05
    min_child_weight: int = 1


    def boosting(self, left_out: int | None = None) -> Boosting:
        return Boosting(self.n_estimators, self.max_depth, self.learning_rate, self.min_child_weight, left_out)


class TreeScorer(Scorer):
    kind = "boosted_trees"

    def __init__(self, model: Ensemble, settings: TreeSettings):
        self.model = model
        self.settings = settings

    def score(self, rows: DataFrame) -> DataFrame:
        return rows.withColumn("margin", self.model.margin(F.col("features"))[0]).withColumn("p", _chance(F.col("margin")))


def _chance(margin: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def fit_trees(train: DataFrame, settings: TreeSettings = TreeSettings()) -> TreeScorer:
    """Gradient-boosted trees on log loss, which learn where rows without a value go."""
    return TreeScorer(fit_ensembles(train.select("label", "features"), [settings.boosting()])[0], settings)


# Calibration ---------------------------------------------------------------------------

N_FOLDS = 3


def stratified_folds(train: DataFrame, n_folds: int = N_FOLDS) -> DataFrame:
    """Assign unshuffled stratified folds to rows ordered by (match_date, match_id).

    Within each class, rows in date order fill fold 0, then 1, then 2, in
    blocks whose sizes spread every class as evenly as the sorted labels
    allow. A row's rank within its class is its (class, date) offset plus its
    position within the day, so no class is ranked in a single task.
    """
    per_day = train.groupBy("label", "match_date").agg(F.count(F.lit(1)).alias("n_day"))
    w_class = Window.partitionBy("label").orderBy("match_date").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "label", "match_date", F.coalesce(F.sum("n_day").over(w_class), F.lit(0)).alias("day_offset")
    )
    w_day = Window.partitionBy("label", "match_date").orderBy("match_id")
    ranked = train.join(offsets, ["label", "match_date"]).withColumn(
        "rank", F.col("day_offset") + F.row_number().over(w_day) - 1
    )
    # Class sizes fix the blocks: sorted labels are N0 zeros then N1 ones, and
    # fold i takes positions i, i + n_folds, ... of that sorted list.
    counts = {r["label"]: r["c"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("c")).collect()}
    n0, n1 = counts.get(0, 0), counts.get(1, 0)

    def alloc(start: int, size: int) -> list[int]:
        def below(end: int, i: int) -> int:  # positions before end that fold i takes
            return (end - i + n_folds - 1) // n_folds

        return [below(start + size, i) - below(start, i) for i in range(n_folds)]

    fold = F.lit(n_folds - 1)
    for cls, (start, size) in {0: (0, n0), 1: (n0, n1)}.items():
        bounds = alloc(start, size)
        acc = 0
        expr = None
        for i, b in enumerate(bounds):
            acc += b
            cond = (F.col("label") == cls) & (F.col("rank") < acc)
            expr = F.when(cond, i) if expr is None else expr.when(cond, i)
        fold = expr.otherwise(fold) if expr is not None else fold
    return ranked.withColumn("fold", fold.cast("int")).drop("day_offset", "rank")


@dataclass
class SigmoidCalibrator:
    """p = 1 / (1 + exp(a * f + b)), fitted with Platt's smoothed targets."""

    a: float
    b: float

    def apply(self, f: Column) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(self.a) * f + F.lit(self.b)))


def fit_sigmoids(scored: DataFrame, input_col: str) -> dict[int, SigmoidCalibrator]:
    """For each fold, a one-feature logistic fit on soft targets (P+1)/(P+2) and 1/(N+2).

    The folds are fitted side by side, as one regression in which each has inputs of its own.
    """
    f = F.col(input_col)
    stats = scored.groupBy("fold").agg(F.sum("label").alias("pos"), F.count(F.lit(1)).alias("n"), F.avg(f).alias("mean"),
                                       F.when(F.min(f) < F.max(f), F.stddev_pop(f)).otherwise(1.0).alias("scale")).orderBy("fold").collect()
    own = [F.col("fold") == r["fold"] for r in stats]
    target = F.coalesce(*(F.when(here, F.when(F.col("label") == 1, (r["pos"] + 1.0) / (r["pos"] + 2.0)).otherwise(1.0 / (r["n"] - r["pos"] + 2.0)))
                          for here, r in zip(own, stats, strict=True)))
    slopes = [F.when(here, (f - r["mean"]) / r["scale"]).otherwise(0.0) for here, r in zip(own, stats, strict=True)]
    rows = scored.select(target.alias("label"), F.array(*slopes, *(here.cast("double") for here in own[1:])).alias("features"))
    weights, intercept = minimise_log_loss(rows, 2 * len(stats) - 1, penalty=0.0)
    found = {}
    for r, w, shift in zip(stats, weights, [0.0, *weights[len(stats):]], strict=False):
        slope = w / r["scale"]
        found[r["fold"]] = SigmoidCalibrator(-float(slope), -float(intercept + shift - slope * r["mean"]))
    return found


def fit_sigmoid(scored: DataFrame, input_col: str) -> SigmoidCalibrator:
    """The sigmoid of rows that are all of one fold."""
    return fit_sigmoids(scored.select("label", input_col, F.lit(0).alias("fold")), input_col)[0]


@dataclass
class IdentityCalibrator:
    """Leaves the base probability as it is (used when no fold can be held out)."""

    def apply(self, f: Column) -> Column:
        return f


@dataclass
class IsotonicCalibrator:
    model: object

    def score(self, scored: DataFrame, input_col: str, out: str) -> DataFrame:
        pred = self.model.setFeaturesCol(input_col).setPredictionCol(out).transform(scored)
        return pred.withColumn(out, F.least(F.greatest(F.col(out), F.lit(0.0)), F.lit(1.0)))


def fit_isotonic(scored: DataFrame, input_col: str) -> IsotonicCalibrator:
    iso = IsotonicRegression(featuresCol=input_col, labelCol="label", isotonic=True)
    return IsotonicCalibrator(iso.fit(scored.select(input_col, F.col("label").cast("double").alias("label"))))


@dataclass
class CalibratedModel:
    """Three (base model, calibrator) pairs; the output is the mean calibrated probability."""

    kind: str
    method: str
    members: list = field(default_factory=list)  # (Scorer, calibrator)

    def score(self, rows: DataFrame) -> DataFrame:
        """Adds ``p``, the mean of the members' calibrated probabilities; keeps the input columns."""
        f = "margin" if self.kind == "logistic" else "p"
        out = rows
        for i, (scorer, cal) in enumerate(self.members):
            scored = scorer.score(out)
            if self.method == "identity":
                scored = scored.withColumn(f"__c{i}", F.col("p"))
            elif self.method == "sigmoid":
                scored = scored.withColumn(f"__c{i}", cal.apply(F.col(f)))
            else:
                scored = cal.score(scored, f, f"__c{i}")
            out = scored.drop("p", "margin")
        mean = sum((F.col(f"__c{i}") for i in range(len(self.members))), F.lit(0.0)) / F.lit(float(len(self.members)))
        return out.withColumn("p", mean).drop(*[f"__c{i}" for i in range(len(self.members))])


def fit_calibrated(
    train: DataFrame, kind: str, method: str = "sigmoid", settings: TreeSettings | None = None, parallel: bool = True,
) -> CalibratedModel:
    """Fit the base model on two folds and a calibrator on the third, for each fold.

    ``train`` needs ``match_id``, ``match_date``, ``label`` and ``features``.
    The trees of all folds are fitted together, as are the sigmoids; other fits
    are independent Spark jobs and run concurrently. Small training sets degrade gracefully: a fold with nothing to hold out or
    nothing to fit on is skipped; fit rows of a single class give a constant
    base model; with no usable fold at all, one uncalibrated base model is
    fitted on all rows.
    """
    folded = materialize(stratified_folds(train))
    counts = {(r["fold"], r["label"]): r["n"] for r in folded.groupBy("fold", "label").agg(F.count(F.lit(1)).alias("n")).collect()}
    if not counts:
        raise NoTrainingRows("no training rows")
    f = "margin" if kind == "logistic" else "p"

    settings = settings or TreeSettings()

    def classes_without(k: int | None) -> dict[int, int]:
        return {c: sum(n for (fo, cl), n in counts.items() if fo != k and cl == c) for c in (0, 1)}

    two_classes = [k for k in (*range(N_FOLDS), None) if all(classes_without(k).values())]
    trees: dict[int | None, Ensemble] = {}
    if kind == "boosted_trees" and two_classes:
        wanted = [k for k in two_classes if k is not None] or two_classes
        trees = dict(zip(wanted, fit_ensembles(folded, [settings.boosting(k) for k in wanted]), strict=True))

    def base_for(k: int | None) -> Scorer:
        classes = classes_without(k)
        if k not in two_classes:
            return PriorScorer(classes[1] / sum(classes.values()))
        if kind == "boosted_trees":
            return TreeScorer(trees[k], settings)
        return fit_logistic(folded if k is None else folded.filter(F.col("fold") != k))

    usable = [k for k in range(N_FOLDS) if any(fo == k for fo, _ in counts) and sum(classes_without(k).values())]
    if not usable:
        return CalibratedModel(kind, "identity", [(base_for(None), IdentityCalibrator())])
    with ThreadPoolExecutor(max_workers=N_FOLDS if parallel else 1) as pool:
        scorers = list(pool.map(base_for, usable))
        held = [scorer.score(folded.filter(F.col("fold") == k)).select("fold", "label", f) for k, scorer in zip(usable, scorers, strict=True)]
        if method == "sigmoid":
            # Few scores go to few tasks, as the fit passes over them several times.
            sigmoids = fit_sigmoids(materialize(reduce(DataFrame.unionAll, held).hint("rebalance")), f)
            calibrators = [sigmoids[k] for k in usable]
        else:
            calibrators = list(pool.map(lambda scored: fit_isotonic(scored, f), held))
    return CalibratedModel(kind, method, list(zip(scorers, calibrators, strict=True)))


# Grid search -------------------------------------------------------------------------

def tree_grid() -> list[TreeSettings]:
    """The 24 settings in grid order: trees, then depth, then rate, then child weight."""
    return [
        TreeSettings(n, d, r, w)
        for n in (50, 100, 200)
        for d in (3, 5)
        for r in (0.05, 0.1)
        for w in (1, 5)
    ]


def grid_search(spark: SparkSession, train: DataFrame, val: DataFrame, grid=None, top: int = 10) -> tuple[DataFrame, TreeSettings]:
    """Fit every setting on ``train``, rank by validation Brier score (ties keep grid order).

    Settings that differ in their number of trees only share one fit, whose scores are taken after each of
    those numbers. Returns the ten best as a DataFrame and the best setting as a value for later jobs.
    """
    grid = grid or tree_grid()
    schema = ("rank int, grid_index int, n_estimators int, max_depth int, learning_rate double, "
              "min_child_weight int, val_brier double")
    if len({r[0] for r in train.select("label").distinct().collect()}) < 2:
        raise NoTrainingRows("the grid needs training rows of both classes")
    stages: dict[TreeSettings, list[int]] = {}
    for s in grid:
        stages.setdefault(replace(s, n_estimators=0), []).append(s.n_estimators)
    fits = [replace(s, n_estimators=max(counts)) for s, counts in stages.items()]
    models = fit_ensembles(train.select("label", "features"), [s.boosting() for s in fits])
    scored = val.select("label", *(m.margin(F.col("features"), tuple(counts)).alias(f"m{i}")
                                   for i, (m, counts) in enumerate(zip(models, stages.values(), strict=True))))
    briers = scored.agg(*(F.avg((_chance(F.col(f"m{i}")[j]) - F.col("label")) ** 2)
                          for i, counts in enumerate(stages.values()) for j in range(len(counts)))).first()
    found = dict(zip(((s, n) for s, counts in stages.items() for n in counts), briers, strict=True))
    results = [(i, found[replace(s, n_estimators=0), s.n_estimators]) for i, s in enumerate(grid)]
    order = sorted(results, key=lambda r: (math.inf if r[1] is None else r[1], r[0]))
    rows = [
        (rank + 1, i, grid[i].n_estimators, grid[i].max_depth, grid[i].learning_rate, grid[i].min_child_weight, b)
        for rank, (i, b) in enumerate(order[:top])
    ]
    return spark.createDataFrame(rows, schema), grid[order[0][0]]
