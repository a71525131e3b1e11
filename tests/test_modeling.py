import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from table_helpers import sf_dir
from matchlake.operators import modeling as M
from matchlake.operators.serving import confidence_band
from matchlake.plans import catalog, training


@pytest.fixture(scope="module")
def match_set_pdf(spark):
    return catalog.match_set(spark, sf_dir("sf0.01")).toPandas()


@pytest.fixture(scope="module")
def rows_spec(spark):
    rows, spec = catalog._training(spark, sf_dir("sf0.01"))
    return rows, spec


def test_design_matrix_matches_brute_force(spark, match_set_pdf, rows_spec):
    rows, spec = rows_spec
    ms = match_set_pdf[match_set_pdf.batting_first_won.notna()]
    train = ms[ms.split == "train"]
    vocab = {}
    for c in M.CATEGORICAL:
        vals = list(train[c].unique())
        known = sorted(v for v in vals if v is not None and not (isinstance(v, float) and math.isnan(v)))
        has_null = any(v is None or (isinstance(v, float) and math.isnan(v)) for v in vals)
        vocab[c] = known + ([None] if has_null else [])
    assert spec.categories == vocab
    got = {r.match_id: (r.split, r.label, r.features) for r in rows.collect()}
    assert set(got) == set(ms.match_id)
    for r in ms.itertuples(index=False):
        feats = []
        for c in M.FEATURE_COLUMNS:
            v = getattr(r, c)
            feats.append(None if v is None or (isinstance(v, float) and math.isnan(v)) else float(v))
        for c in M.CATEGORICAL:
            v = getattr(r, c)
            v = None if v is None or (isinstance(v, float) and math.isnan(v)) else v
            feats += [1.0 if v == cat or (v is None and cat is None) else 0.0 for cat in vocab[c]]
        split, label, f = got[r.match_id]
        assert (split, label) == (r.split, int(bool(r.batting_first_won)))
        assert f == feats


def test_scaling_laws(spark, rows_spec):
    rows, _ = rows_spec
    scaled, spec = M.impute_and_scale(rows)
    train = np.array([r.features for r in scaled.filter("split = 'train'").collect()])
    assert train.shape[1] == len(spec.keep)
    assert np.allclose(train.mean(axis=0), 0.0, atol=1e-9)
    var = train.var(axis=0)
    constant = np.array(spec.scale) == 1.0
    assert np.allclose(var[~constant & (var > 0)], 1.0, atol=1e-9)


def _newton_logistic(x, y, iters=100):
    """Minimise 0.5*|w|^2 + sum log-loss with an unpenalised intercept."""
    xa = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(xa.shape[1])
    reg = np.ones(xa.shape[1])
    reg[-1] = 0.0
    for _ in range(iters):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y) + reg * w
        h = xa.T @ (xa * (p * (1 - p))[:, None]) + np.diag(reg)
        w -= np.linalg.solve(h, g)
    return w


def test_logistic_matches_newton_solution(spark, rows_spec):
    rows, _ = rows_spec
    train = rows.filter("split = 'train'")
    scorer = M.fit_logistic(train)
    scaled = M.apply_scaler(train, scorer.scaler).collect()
    x = np.array([r.features for r in scaled])
    y = np.array([r.label for r in scaled], dtype=float)
    w = _newton_logistic(x, y)
    want = 1 / (1 + np.exp(-(np.hstack([x, np.ones((len(x), 1))]) @ w)))
    got = {r.match_id: r.p for r in scorer.score(train).collect()}
    ids = [r.match_id for r in scaled]
    assert np.allclose([got[i] for i in ids], want, rtol=1e-4)


def test_prior_baseline_is_train_rate(spark, rows_spec):
    rows, _ = rows_spec
    preds = training.prior_predictions(rows).collect()
    rate = np.mean([r.label for r in rows.filter("split = 'train'").collect()])
    assert all(r.p == pytest.approx(rate) for r in preds)


def _fold_rule(labels, n_folds=3):
    """Stratified, unshuffled folds: each class fills folds in order with blocks
    sized by spreading the sorted labels round-robin."""
    order = sorted(labels)
    alloc = [[sum(1 for j in range(i, len(order), n_folds) if order[j] == c) for c in (0, 1)] for i in range(n_folds)]
    folds, seen = [], {0: 0, 1: 0}
    for y in labels:
        r = seen[y]
        seen[y] += 1
        acc = 0
        for i in range(n_folds):
            acc += alloc[i][y]
            if r < acc:
                folds.append(i)
                break
    return folds


def test_stratified_folds(spark):
    rows = [(f"m{i:03d}", dt.date(2022, 4, 1 + i // 3), int((i * 7) % 5 < 2)) for i in range(40)]
    df = spark.createDataFrame(rows, "match_id string, match_date date, label int")
    got = {r.match_id: r.fold for r in M.stratified_folds(df).collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[0]))
    want = _fold_rule([r[2] for r in ordered])
    assert [got[r[0]] for r in ordered] == want


def test_sigmoid_fit_matches_soft_target_newton(spark):
    rng = np.random.default_rng(3)
    f = rng.normal(size=60)
    y = (rng.random(60) < 1 / (1 + np.exp(-2 * f))).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(f, y)], "s double, label int")
    cal = M.fit_sigmoid(df, "s")
    pos, neg = y.sum(), len(y) - y.sum()
    t = np.where(y == 1, (pos + 1) / (pos + 2), 1 / (neg + 2))
    a, b = 0.0, 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(a * f + b))
        # gradient of the cross-entropy with soft targets t in terms of (a, b)
        g = np.array([((t - p) * f).sum(), (t - p).sum()])
        w = p * (1 - p)
        h = np.array([[(w * f * f).sum(), (w * f).sum()], [(w * f).sum(), w.sum()]])
        step = np.linalg.solve(h, g)
        a, b = a - step[0], b - step[1]
    assert cal.a == pytest.approx(a, rel=1e-4, abs=1e-6) and cal.b == pytest.approx(b, rel=1e-4, abs=1e-6)


def test_bands(spark):
    ps = [0.7, 0.6, 0.3, 0.5, 0.9, 0.4, 0.8]
    df = spark.createDataFrame([(p,) for p in ps], "p double")

    def band(p):
        d = abs(p - 0.5)
        return "high" if d >= 0.20 else "medium" if d >= 0.10 else "low"

    got = [r[0] for r in df.select(confidence_band(F.col("p"))).collect()]
    assert got == [band(p) for p in ps]
    assert got[:2] == ["medium", "low"]


def test_trees_learn_a_planted_signal_and_round_trip(spark, tmp_path):
    # Made-up training rows whose label follows the first input.
    rows = [(f"m{i}", dt.date(2022, 1, 1) + dt.timedelta(days=i), "train", int(i % 3 == 0), [float(i % 3 == 0), float(i % 7)])
            for i in range(90)]
    df = spark.createDataFrame(rows, "match_id string, match_date date, split string, label int, features array<double>")
    scorer = M.fit_trees(df)
    scored = scorer.score(df)
    brier = scored.agg(F.avg((F.col("p") - F.col("label")) ** 2)).first()[0]
    rate = np.mean([r[3] for r in rows])
    assert brier < rate * (1 - rate)
    same = scored.groupBy("features").agg(F.countDistinct("p").alias("n")).filter("n > 1").count()
    assert same == 0
    model = M.fit_calibrated(df, "boosted_trees")
    spec = M.DesignSpec([], {})
    path = str(tmp_path / "model")
    training.save_model(spark, model, spec, path)
    loaded, _ = training.load_model(spark, path)
    a = {r.match_id: r.p for r in model.score(df).collect()}
    b = {r.match_id: r.p for r in loaded.score(df).collect()}
    assert a == pytest.approx(b)
    assert all(0 < v < 1 for v in a.values())


def test_a_category_is_looked_up_once_for_each_row(spark):
    df = spark.createDataFrame([("b",), (None,), ("x",), ("a",)], "venue string")
    encoded = df.select(M._one_hot(F.col("venue"), ["a", "b", None]).alias("v"), M._one_hot(F.col("venue"), ["a", "b"]).alias("w"))
    assert [(r.v, r.w) for r in encoded.collect()] == [
        ([0.0, 1.0, 0.0], [0.0, 1.0]), ([0.0, 0.0, 1.0], [0.0, 0.0]), ([0.0, 0.0, 0.0], [0.0, 0.0]), ([1.0, 0.0, 0.0], [1.0, 0.0])]
    # A function over the places would repeat the lookup for every one of them.
    assert "lambda" not in encoded._jdf.queryExecution().optimizedPlan().toString()


def test_season_rates_do_not_pair_matches_with_days(spark):
    day = dt.date(2021, 5, 1)
    facts = spark.createDataFrame([("a", "b", "2021", day + dt.timedelta(days=i), "a" if i % 3 else "b") for i in range(30)],
                                  "team_home string, team_away string, season string, match_date date, winner string")
    matches = spark.createDataFrame([("m1", dt.date(2022, 4, 1), "2022", "first", "a"), ("m2", dt.date(2021, 5, 4), "2022/23", "first", "a"),
                                     ("m3", dt.date(2022, 4, 1), "2023", "first", "a"), ("m4", dt.date(2022, 4, 1), "2022", "first", None)],
                                    "match_id string, match_date date, season string, side string, team string")
    rates = training.previous_season_rates(facts, matches)
    assert {r.match_id: r.rate for r in rates.collect()} == {"m1": 20 / 30, "m2": 2 / 3, "m3": 0.0, "m4": 0.0}
    # The days before a match are summed in a window, so a match stays one row.
    assert "Window" in rates._jdf.queryExecution().optimizedPlan().toString()


def test_calibrated_predictions_are_scored_once(spark):
    rows = [(f"m{i}", dt.date(2022, 1, 1) + dt.timedelta(days=i), "train", i % 2, [float(i % 5), float(i % 3)]) for i in range(30)]
    df = spark.createDataFrame(rows, "match_id string, match_date date, split string, label int, features array<double>")
    preds, _ = training.calibrated_predictions(df, "logistic")
    # Whoever reads them several times doesn't run the model again.
    assert "Python" not in preds._jdf.queryExecution().optimizedPlan().toString()
    assert preds.count() == 30
