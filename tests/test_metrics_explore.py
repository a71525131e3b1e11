import random

import pytest

from table_helpers import sf_dir
from matchlake.plans import catalog



SCORES = "g string, y int, p double"


def test_approximations_stay_within_bounds(spark):
    folder = sf_dir("sf0.01")
    exact = {(r[0], r[1]): r[2] for r in catalog.roc_auc(spark, folder).collect()}
    approx = {(r[0], r[1]): r[2] for r in catalog.approx_roc_auc(spark, folder).collect()}
    assert exact.keys() == approx.keys()
    for k, v in exact.items():
        assert (v is None and approx[k] is None) or abs(v - approx[k]) <= 0.001
    exact_dp = {r[0]: r for r in catalog.dim_players(spark, folder).collect()}
    for r in catalog.approx_dim_players(spark, folder).collect():
        e = exact_dp[r[0]]
        assert r[3:] == e[3:]
        for i in (1, 2):
            assert e[i] == r[i] if e[i] <= 10 else abs(r[i] - e[i]) <= 0.05 * e[i]


def test_approx_reliability_curve_counts(spark):
    folder = sf_dir("sf0.01")
    got = catalog.approx_reliability_curve(spark, folder)
    exact = catalog.quantile_reliability_curve(spark, folder)
    total = lambda df: {(r[0], r[1]): r[2] for r in df.groupBy("model", "split").sum("n_samples").collect()}
    assert total(got) == total(exact)
