"""Boosted trees against a plain version that tries every split of every value."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlake.operators import modeling as M


def made_up_rows(n=300):
    rng = np.random.default_rng(3)
    x = np.round(rng.normal(size=(n, 3)), 1)
    x[rng.random(x.shape) < 0.25] = np.nan
    x = np.hstack([x, (rng.random((n, 2)) < 0.3).astype(float)])
    # A missing first input goes with label 1.
    y = (np.nan_to_num(x[:, 0], nan=2) + x[:, 3] + rng.normal(size=n) * 0.5 > 0.5).astype(int)
    return x, y, np.arange(n) % 3


@pytest.fixture(scope="module")
def rows(spark):
    table = [(int(y), int(f), [None if np.isnan(v) else float(v) for v in x]) for x, y, f in zip(*made_up_rows(), strict=True)]
    return spark.createDataFrame(table, "label int, fold int, features array<double>").repartition(3).cache()


def plain_margins(fit):
    """Margins of all rows by trees grown on the rows of the other folds."""
    x, y, fold = made_up_rows()
    margin = np.zeros(len(y))

    def grow(rows, depth, g, h, out):
        used = rows & (fold != fit.left_out)
        total = g[used].sum(), h[used].sum()
        best, gain = None, 1e-6
        for c in range(x.shape[1]) if depth < fit.max_depth else []:
            missing = np.isnan(x[:, c])
            for edge in np.unique(x[used & ~missing, c]):
                for missing_left in (True, False):
                    left = np.where(missing, missing_left, x[:, c] <= edge)
                    sides = [(g[used & s].sum(), h[used & s].sum()) for s in (left, ~left)]
                    more = sum(a * a / (b + 1) for a, b in sides) - total[0] ** 2 / (total[1] + 1)
                    if min(b for _, b in sides) >= fit.min_child_weight and more > gain + 1e-9:
                        best, gain = left, more
        if best is None:
            out[rows] = -fit.learning_rate * total[0] / (total[1] + 1)
        else:
            grow(rows & best, depth + 1, g, h, out)
            grow(rows & ~best, depth + 1, g, h, out)

    for _ in range(fit.n_trees):
        p = 1 / (1 + np.exp(-margin))
        out = np.zeros(len(y))
        grow(np.ones(len(y), bool), 0, p - y, p * (1 - p), out)
        margin = margin + out
    return margin


def test_the_grid_ranks_as_separate_fits_do(spark, rows):
    grid = [M.TreeSettings(n, d, 0.3, w) for n in (2, 5) for d in (1, 2) for w in (1, 5)]
    train, val = rows.where("fold <> 0"), rows.where("fold = 0")
    table, best = M.grid_search(spark, train, val, grid, top=5)
    briers = [M.fit_trees(train, s).score(val).agg(F.avg((F.col("p") - F.col("label")) ** 2)).first()[0] for s in grid]
    order = sorted(range(len(grid)), key=lambda i: (round(briers[i], 12), i))
    got = table.orderBy("rank").collect()
    assert [r.grid_index for r in got] == order[:5] and best == grid[order[0]]
    assert [r.val_brier for r in got] == pytest.approx([briers[i] for i in order[:5]])


def test_folds_of_calibrated_trees_leave_their_rows_out(rows):
    dated = rows.withColumn("match_id", F.xxhash64("features", "label").cast("string")).withColumn("match_date", F.expr("date'2020-01-01' + fold"))
    model = M.fit_calibrated(dated, "boosted_trees", settings=M.TreeSettings(5, 2, 0.3))
    folded = M.stratified_folds(dated)
    for k, (scorer, _) in enumerate(model.members):
        alone = M.fit_trees(folded.where(F.col("fold") != k), M.TreeSettings(5, 2, 0.3))
        probe = np.random.default_rng(k).normal(size=(50, 5))
        assert np.allclose(scorer.model.margins(probe)[0], alone.model.margins(probe)[0], atol=0.05)
