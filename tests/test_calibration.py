"""Calibrated scores and intervals of model differences, against plain computations over made-up predictions."""

import random

import numpy as np
import pytest

from rarebird.operators.calibration import calibrated_scores
from rarebird.operators.differences import model_differences
from rarebird.operators.splitting import is_train

COLUMNS = "model string, txn_id long, label int, prediction double, score double"


def _predictions(spark, seed=5):
    rng = random.Random(seed)
    rows = []
    for k in range(300):
        label = int(rng.random() < 0.3)
        for model in ("DT", "LR", "own"):
            score = round(min(1.0, max(0.0, rng.gauss(0.4 + 0.3 * label, 0.2))), 2)
            if rng.random() < 0.9:
                rows.append((model, k, label, float(score > 0.5), None if rng.random() < 0.05 else score))
    return spark.createDataFrame(rows, COLUMNS), rows


def _isotonic(points):
    """Best non-decreasing fit by its max-min formula: {score: probability}."""
    scores = sorted({s for s, _ in points})
    groups = [[y for s, y in points if s == score] for score in scores]
    mean = lambda a, b: sum(sum(g) for g in groups[a:b + 1]) / sum(len(g) for g in groups[a:b + 1])
    return {score: max(min(mean(a, b) for b in range(i, len(scores))) for a in range(i + 1)) for i, score in enumerate(scores)}


def test_probabilities_are_the_best_non_decreasing_fit(spark):
    df, rows = _predictions(spark)
    train = {r[0] for r in df.select("txn_id").distinct().where(is_train()).collect()}
    got = calibrated_scores(df).collect()
    assert len(got) == sum(r[1] not in train and r[4] is not None for r in rows)
    for model in ("DT", "LR", "own"):
        curve = _isotonic([(r[4], r[2]) for r in rows if r[0] == model and r[1] in train and r[4] is not None])
        for r in got:
            if r.model == model:
                assert r.probability == pytest.approx(np.interp(r.score, list(curve), list(curve.values())))


def test_a_model_without_training_rows_has_no_probabilities(spark):
    df, _ = _predictions(spark)
    got = calibrated_scores(df.where(~is_train() | (df.model != "DT"))).collect()
    assert {r.model for r in got if r.probability is None} == {"DT"}
    assert calibrated_scores(df.limit(0)).count() == 0


def test_intervals_hold_the_spread_of_repeated_draws(spark):
    df, rows = _predictions(spark)
    repeat = spark.createDataFrame([("DT", 3, 0, 1.0, 0.1), ("DT", 3, 1, 0.0, 0.2)], COLUMNS)
    got = {(r.model_a, r.model_b, r.metric): r for r in model_differences(df.unionAll(repeat)).collect()}
    assert len(got) == 12 and sorted(got.values()) == sorted(model_differences(df.unionAll(repeat).repartition(7)).collect())
    by_id = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    common = [k for k in range(300) if k != 3 and ("DT", k) in by_id and ("LR", k) in by_id]
    wrong = np.array([[by_id[m, k][0] != by_id[m, k][1] for m in ("DT", "LR")] for k in common], dtype=float)
    row = got["DT", "LR", "test_error"]
    assert row.common == len(common)
    assert row.difference == pytest.approx(wrong[:, 0].mean() - wrong[:, 1].mean())
    rng = np.random.default_rng(0)
    drawn = [np.subtract(*wrong[rng.integers(0, len(common), len(common))].mean(axis=0)) for _ in range(20_000)]
    low, high = np.quantile(drawn, [0.005, 0.045]), np.quantile(drawn, [0.955, 0.995])
    assert low[0] <= row.low <= low[1] and high[0] <= row.high <= high[1]


def test_differences_are_null_where_a_metric_is(spark):
    rows = [(m, k, 0, 0.0, None) for m in ("DT", "LR") for k in range(5)]
    got = {r.metric: (r.difference, r.low, r.high) for r in model_differences(spark.createDataFrame(rows, COLUMNS)).collect()}
    assert got["auc"] == (None, None, None) and got["test_error"] == (0.0, 0.0, 0.0)
    assert model_differences(spark.createDataFrame(rows[:5], COLUMNS)).count() == 0
