"""Campaigns, neighbours, artificial frauds, reasons and balancing, against plain computations over made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rarebird.operators import campaigns, models, neighbours, oversampling, reasons
from rarebird.operators.features import assemble_features
from rarebird.plans.frauds import compare_balanced_fits
from rarebird.sources.tables import COMPONENTS

VALID = "txn_id long, time double, " + ", ".join(f"{c} double" for c in COMPONENTS) + ", amount double, label int"


def _valid(spark, frauds, genuine, seed=3):
    rng = np.random.default_rng(seed)
    rows = [(k, float(k), *map(float, rng.normal(3.0 * (k < frauds), 1, 28)), float(k), int(k < frauds)) for k in range(frauds + genuine)]
    random.Random(seed).shuffle(rows)
    return spark.createDataFrame(rows, VALID)


def _campaigns(rows, gap):
    root = {r[0]: r[0] for r in rows}

    def find(x):
        return x if root[x] == x else find(root[x])

    for a in rows:
        for b in rows:
            if abs(a[3] - b[3]) <= gap and (a[1] == b[1] or (a[2] is not None and a[2] == b[2])):
                low, high = sorted((find(a[0]), find(b[0])))
                root[high] = low
    return {r[0]: find(r[0]) for r in rows}


@pytest.mark.parametrize("gap", [0, 600, 90_000])
def test_campaigns_equal_a_search_over_all_pairs(spark, gap):
    rng = random.Random(gap)
    rows = [(k, rng.randint(1, 9), rng.choice([None, *range(20)]), float(rng.randint(0, 300_000)), rng.choice([None, 1.1])) for k in range(150)]
    rows += [(200 + k, 77, None, 86_000.0 + 600 * k, 2.5) for k in range(30)] + [(300, 78, None, 5.0, None)]
    got = {r.txn_id: r for r in campaigns.fraud_campaigns(
        spark.createDataFrame(rows, "txn_id long, merchant_id long, card_id long, time double, amount double").repartition(5), gap).collect()}
    want = _campaigns(rows, gap)
    assert {k: r.campaign_id for k, r in got.items()} == want
    for k, r in got.items():
        mine = [x for x in rows if want[x[0]] == want[k]]
        assert (r.frauds, r.merchants, r.cards) == (len(mine), len({x[1] for x in mine}), len({x[2] for x in mine} - {None}))
        assert r.amount == pytest.approx(sum(x[4] or 0 for x in mine))


def test_no_frauds_make_no_campaigns(spark):
    none = spark.createDataFrame([], "txn_id long, merchant_id long, card_id long, time double, amount double")
    assert campaigns.fraud_campaigns(none).count() == 0


@pytest.mark.parametrize("page", [8, 2048])
def test_neighbours_equal_all_distances(spark, monkeypatch, page):
    monkeypatch.setattr(neighbours, "PAGE", page)
    rng = np.random.default_rng(1)
    x = np.vstack([rng.normal(c, 0.3, (60, 4)) for c in (0, 5, 9)])
    x[100:110] = x[50]  # equal points: ties go to the smaller id
    points = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, point array<double>").repartition(6)
    got = {}
    for r in neighbours.nearest_neighbours(points, 5).orderBy("id", "place").collect():
        got.setdefault(r.id, []).append(r.neighbour)
    for i, v in enumerate(x):
        squares = ((x - v) ** 2).sum(axis=1)
        squares[i] = np.inf
        assert got[i] == np.argsort(squares, kind="stable")[:5].tolist(), i


def test_few_points_get_all_others(spark):
    points = spark.createDataFrame([(1, [0.0]), (2, [1.0]), (3, [5.0])], "id long, point array<double>")
    got = {(r.id, r.place, r.neighbour) for r in neighbours.nearest_neighbours(points, 5).collect()}
    assert got == {(1, 1, 2), (1, 2, 3), (2, 1, 1), (2, 2, 3), (3, 1, 2), (3, 2, 1)}
    assert neighbours.nearest_neighbours(points.where("id = 1"), 5).count() == 0


def test_artificial_frauds_balance_the_classes_and_lie_between_real_ones(spark, monkeypatch):
    monkeypatch.setattr(oversampling, "COPIES_A_TASK", 4)
    valid = _valid(spark, 7, 80)
    made = oversampling.synthetic_frauds(valid, 3).collect()
    assert sorted(r.synthetic_id for r in made) == list(range(1, 74))
    bases = [r.base_id for r in made]
    assert {bases.count(k) for k in range(7)} == {10, 11}
    real = {r.txn_id: r for r in valid.where("label = 1").collect()}
    for r in made:
        assert 0 <= r.weight < 1 and r.neighbour_id != r.base_id
        for c in ("v1", "v28", "amount"):
            base, other = real[r.base_id][c], real[r.neighbour_id][c]
            assert r[c] == pytest.approx(base + r.weight * (other - base))
    assert sorted(made) == sorted(oversampling.synthetic_frauds(valid.repartition(3), 3).collect())


def test_artificial_frauds_of_odd_tables(spark):
    alone = oversampling.synthetic_frauds(_valid(spark, 1, 5)).collect()
    assert len(alone) == 4 and {(r.base_id, r.neighbour_id) for r in alone} == {(0, 0)}
    for frauds, genuine in ((0, 5), (4, 4), (5, 2), (0, 0)):
        assert oversampling.synthetic_frauds(_valid(spark, frauds, genuine)).count() == 0


def test_reasons_are_the_features_that_raise_the_score_most(spark):
    rows = _valid(spark, 40, 40)
    model = models.fit("RF", assemble_features(rows), {"numTrees": 10, "maxDepth": 3})
    usual = [0.0] * 28
    scaled = F.array(*COMPONENTS)
    flagged = reasons.probability(model, rows.select("txn_id", scaled.alias("raw"), scaled.alias("scaled")), "scaled", "score").where("score > 0.5")
    got = {}
    for r in reasons.strongest_reasons(model, flagged, usual, COMPONENTS, 3).orderBy("txn_id", "place").collect():
        got.setdefault(r.txn_id, []).append((r.component, r.value, round(r.weight, 12)))
    assert len(got) >= 30
    for row in flagged.orderBy("txn_id").limit(5).collect():
        losses = []
        for i, name in enumerate(COMPONENTS):
            changed = [*row.scaled[:i], 0.0, *row.scaled[i + 1:]]
            losses.append((-(row.score - model.predictProbability(_vector(changed))[1]), i, name, row.raw[i]))
        want = [(name, value, round(-loss, 12)) for loss, _, name, value in sorted(losses) if loss < 0][:3]
        assert got[row.txn_id] == want


def _vector(values):
    from pyspark.ml.linalg import Vectors
    return Vectors.dense(values)


def test_a_row_that_no_feature_raises_gets_one_row_without_a_component(spark):
    rows = _valid(spark, 20, 20)
    model = models.fit("RF", assemble_features(rows), {"numTrees": 3, "maxDepth": 2})
    same = spark.createDataFrame([(1, [3.0] * 28, [3.0] * 28, 0.9)], "txn_id long, raw array<double>, scaled array<double>, score double")
    same = reasons.probability(model, same.drop("score"), "scaled", "score")
    (row,) = reasons.strongest_reasons(model, same, [3.0] * 28, COMPONENTS).collect()
    assert (row.place, row.component, row.value, row.weight) == (1, None, None, None)


def test_balancing_changes_training_rows_only(spark):
    valid = _valid(spark, 12, 90)
    train, test = valid.where("txn_id % 3 > 0"), valid.where("txn_id % 3 = 0")
    got = {r.method: r for r in compare_balanced_fits(train, test).collect()}
    sizes = {m: (r.train_n, r.train_frauds) for m, r in got.items()}
    assert sizes == {"none": (68, 8), "undersample": (16, 8), "oversample": (120, 60), "weights": (68, 8), "synthetic": (120, 60)}
    assert {(r.n, r.tp + r.fn) for r in got.values()} == {(34, 4)}


def test_with_one_label_every_method_predicts_it(spark):
    valid = _valid(spark, 3, 20)
    for label, want in ((0, (0, 0, 3, 20)), (1, (3, 20, 0, 0))):
        got = compare_balanced_fits(valid.where(F.col("label") == label), valid).collect()
        assert len(got) == 5 and {(r.tp, r.fp, r.fn, r.tn) for r in got} == {want}
