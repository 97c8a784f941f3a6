"""Weekly jobs: distribution distances against a direct computation, and training that never sees later weeks."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from rarebird.operators.drift import distribution_distances
from rarebird.operators.outliers import mahalanobis_distances
from rarebird.operators.preparation import valid_base
from rarebird.plans.monitoring import walk_forward, week_of
from rarebird.sources.tables import card_txn


def _distance(a, b):
    if not a or not b:
        return None
    return max(abs(sum(v <= x for v in a) / len(a) - sum(v <= x for v in b) / len(b)) for x in a + b)


def test_distances_equal_a_direct_computation_with_ties_and_nulls(spark):
    rng = random.Random(3)
    rows = [(p, rng.choice([None, float(rng.randint(0, 9))]), rng.gauss(p, 1), 5.0 + p, None if p == 2 else 1.0, None)
            for p in (1, 2, 3, 5) for _ in range(60 + p)]
    names = ["ties", "moved", "apart", "missing", "empty"]
    df = spark.createDataFrame(rows, "period int, " + ", ".join(f"{n} double" for n in names)).repartition(5)
    got = {(r.component, r.period): (r.baseline_rows, r.rows, r.ks) for r in distribution_distances(df, names).collect()}
    assert len(got) == 3 * len(names)
    for k, name in enumerate(names):
        values = {p: [r[k + 1] for r in rows if r[0] == p and r[k + 1] is not None] for p in (1, 2, 3, 5)}
        for p in (2, 3, 5):
            n, m, ks = got[name, p]
            want = _distance(values[1], values[p])
            assert (n, m) == (len(values[1]), len(values[p]))
            assert ks is None if want is None else abs(ks - want) < 1e-12
    assert got["apart", 5][2] == 1.0
    assert distribution_distances(df.where("period = 1"), names).count() == 0


def test_unusual_rows_by_their_distance(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 4)) * [1, 100, 0.01, 1] + [5, 0, 1, 2]
    x = np.c_[x, x[:, 0] * 2, np.full(300, 3.0)]  # one column says nothing new and one nothing at all
    names = [f"c{k}" for k in range(x.shape[1])]
    df = spark.createDataFrame([(k, *map(float, row)) for k, row in enumerate(x)], "txn_id long, " + ", ".join(f"{c} double" for c in names))
    got = np.array([r.distance for r in mahalanobis_distances(df, names[:4]).orderBy("txn_id").collect()])
    centred = x[:, :4] - x[:, :4].mean(axis=0)
    want = np.sqrt(np.einsum("ij,jk,ik->i", centred, np.linalg.inv(np.cov(x[:, :4].T)), centred))
    assert np.allclose(got, want) and np.isclose((got ** 2).sum(), 4 * 299)
    assert np.allclose([r.distance for r in mahalanobis_distances(df, names).orderBy("txn_id").collect()], want, rtol=1e-6)
    assert mahalanobis_distances(df.limit(1), names).first().distance == 0


def test_later_weeks_never_change_earlier_rows(spark, data_dir):
    valid = valid_base(card_txn(spark, os.path.join(data_dir, "sf0.01")))
    families = ("DT", "LR")
    before = {(r.family, r.week): tuple(r) for r in walk_forward(valid, families).collect()}
    weeks = sorted({w for _, w in before})
    assert len(weeks) >= 3
    cut = weeks[1]
    changed = valid.withColumn("label", F.when(week_of() > cut, 1 - F.col("label")).otherwise(F.col("label"))).withColumn(
        "v1", F.when(week_of() > cut, F.col("v1") * 50).otherwise(F.col("v1")))
    after = {(r.family, r.week): tuple(r) for r in walk_forward(changed, families).collect()}
    assert all(after[k] == row for k, row in before.items() if k[1] <= cut)
    assert any(after[k] != row for k, row in before.items() if k[1] > cut)
    tested = dict(valid.groupBy(week_of().alias("week")).count().collect())
    for _, week, _, n, tp, fp, fn, tn, *_ in before.values():
        assert n == tested[week] == tp + fp + fn + tn
