import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from rarebird.operators import metrics

# Confusion matrices with their legacy-report figures (262 test rows each):
# (tp, fp, fn, tn) -> the six figures under the legacy report's names.
PUBLISHED = [
    ((113, 8, 17, 124), (0.9339, 0.1206, 0.8794, 0.0661, 0.0954, 0.9043)),
    ((117, 8, 13, 124), (0.936, 0.0949, 0.9051, 0.064, 0.0802, 0.9197)),
    ((116, 4, 14, 128), (0.9667, 0.0986, 0.9014, 0.0333, 0.0687, 0.931)),
    ((118, 6, 12, 126), (0.9516, 0.087, 0.913, 0.0484, 0.0687, 0.9311)),
    ((130, 132, 0, 0), (0.4962, 0.0, 0.0, 0.5038, 0.5038, 0.5)),
    ((79, 1, 51, 131), (0.9875, 0.2802, 0.7198, 0.0125, 0.1985, 0.8001)),
]


def _rows_from_counts(tp, fp, fn, tn):
    return [(1, 1.0)] * tp + [(0, 1.0)] * fp + [(1, 0.0)] * fn + [(0, 0.0)] * tn


@pytest.mark.parametrize("counts,expected", PUBLISHED)
def test_reference_named_figures_match_published_rows(spark, counts, expected):
    df = spark.createDataFrame([("M", i, l, p) for i, (l, p) in enumerate(_rows_from_counts(*counts))],
                               "model string, txn_id long, label int, prediction double")
    cm = metrics.confusion_matrix(df)
    row = metrics.reference_named(cm, ["model"]).first()
    got = (row.sensitivity_ref, row.fallout_ref, row.specificity_ref, row.miss_rate_ref, row.test_error_ref,
           row.auc_ref)
    for g, e in zip(got, expected):
        assert abs(g - e) <= 0.0001


def test_confusion_cells_sum_to_n_and_empty_cells_zero(spark):
    df = spark.createDataFrame([("A", 1, 1, 1.0), ("A", 2, 1, 1.0), ("B", 3, 0, 0.0)],
                               "model string, txn_id long, label int, prediction double")
    out = {r.model: r for r in metrics.confusion_matrix(df).collect()}
    assert (out["A"].tp, out["A"].fp, out["A"].fn, out["A"].tn, out["A"].n) == (2, 0, 0, 0, 2)
    assert (out["B"].tn, out["B"].n) == (1, 1)


def test_score_auc_hand_case(spark):
    rows = [(0.9, 1), (0.7, 1), (0.7, 0), (0.4, 1), (0.2, 0), (0.1, 0)]
    df = spark.createDataFrame([("M", s, l) for s, l in rows], "model string, score double, label int")
    row = metrics.score_auc(df).first()
    assert (row.positives, row.negatives) == (3, 3)
    assert abs(row.score_auc - 0.8333333333) < 1e-9


def _brute_auc(pairs):
    pos = [s for s, l in pairs if l == 1]
    neg = [s for s, l in pairs if l == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in product(pos, neg))
    return wins / (len(pos) * len(neg))


def test_score_auc_equals_brute_force_with_ties_and_many_buckets(spark):
    rng = random.Random(7)
    data = []
    for m in ["A", "B"]:
        for i in range(400):
            label = 1 if rng.random() < 0.3 else 0
            score = round(rng.random() * 0.6 + 0.3 * label, 2 if m == "A" else 6)
            data.append((m, score, label))
    df = spark.createDataFrame(data, "model string, score double, label int").repartition(7)
    got = {r.model: r.score_auc for r in metrics.score_auc(df, num_buckets=16).collect()}
    for m in ["A", "B"]:
        want = _brute_auc([(s, l) for mm, s, l in data if mm == m])
        assert abs(got[m] - want) < 1e-12
    approx = {r.model: r.score_auc for r in metrics.approx_score_auc(df).collect()}
    for m in ["A", "B"]:
        assert abs(approx[m] - got[m]) < 0.01


def test_approximate_area_stays_close_with_rare_positives_and_heavy_ties(spark):
    n = F.col("id")
    noise = F.pmod(F.xxhash64("id"), F.lit(100_000)) / 100_000
    cases = {
        # 20 positives just above a score that half of the negatives share
        "tied": (F.when(n < 20, 0.5000001).when(n % 2 == 0, 0.5).otherwise(noise * 0.4)),
        # positives inside the densest part of the negatives
        "dense": (F.when(n < 20, 0.01 + n / 1e6).otherwise(noise * noise * noise)),
        # everything tied
        "flat": F.lit(0.25) + n * 0,
    }
    rows = [
        spark.range(40_000).select(F.lit(m).alias("model"), s.cast("double").alias("score"), (n < 20).cast("int").alias("label"))
        for m, s in cases.items()
    ]
    df = rows[0].unionAll(rows[1]).unionAll(rows[2])
    exact = {r.model: r.score_auc for r in metrics.score_auc(df).collect()}
    approx = {r.model: r for r in metrics.approx_score_auc(df).collect()}
    assert exact["tied"] == 1.0 and exact["flat"] == 0.5
    for model, area in exact.items():
        assert (approx[model].positives, approx[model].negatives) == (20, 39_980)
        assert abs(approx[model].score_auc - area) < 0.01


def test_score_auc_is_invariant_to_increasing_transforms(spark):
    rng = random.Random(3)
    data = [("M", rng.random(), rng.randint(0, 1)) for _ in range(300)]
    df = spark.createDataFrame(data, "model string, score double, label int")
    a = metrics.score_auc(df).first().score_auc
    b = metrics.score_auc(df.withColumn("score", F.exp(F.col("score") * 3))).first().score_auc
    assert abs(a - b) < 1e-12


def test_roc_curve_matches_brute_force(spark):
    rng = random.Random(11)
    data = [("M", float(rng.randint(0, 20)), rng.randint(0, 1)) for _ in range(200)]
    df = spark.createDataFrame(data, "model string, score double, label int")
    got = {r.threshold: (r.tpr, r.fpr) for r in metrics.roc_curve(df, num_buckets=4).collect()}
    P = sum(1 for _, _, l in data if l == 1)
    N = len(data) - P
    for t in {s for _, s, _ in data}:
        tpr = sum(1 for _, s, l in data if l == 1 and s >= t) / P
        fpr = sum(1 for _, s, l in data if l == 0 and s >= t) / N
        assert abs(got[t][0] - tpr) < 1e-12 and abs(got[t][1] - fpr) < 1e-12


def test_score_auc_null_when_one_label_missing(spark):
    df = spark.createDataFrame([("M", 0.1, 1), ("M", 0.5, 1)], "model string, score double, label int")
    assert metrics.score_auc(df).first().score_auc is None


def test_threshold_sweep_equals_brute_force_with_repeated_and_missing_thresholds(spark):
    rows = []
    for i in range(300):
        s = ((i * 7919) % 1000) / 1000.0
        rows.append(("A" if i % 3 else "B", i, 1 if (i * 31) % 7 < 3 else 0, s))
    rows += [("A", 1000, 1, None), ("A", 1001, None, 0.7), ("B", 1002, 0, 0.5), ("B", 1003, 1, 1.0)]
    df = spark.createDataFrame(rows, "model string, txn_id long, label int, score double")
    ts = [0.5, 0.1, 0.9, 0.5]
    got = {(r.model, r.threshold): (r.tp, r.fp, r.fn, r.tn) for r in metrics.threshold_confusion(df, ts).collect()}
    scored = [r for r in rows if r[3] is not None and r[2] in (0, 1)]
    want = {}
    for m in ("A", "B"):
        for t in (0.1, 0.5, 0.9):
            mine = [r for r in scored if r[0] == m]
            want[(m, t)] = (sum(1 for r in mine if r[2] == 1 and r[3] >= t), sum(1 for r in mine if r[2] == 0 and r[3] >= t),
                            sum(1 for r in mine if r[2] == 1 and r[3] < t), sum(1 for r in mine if r[2] == 0 and r[3] < t))
    assert got == want


def test_calibration_bins_edges_and_shares(spark):
    rows = [("A", 1, 1, 1.0), ("A", 2, 0, 0.95), ("A", 3, 1, 0.0), ("A", 4, 0, 0.05), ("A", 5, 1, 0.1),
            ("A", 6, 0, None), ("A", 7, None, 0.3)]
    df = spark.createDataFrame(rows, "model string, txn_id long, label int, score double")
    got = {r.bin: (r.rows, r.frauds, r.fraud_share) for r in metrics.calibration_bins(df, 10).collect()}
    assert got == {9: (2, 1, 0.5), 0: (2, 1, 0.5), 1: (1, 1, 1.0)}


def test_amount_outcomes_counts_and_exact_cents(spark):
    preds = spark.createDataFrame(
        [("A", 1, 1, 1), ("A", 2, 1, 0), ("A", 3, 0, 1), ("A", 4, 0, 0), ("A", 5, 1, 1), ("A", 6, None, 1),
         ("B", 1, 1, 0)],
        "model string, txn_id long, label int, prediction int")
    # Amounts made up for the test: 0.1 + 0.2 style values must total exactly; id 5 has no amount row.
    amounts = spark.createDataFrame([(1, 0.1), (2, 0.2), (3, 10000.01), (4, 7.0), (6, 3.0)], "txn_id long, amount double")
    got = {r.model: r.asDict() for r in metrics.amount_outcomes(preds, amounts).collect()}
    a = got["A"]
    assert (a["frauds"], a["caught"], a["missed"], a["false_alarms"]) == (3, 2, 1, 1)
    assert (a["fraud_amount"], a["caught_amount"], a["missed_amount"], a["false_alarm_amount"]) == (0.3, 0.1, 0.2, 10000.01)
    assert a["caught_amount_share"] == 10 / 30
    b = got["B"]
    assert (b["frauds"], b["caught"], b["missed"], b["caught_amount"], b["caught_amount_share"]) == (1, 0, 1, 0.0, 0.0)


def test_error_counts_per_group_with_a_hot_group(spark):
    rows = [("hot", 1, 1)] * 50 + [("hot", 0, 1)] * 5 + [("hot", 0, 0)] * 200 + [("small", 1, 0), ("small", None, 1)]
    df = spark.createDataFrame(rows, "merchant string, label int, prediction int").repartition(6)
    got = {r.merchant: r.asDict() for r in metrics.error_counts(df, ["merchant"]).collect()}
    hot, small = got["hot"], got["small"]
    assert (hot["scored"], hot["frauds"], hot["caught"], hot["missed"], hot["false_alarms"]) == (255, 50, 50, 0, 5)
    assert hot["recall"] == 1.0 and hot["false_alarm_rate"] == 5 / 205
    assert (small["scored"], small["frauds"], small["missed"], small["recall"], small["false_alarm_rate"]) == (1, 1, 1, 0.0, None)


def test_threshold_half_equals_hard_predictions_on_the_tables(spark, sf001):
    from rarebird.plans import predictions
    from rarebird.sources.tables import model_predictions

    sweep = {r.model: (r.tp, r.fp, r.fn, r.tn) for r in predictions.threshold_sweep(spark, sf001).collect()
             if r.threshold == 0.5}
    scored = (model_predictions(spark, sf001).where("score is not null")
              .select("model", "txn_id", "label", "prediction", "score", "scored_at").distinct())
    hard = {r.model: (r.tp, r.fp, r.fn, r.tn) for r in metrics.confusion_matrix(scored).collect()}
    assert sweep and sweep == {m: hard[m] for m in sweep}


def test_cost_optimal_threshold_equals_brute_force(spark):
    # Scores, labels and amounts made up for the test; ties in score on purpose.
    rows = [("A", i, 1 if i % 4 == 0 else 0, round(((i * 37) % 11) / 10, 1)) for i in range(1, 60)]
    amounts = [(i, float((i * 13) % 50) + 0.25) for i in range(1, 60) if i != 8]
    df = spark.createDataFrame(rows, "model string, txn_id long, label int, score double")
    am = spark.createDataFrame(amounts, "txn_id long, amount double")
    got = metrics.cost_optimal_threshold(df, am, alarm_cost_cents=700).collect()[0]
    cents = {i: round(a * 100) for i, a in amounts}
    best = None
    for t in sorted({r[3] for r in rows}):
        missed = sum(cents.get(r[1], 0) for r in rows if r[2] == 1 and r[3] < t)
        alarms = sum(1 for r in rows if r[2] == 0 and r[3] >= t)
        key = (missed + 700 * alarms, -t)
        if best is None or key < best[0]:
            best = (key, t, missed, alarms)
    assert (got.threshold, got.cost, got.missed_amount, got.false_alarms) == (best[1], best[0][0] / 100, best[2] / 100, best[3])
