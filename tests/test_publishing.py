"""Stored models, learned combinations and card history in fits, on small made-up tables."""

import os
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from rarebird.operators import stacking
from rarebird.operators.splitting import is_train
from rarebird.plans import cards, modeling, publishing
from rarebird.sources.model_store import load_model
from rarebird.sources.tables import COMPONENTS, card_txn, experiment_runs, trial_log


def test_stored_model_predicts_like_the_fitted_one_and_is_not_fitted_again(spark, sf001, scratch, monkeypatch):
    out = os.path.join(scratch, "published")
    first = {r.txn_id: tuple(r) for r in publishing.publish_best_model(spark, sf001, out_dir=out).collect()}
    raw = card_txn(spark, sf001)
    assert set(first) == {r[0] for r in raw.where("label is null").select("txn_id").distinct().collect()}
    assert {r[4] for r in first.values()} <= {0, 1, None}

    run_id = publishing.latest_ended_run(experiment_runs(spark, sf001), trial_log(spark, sf001))
    run = experiment_runs(spark, sf001).where(F.col("run_id") == run_id).first()
    stored = load_model(spark, out)
    assert stored.origin["run_id"] == run_id and stored.origin["params"]
    again = publishing.fit_for_use(raw, run, stored.origin)
    assert {r.txn_id: r.prediction for r in again.classify(raw.where("label is null").dropDuplicates(["txn_id"])).collect()} == {
        k: r[4] for k, r in first.items()}

    monkeypatch.setattr(publishing, "fit_for_use", lambda *_: pytest.fail("fitted again"))
    assert {r.txn_id: tuple(r) for r in publishing.publish_best_model(spark, sf001, out_dir=out).collect()} == first
    # each row on its own gets the same prediction, and none where a component is unknown
    one = raw.where("label is null").limit(1)
    assert stored.classify(one).first().prediction == first[one.first().txn_id][4]
    assert stored.classify(one.withColumn("v3", F.lit(None).cast("double"))).first().prediction is None


def test_run_choice(spark):
    end = datetime(2026, 5, 1)
    runs = spark.createDataFrame([(1, end), (2, end), (3, datetime(2026, 6, 1)), (4, None)], "run_id long, ended_at timestamp")
    log = spark.createDataFrame([(1, None), (2, None), (3, "failed"), (4, None)], "run_id long, error string")
    assert publishing.latest_ended_run(runs, log) == 2
    assert publishing.latest_ended_run(runs.where("run_id > 2"), log) is None


def _predictions(spark, label, models=("DT", "LR", "LSVC")):
    """Made-up outputs: DT is right, the others mostly wrong; some rows are missing, repeated or in conflict."""
    rows = []
    for k in range(300):
        truth = label(k)
        for m in models:
            said = truth if m == "DT" or k % 5 == 0 else 1 - truth
            if not (m == "LR" and k % 50 == 7):
                rows.append((m, k, 1 - truth if (m == "LR" and k % 60 == 9) else truth, float(said), None if m == "LSVC" else 0.3 + 0.4 * said))
    return spark.createDataFrame(rows + rows[:20], "model string, txn_id long, label int, prediction double, score double")


def test_learned_combination_and_vote_cover_the_same_transactions(spark):
    df = _predictions(spark, lambda k: int(k % 3 == 0))
    rows = {r.method: r for r in stacking.compare_with_majority(df).collect()}
    ids = [k for k in range(300) if k % 50 != 7 and k % 60 != 9]
    held_out = {r[0] for r in spark.createDataFrame([(k,) for k in ids], "txn_id long").where(~is_train("txn_id")).collect()}
    stacked, vote = rows["stacked"], rows["majority_vote"]
    assert stacked.n == vote.n == len(held_out)
    assert stacked.tp + stacked.fn == vote.tp + vote.fn == sum(k % 3 == 0 for k in held_out)
    assert stacked.test_error == 0  # it learns to trust the one good model
    assert vote.tp == sum(k % 3 == 0 and k % 5 == 0 for k in held_out)


def test_combination_of_one_label_predicts_it(spark):
    rows = {r.method: r for r in stacking.compare_with_majority(_predictions(spark, lambda k: 1)).collect()}
    assert rows["stacked"].tp == rows["stacked"].n > 0 and len(rows) == 2
    tie = {r.method: r for r in stacking.compare_with_majority(_predictions(spark, lambda k: 1, ("DT", "LR"))).collect()}
    assert tie["majority_vote"].fn > 0  # one vote of two is no majority


def test_history_joins_the_same_rows_and_can_help(spark, sf001):
    rows = {r.feature_set: r for r in cards.card_history_experiment(spark, sf001).collect()}
    plain, more = rows["components"], rows["components_and_history"]
    assert tuple(plain)[1:] == tuple(modeling.flagship_tree_eval(spark, sf001).first())
    assert (plain.n, plain.tp + plain.fn) == (more.n, more.tp + more.fn)

    # made-up rows: the components say nothing, an unknown history means fraud
    prepared = spark.range(400).select(
        F.col("id").alias("txn_id"), *[(F.xxhash64("id", F.lit(c)) % 100 / 100.0).alias(c) for c in COMPONENTS], (F.col("id") % 2).cast("int").alias("label"))
    value = F.when(F.col("txn_id") % 2 == 0, F.col("txn_id") % 7)
    history = prepared.select("txn_id", *[value.cast("double").alias(c) for c in cards.HISTORY_COLUMNS])
    rows = {r.feature_set: r for r in cards.compare_with_history(prepared, history).collect()}
    assert rows["components_and_history"].test_error == 0 < rows["components"].test_error
