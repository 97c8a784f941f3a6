import os
from datetime import datetime

import pytest

from rarebird.sources import csv, trial_store
from rarebird.sources.tables import card_txn


def test_csv_reads_float_labels_by_name_and_fails_on_bad_numbers(spark, scratch):
    path = os.path.join(scratch, "csv_case")
    os.makedirs(path, exist_ok=True)
    header = "label,txn_id,time," + ",".join(f"v{k}" for k in range(1, 29)) + ",amount,merchant_id,ingested_at,id"
    line1 = "1.0,5,10.0," + ",".join(["0.5"] * 28) + ",3.25,9,2026-03-01T00:00:00.000000Z,1.0"
    line2 = "0,6,11.0," + ",".join(["0.25"] * 28) + ",,9,2026-03-01T01:00:00.000000Z,2.0"
    with open(os.path.join(path, "part.csv"), "w") as fh:
        fh.write("\n".join([header, line1, line2]) + "\n")
    df = csv.read_transactions(spark, path)
    rows = {r.txn_id: r for r in df.collect()}
    assert rows[5].label == 1 and rows[6].label == 0 and rows[6].amount is None and rows[5].id == 1
    bad = os.path.join(scratch, "csv_bad")
    os.makedirs(bad, exist_ok=True)
    with open(os.path.join(bad, "part.csv"), "w") as fh:
        fh.write("\n".join([header, line1.replace("3.25", "abc")]) + "\n")
    with pytest.raises(Exception):
        csv.read_transactions(spark, bad).collect()


def test_current_trials_merge_is_idempotent_and_order_free(spark, scratch):
    schema = ("run_id long, family string, version int, repeat int, params map<string,string>, n long, tp long, "
              "fp long, fn long, tn long, exec_time double, logged_at timestamp, error string")
    a = spark.createDataFrame([(1, "DT", 1, 1, {}, 10, 1, 1, 1, 7, 1.0, datetime(2026, 4, 1), None)], schema)
    b = spark.createDataFrame([(1, "DT", 1, 1, {}, None, None, None, None, None, None, datetime(2026, 4, 2), "x")],
                              schema)
    one = trial_store.merge_current_trials(spark, b, os.path.join(scratch, "merge1"))
    one = trial_store.merge_current_trials(spark, a, os.path.join(scratch, "merge1"))
    two = trial_store.merge_current_trials(spark, a, os.path.join(scratch, "merge2"))
    two = trial_store.merge_current_trials(spark, b, os.path.join(scratch, "merge2"))
    two = trial_store.merge_current_trials(spark, b, os.path.join(scratch, "merge2"))
    assert one.collect() == two.collect() and one.first().error == "x" and one.count() == 1


def test_preparation_of_a_table_without_frauds(spark, sf001, scratch):
    from rarebird.plans import transactions

    base = os.path.join(scratch, "no_frauds")
    card_txn(spark, sf001).where("label = 0 or label is null").write.mode("overwrite").parquet(
        os.path.join(base, "card_txn.parquet"))
    balanced = transactions.prepare_transactions(spark, base, balance=True, out_dir=os.path.join(scratch, "nf_b"))
    assert balanced.count() == 0
    full = transactions.prepare_transactions(spark, base, balance=False, out_dir=os.path.join(scratch, "nf_f"))
    ids = sorted(r.id for r in full.select("id").collect())
    assert ids == list(range(1, len(ids) + 1)) and len(ids) > 0
    assert full.where("label <> 0").count() == 0
