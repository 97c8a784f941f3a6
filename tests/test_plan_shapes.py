"""Physical-plan checks: work stays in the JVM and nothing funnels row-level data into one task.

Every query below is planned over the sf0.01 tables.  Its plan must hold no
Python evaluation node, and every single-partition exchange (what an
unpartitioned window or a global sort needs) must sit above an aggregation
on each path down to a table scan, so only reduced data reaches one task.
"""

import contextlib
import importlib
import io
import os
import re

import pytest

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")
SCANS = ("Scan ", "FileScan", "InMemoryTableScan", "LocalTableScan", "Scan ExistingRDD")
AGGREGATES = ("HashAggregate", "ObjectHashAggregate", "SortAggregate")

QUERIES = [
    ("predictions", ["confusion_matrix", "evaluate", "score_auc", "approx_score_auc", "roc_curve",
                     "threshold_sweep", "calibration_by_bin", "fraud_amount_caught", "merchant_model_errors",
                     "daily_recall_drift", "cost_optimal_threshold"]),
    ("voting", ["majority_vote", "align_predictions", "check_alignment", "ensemble_sweep", "pairwise_agreement"]),
    ("transactions", ["class_counts", "drop_duplicates", "select_by_ids", "minmax_scale", "standard_scale",
                      "range_audit", "attach_columns", "repeated_splits", "split_sizes", "train_only_scaling",
                      "sample_exact", "undersample", "add_row_index", "assemble_features",
                      "merchant_fraud_rates", "late_arrival_report"]),
]
CASES = [(m, n) for m, names in QUERIES for n in names]


def _physical_plan(df) -> list[str]:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain()
    return [line for line in buf.getvalue().splitlines() if line.strip()]


def _depth(line: str) -> int:
    match = re.search(r"[+:]- ", line)
    return match.start() if match else len(line) - len(line.lstrip())


def _unreduced_single_partition_paths(lines: list[str]) -> list[str]:
    """Single-partition exchanges with a scan below them reached without passing an aggregation."""
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" not in line:
            continue
        top = _depth(line)
        ancestors = []
        for below in lines[i + 1:]:
            d = _depth(below)
            if d <= top:
                break
            while ancestors and ancestors[-1][0] >= d:
                ancestors.pop()
            if any(s in below for s in SCANS) and not any(a in text for _, text in ancestors for a in AGGREGATES):
                bad.append(line.strip())
                break
            ancestors.append((d, below))
    return bad


@pytest.mark.parametrize("module,name", CASES)
def test_plan_stays_in_the_jvm_and_reduces_before_one_task(spark, sf001, module, name):
    df = getattr(importlib.import_module(f"rarebird.plans.{module}"), name)(spark, sf001)
    lines = _physical_plan(df)
    assert not [line for line in lines if any(p in line for p in PYTHON_NODES)]
    assert _unreduced_single_partition_paths(lines) == []


def test_checker_flags_an_unpartitioned_window_over_rows(spark, sf001):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    rows = spark.read.parquet(os.path.join(sf001, "card_txn.parquet"))
    numbered = rows.withColumn("n", F.row_number().over(Window.orderBy("txn_id")))
    assert _unreduced_single_partition_paths(_physical_plan(numbered))
    counted = rows.groupBy("label").count().withColumn("n", F.row_number().over(Window.orderBy("label")))
    assert _unreduced_single_partition_paths(_physical_plan(counted)) == []


def test_balancing_cuts_before_it_shuffles_whole_records(spark, sf001):
    from rarebird.operators.preparation import balanced_records

    lines = _physical_plan(balanced_records(spark.read.parquet(os.path.join(sf001, "card_txn.parquet"))))
    exchanges = [i for i, line in enumerate(lines) if "Exchange" in line]
    assert len(exchanges) == 1
    assert any("Filter" in line and "md5" in line for line in lines[exchanges[0]:])


def test_train_only_scaling_shuffles_the_records_once(spark, sf001):
    from rarebird.plans.transactions import train_only_scaling

    lines = _physical_plan(train_only_scaling(spark, sf001))
    assert len([line for line in lines if "Exchange hashpartitioning" in line]) == 1
