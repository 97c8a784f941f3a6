"""Whether models differ by more than chance: intervals of metric differences from repeated draws."""

from __future__ import annotations

import zlib
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.ensembles import order_models, present_models

METRICS = ["sensitivity", "precision", "test_error", "auc"]


def metric_values(counts: np.ndarray, label: np.ndarray, fraud: np.ndarray) -> dict[str, np.ndarray]:
    """Each metric per row of ``counts``, whose columns count transactions with one (label, prediction); NaN is null."""
    tp, fp, fn, tn = (counts @ (cell.astype(np.int64)) for cell in (label & fraud, ~label & fraud, label & ~fraud, ~label & ~fraud))

    def ratio(part, whole):
        return np.divide(part, whole, out=np.zeros(len(counts)), where=whole > 0)

    both = (tp + fn > 0) & (fp + tn > 0)
    return {
        "sensitivity": ratio(tp, tp + fn), "precision": ratio(tp, tp + fp), "test_error": ratio(fp + fn, counts.sum(axis=1)),
        "auc": np.where(both, (ratio(tp, tp + fn) + ratio(tn, tn + fp)) / 2, np.nan),
    }


def model_differences(predictions: DataFrame, draws: int = 1000) -> DataFrame:
    """Per pair of models and metric: the difference on their common transactions and its 95 % interval.

    Common are the transactions with exactly one distinct row from each model.
    Metrics depend only on how many transactions have which labels and
    predictions, at most 16 kinds a pair.  Drawing as many transactions with
    replacement is therefore one multinomial draw of 16 numbers, however many
    transactions there are.  Draws are seeded by the models' names.
    """
    models = order_models(present_models(predictions))
    rows = predictions.select("model", "txn_id", "label", "prediction").distinct().groupBy("txn_id", "model").agg(
        F.count(F.lit(1)).alias("rows"), F.max((F.col("label") == 1).cast("int")).alias("label"),
        F.max((F.col("prediction") == 1).cast("int")).alias("fraud")).where("rows = 1")
    # per transaction one digit a model, null where it has no row; few patterns are left
    digit = lambda m: F.max(F.when(F.col("model") == m, F.col("label") * 2 + F.col("fraud")))
    names = [f"m{i}" for i in range(len(models))]
    patterns = rows.groupBy("txn_id").agg(*[digit(m).alias(n) for m, n in zip(models, names)]).groupBy(names).agg(F.count(F.lit(1)).alias("ids"))
    pairs = [F.struct(F.lit(models[i]).alias("model_a"), F.lit(models[j]).alias("model_b"), F.col(names[i]).alias("a"), F.col(names[j]).alias("b"))
             for i, j in combinations(range(len(models)), 2)]
    schema = "model_a string, model_b string, metric string, common long, difference double, low double, high double"
    if not pairs:
        return predictions.sparkSession.createDataFrame([], schema)
    cells = patterns.select("ids", F.inline(F.array(*pairs))).where("a is not null and b is not null").groupBy("model_a", "model_b", "a", "b").agg(
        F.sum("ids").alias("ids"))

    def intervals(pair: pd.DataFrame) -> pd.DataFrame:
        pair = pair.sort_values(["a", "b"])
        name_a, name_b, ids = pair["model_a"].iloc[0], pair["model_b"].iloc[0], pair["ids"].to_numpy(np.int64)
        rng = np.random.default_rng(zlib.crc32(f"{name_a}\n{name_b}".encode()))
        counts = np.vstack([ids, rng.multinomial(ids.sum(), ids / ids.sum(), size=draws)])
        a, b = (metric_values(counts, pair[c].to_numpy() >= 2, pair[c].to_numpy() % 2 == 1) for c in "ab")
        result = []
        for metric in METRICS:
            difference = a[metric] - b[metric]
            drawn = difference[1:][~np.isnan(difference[1:])]
            ends = np.quantile(drawn, [0.025, 0.975], method="inverted_cdf") if len(drawn) else [None, None]
            result.append((name_a, name_b, metric, ids.sum(), None if np.isnan(difference[0]) else difference[0], *ends))
        return pd.DataFrame(result, columns=["model_a", "model_b", "metric", "common", "difference", "low", "high"])

    return cells.groupBy("model_a", "model_b").applyInPandas(intervals, schema)
