"""A classifier that learns from past predictions how to combine several models."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.functions.rates import confusion_counts, rate_columns, with_n
from rarebird.operators import models
from rarebird.operators.caching import cached
from rarebird.operators.ensembles import present_models
from rarebird.operators.features import assemble_features
from rarebird.operators.splitting import is_train


def aligned_outputs(predictions: DataFrame, members: list[str]) -> DataFrame:
    """Per transaction with exactly one row from every member and one label: label, each member's prediction and score.

    Copies of a row count once.  Columns are label, p0, s0, p1, s1 ... in the
    order of ``members``; a missing score is replaced by the prediction, which
    says the same less finely.
    """
    rows = predictions.select("model", "txn_id", "label", "prediction", "score").distinct()
    outputs = []
    for k, member in enumerate(members):
        mine = F.col("model") == member
        outputs += [F.max(F.when(mine, F.col("prediction"))).alias(f"p{k}"),
                    F.max(F.when(mine, F.coalesce("score", "prediction"))).alias(f"s{k}")]
    per_txn = rows.groupBy("txn_id").agg(
        F.min("label").alias("label"), F.max("label").alias("_other"), F.count(F.lit(1)).alias("_rows"),
        F.count_distinct("model").alias("_models"), *outputs)
    whole = (F.col("_rows") == len(members)) & (F.col("_models") == len(members)) & (F.col("label") == F.col("_other"))
    return per_txn.where(whole).drop("_other", "_rows", "_models")


def compare_with_majority(predictions: DataFrame, family: str = "LR", params: dict | None = None) -> DataFrame:
    """Counts and rates of a learned combination and of the majority vote on the same held-out transactions.

    The ``family`` classifier sees the models' predictions and scores only.  It
    is fitted on the training side of the first split; with one label there, it
    always predicts that label.  A tied vote gives 0.
    """
    members = present_models(predictions)
    data = aligned_outputs(predictions, members).withColumn("_train", is_train("txn_id"))
    votes = sum((F.col(f"p{k}") for k in range(len(members))), F.lit(0.0))
    features = [f"{kind}{k}" for k in range(len(members)) for kind in "ps"]
    with cached(data):
        train, test = data.where("_train"), data.where("not _train")
        labels = [r[0] for r in train.select("label").distinct().collect()]
        majority = test.select("label", (votes * 2 > len(members)).cast("int").alias("prediction"))
        if len(labels) == 2:
            settings = {"maxIter": 100, "regParam": 0.001, "elasticNetParam": 0.0} if params is None and family == "LR" else params
            model = models.fit(family, assemble_features(train, columns=features), settings)
            stacked = models.score(model, assemble_features(test, columns=features), family)
        else:
            stacked = test.withColumn("prediction", F.lit(labels[0] if labels else 0))
        rows = [(name, *rated.agg(*confusion_counts(F.col("label"), F.col("prediction"))).first())
                for name, rated in (("stacked", stacked), ("majority_vote", majority))]
    counts = with_n(predictions.sparkSession.createDataFrame(rows, "method string, tp bigint, fp bigint, fn bigint, tn bigint"))
    return counts.select("method", "n", "tp", "fp", "fn", "tn", *rate_columns())
