"""Fraud scores turned into probabilities."""

from __future__ import annotations

from functools import reduce

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.caching import stored
from rarebird.operators.splitting import is_train


def calibrated_scores(scored: DataFrame) -> DataFrame:
    """The held-out rows of ``scored`` (model, txn_id, label, score) with the ``probability`` that their score stands for.

    Each model gets the non-decreasing step function that fits the labels of
    its training rows best, linear between neighbouring scores and constant
    beyond the ends.  Rows without a score are left out; the probability is
    null for a model without training rows.  Training rows are reduced to one
    weighted row per distinct score first.
    """
    rows = stored(scored.where("score is not null").select("model", "txn_id", F.col("label").cast("int"), "score", is_train().alias("train")),
                  "scores_to_calibrate")
    points = stored(rows.where("train").groupBy("model", "score").agg(
        F.avg("label").alias("share"), F.count(F.lit(1)).cast("double").alias("weight")), "calibration_points")
    held_out = rows.where("not train").drop("train")
    fitted = sorted(r[0] for r in points.select("model").distinct().collect())
    result = [held_out.where(~F.col("model").isin(fitted)).withColumn("probability", F.lit(None).cast("double"))]
    for model in fitted:
        curve = IsotonicRegression(featuresCol="score", labelCol="share", weightCol="weight", predictionCol="probability").fit(
            points.where(F.col("model") == model))
        result.append(curve.transform(held_out.where(F.col("model") == model)))
    return reduce(DataFrame.unionByName, result).select("model", "txn_id", "label", "score", "probability")
