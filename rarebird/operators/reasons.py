"""Why a model calls a transaction fraud."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def probability(model, df: DataFrame, features: str, output: str) -> DataFrame:
    """``df`` with the fraud probability that ``model`` gives the ``features`` array."""
    scorer = model.copy().setFeaturesCol("_vector").setProbabilityCol("_both").setRawPredictionCol("").setPredictionCol("")
    scored = scorer.transform(df.withColumn("_vector", array_to_vector(features)))
    return scored.withColumn(output, vector_to_array("_both")[1]).drop("_vector", "_both")


def with_usual(i: int, usual: float):
    """The ``scaled`` array with feature ``i`` replaced by its usual value."""
    return F.transform("scaled", lambda x, at: F.when(at == i, F.lit(usual)).otherwise(x))


def strongest_reasons(model, flagged: DataFrame, usual: list[float], names: list[str], k: int = 3) -> DataFrame:
    """The ``k`` features that raise each row's score most, one row each: txn_id, place, component, value, score, weight.

    ``flagged`` has txn_id, raw and scaled (arrays of the features, as they are
    and as the model takes them) and score.  A feature's weight is what the
    score loses when only that feature becomes ``usual``.  Rows that no feature
    raises get one row without a component.  All weights of a row are computed
    in one projection, without a shuffle.
    """
    for i, mean in enumerate(usual):
        flagged = probability(model, flagged.withColumn("_changed", with_usual(i, mean)), "_changed", f"_without_{i}").drop("_changed")
    weights = F.array(*[
        F.struct((F.col(f"_without_{i}") - F.col("score")).alias("loss"), F.lit(i).alias("at"), F.lit(name).alias("component"),
                 F.col("raw")[i].alias("value")) for i, name in enumerate(names)])
    reasons = F.slice(F.sort_array(F.filter(weights, lambda w: w["loss"] < 0)), 1, k)
    return flagged.select("txn_id", "score", F.posexplode_outer(reasons).alias("pos", "reason")).select(
        "txn_id", (F.coalesce("pos", F.lit(0)) + 1).alias("place"), "reason.component", "reason.value", "score", (-F.col("reason.loss")).alias("weight"))
