"""The five classifier families, fitting and scoring.

Families are Spark ML estimators looked up by code, so any subset (GBT
included) can be swept or refitted by name.  Defaults: trees with at least
one row per node and no minimum gain; every tree of a forest grows on its own
sample of the training rows, as large as they are and drawn with replacement;
linear models have a fitted intercept, tolerance 1e-6 and **no** feature
standardisation (Spark's default would standardise).
"""

from __future__ import annotations

from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LogisticRegression,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.functions.rates import confusion_counts

SEED = 1234

# Parameter types of each family's grid axes (values are logged as text).
PARAM_TYPES = {
    "impurity": str,
    "maxDepth": int,
    "maxBins": int,
    "numTrees": int,
    "maxIter": int,
    "regParam": float,
    "elasticNetParam": float,
    "aggregationDepth": int,
}


def typed_params(params: dict) -> dict:
    """Logged text parameters converted to the estimator's types."""
    out = {}
    for k, v in params.items():
        cast = PARAM_TYPES.get(k)
        out[k] = cast(v) if cast and isinstance(v, str) else v
    return out


class TreesOnDemand:
    """A fitted ensemble that wraps its trees for Python when they are asked for.

    Spark's own classes wrap all of them right after the fit, in thousands of
    calls to the JVM that fits running side by side have to queue for.
    """

    @property
    def trees(self):
        return super().trees


class ForestModel(TreesOnDemand, RandomForestClassificationModel):
    pass


class BoostedModel(TreesOnDemand, GBTClassificationModel):
    pass


class Forest(RandomForestClassifier):
    def _create_model(self, java_model):
        return ForestModel(java_model)


class BoostedTrees(GBTClassifier):
    def _create_model(self, java_model):
        return BoostedModel(java_model)


_TREE = {"minInstancesPerNode": 1, "minInfoGain": 0.0, "seed": SEED}
_LINEAR = {"tol": 1e-6, "fitIntercept": True, "standardization": False}
#: Estimator of each family and the settings it has unless the caller gives others.
ESTIMATORS = {
    "DT": (DecisionTreeClassifier, _TREE | {"maxMemoryInMB": 256, "cacheNodeIds": False, "checkpointInterval": 10}),
    "RF": (Forest, _TREE | {"featureSubsetStrategy": "auto", "subsamplingRate": 1.0, "bootstrap": True}),
    "GBT": (BoostedTrees, _TREE | {
        "lossType": "logistic", "stepSize": 0.1, "subsamplingRate": 1.0, "featureSubsetStrategy": "all",
    }),
    "LR": (LogisticRegression, _LINEAR | {"threshold": 0.5, "family": "binomial"}),
    "LSVC": (LinearSVC, _LINEAR | {"threshold": 0.0}),
}


def estimator(family: str, params: dict | None = None, features: str = "features", label: str = "label"):
    """A configured estimator of ``family`` (DT, RF, GBT, LR or LSVC).

    ``params`` may hold any of Spark's parameters of the family, fixed settings
    and output column names included; they win over the defaults.
    """
    if family not in ESTIMATORS:
        raise ValueError(f"unknown family {family!r}")
    kind, settings = ESTIMATORS[family]
    return kind(**{**settings, "featuresCol": features, "labelCol": label, **typed_params(params or {})})


def fit(family: str, train: DataFrame, params: dict | None = None, **kw):
    """Fit one configuration on assembled training rows (id, features, label)."""
    return estimator(family, params, **kw).fit(train)


def has_probability(family: str) -> bool:
    return family != "LSVC"


def score(model, df: DataFrame, family: str, key: str = "txn_id", label: str = "label") -> DataFrame:
    """Apply a fitted model: model code, id, label, 0/1 prediction and the fraud probability.

    The score is null for LSVC, which has no probability.
    """
    out = model.transform(df)
    prob = vector_to_array(F.col(model.getProbabilityCol()))[1] if has_probability(family) else F.lit(None).cast("double")
    return out.select(
        F.lit(family).alias("model"), F.col(key), F.col(label).cast("int").alias(label),
        F.col(model.getPredictionCol()).cast("int").alias("prediction"), prob.cast("double").alias("score"),
    )


def count_outcomes(fitted: list, df: DataFrame, label: str = "label") -> list[tuple[int, int, int, int]]:
    """(tp, fp, fn, tn) of each fitted model over the same rows, all counted in one pass."""
    counts = []
    for k, model in enumerate(fitted):
        model = model.copy().setPredictionCol(f"prediction_{k}").setRawPredictionCol("")
        if model.hasParam("probabilityCol"):
            model = model.setProbabilityCol("")
        df = model.transform(df)
        counts.append(F.struct(*confusion_counts(F.col(label), F.col(f"prediction_{k}"))))
    return [tuple(cells) for cells in df.agg(*counts).first()] if fitted else []


def feature_weights(model, family: str) -> list[float]:
    """Each feature's share of what a fitted model relies on; shares sum to 1 (all 0 when none is used).

    Tree families give Spark's impurity-based importances; linear families
    their absolute coefficients, normalised.  After min-max or z-score
    scaling the components share a scale, so coefficient sizes compare.
    """
    raw = model.featureImportances.toArray() if family in ("DT", "RF", "GBT") else model.coefficients.toArray()
    weights = [abs(float(x)) for x in raw]
    total = sum(weights)
    return [w / total if total > 0 else 0.0 for w in weights]


def margin(model, df: DataFrame, family: str, key: str = "txn_id", label: str = "label") -> DataFrame:
    """The ranking score used for ROC areas: probability of fraud, or the raw margin for LSVC."""
    out = model.transform(df)
    col = model.getRawPredictionCol() if family == "LSVC" else model.getProbabilityCol()
    return out.select(F.col(key), F.col(label).cast("int").alias(label),
                      vector_to_array(F.col(col))[1].cast("double").alias("score"))


def fit_boosted_regression(train: DataFrame, loss: str = "squared", max_depth: int = 3, max_bins: int = 32,
                           max_iter: int = 50, features: str = "features", label: str = "label"):
    """Boosted regression trees on targets -1 (genuine) / +1 (fraud), the older sweeps' losses."""
    target = train.withColumn("_target", F.when(F.col(label) == 1, 1.0).otherwise(-1.0))
    reg = GBTRegressor(lossType=loss, maxDepth=max_depth, maxBins=max_bins, maxIter=max_iter, stepSize=0.1,
                       subsamplingRate=1.0, seed=SEED, featuresCol=features, labelCol="_target")
    return reg.fit(target)


def score_boosted_regression(model, df: DataFrame, key: str = "txn_id", label: str = "label") -> DataFrame:
    """Fraud when the fitted value is above 0."""
    return model.transform(df).select(
        F.col(key), F.col(label).cast("int").alias(label), (F.col("prediction") > 0).cast("int").alias("prediction")
    )
