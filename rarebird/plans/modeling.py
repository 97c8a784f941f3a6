"""Jobs that fit, score and sweep classifiers over a prepared dataset variant.

Every job starts from the prepared table (written, then read back, so the
lineage to the raw scan is cut), splits it by the portable hash, and caches
the small assembled training and test sets while fitting.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebird.functions.rates import rate_columns
from rarebird.operators import grid as grids
from rarebird.operators import metrics, models, trials
from rarebird.operators.caching import cached, compacted
from rarebird.operators.features import assemble_features
from rarebird.operators.preparation import VARIANTS
from rarebird.operators.splitting import SPLIT_SEED, fold_of, is_train
from rarebird.plans.transactions import prepare_transactions
from rarebird.session import work_dir
from rarebird.sources.tables import COMPONENTS, trial_log


#: The tree of ``flagship_tree_eval``.
FLAGSHIP_TREE = {"impurity": "gini", "maxDepth": 5, "maxBins": 32}


def prepared_variant(spark: SparkSession, base_dir: str, code: int = 1, out_dir: str | None = None) -> DataFrame:
    """Prepare variant ``code`` from the raw table and return it as read back from storage."""
    balance, scaling = VARIANTS[code]
    return prepare_transactions(spark, base_dir, balance, scaling, out_dir=out_dir)


def assembled_split(prepared: DataFrame, repeat: int = 1, seed: int = SPLIT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) assembled rows of one repeat: txn_id, features, label."""
    data = assemble_features(prepared).withColumn("is_train", is_train("txn_id", repeat, seed))
    train = data.where(F.col("is_train")).drop("is_train")
    test = data.where(~F.col("is_train")).drop("is_train")
    return train, test


def materialize(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint root and read it back."""
    path = os.path.join(work_dir(spark, name), "result")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _fit_and_predict(spark, base_dir, family, params) -> DataFrame:
    train, test = assembled_split(prepared_variant(spark, base_dir, 1))
    model = models.fit(family, train, params)
    return models.score(model, test, family).select("txn_id", "label", "prediction")


def decision_tree(spark: SparkSession, base_dir: str, impurity: str = "gini", max_depth: int = 5,
                  max_bins: int = 32) -> DataFrame:
    """A decision tree fitted on the first split's training rows, predicting its test rows."""
    return _fit_and_predict(spark, base_dir, "DT", {"impurity": impurity, "maxDepth": max_depth, "maxBins": max_bins})


def random_forest(spark: SparkSession, base_dir: str, impurity: str = "gini", max_depth: int = 5,
                  max_bins: int = 32, num_trees: int = 100) -> DataFrame:
    """A random forest (every tree grown on its own bootstrap sample, fixed seed) predicting the test rows."""
    return _fit_and_predict(spark, base_dir, "RF", {"impurity": impurity, "maxDepth": max_depth,
                                                    "maxBins": max_bins, "numTrees": num_trees})


def gradient_boosted_trees(spark: SparkSession, base_dir: str, max_depth: int = 3, max_bins: int = 32,
                           max_iter: int = 50) -> DataFrame:
    """Boosted trees with logistic loss predicting the test rows."""
    return _fit_and_predict(spark, base_dir, "GBT", {"maxDepth": max_depth, "maxBins": max_bins,
                                                     "maxIter": max_iter})


def logistic_regression(spark: SparkSession, base_dir: str, max_iter: int = 100, reg_param: float = 0.1,
                        elastic_net: float = 0.6, aggregation_depth: int = 2) -> DataFrame:
    """Elastic-net logistic regression without standardisation predicting the test rows."""
    return _fit_and_predict(spark, base_dir, "LR", {"maxIter": max_iter, "regParam": reg_param,
                                                    "elasticNetParam": elastic_net,
                                                    "aggregationDepth": aggregation_depth})


def linear_svc(spark: SparkSession, base_dir: str, max_iter: int = 50, reg_param: float = 0.1,
               aggregation_depth: int = 2) -> DataFrame:
    """A linear SVM without standardisation predicting the test rows."""
    return _fit_and_predict(spark, base_dir, "LSVC", {"maxIter": max_iter, "regParam": reg_param,
                                                      "aggregationDepth": aggregation_depth})


def configured_classifier(spark: SparkSession, base_dir: str, family: str = "DT", settings: dict | None = None) -> DataFrame:
    """Any family fitted with the caller's settings, output column names included, on the first split.

    ``settings`` replace the defaults by name; a name that the family doesn't
    have is an error.  Returns label, the prediction under its own name, and
    fraud_share, the predicted fraud probability (null for LSVC).
    """
    settings = {"minInstancesPerNode": 5, "predictionCol": "flagged"} if settings is None else settings
    train, test = assembled_split(prepared_variant(spark, base_dir, 1))
    rename = {old: settings[name] for old, name in (("features", "featuresCol"), ("label", "labelCol")) if name in settings}
    model = models.fit(family, train.withColumnsRenamed(rename), settings)
    return models.score(model, test.withColumnsRenamed(rename), family, label=rename.get("label", "label")).select(
        "txn_id", F.col(rename.get("label", "label")).alias("label"), F.col("prediction").alias(model.getPredictionCol()),
        F.col("score").alias("fraud_share"))


def gbt_losses(spark: SparkSession, base_dir: str, loss: str = "squared", max_depth: int = 3, max_bins: int = 32,
               max_iter: int = 50) -> DataFrame:
    """Boosted regression trees on -1/+1 targets with squared or absolute loss, cut at 0."""
    train, test = assembled_split(prepared_variant(spark, base_dir, 1))
    model = models.fit_boosted_regression(train, loss, max_depth, max_bins, max_iter)
    return models.score_boosted_regression(model, test)


def score_model(spark: SparkSession, base_dir: str, family: str = "LR", params: dict | None = None) -> DataFrame:
    """Any family's fitted model applied to the test rows, keeping the fraud probability."""
    train, test = assembled_split(prepared_variant(spark, base_dir, 1))
    model = models.fit(family, train, params or dict(grids.parameter_grid(family)[0][1]))
    return models.score(model, test, family)


def flagship_tree_eval(spark: SparkSession, base_dir: str) -> DataFrame:
    """How well one decision tree finds fraud after balancing: one row of test metrics.

    Prepares the balanced, min-max variant (written and read back), splits
    it, fits a gini tree of depth 5 with 32 bins and evaluates its test
    predictions in one aggregation.
    """
    train, test = assembled_split(prepared_variant(spark, base_dir, 1))
    model = models.fit("DT", train, FLAGSHIP_TREE)
    scored = models.score(model, test, "DT").withColumn("_all", F.lit(1))
    return metrics.evaluate(scored, by=("_all",), rounded=False).drop("_all")


def assembled_repeats(prepared: DataFrame, repeats, seed: int = SPLIT_SEED,
                      vary_splits: bool = True) -> tuple[DataFrame, dict]:
    """Assembled rows with one side flag per repeat, and each repeat's (train, test) filters of it.

    Caching the returned base once serves every repeat: the splits are
    filters over it, so memory holds the data once, not once per repeat.
    Small data are compacted, as every iteration of every fit reads them.
    ``vary_splits=False`` gives every repeat the first repeat's split.
    """
    repeats = list(repeats)
    base = assemble_features(compacted(prepared, prepared.count())).select(
        "txn_id", "features", "label",
        *[is_train("txn_id", r if vary_splits else 1, seed).alias(f"_train_{r}") for r in repeats],
    )
    keep = ["txn_id", "features", "label"]
    splits = {r: (base.where(F.col(f"_train_{r}")).select(*keep), base.where(~F.col(f"_train_{r}")).select(*keep))
              for r in repeats}
    return base, splits


def _sweep(spark: SparkSession, prepared: DataFrame, families, repeats: int, seed: int = SPLIT_SEED,
           grids_by_family: dict | None = None, vary_splits: bool = True) -> DataFrame:
    base, splits = assembled_repeats(prepared, range(1, repeats + 1), seed, vary_splits)
    with cached(base):
        return grids.grid_search(spark, splits, families, grids_by_family)


def grid_search(spark: SparkSession, base_dir: str, families=tuple(grids.FAMILIES), repeats: int = 5,
                vary_splits: bool = True) -> DataFrame:
    """Every configuration of ``families`` on every repeated split: counts, rounded rates and time.

    ``vary_splits=False`` fits every repeat on the first split (all repeats
    share one seed).
    """
    prepared = prepared_variant(spark, base_dir, 1)
    trials_df = _sweep(spark, prepared, list(families), repeats, vary_splits=vary_splits)
    return trials_df.select("family", "version", "repeat", "params", "n", "tp", "fp", "fn", "tn",
                            *rate_columns(rounded=True), "exec_time")


def cross_validate(spark: SparkSession, base_dir: str, family: str = "DT") -> DataFrame:
    """Five-fold cross-validation of a family's grid on the training rows, then a refit of the best."""
    train, _ = assembled_split(prepared_variant(spark, base_dir, 1))
    train = train.withColumn("fold", fold_of("txn_id"))
    with cached(train):
        table, _model, _params = grids.cross_validate(spark, train, family)
        return materialize(spark, table, "cross_validate")


def _winners(spark: SparkSession, base_dir: str, run_id: int) -> list:
    log = trial_log(spark, base_dir).where(F.col("run_id") == run_id)
    best = trials.best_configuration(trials.summarize_trials(log), log)
    return best.select("family", "version", "params").collect()


def default_run(spark: SparkSession, base_dir: str) -> int:
    """The run with the most families having a successful trial (lowest id on ties)."""
    log = trial_log(spark, base_dir).where(F.col("error").isNull())
    row = (
        log.groupBy("run_id").agg(F.count_distinct("family").alias("f"))
        .orderBy(F.col("f").desc(), F.col("run_id")).first()
    )
    return int(row["run_id"])


def feature_importance(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Weight and rank of each of the 28 components in every family's winner of a run.

    The winners are refitted, concurrently, on the first split's training
    rows of the balanced, min-max variant, as for ``refit_best``; only the
    28 weights of each fitted model reach the driver.  Rank 1 is the
    component the model relies on most (ties by component order).
    """
    run_id = run_id if run_id is not None else default_run(spark, base_dir)
    winners = _winners(spark, base_dir, run_id)
    train, _ = assembled_split(prepared_variant(spark, base_dir, 1))

    def weights(w):
        model = models.fit(w["family"], train, dict(w["params"]))
        return [(w["family"], int(w["version"]), i + 1, COMPONENTS[i], x)
                for i, x in enumerate(models.feature_weights(model, w["family"]))]

    with cached(train):
        with ThreadPoolExecutor(max_workers=max(1, len(winners))) as pool:
            rows = [r for part in pool.map(weights, winners) for r in part]
    df = spark.createDataFrame(rows, "model string, version int, position int, feature string, weight double")
    order = Window.partitionBy("model").orderBy(F.col("weight").desc(), F.col("position"))
    return df.select("model", "version", "feature", "weight", F.row_number().over(order).alias("rank"))


def refit_best(spark: SparkSession, base_dir: str, run_id: int | None = None) -> DataFrame:
    """Each family's winner of a run refitted on one shared split; all test predictions keyed by id."""
    run_id = run_id if run_id is not None else default_run(spark, base_dir)
    winners = _winners(spark, base_dir, run_id)
    train, test = assembled_split(prepared_variant(spark, base_dir, 1))
    with cached(train, test):
        parts = [models.score(models.fit(w["family"], train, dict(w["params"])), test, w["family"])
                 .select("model", "txn_id", "label", "prediction") for w in winners]
        out = reduce(DataFrame.unionByName, parts)
        return materialize(spark, out, "refit_best")
