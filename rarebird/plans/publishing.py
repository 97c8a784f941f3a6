"""A run's best model, stored for later use and applied to transactions without a label."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.operators import models, trials
from rarebird.operators.cleaning import dedup_by_key
from rarebird.operators.features import assemble_features
from rarebird.operators.preparation import VARIANTS, kept_rows, kept_statistics, scaled_columns
from rarebird.operators.scaling import apply_scaler
from rarebird.session import work_dir
from rarebird.sources.model_store import StoredModel, load_model, save_model
from rarebird.sources.tables import card_txn, experiment_runs, trial_log
from rarebird.sources.trial_store import try_read_parquet


def latest_ended_run(runs: DataFrame, log: DataFrame) -> int | None:
    """Of the ended runs with a successful trial, the one that ended last (the higher id on ties)."""
    done = log.where("error is null").select("run_id").distinct()
    last = runs.where("ended_at is not null").join(done, "run_id", "left_semi").agg(F.max(F.struct("ended_at", "run_id"))).first()[0]
    return last and last["run_id"]


def fit_for_use(transactions: DataFrame, run, best) -> StoredModel:
    """A run's best configuration fitted on every row of the variant that the run prepared."""
    balance, scaling = VARIANTS[run["dataset_code"]]
    rows = kept_rows(transactions, balance)
    statistics = kept_statistics(rows, [scaling])[1][scaling]
    train = assemble_features(apply_scaler(rows, statistics, scaled_columns(scaling), scaling))
    model = models.fit(best["family"], train, dict(best["params"]))
    origin = {"run_id": run["run_id"], "family": best["family"], "version": best["version"], "params": best["params"], "scaling": scaling}
    return StoredModel(model, statistics, origin)


def publish_best_model(spark: SparkSession, base_dir: str, run_id: int | None = None, out_dir: str | None = None) -> DataFrame:
    """Fit a run's best configuration on all its rows, store it, and classify the unlabelled transactions with what was stored.

    Without ``run_id`` it is the run that ended last.  An ``out_dir`` that
    holds a model is used as it is, without a new fit.  The result is empty
    when no run has ended with a successful trial.
    """
    path = out_dir or work_dir(spark, "published_model")
    transactions, log = card_txn(spark, base_dir), trial_log(spark, base_dir)
    columns = "txn_id bigint, run_id bigint, family string, version int, prediction int"
    if try_read_parquet(spark, os.path.join(path, "origin")) is None:
        runs = experiment_runs(spark, base_dir)
        run_id = run_id if run_id is not None else latest_ended_run(runs, log)
        if run_id is None:
            return spark.createDataFrame([], columns)
        log = log.where(F.col("run_id") == run_id)
        best = trials.best_overall(trials.best_configuration(trials.summarize_trials(log), log)).first()
        save_model(path, fit_for_use(transactions, runs.where(F.col("run_id") == run_id).first(), best))
    stored = load_model(spark, path)
    unlabelled = dedup_by_key(transactions.where("label is null"))
    return stored.classify(unlabelled).select(
        "txn_id", *[F.lit(stored.origin[c]).cast(t).alias(c) for c, t in (("run_id", "bigint"), ("family", "string"), ("version", "int"))],
        "prediction")
