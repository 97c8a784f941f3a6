"""Schemas and readers of the fraud tables.

``card_txn`` holds raw card transactions, ``txn_card`` the card that made
each, ``model_predictions`` the rows scored by fitted models, ``experiment_runs`` one row per sweep and
``trial_log`` one row per logged trial.  Readers take the folder holding the
Parquet tables; Catalyst prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

COMPONENTS = [f"v{k}" for k in range(1, 29)]

CARD_TXN_SCHEMA = T.StructType(
    [
        T.StructField("txn_id", T.LongType()),
        T.StructField("merchant_id", T.LongType()),
        T.StructField("time", T.DoubleType()),
        *[T.StructField(c, T.DoubleType()) for c in COMPONENTS],
        T.StructField("amount", T.DoubleType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

TXN_CARD_SCHEMA = T.StructType([T.StructField("txn_id", T.LongType()), T.StructField("card_id", T.LongType())])

MODEL_PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("model", T.StringType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("label", T.IntegerType()),
        T.StructField("prediction", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

EXPERIMENT_RUNS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("dataset_code", T.IntegerType()),
        T.StructField("multiplier", T.IntegerType()),
        T.StructField("split_seed", T.IntegerType()),
        T.StructField("families", T.ArrayType(T.StringType())),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ended_at", T.TimestampType()),
        T.StructField("launched_by", T.StringType()),
        T.StructField("host", T.StringType()),
        T.StructField("notes", T.StringType()),
    ]
)

TRIAL_LOG_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("family", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("repeat", T.IntegerType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
        T.StructField("n", T.LongType()),
        T.StructField("tp", T.LongType()),
        T.StructField("fp", T.LongType()),
        T.StructField("fn", T.LongType()),
        T.StructField("tn", T.LongType()),
        T.StructField("exec_time", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
        T.StructField("error", T.StringType()),
    ]
)

SCHEMAS = {
    "card_txn": CARD_TXN_SCHEMA,
    "txn_card": TXN_CARD_SCHEMA,
    "model_predictions": MODEL_PREDICTIONS_SCHEMA,
    "experiment_runs": EXPERIMENT_RUNS_SCHEMA,
    "trial_log": TRIAL_LOG_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table with its declared schema (no inference)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def card_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "card_txn")


def txn_card(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "txn_card")


def model_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "model_predictions")


def experiment_runs(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "experiment_runs")


def trial_log(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trial_log")
