"""Stored classifiers: a fitted model together with the scaling it expects and where it came from."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.util import DefaultParamsReader
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.operators.features import assemble_features
from rarebird.operators.preparation import scaled_columns
from rarebird.operators.scaling import apply_scaler
from rarebird.sources.tables import COMPONENTS

ORIGIN_SCHEMA = "run_id bigint, family string, version int, params map<string,string>, scaling string"


@dataclass
class StoredModel:
    """A fitted model, the one-row table of its training rows' statistics, and its origin (``ORIGIN_SCHEMA``)."""

    model: object
    statistics: DataFrame
    origin: dict

    def classify(self, transactions: DataFrame, key: str = "txn_id") -> DataFrame:
        """(key, prediction) of raw transactions: 0 or 1, null where a component is null.

        Rows are scaled with the stored statistics, so a prediction doesn't
        depend on what else is classified.
        """
        scaling = self.origin["scaling"]
        rows = transactions.select(key, *COMPONENTS, F.lit(None).cast("double").alias("amount"), F.lit(0).alias("label"))
        known = rows.dropna(subset=COMPONENTS)
        scaled = apply_scaler(known, self.statistics, scaled_columns(scaling), scaling)
        predicted = self.model.transform(assemble_features(scaled, key)).select(
            key, F.col(self.model.getPredictionCol()).cast("int").alias("prediction"))
        return predicted.unionByName(rows.where(~F.forall(F.array(*COMPONENTS), lambda c: c.isNotNull())).select(
            key, F.lit(None).cast("int").alias("prediction")))


def save_model(path: str, stored: StoredModel) -> None:
    """Write model, statistics and origin below ``path``, which must not hold a model yet.

    The origin is written last, so a folder that has one is complete.
    """
    spark = stored.statistics.sparkSession
    stored.model.save(os.path.join(path, "model"))
    stored.statistics.write.parquet(os.path.join(path, "statistics"))
    origin = spark.createDataFrame([tuple(stored.origin.values())], ORIGIN_SCHEMA)
    origin.coalesce(1).write.parquet(os.path.join(path, "origin"))


def load_model(spark: SparkSession, path: str) -> StoredModel:
    """A model as ``save_model`` wrote it; nothing is fitted."""
    origin = spark.read.parquet(os.path.join(path, "origin")).first().asDict()
    model = DefaultParamsReader.loadParamsInstance(os.path.join(path, "model"), spark)
    return StoredModel(model, spark.read.parquet(os.path.join(path, "statistics")), origin)
