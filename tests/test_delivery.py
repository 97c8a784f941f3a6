"""Late files, other time zones, malformed lines and empty inputs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from rarebird.operators import models
from rarebird.operators.cleaning import valid_transactions
from rarebird.operators.ensembles import ensemble_sweep
from rarebird.sources.csv import read_transactions, write_transactions
from rarebird.sources.tables import card_txn


def feed(df, part, source):
    """One file's worth of rows, delivered now."""
    df.where(part).coalesce(1).write.mode("append").parquet(source)


def test_malformed_lines_fail_every_read(spark, sf001, scratch):
    path = os.path.join(scratch, "malformed.csv")
    rows = card_txn(spark, sf001).limit(3)
    write_transactions(rows, path)
    assert read_transactions(spark, path).exceptAll(rows).isEmpty()
    broken = spark.read.option("header", True).csv(path).withColumn("amount", F.lit("abc"))  # made up for the test
    broken.write.option("header", True).csv(path + "2")
    for use in (lambda d: d.count(), lambda d: d.select("txn_id", "label").collect()):
        with pytest.raises(Exception, match="malformed line"):
            use(read_transactions(spark, path + "2"))


def test_sweep_without_usable_ids_lists_every_subset(spark):
    rows = spark.createDataFrame([("DT", 1, 0, 0.0), ("RF", 2, 1, 1.0)], "model string, txn_id long, label int, prediction double")
    found = ensemble_sweep(rows, ["DT", "RF"], min_size=1).collect()
    assert len(found) == 3 and all(r["n"] == 0 and r["test_error"] is None for r in found)


@pytest.mark.parametrize("family,name,value", [
    ("DT", "minInstancesPerNode", 7), ("RF", "bootstrap", True), ("GBT", "stepSize", 0.3), ("LR", "tol", 1e-3), ("LSVC", "predictionCol", "p"),
])
def test_fixed_settings_can_be_overridden(spark, family, name, value):
    made = models.estimator(family, {name: value})
    assert made.getOrDefault(name) == value and made.getFeaturesCol() == "features"
