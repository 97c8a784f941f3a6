"""Experiment jobs end to end on small tables: a stopped run is finished from its trial log."""

import os
import threading

from rarebird.operators import caching
from rarebird.plans.modeling import assembled_repeats
from rarebird.sources.tables import COMPONENTS, card_txn


def test_small_training_data_are_read_by_few_tasks_and_large_ones_keep_theirs(spark, monkeypatch):
    from pyspark.sql import functions as F

    columns = [(F.col("id") * k % 7).cast("double").alias(c) for k, c in enumerate(COMPONENTS, 1)]
    prepared = spark.range(1, 201, numPartitions=6).select(F.col("id").alias("txn_id"), *columns, (F.col("id") % 2).cast("double").alias("label"))
    for most, partitions in ((200, 1), (60, 4), (10, 6)):
        monkeypatch.setattr(caching, "ROWS_PER_PARTITION", most)
        _, splits = assembled_repeats(prepared, [1, 2])
        for train, test in splits.values():
            assert train.rdd.getNumPartitions() == test.rdd.getNumPartitions() == partitions
            assert sorted(r.txn_id for r in train.union(test).collect()) == list(range(1, 201))
