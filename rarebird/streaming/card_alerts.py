"""Alerts for cards used several times within an hour, kept right as late transactions arrive.

A late transaction can raise an alert of its own, raise one for a transaction
that was seen long before, or add to the uses of an alert that stands.  Uses
only ever grow, so each batch writes the alerts it raises or changes as its own
partition, and the table's readers take the highest count of each transaction.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarebird.functions.events import event_time
from rarebird.operators.history import DAY, HOUR, earlier, with_cards
from rarebird.sources.trial_store import try_read_parquet
from rarebird.streaming.jobs import overwrite_batch, read_stream, run_stream


def raised_alerts(fresh: DataFrame, known: DataFrame, k: int) -> DataFrame:
    """Alerts that the ``fresh`` transactions raise or change; both tables hold txn_id, card_id and time.

    ``known`` needs the earlier transactions of the same cards within an hour
    before and after each fresh one; others in it do no harm.
    """
    both = fresh.withColumn("new", F.lit(1)).unionByName(known.withColumn("new", F.lit(0)))
    seconds = both.groupBy("card_id", "time").agg(F.count(F.lit(1)).alias("uses"), F.sum("new").alias("new"))
    hour = Window.partitionBy("card_id").orderBy("time").rangeBetween(-HOUR, Window.currentRow)
    touched = (
        seconds.select("card_id", "time", (earlier("uses", HOUR) + 1).alias("uses_1h"), F.sum("new").over(hour).alias("changed"))
        .where((F.col("changed") > 0) & (F.col("uses_1h") >= k)).drop("changed")
    )
    return both.join(touched, ["card_id", "time"]).select("txn_id", "card_id", event_time().alias("event_ts"), "uses_1h")


def card_alerts(spark: SparkSession, source: str, cards: DataFrame, out_dir: str, k: int = 3,
                max_files: int | None = None, available_now: bool = True):
    """Write an alert for each transaction that is at least the ``k``-th on its card within an hour.

    Transactions are stored by event day with their card, once each; a batch
    reads the days within an hour of its own rows, and of those only the cards
    it holds.  A batch that is run again after a failure replaces what it
    stored and ignores it before.  Transactions without a card or a time never
    count.
    """
    seen, alerts = os.path.join(out_dir, "seen"), os.path.join(out_dir, "alerts")
    stream = read_stream(spark, source, "card_txn", max_files).select("txn_id", "time")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        ids = batch.agg(F.min("txn_id"), F.max("txn_id")).first()
        if ids[0] is None:
            return
        links = cards.where(F.col("txn_id").between(*ids))  # skips most of the table: ids grow with time
        rows = with_cards(batch.dropna(), links, "inner").where("card_id is not null")
        rows = rows.withColumn("day", F.floor(F.col("time") / DAY).cast("int"))
        stored = try_read_parquet(spark, seen)
        if stored is None:
            stored = spark.createDataFrame([], rows.schema)
        else:
            near = F.explode(F.array(*[F.floor((F.col("time") + s) / DAY).cast("int") for s in (-HOUR, 0, HOUR)]))
            days = [r[0] for r in rows.select(near).distinct().collect()]
            stored = stored.where((F.col("batch") != batch_id) & F.col("day").isin(days)).select(rows.columns)
            rows = rows.join(stored.select("txn_id"), "txn_id", "left_anti")
        overwrite_batch(rows, seen, batch_id, "day")
        fresh = try_read_parquet(spark, seen)
        if fresh is None:  # no transaction had a card yet
            return
        fresh = fresh.where(F.col("batch") == batch_id).select(rows.columns)
        known = stored.join(fresh.select("card_id").distinct(), "card_id", "left_semi").select(rows.columns)
        overwrite_batch(raised_alerts(fresh, known, k), alerts, batch_id)

    return run_stream(stream.writeStream.foreachBatch(write_batch), os.path.join(out_dir, "_checkpoint"), available_now)


def read_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The alerts as they stand: one row per transaction."""
    written = try_read_parquet(spark, os.path.join(out_dir, "alerts"))
    if written is None:
        return spark.createDataFrame([], "txn_id bigint, card_id bigint, event_ts timestamp, uses_1h bigint")
    return written.groupBy("txn_id", "card_id", "event_ts").agg(F.max("uses_1h").alias("uses_1h"))
