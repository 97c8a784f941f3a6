"""Frauds that belong together, found through shared merchants and cards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarebird.operators.caching import stored
from rarebird.operators.history import DAY


def links_in_time(rows: DataFrame, shared: str, gap: float) -> DataFrame:
    """(a, b): each row's txn_id with that of the row before it with the same ``shared`` value, if at most ``gap`` seconds earlier.

    Rows further back are connected through those between.  A value's rows are
    ordered day by day; the days' ends are then linked among themselves, so a
    busy merchant's history is never sorted in one task.
    """
    at = F.struct("time", "txn_id")
    rows = rows.where(F.col(shared).isNotNull() & F.col("time").isNotNull()).withColumn("day", F.floor(F.col("time") / DAY))
    within = rows.select(at.alias("this"), F.lag(at).over(Window.partitionBy(shared, "day").orderBy("time", "txn_id")).alias("last"))
    ends = rows.groupBy(shared, "day").agg(F.min(at).alias("this"), F.max(at).alias("end"))
    between = ends.select("this", F.lag("end").over(Window.partitionBy(shared).orderBy("day")).alias("last"))
    return within.unionAll(between).where(F.col("this.time") - F.col("last.time") <= gap).select(
        F.col("this.txn_id").alias("a"), F.col("last.txn_id").alias("b"))


def smallest_connected(links: DataFrame) -> DataFrame:
    """(node, smallest): for every node of ``links`` (a, b) the smallest node that links connect it to.

    In every round each node points to the smallest node known to it, and all
    its neighbours are linked to that one instead, in turn to larger and to
    smaller ones.  Chains of any length shrink to stars in a few rounds.
    """
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = stars.unionAll(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array(
            F.struct("a", F.col("low").alias("b")), F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("link"))
        after = stored(smaller.select("link.*").where("a != b").distinct(), "links")
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            break
        stars = after
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("smallest")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("smallest")).unionAll(roots)


def fraud_campaigns(frauds: DataFrame, gap: float = 3600) -> DataFrame:
    """Each fraud with its campaign: its smallest txn_id, and its frauds, cards, merchants and amount.

    ``frauds`` has txn_id, merchant_id, card_id, time and amount, one row per
    id.  Two frauds at one merchant or with one card, at most ``gap`` seconds
    apart, belong to one campaign, and so do all that such links connect.
    Amounts are summed in whole cents; unknown ones count as nothing.
    """
    frauds = stored(frauds.select("txn_id", "merchant_id", "card_id", "time", "amount"), "frauds")
    links = links_in_time(frauds, "merchant_id", gap).unionAll(links_in_time(frauds, "card_id", gap))
    found = frauds.join(smallest_connected(links).withColumnRenamed("node", "txn_id"), "txn_id", "left").withColumn(
        "campaign_id", F.coalesce("smallest", "txn_id"))
    found = stored(found, "frauds_with_campaign")
    cents = F.round(F.col("amount") * 100).cast("bigint")
    campaigns = found.groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("frauds"), F.count_distinct("card_id").alias("cards"), F.count_distinct("merchant_id").alias("merchants"),
        (F.coalesce(F.sum(cents), F.lit(0)) / 100.0).alias("amount"))
    return found.select("txn_id", "campaign_id").join(campaigns, "campaign_id").select(
        "txn_id", "campaign_id", "frauds", "cards", "merchants", "amount")
