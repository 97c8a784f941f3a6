"""What cards were used for: before each transaction, and before they were misused.

Transactions of one second don't count for each other, so a card's uses are
first summed per second.  A card then has at most as many rows as its history
has seconds, however often it is used, and the time frames of even the busiest
fleet card stay small.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarebird.functions.events import event_time
from rarebird.operators.caching import checkpointed
from rarebird.operators.cleaning import dedup_by_key

HOUR, DAY = 3_600, 86_400
HISTORY_COLUMNS = ["used_1h", "used_24h", "amount_24h", "seconds_since", "amount_ratio"]


def with_cards(transactions: DataFrame, cards: DataFrame, how: str = "left") -> DataFrame:
    """One row per transaction with its ``card_id``; copies in either table count once."""
    return dedup_by_key(transactions, "txn_id").join(dedup_by_key(cards.select("txn_id", "card_id"), "txn_id"), "txn_id", how)


def uses_per_second(transactions: DataFrame) -> DataFrame:
    """(card_id, time, uses, cents, amounts): a card's transactions of one second, summed.

    Amounts are summed in whole cents, so no order of summation changes them.
    """
    cents = F.round(F.col("amount") * 100).cast("bigint")
    return (
        transactions.where(F.col("card_id").isNotNull() & F.col("time").isNotNull()).groupBy("card_id", "time")
        .agg(F.count(F.lit(1)).alias("uses"), F.coalesce(F.sum(cents), F.lit(0)).alias("cents"), F.count("amount").alias("amounts"))
    )


def earlier(column: str, seconds: int | None = None):
    """Sum of ``column`` over a card's earlier seconds, at most ``seconds`` before; expects ``uses_per_second`` rows."""
    reach = Window.unboundedPreceding if seconds is None else -seconds
    frame = Window.partitionBy("card_id").orderBy("time").rangeBetween(reach, Window.currentRow)
    return F.sum(column).over(frame) - F.col(column)


def card_history(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """txn_id, card_id, time and five values on the card's uses before the second of each transaction.

    used_1h and used_24h count them, amount_24h sums their amounts,
    seconds_since is the time since the last one, and amount_ratio the
    transaction's amount against the mean of all earlier ones.  All five are
    null without a card, the last two also where there is nothing to compare
    with.  Unknown amounts count as uses only.
    """
    rows = with_cards(transactions.select("txn_id", "time", "amount"), cards)
    by_time = Window.partitionBy("card_id").orderBy("time")
    seconds = uses_per_second(rows).select(
        "card_id", "time", earlier("uses", HOUR).alias("used_1h"), earlier("uses", DAY).alias("used_24h"),
        (earlier("cents", DAY) / 100.0).alias("amount_24h"), (F.col("time") - F.lag("time").over(by_time)).alias("seconds_since"),
        earlier("cents").alias("_cents"), earlier("amounts").alias("_amounts"),
    )
    # null when no earlier amount is known or all of them are 0
    mean = F.try_divide(F.nullif("_cents", F.lit(0)) / 100.0, F.col("_amounts"))
    return rows.join(seconds, ["card_id", "time"], "left").select(
        "txn_id", "card_id", "time", *HISTORY_COLUMNS[:4], (F.col("amount") / mean).alias("amount_ratio"))


def first_uses(transactions: DataFrame, cards: DataFrame) -> tuple[DataFrame, DataFrame]:
    """((merchant_id, card_id, first_use), (card_id, last_fraud)) from raw transactions and their cards.

    Frauds are transactions with label 1, uses all others.  A use is followed
    by misuse exactly when it is earlier than the card's last fraud, so the
    first use at a merchant tells for all of them.
    """
    rows = with_cards(transactions.select("txn_id", "merchant_id", "time", "label"), cards.where("card_id is not null"), "inner")
    fraud = F.coalesce(F.col("label") == 1, F.lit(False))
    uses = rows.where(~fraud).groupBy("merchant_id", "card_id").agg(F.min("time").alias("first_use"))
    return uses, rows.where(fraud).groupBy("card_id").agg(F.max("time").alias("last_fraud"))


def compromised_merchants(transactions: DataFrame, cards: DataFrame) -> DataFrame:
    """Per merchant: cards used there, those misused later anywhere, their share, and its lift over all merchants' share.

    ``all_cards`` and ``all_misused`` are the same counts over all merchants together.
    """
    uses, frauds = first_uses(transactions, cards)
    uses = uses.join(frauds, "card_id", "left").withColumn("misused", F.coalesce(F.col("first_use") < F.col("last_fraud"), F.lit(False)))
    uses = checkpointed(uses.select("merchant_id", "card_id", "misused"))
    overall = uses.groupBy("card_id").agg(F.max("misused").alias("misused")).agg(
        F.count(F.lit(1)).alias("all_cards"), F.count_if("misused").alias("all_misused"))
    share = F.col("misused_later") / F.col("cards")
    return (
        uses.groupBy("merchant_id").agg(F.count(F.lit(1)).alias("cards"), F.count_if("misused").alias("misused_later"))
        .crossJoin(F.broadcast(overall))
        .withColumn("share", share)
        .withColumn("lift", F.try_divide(share, F.col("all_misused") / F.col("all_cards")))
    )


def cards_to_replace(transactions: DataFrame, cards: DataFrame, least_misused: int = 3, least_lift: int | Decimal = 2) -> DataFrame:
    """Cards without a fraud that were used at a suspect merchant, with the most suspect one and the first such use.

    A merchant is suspect when at least ``least_misused`` of its cards were
    misused later and its lift reaches ``least_lift``, compared without rounding.
    """
    wide = lambda c: F.col(c).cast("decimal(18,0)")
    lifted = wide("misused_later") * wide("all_cards") >= F.lit(Decimal(least_lift)) * wide("cards") * wide("all_misused")
    suspects = compromised_merchants(transactions, cards).where(
        (F.col("misused_later") >= least_misused) & (F.col("all_misused") > 0) & lifted).select("merchant_id", "share")
    uses, frauds = first_uses(transactions, cards)
    return uses.join(suspects, "merchant_id").join(frauds, "card_id", "left_anti").groupBy("card_id").agg(
        F.count(F.lit(1)).alias("suspect_merchants"), F.max_by("merchant_id", F.struct("share", -F.col("merchant_id"))).alias("merchant_id"),
        F.min("first_use").alias("time"),
    ).select("card_id", "suspect_merchants", "merchant_id", event_time().alias("first_used_at"))
