"""Validation and de-duplication of raw transaction records.

Records can be delivered twice as exact copies, and some carry nulls or an
unusable label.  A valid record has label 0 or 1 and non-null time,
components and amount; everything else is quarantined with a reason instead
of entering preparation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebird.sources.tables import COMPONENTS

# Columns whose nulls make a record invalid, in table order.
CHECKED_COLUMNS = ["time", *COMPONENTS, "amount", "label"]


def valid_condition(label: str = "label", components=COMPONENTS) -> Column:
    """True for records with label 0 or 1 and no null among time, components and amount."""
    checks = [F.col(label).isin(0, 1), F.col("time").isNotNull(), F.col("amount").isNotNull()]
    checks += [F.col(c).isNotNull() for c in components]
    return reduce(lambda a, b: a & b, checks)


def invalid_condition(label: str = "label", components=COMPONENTS) -> Column:
    """True for records failing validation: the complement of ``valid_condition``, null labels included.

    A disjunction of null checks and a label check, so the Parquet scan can
    skip row groups whose statistics show no nulls and only valid labels.
    """
    checks = [F.col(label).isNull(), ~F.col(label).isin(0, 1), F.col("time").isNull(), F.col("amount").isNull()]
    checks += [F.col(c).isNull() for c in components]
    return reduce(lambda a, b: a | b, checks)


def dedup_by_key(df: DataFrame, key: str | list[str] = "txn_id") -> DataFrame:
    """One row per key; rows sharing a key are re-delivered copies of one record."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)


def valid_transactions(df: DataFrame, key: str = "txn_id") -> DataFrame:
    """Valid records, one per transaction id."""
    return dedup_by_key(df.where(valid_condition()), key)


def filter_class(df: DataFrame, cls: int = 1, label: str = "label") -> DataFrame:
    """Rows of one class; copies are kept and null labels never match."""
    return df.where(F.col(label) == F.lit(cls))


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Distinct rows (all columns equal, nulls equal) with the row counts before and after.

    One aggregation groups identical rows and counts their copies; the
    distinct rows and both totals (sum of the copies, number of groups) come
    from that one exchange, which Spark reuses for both branches.  The totals
    are one row, joined back as a broadcast.
    """
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    counts = grouped.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    )
    # Every group has at least one copy; keeping the count in use keeps both
    # branches' aggregations identical, so their exchange is shared.
    distinct = grouped.where(F.col("_copies") > 0).drop("_copies")
    return distinct.crossJoin(F.broadcast(counts))


def quarantine(df: DataFrame, key: str = "txn_id", label: str = "label",
               keep=("ingested_at",)) -> DataFrame:
    """Invalid records, one per id, with the first failing check and every null column.

    reason is the first failing check in the order label, time, component,
    amount; null_columns lists the null columns among time, v1..v28, amount
    and label in table order.  Invalid rows are selected before the
    de-duplication, so only they are shuffled (copies of a record are equal,
    so they are all invalid or all valid).
    """
    comp_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in COMPONENTS])
    reason = (
        F.when(~F.coalesce(F.col(label).isin(0, 1), F.lit(False)), F.lit("label"))
        .when(F.col("time").isNull(), F.lit("time"))
        .when(comp_null, F.lit("component"))
        .when(F.col("amount").isNull(), F.lit("amount"))
    )
    null_cols = F.filter(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in CHECKED_COLUMNS]),
        lambda x: x.isNotNull(),
    )
    invalid = df.where(invalid_condition(label))
    return dedup_by_key(invalid, key).select(
        F.col(key), reason.alias("reason"), null_cols.alias("null_columns"), *[F.col(k) for k in keep]
    )
