"""Feature scaling fitted once and applied anywhere.

``fit_scaler`` computes every column's statistics in one aggregation (a
single row, however large the input); ``apply_scaler`` joins that row back
as a broadcast and rescales all columns in one projection that stays inside
whole-stage code generation.  Min-max scaling maps a constant column to 0;
z-scoring uses the sample standard deviation and also maps a constant or
single-valued column to 0.  Nulls pass through.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.sources.tables import COMPONENTS

MINMAX = "minmax"
ZSCORE = "zscore"


def scaler_statistics(df: DataFrame, columns=(*COMPONENTS, "amount")) -> DataFrame:
    """One row per column: count, min, max, mean and sample stdev of its non-null values."""
    columns = list(columns)
    aggs = []
    for c in columns:
        aggs += [
            F.count(c).alias(f"{c}__count"),
            F.min(c).alias(f"{c}__min"),
            F.max(c).alias(f"{c}__max"),
            F.avg(c).alias(f"{c}__mean"),
            F.stddev_samp(c).alias(f"{c}__stdev"),
        ]
    wide = df.agg(*aggs)
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__count").cast("bigint").alias("count"),
            F.col(f"{c}__min").cast("double").alias("min"),
            F.col(f"{c}__max").cast("double").alias("max"),
            F.col(f"{c}__mean").cast("double").alias("mean"),
            F.when(F.col(f"{c}__count") >= 2, F.col(f"{c}__stdev")).cast("double").alias("stdev"),
        )
        for c in columns
    ])
    return wide.select(F.inline(rows))


def scaler_aggregates(columns, method: str = MINMAX, prefix: str = "") -> list:
    """The aggregate expressions of ``fit_scaler``: two statistics per column, ``<prefix><c>__a`` and ``__b``."""
    aggs = []
    for c in columns:
        if method == MINMAX:
            aggs += [F.min(c).alias(f"{prefix}{c}__a"), F.max(c).alias(f"{prefix}{c}__b")]
        elif method == ZSCORE:
            aggs += [F.avg(c).alias(f"{prefix}{c}__a"), F.stddev_samp(c).alias(f"{prefix}{c}__b")]
        else:
            raise ValueError(f"unknown scaling method {method!r}")
    return aggs


def fit_scaler(df: DataFrame, columns, method: str = MINMAX) -> DataFrame:
    """A single-row table of the statistics ``method`` needs for each column."""
    return df.agg(*scaler_aggregates(columns, method))


def apply_scaler(df: DataFrame, stats: DataFrame, columns, method: str = MINMAX) -> DataFrame:
    """Rescale ``columns`` of ``df`` with a fitted single-row ``stats`` table."""
    columns = list(columns)
    joined = df.crossJoin(F.broadcast(stats))
    out = []
    for c in df.columns:
        if c not in columns:
            out.append(F.col(c))
            continue
        a, b = F.col(f"{c}__a"), F.col(f"{c}__b")
        if method == MINMAX:
            span = b - a
            scaled = F.when(span == 0, F.lit(0.0)).otherwise((F.col(c) - a) / span)
        else:
            scaled = F.when(b.isNull() | (b == 0), F.lit(0.0)).otherwise((F.col(c) - a) / b)
        out.append(F.when(F.col(c).isNull(), F.lit(None).cast("double")).otherwise(scaled).alias(c))
    return joined.select(*out)


def minmax_scale(df: DataFrame, columns=COMPONENTS) -> DataFrame:
    return apply_scaler(df, fit_scaler(df, columns, MINMAX), columns, MINMAX)


def standard_scale(df: DataFrame, columns=(*COMPONENTS, "amount")) -> DataFrame:
    return apply_scaler(df, fit_scaler(df, columns, ZSCORE), columns, ZSCORE)


def range_audit(df: DataFrame, columns=COMPONENTS, bound: float = 1.1) -> DataFrame:
    """Per column: min, max and whether either falls outside [-bound, bound] (a warning only)."""
    columns = list(columns)
    wide = df.agg(*[x for c in columns for x in (F.min(c).alias(f"{c}__min"), F.max(c).alias(f"{c}__max"))])
    rows = F.array(*[
        F.struct(
            F.lit(c).alias("column"),
            F.col(f"{c}__min").cast("double").alias("min"),
            F.col(f"{c}__max").cast("double").alias("max"),
        )
        for c in columns
    ])
    return wide.select(F.inline(rows)).withColumn(
        "flagged", F.coalesce((F.col("max") > bound) | (F.col("min") < -bound), F.lit(False))
    )
