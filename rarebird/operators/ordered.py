"""Running sums in a global order without funnelling rows through one task.

A window ordered over a whole table (or over one huge group) runs in a single
task.  Instead, rows are cut into quantile buckets of the order column:
per-bucket totals form a small table whose prefix sums give each bucket's
offset, and the running sum inside a bucket is a window partitioned by the
bucket.  No bucket holds much more than rows / num_buckets rows, whatever the
skew of the groups.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_order_bucket"


ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 16
MAX_BUCKETS = 65536


def buckets_for_rows(n: int, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """Buckets so that each of ``n`` rows' buckets holds about ``rows_per_bucket`` (between 16 and 65,536)."""
    return max(MIN_BUCKETS, min(MAX_BUCKETS, math.ceil(n / rows_per_bucket)))


def bucket_count(df: DataFrame, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
    """``buckets_for_rows`` of the row count of ``df`` (one counting pass)."""
    return buckets_for_rows(df.count(), rows_per_bucket)


def quantile_buckets(df: DataFrame, order_col: str, num_buckets: int | None = None,
                     rel_error: float | None = None) -> DataFrame:
    """Add an order-preserving bucket number from approximate quantiles of ``order_col``.

    The number of buckets grows with the rows (``bucket_count``) unless
    given.  The quantile sketch is merged across partitions; only the split
    points (at most ``num_buckets``) reach the driver.
    """
    if num_buckets is None:
        num_buckets = bucket_count(df)
    if rel_error is None:
        rel_error = 1.0 / (4 * num_buckets)
    probs = [i / num_buckets for i in range(1, num_buckets)]
    qs = df.approxQuantile(order_col, probs, rel_error) if num_buckets > 1 else []
    splits = sorted(set(float(q) for q in qs if q is not None))
    if not splits:
        # No split point (one bucket wanted, or no rows): every value is bucket 0 and,
        # as the bucketizer keeps them, null or NaN keys the bucket after it.
        key = F.col(order_col).cast("double")
        return df.withColumn(BUCKET, F.when(key.isNull() | F.isnan(key), F.lit(1)).otherwise(F.lit(0)).cast("int"))
    splits = [float("-inf"), *splits, float("inf")]
    casted = df.withColumn("_order_key", F.col(order_col).cast("double"))
    bucketizer = Bucketizer(splits=splits, inputCol="_order_key", outputCol=BUCKET, handleInvalid="keep")
    return bucketizer.transform(casted).drop("_order_key").withColumn(BUCKET, F.col(BUCKET).cast("int"))


def running_sums(df: DataFrame, group_cols: list[str], order_cols: list[str], value_cols: list[str],
                 bucket_col: str = BUCKET, inclusive: bool = False, prefix: str = "before_") -> DataFrame:
    """Per row, the sum of ``value_cols`` over rows of the same group that come earlier.

    ``df`` must carry ``bucket_col``, non-decreasing in ``order_cols`` within a
    group.  "Earlier" is strict unless ``inclusive``; rows must be unique on
    (group, order) for strictness to mean "smaller order value".
    """
    totals = df.groupBy(*group_cols, bucket_col).agg(*[F.sum(v).alias(f"_t_{v}") for v in value_cols])
    over_buckets = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = totals.select(
        *group_cols,
        bucket_col,
        *[F.coalesce(F.sum(f"_t_{v}").over(over_buckets), F.lit(0)).alias(f"_o_{v}") for v in value_cols],
    )
    end = 0 if inclusive else -1
    within = Window.partitionBy(*group_cols, bucket_col).orderBy(*order_cols).rowsBetween(
        Window.unboundedPreceding, end
    )
    joined = df.join(offsets, on=[*group_cols, bucket_col], how="inner")
    return joined.select(
        *df.columns,
        *[
            (F.col(f"_o_{v}") + F.coalesce(F.sum(v).over(within), F.lit(0))).alias(f"{prefix}{v}")
            for v in value_cols
        ],
    )
