"""Class counts, exact and approximate balancing, and dense row numbering.

Sampling is keyed by the portable hash, never by ``rand()`` or
``randomSplit``, so a sample depends only on the ids and a salt and is the
same under any partitioning.  Exact-k draws and dense numbering avoid a
global sort through one task: exact-k draws find their cut from two small
hash histograms and keep rows with one filter; dense numbering cuts rows into
quantile buckets whose counts (a small table) say where each bucket's
numbering starts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebird.functions.hashing import stable_hash
from rarebird.operators.ordered import quantile_buckets

SAMPLE_SALT = "sample:9"
# Hash prefix bits used to bucket rows for exact-k sampling (65,536 buckets).
PREFIX_BITS = 16


def class_counts(df: DataFrame, key: str = "txn_id", label: str = "label") -> DataFrame:
    """Distinct ids per label value; a null label is its own row."""
    return df.groupBy(label).agg(F.count_distinct(key).cast("bigint").alias("rows"))


def _kth_in_prefix(hashed: DataFrame, prefix: int, need: int, key: str) -> tuple[int, object]:
    """(hash, key) of the ``need``-th smallest row whose hash prefix is ``prefix``.

    A second histogram counts that prefix's rows per full 32-bit hash (at
    most 65,536 rows); its running total finds the hash holding the cut.
    Only rows sharing that exact hash, a handful, are ordered by key, and
    only when the cut falls inside them.  The key is None when every row with
    that hash is kept.
    """
    per_hash = hashed.where(F.col("_prefix") == prefix).groupBy("_h").agg(F.count(F.lit(1)).alias("_c"))
    cut = (
        per_hash.withColumn("_upto", F.sum("_c").over(Window.orderBy("_h").rowsBetween(Window.unboundedPreceding, 0)))
        .where(F.col("_upto") >= need).orderBy("_h").limit(1).collect()[0]
    )
    h = int(cut["_h"])
    within = need - (int(cut["_upto"]) - int(cut["_c"]))
    if within == int(cut["_c"]):
        return h, None
    last = hashed.where(F.col("_h") == h).select(key).orderBy(key).limit(within).agg(F.max(key)).first()[0]
    return h, last


def _up_to(h: int, last, key: str, salt: str) -> Column:
    """Rows whose (hash, key) is at most (h, last); all rows of hash h when ``last`` is None."""
    row_hash = stable_hash(salt, F.col(key))
    kept = row_hash <= F.lit(h)
    return kept if last is None else kept & ((row_hash < F.lit(h)) | (F.col(key) <= F.lit(last)))


def smallest_by_hash(df: DataFrame, k: int, key: str = "txn_id", salt: str = SAMPLE_SALT) -> DataFrame:
    """The k rows with the smallest (hash(salt, key), key); all rows if fewer.

    ``key`` is unique, so (hash, key) orders the rows totally.  Rows carry a 32-bit hash.  Counting rows per 16-bit hash prefix gives a
    small histogram whose running total finds the prefix where the k-th row
    falls; a second histogram inside that prefix finds the exact hash, so the
    sample is one filter ``(hash, key) <= (h, last)`` over the rows, with no
    sort or window over them.
    """
    if k <= 0:
        return df.limit(0)
    hashed = df.withColumn("_h", stable_hash(salt, F.col(key))).withColumn(
        "_prefix", F.shiftright(F.col("_h"), 32 - PREFIX_BITS)
    )
    hist = hashed.groupBy("_prefix").agg(F.count(F.lit(1)).alias("_c"))
    cum = hist.withColumn(
        "_upto", F.sum("_c").over(Window.orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0))
    )
    cut = cum.where(F.col("_upto") >= k).orderBy("_prefix").limit(1).collect()
    if not cut:
        return df
    boundary = int(cut[0]["_prefix"])
    need = k - (int(cut[0]["_upto"]) - int(cut[0]["_c"]))
    h, last = _kth_in_prefix(hashed, boundary, need, key)
    return df.where(_up_to(h, last, key, salt))


def undersample_condition(rows: DataFrame, key: str = "txn_id", label: str = "label",
                          salt: str = SAMPLE_SALT) -> Column:
    """The condition on (key, label) that balances ``rows``, which has one row per id and labels 0 or 1.

    It keeps the rarer class and as many rows of the other, the smallest by
    hash.  One pass builds a (label, hash prefix) histogram; a small window
    over it gives both class sizes and the prefix where the larger class is
    cut, and a second histogram inside that prefix the exact cut.  Only the
    two columns are read, so callers find the cut on narrow rows and apply
    it to the full ones.
    """
    hashed = rows.select(key, label, stable_hash(salt, F.col(key)).alias("_h")).withColumn(
        "_prefix", F.shiftright(F.col("_h"), 32 - PREFIX_BITS)
    )
    hist = hashed.groupBy(label, "_prefix").agg(F.count(F.lit(1)).alias("_c"))
    upto = Window.partitionBy(label).orderBy("_prefix").rowsBetween(Window.unboundedPreceding, 0)
    cut = (
        hist.withColumn("_upto", F.sum("_c").over(upto))
        .withColumn("_total", F.sum("_c").over(Window.partitionBy(label)))
        .withColumn("_k", F.min("_total").over(Window.partitionBy()))
        .withColumn("_classes", F.size(F.collect_set(label).over(Window.partitionBy())))
        .where((F.col("_upto") >= F.col("_k")) & (F.col("_upto") - F.col("_c") < F.col("_k")))
        .collect()
    )
    if not cut or cut[0]["_classes"] < 2:
        return F.lit(False)
    totals = {r[label]: r["_total"] for r in cut}
    bigger = max(totals, key=lambda c: (totals[c], c))
    if totals[bigger] == min(totals.values()):
        return F.lit(True)
    edge_row = next(r for r in cut if r[label] == bigger)
    boundary = int(edge_row["_prefix"])
    need = int(edge_row["_k"]) - (int(edge_row["_upto"]) - int(edge_row["_c"]))
    h, last = _kth_in_prefix(hashed.where(F.col(label) == bigger), boundary, need, key)
    return (F.col(label) != F.lit(bigger)) | _up_to(h, last, key, salt)


def undersample(valid: DataFrame, key: str = "txn_id", label: str = "label",
                salt: str = SAMPLE_SALT) -> DataFrame:
    """Every row of the rarer class plus as many rows of the other, the smallest by hash.

    ``valid`` has one row per id and labels 0 or 1.  Both classes end with
    min(p, q) rows; the result is a single filter over the rows (see
    ``undersample_condition``).
    """
    return valid.where(undersample_condition(valid, key, label, salt))


def sample_exact(valid: DataFrame, k: int | None = None, key: str = "txn_id", label: str = "label",
                 cls: int = 0, salt: str = SAMPLE_SALT) -> DataFrame:
    """Exactly k rows of class ``cls`` (default k: the size of the other class)."""
    if k is None:
        k = valid.where(F.col(label) == (1 - cls)).count()
    return smallest_by_hash(valid.where(F.col(label) == cls), k, key, salt)


def sample_fraction_by_class(valid: DataFrame, key: str = "txn_id", label: str = "label",
                             salt: str = SAMPLE_SALT) -> DataFrame:
    """Every fraud plus each genuine row kept independently with probability p / q.

    The draw is a hash threshold, so it is reproducible and partition-free;
    the count is only approximately p.
    """
    counts = {r[label]: r["c"] for r in valid.groupBy(label).agg(F.count(F.lit(1)).alias("c")).collect()}
    p, q = counts.get(1, 0), counts.get(0, 0)
    frac = 1.0 if q == 0 else min(1.0, p / q)
    cut = int(frac * (1 << 32))
    keep = (F.col(label) == 1) | (stable_hash(salt, F.col(key)) < F.lit(cut))
    return valid.where(keep)


def add_row_index(df: DataFrame, order_cols: list, id_col: str = "id", key: str = "txn_id",
                  num_buckets: int | None = None) -> DataFrame:
    """Number rows densely 1..n in the order of ``order_cols`` (which must end with a unique key).

    The first order columns are expected to take few values (a class label
    here); the last is a numeric unique key cut into quantile buckets whose
    number grows with the rows (about a million rows each).  Each row's
    number is the count of rows in earlier (group, bucket) cells, from a
    small broadcast table, plus its row_number inside its cell.
    """
    *lead, last = order_cols
    lead_names = [f"_lead{i}" for i in range(len(lead))]
    keyed = df.select("*", *[c.alias(n) for c, n in zip(lead, lead_names)])
    bucketed = quantile_buckets(keyed, last, num_buckets)
    cells = bucketed.groupBy(*lead_names, "_order_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w = Window.orderBy(*[F.col(n) for n in lead_names], F.col("_order_bucket")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = cells.select(*lead_names, "_order_bucket", F.coalesce(F.sum("_c").over(w), F.lit(0)).alias("_off"))
    inner = Window.partitionBy(*lead_names, "_order_bucket").orderBy(F.col(last))
    numbered = bucketed.join(F.broadcast(offsets), on=[*lead_names, "_order_bucket"], how="inner").withColumn(
        id_col, (F.col("_off") + F.row_number().over(inner)).cast("bigint")
    )
    return numbered.select(id_col, *df.columns)


def label_desc_order(label: str = "label", key: str = "txn_id") -> list:
    """Order expressions for 'label descending, nulls last, then id ascending' as sortable keys."""
    return [
        F.col(label).isNull().cast("int"),
        -F.coalesce(F.col(label), F.lit(0)).cast("bigint"),
        key,
    ]


__all__ = [
    "class_counts",
    "smallest_by_hash",
    "undersample",
    "undersample_condition",
    "sample_exact",
    "sample_fraction_by_class",
    "add_row_index",
    "label_desc_order",
]
