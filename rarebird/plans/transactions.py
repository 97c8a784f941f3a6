"""Jobs over raw card transactions: validation, counts, sampling, splits, scaling, preparation.

Copies of a transaction id are one record.  A valid record has label 0 or 1
and non-null time, components and amount.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.events import event_date, event_time
from rarebird.operators import cleaning, features, sampling, scaling, splitting
from rarebird.operators.caching import stored
from rarebird.operators.preparation import balanced_records, prepare
from rarebird.session import work_dir
from rarebird.sources.tables import COMPONENTS, card_txn, model_predictions

RECORD_COLUMNS = ["txn_id", "time", *COMPONENTS, "amount", "label"]


def _distinct_txn(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.dedup_by_key(card_txn(spark, base_dir), "txn_id")


def _valid(spark: SparkSession, base_dir: str) -> DataFrame:
    return cleaning.valid_transactions(card_txn(spark, base_dir))


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct transactions per class (null label as its own row)."""
    return sampling.class_counts(card_txn(spark, base_dir))


def filter_class(spark: SparkSession, base_dir: str, cls: int = 1) -> DataFrame:
    """Raw rows of one class, copies kept."""
    return cleaning.filter_class(card_txn(spark, base_dir), cls)


def drop_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct raw rows with the row counts before and after."""
    return cleaning.drop_duplicates(card_txn(spark, base_dir))


def quarantine_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that fail validation, one per id, with the reason and null columns."""
    return cleaning.quarantine(card_txn(spark, base_dir))


def select_by_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw rows of the transactions that were scored (a semi join on the id list)."""
    ids = model_predictions(spark, base_dir).select("txn_id")
    return card_txn(spark, base_dir).join(ids, on="txn_id", how="left_semi")


def minmax_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components rescaled to [0, 1]; time, amount and label untouched.

    Minimum and maximum are unaffected by exact copies, so the statistics
    come straight from the raw scan (no shuffle); only the output is made
    one row per transaction.
    """
    raw = card_txn(spark, base_dir)
    stats = scaling.fit_scaler(raw, COMPONENTS, scaling.MINMAX)
    df = cleaning.dedup_by_key(raw, "txn_id").select(*RECORD_COLUMNS)
    return scaling.apply_scaler(df, stats, COMPONENTS, scaling.MINMAX)


def standard_scale(spark: SparkSession, base_dir: str) -> DataFrame:
    """Components and amount standardised by mean and sample stdev.

    The de-duplicated records are stored once, for the statistics and the output.
    """
    df = stored(_distinct_txn(spark, base_dir).select(*RECORD_COLUMNS), "transactions")
    return scaling.standard_scale(df, [*COMPONENTS, "amount"])


def scaler_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count, min, max, mean and sample stdev of each component and the amount."""
    return scaling.scaler_statistics(_distinct_txn(spark, base_dir), [*COMPONENTS, "amount"])


def range_audit(spark: SparkSession, base_dir: str, bound: float = 1.1) -> DataFrame:
    """Each component's range, flagged when outside [-bound, bound].

    Copies cannot change a minimum or maximum, so this is one aggregation
    over the raw scan with no de-duplication shuffle.
    """
    return scaling.range_audit(card_txn(spark, base_dir), COMPONENTS, bound)


def attach_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time and label joined back onto scaled components by id (a left join on a unique key)."""
    left = minmax_scale(spark, base_dir).select("txn_id", *COMPONENTS)
    right = _distinct_txn(spark, base_dir).select("txn_id", "time", "label")
    return left.join(right, on="txn_id", how="left")


def train_test_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Training or test side of each valid transaction in the first split."""
    return splitting.train_test_split(_valid(spark, base_dir).select("txn_id", "label")).select(
        "txn_id", "label", "is_train"
    )


def repeated_splits(spark: SparkSession, base_dir: str, repeats: int = 5) -> DataFrame:
    """Side of each valid transaction in each of ``repeats`` splits."""
    return splitting.repeated_splits(_valid(spark, base_dir), repeats)


def split_sizes(spark: SparkSession, base_dir: str, repeats: int = 5) -> DataFrame:
    """Rows per repeat, side and class."""
    return splitting.split_sizes(splitting.repeated_splits(_valid(spark, base_dir), repeats))


def cv_fold_assignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cross-validation fold of each training transaction of the first split."""
    return splitting.cv_fold_assignment(_valid(spark, base_dir))


def train_only_scaling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Min-max statistics fitted on the training side only, applied to both sides.

    Copies cannot change a minimum or maximum and lie on one side, so the
    statistics come straight from the raw scan.
    """
    split = splitting.train_test_split(_valid(spark, base_dir).select("txn_id", *COMPONENTS, "label"))
    raw = card_txn(spark, base_dir).where(cleaning.valid_condition())
    stats = scaling.fit_scaler(splitting.train_test_split(raw).where(F.col("is_train")), COMPONENTS, scaling.MINMAX)
    scaled = scaling.apply_scaler(split, stats, COMPONENTS, scaling.MINMAX)
    return scaled.select("txn_id", "is_train", *COMPONENTS, "label")


def sample_exact(spark: SparkSession, base_dir: str, k: int | None = None) -> DataFrame:
    """Exactly k genuine transactions, the smallest by hash (default k: the fraud count).

    The valid, de-duplicated records are stored once: the fraud count and
    both hash histograms read only their ids and labels.
    """
    return sampling.sample_exact(stored(_valid(spark, base_dir).select(*RECORD_COLUMNS), "valid_transactions"), k)


def undersample(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every transaction of the rarer class plus as many of the other.

    The cut is found on ids and labels, so only the kept records are
    de-duplicated at full width.
    """
    return balanced_records(card_txn(spark, base_dir)).select(*RECORD_COLUMNS)


def sample_fraction_by_class(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every fraud plus genuine transactions kept with probability frauds / genuine."""
    return sampling.sample_fraction_by_class(stored(_valid(spark, base_dir).select(*RECORD_COLUMNS), "valid_transactions"))


def add_row_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions numbered densely by label descending (nulls last), then id.

    The de-duplicated records are stored once: the row count, the quantiles
    and the cell counts read only the columns they need of them.
    """
    return sampling.add_row_index(stored(_distinct_txn(spark, base_dir), "transactions"), sampling.label_desc_order(), id_col="id")


def assemble_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Id, the 28 components as a feature array, and the label of each valid transaction."""
    return features.features_array(_valid(spark, base_dir))


def merchant_fraud_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled transactions, frauds, genuine ones and the fraud rate per merchant.

    Copies of a txn_id count once and unlabelled records are left out (the
    label filter reaches the scan, before the de-duplication).  The
    aggregation combines per partition before the shuffle, so a merchant
    holding a large share of all rows costs no more than any other.
    """
    labelled = cleaning.dedup_by_key(
        card_txn(spark, base_dir).where(F.col("label").isin(0, 1)).select("txn_id", "merchant_id", "label"),
        "txn_id",
    )
    counts = labelled.groupBy("merchant_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.sum(F.when(F.col("label") == 1, 1).otherwise(0)).cast("bigint").alias("frauds"),
    )
    return counts.select(
        "merchant_id", "transactions", "frauds",
        (F.col("transactions") - F.col("frauds")).alias("genuine"),
        (F.col("frauds").cast("double") / F.col("transactions").cast("double")).alias("fraud_rate"),
    )


def late_arrival_report(spark: SparkSession, base_dir: str, lateness_hours: int = 1) -> DataFrame:
    """Per event day: transactions, how many arrived more than ``lateness_hours`` late, and their fraud share.

    Sizes the lateness limit of the streaming jobs: a record is late when its
    arrival (ingested_at) is more than the limit after its event time.
    Copies of a txn_id count once; a record without a time has a null day.
    One aggregation with map-side combining over four scanned columns.
    """
    rows = cleaning.dedup_by_key(card_txn(spark, base_dir).select("txn_id", "time", "label", "ingested_at"), "txn_id")
    event_ts = event_time("time")
    late = F.col("ingested_at") > event_ts + F.make_dt_interval(hours=F.lit(lateness_hours))
    counts = rows.groupBy(event_date("time").alias("event_date")).agg(
        F.count(F.lit(1)).cast("bigint").alias("transactions"),
        F.count_if(late).cast("bigint").alias("late"),
        F.count_if(F.col("label") == 1).cast("bigint").alias("frauds"),
        F.count_if(late & (F.col("label") == 1)).cast("bigint").alias("late_frauds"),
    )
    return counts.select(
        "event_date", "transactions", "late", (F.col("late") / F.col("transactions")).alias("late_share"),
        "frauds", "late_frauds",
        F.when(F.col("late") > 0, F.col("late_frauds") / F.col("late")).alias("late_fraud_share"),
    )


def prepare_transactions(spark: SparkSession, base_dir: str, balance: bool = True, scaling_method: str = "minmax",
                         out_dir: str | None = None) -> DataFrame:
    """Prepare one dataset variant and overwrite the prepared table.

    Invalid records are written to ``quarantine``; the component ranges of
    the result are audited into ``range_audit`` (a warning table, nothing is
    removed); the prepared rows overwrite ``prepared`` and are returned as
    read back from it.
    """
    out_dir = out_dir or work_dir(spark, "prepare_transactions")
    raw = card_txn(spark, base_dir)
    cleaning.quarantine(raw).write.mode("overwrite").parquet(os.path.join(out_dir, "quarantine"))
    prepare(raw, balance, scaling_method).write.mode("overwrite").parquet(os.path.join(out_dir, "prepared"))
    result = spark.read.parquet(os.path.join(out_dir, "prepared"))
    scaling.range_audit(result, COMPONENTS).write.mode("overwrite").parquet(os.path.join(out_dir, "range_audit"))
    return result


# ---------------------------------------------------------------------------
# Reference SQL over the same tables.

def hash_sql(salt: str, key: str = "txn_id") -> str:
    """The portable hash in SQL: first 8 hex digits of md5(salt:key) as a bigint."""
    return f"CAST('0x' || substr(md5('{salt}:' || CAST({key} AS VARCHAR)), 1, 8) AS BIGINT)"


_V = ", ".join(COMPONENTS)
_VALID = " AND ".join(["label IN (0, 1)", "time IS NOT NULL", "amount IS NOT NULL"]
                      + [f"{c} IS NOT NULL" for c in COMPONENTS])
_DISTINCT_CTE = "d AS (SELECT DISTINCT * FROM card_txn)"
_VALID_CTE = f"d AS (SELECT DISTINCT * FROM card_txn), v AS (SELECT * FROM d WHERE {_VALID})"
_MINMAX = ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN s.{c}_max = s.{c}_min THEN 0.0 "
    f"ELSE ({c} - s.{c}_min) / (s.{c}_max - s.{c}_min) END AS {c}" for c in COMPONENTS
)
_MINMAX_STATS = ", ".join(f"MIN({c}) AS {c}_min, MAX({c}) AS {c}_max" for c in COMPONENTS)

CLASS_COUNTS_SQL = "SELECT label, CAST(COUNT(DISTINCT txn_id) AS BIGINT) AS rows FROM card_txn GROUP BY label"

FILTER_CLASS_SQL = "SELECT * FROM card_txn WHERE label = 1"

DROP_DUPLICATES_SQL = """
WITH d AS (SELECT DISTINCT * FROM card_txn)
SELECT d.*, (SELECT CAST(COUNT(*) AS BIGINT) FROM card_txn) AS rows_before,
            (SELECT CAST(COUNT(*) AS BIGINT) FROM d) AS rows_after
FROM d
"""

QUARANTINE_TRANSACTIONS_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT txn_id,
       CASE WHEN label IS NULL OR label NOT IN (0, 1) THEN 'label'
            WHEN time IS NULL THEN 'time'
            WHEN {" OR ".join(f"{c} IS NULL" for c in COMPONENTS)} THEN 'component'
            WHEN amount IS NULL THEN 'amount' END AS reason,
       list_filter([{", ".join(f"CASE WHEN {c} IS NULL THEN '{c}' END"
                               for c in ["time", *COMPONENTS, "amount", "label"])}], lambda x: x IS NOT NULL)
         AS null_columns,
       ingested_at
FROM d
WHERE NOT ({_VALID.replace("label IN (0, 1)", "COALESCE(label IN (0, 1), FALSE)")})
"""

SELECT_BY_IDS_SQL = "SELECT * FROM card_txn WHERE txn_id IN (SELECT txn_id FROM model_predictions)"

MINMAX_SCALE_SQL = f"""
WITH {_DISTINCT_CTE}, s AS (SELECT {_MINMAX_STATS} FROM d)
SELECT txn_id, time, {_MINMAX}, amount, label FROM d, s
"""

_Z_COLS = [*COMPONENTS, "amount"]
STANDARD_SCALE_SQL = f"""
WITH {_DISTINCT_CTE},
s AS (SELECT {", ".join(f"AVG({c}) AS {c}_mu, STDDEV_SAMP({c}) AS {c}_sd" for c in _Z_COLS)} FROM d)
SELECT txn_id, time,
       {", ".join(f"CASE WHEN {c} IS NULL THEN NULL WHEN s.{c}_sd IS NULL OR s.{c}_sd = 0 THEN 0.0 "
                  f"ELSE ({c} - s.{c}_mu) / s.{c}_sd END AS {c}" for c in _Z_COLS[:-1])},
       CASE WHEN amount IS NULL THEN NULL WHEN s.amount_sd IS NULL OR s.amount_sd = 0 THEN 0.0
            ELSE (amount - s.amount_mu) / s.amount_sd END AS amount,
       label
FROM d, s
"""

SCALER_STATISTICS_SQL = f"""
WITH {_DISTINCT_CTE}
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(COUNT({c}) AS BIGINT) AS count, CAST(MIN({c}) AS DOUBLE) AS min, "
    f"CAST(MAX({c}) AS DOUBLE) AS max, CAST(AVG({c}) AS DOUBLE) AS mean, "
    f"CASE WHEN COUNT({c}) >= 2 THEN CAST(STDDEV_SAMP({c}) AS DOUBLE) END AS stdev FROM d"
    for c in _Z_COLS)}
"""

RANGE_AUDIT_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT "column", min, max, COALESCE(max > 1.1 OR min < -1.1, FALSE) AS flagged FROM (
{" UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", CAST(MIN({c}) AS DOUBLE) AS min, CAST(MAX({c}) AS DOUBLE) AS max FROM d"
    for c in COMPONENTS)}
) r
"""

ATTACH_COLUMNS_SQL = f"""
WITH {_DISTINCT_CTE}, s AS (SELECT {_MINMAX_STATS} FROM d),
l AS (SELECT txn_id, {_MINMAX} FROM d, s)
SELECT l.*, d.time, d.label FROM l LEFT JOIN d USING (txn_id)
"""

TRAIN_TEST_SPLIT_SQL = f"""
WITH {_VALID_CTE}
SELECT txn_id, label, {hash_sql("split:1234:1")} % 10000 < 7000 AS is_train FROM v
"""

REPEATED_SPLITS_SQL = f"""
WITH {_VALID_CTE}, r AS (SELECT CAST(range AS INTEGER) AS repeat FROM range(1, 6))
SELECT txn_id, repeat, label,
       CAST('0x' || substr(md5('split:1234:' || CAST(repeat AS VARCHAR) || ':' || CAST(txn_id AS VARCHAR)), 1, 8)
            AS BIGINT) % 10000 < 7000 AS is_train
FROM v, r
"""

SPLIT_SIZES_SQL = f"""
WITH s AS ({REPEATED_SPLITS_SQL})
SELECT repeat, is_train, label, CAST(COUNT(*) AS BIGINT) AS rows FROM s GROUP BY repeat, is_train, label
"""

CV_FOLD_ASSIGNMENT_SQL = f"""
WITH {_VALID_CTE}
SELECT txn_id, CAST({hash_sql("fold:1234")} % 5 AS INTEGER) AS fold, label FROM v
WHERE {hash_sql("split:1234:1")} % 10000 < 7000
"""

TRAIN_ONLY_SCALING_SQL = f"""
WITH {_VALID_CTE},
t AS (SELECT *, {hash_sql("split:1234:1")} % 10000 < 7000 AS is_train FROM v),
s AS (SELECT {_MINMAX_STATS} FROM t WHERE is_train)
SELECT txn_id, is_train, {_MINMAX}, label FROM t, s
"""

_RECORD = f"txn_id, time, {_V}, amount, label"

SAMPLE_EXACT_SQL = f"""
WITH {_VALID_CTE},
z AS (SELECT {_RECORD}, ROW_NUMBER() OVER (ORDER BY {hash_sql("sample:9")}, txn_id) AS r FROM v WHERE label = 0)
SELECT {_RECORD} FROM z WHERE r <= (SELECT COUNT(*) FROM v WHERE label = 1)
"""

_BALANCED_CTE = f"""{_VALID_CTE},
c AS (SELECT COUNT(*) FILTER (WHERE label = 1) AS p, COUNT(*) FILTER (WHERE label = 0) AS q FROM v),
big AS (SELECT CASE WHEN (SELECT p FROM c) <= (SELECT q FROM c) THEN 0 ELSE 1 END AS cls),
ranked AS (SELECT {_RECORD}, ROW_NUMBER() OVER (PARTITION BY label ORDER BY {hash_sql("sample:9")}, txn_id) AS r
           FROM v),
b AS (SELECT {_RECORD} FROM ranked
      WHERE label <> (SELECT cls FROM big)
         OR r <= (SELECT LEAST(p, q) FROM c))"""

UNDERSAMPLE_SQL = f"""
WITH {_BALANCED_CTE}
SELECT * FROM b
"""

MERCHANT_FRAUD_RATES_SQL = """
WITH d AS (SELECT DISTINCT txn_id, merchant_id, label FROM card_txn WHERE label IN (0, 1))
SELECT merchant_id, CAST(COUNT(*) AS BIGINT) AS transactions,
       CAST(SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS frauds,
       CAST(COUNT(*) - SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS genuine,
       CAST(SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS fraud_rate
FROM d GROUP BY merchant_id
"""

ADD_ROW_INDEX_SQL = f"""
WITH {_DISTINCT_CTE}
SELECT CAST(ROW_NUMBER() OVER (ORDER BY label DESC NULLS LAST, txn_id) AS BIGINT) AS id, * FROM d
"""

ASSEMBLE_FEATURES_SQL = f"""
WITH {_VALID_CTE}
SELECT txn_id, [{_V}] AS features, label FROM v
"""

PREPARE_TRANSACTIONS_SQL = f"""
WITH {_BALANCED_CTE},
n AS (SELECT CAST(ROW_NUMBER() OVER (ORDER BY label DESC, txn_id) AS BIGINT) AS id, * FROM b),
s AS (SELECT {_MINMAX_STATS} FROM n)
SELECT id, txn_id, time, {_MINMAX}, amount, label FROM n, s
"""


LATE_ARRIVAL_REPORT_SQL = """
WITH d AS (SELECT DISTINCT txn_id, time, label, ingested_at FROM card_txn),
e AS (SELECT txn_id, label,
             TIMESTAMP '2026-03-01 00:00:00' + to_microseconds(CAST(time * 1000000.0 AS BIGINT)) AS event_ts,
             CAST(ingested_at AS TIMESTAMP) AS arrived
      FROM d),
c AS (
  SELECT CAST(event_ts AS DATE) AS event_date,
         CAST(COUNT(*) AS BIGINT) AS transactions,
         CAST(COUNT(*) FILTER (WHERE arrived > event_ts + INTERVAL 1 HOUR) AS BIGINT) AS late,
         CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS frauds,
         CAST(COUNT(*) FILTER (WHERE arrived > event_ts + INTERVAL 1 HOUR AND label = 1) AS BIGINT) AS late_frauds
  FROM e GROUP BY CAST(event_ts AS DATE)
)
SELECT event_date, transactions, late, CAST(late AS DOUBLE) / CAST(transactions AS DOUBLE) AS late_share,
       frauds, late_frauds,
       CASE WHEN late > 0 THEN CAST(late_frauds AS DOUBLE) / CAST(late AS DOUBLE) END AS late_fraud_share
FROM c
"""
