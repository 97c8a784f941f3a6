"""Jobs that evaluate scored models from the model_predictions table.

Each job reads the predictions under ``base_dir``, counts copies of a row
once, and evaluates every model in one aggregation.  The SQL constants state
the same results for a reference engine over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.events import event_date
from rarebird.functions.rates import rate_sql
from rarebird.operators import calibration, differences, metrics
from rarebird.sources.tables import card_txn, model_predictions


def _distinct_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    return metrics.dedup_predictions(model_predictions(spark, base_dir))


def _distinct_scored(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact copies of a scored row counted once; score kept."""
    return model_predictions(spark, base_dir).select("model", "txn_id", "label", "prediction", "score",
                                                    "scored_at").distinct()


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """True and false positives and negatives per model."""
    return metrics.confusion_matrix(_distinct_predictions(spark, base_dir))


def test_error(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of misclassified rows per model."""
    cm = metrics.confusion_matrix(_distinct_predictions(spark, base_dir))
    return cm.select("model", "n", F.try_divide((F.col("fp") + F.col("fn")).cast("double"),
                                                F.col("n").cast("double")).alias("test_error"))


def classification_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The eight textbook confusion rates per model."""
    ev = metrics.evaluate(_distinct_predictions(spark, base_dir), rounded=False)
    return ev.select("model", "sensitivity", "fallout", "specificity", "miss_rate", "precision",
                     "false_omission_rate", "npv", "false_discovery_rate")


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area of hard 0/1 predictions per model (balanced accuracy)."""
    ev = metrics.evaluate(_distinct_predictions(spark, base_dir), rounded=False)
    return ev.select("model", "auc")


def evaluate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and all ten rates per model, rounded to four decimals."""
    return metrics.evaluate(_distinct_predictions(spark, base_dir), rounded=True)


def reference_named_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-model figures under the legacy report's column names and meanings."""
    cm = metrics.confusion_matrix(_distinct_predictions(spark, base_dir))
    return metrics.reference_named(cm, ["model"])


def score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC area of each model's fraud scores, ties counted half."""
    return metrics.score_auc(_distinct_scored(spark, base_dir))


def approx_score_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC area of fraud scores from a bucketed score histogram."""
    return metrics.approx_score_auc(_distinct_scored(spark, base_dir))


def roc_curve(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC points per model, one per distinct score threshold."""
    return metrics.roc_curve(_distinct_scored(spark, base_dir))


def calibrate_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """The real fraud probability behind each held-out row's score, learned from the training rows of the first split."""
    return calibration.calibrated_scores(_distinct_scored(spark, base_dir))


def model_differences(spark: SparkSession, base_dir: str, draws: int = 1000) -> DataFrame:
    """Whether one model is really better than another: differences of four metrics with their 95 % intervals."""
    return differences.model_differences(_distinct_predictions(spark, base_dir), draws)


def fraud_amount_caught(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model: frauds caught and missed and false alarms, by count and by transaction amount.

    Counting errors treats a missed 5,000 fraud like a missed 5 one; this
    weighs each outcome by what it costs.  Amounts come from the raw
    transactions, one per id (copies of a record count once).
    """
    amounts = card_txn(spark, base_dir).groupBy("txn_id").agg(F.max("amount").alias("amount"))
    return metrics.amount_outcomes(_distinct_predictions(spark, base_dir), amounts)


def merchant_model_errors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per merchant and model: scored transactions, frauds caught and missed, false alarms.

    Finds the merchants where a model misses fraud or raises false alarms.
    Each prediction takes its transaction's merchant from the raw table (one
    per id); a prediction whose transaction is absent lands under a null
    merchant.  The join key is the transaction id, which no merchant skews;
    the grouping by merchant combines per task before its shuffle.
    """
    merchants = card_txn(spark, base_dir).groupBy("txn_id").agg(F.max("merchant_id").alias("merchant_id"))
    joined = _distinct_predictions(spark, base_dir).join(merchants, on="txn_id", how="left")
    return metrics.error_counts(joined, ["merchant_id", "model"])


def daily_recall_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per event day and model: scored transactions, fraud share, frauds caught and missed, recall.

    Shows whether a model keeps catching fraud as the days go by.  Each
    prediction takes its transaction's event day from the raw table (one
    per id; a transaction without a time, or absent, lands under a null day).
    """
    days = card_txn(spark, base_dir).groupBy("txn_id").agg(
        F.max(event_date("time")).alias("event_date")
    )
    joined = _distinct_predictions(spark, base_dir).join(days, on="txn_id", how="left")
    counts = metrics.error_counts(joined, ["event_date", "model"])
    return counts.select(
        "event_date", "model", "scored", "frauds", (F.col("frauds") / F.col("scored")).alias("fraud_share"),
        "caught", "missed", "false_alarms", "recall", "false_alarm_rate",
    )


# Cost of one false alarm (reviewing a genuine transaction), in cents.
ALARM_COST_CENTS = 500


def cost_optimal_threshold(spark: SparkSession, base_dir: str, alarm_cost_cents: int = ALARM_COST_CENTS) -> DataFrame:
    """Per scoring model, the score threshold with the lowest cost: missed fraud amount plus a cost per alarm.

    Picks an operating point by money rather than by counts.  Amounts come
    from the raw transactions, one per id.
    """
    amounts = card_txn(spark, base_dir).groupBy("txn_id").agg(F.max("amount").alias("amount"))
    return metrics.cost_optimal_threshold(_distinct_scored(spark, base_dir), amounts, alarm_cost_cents)


# Score thresholds of the default sweep: 0.1, 0.2, ..., 0.9.
SWEEP_THRESHOLDS = [k / 10 for k in range(1, 10)]
CALIBRATION_BINS = 10


def threshold_sweep(spark: SparkSession, base_dir: str, thresholds=None) -> DataFrame:
    """Confusion counts and rates of each scoring model at a list of score thresholds.

    Shows what each model would catch and wrongly flag at operating points
    other than the 0.5 its hard predictions use; at 0.5 the counts equal the
    hard-prediction confusion matrix over the scored rows.
    """
    return metrics.threshold_confusion(_distinct_scored(spark, base_dir),
                                       SWEEP_THRESHOLDS if thresholds is None else thresholds)


def calibration_by_bin(spark: SparkSession, base_dir: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Observed fraud share against mean score in equal-width score bins, per scoring model.

    Tells whether a model's scores can be read as fraud probabilities.
    """
    return metrics.calibration_bins(_distinct_scored(spark, base_dir), bins)


_COUNTS_CTE = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions),
c AS (
  SELECT model,
         CAST(SUM(CASE WHEN label = 1 AND prediction = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(SUM(CASE WHEN label = 0 AND prediction = 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(SUM(CASE WHEN label = 1 AND prediction <> 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS fn,
         CAST(SUM(CASE WHEN label = 0 AND prediction <> 1.0 THEN 1 ELSE 0 END) AS BIGINT) AS tn
  FROM d GROUP BY model
)
"""

CONFUSION_MATRIX_SQL = _COUNTS_CTE + """
SELECT model, CAST(tp + fp + fn + tn AS BIGINT) AS n, tp, fp, fn, tn FROM c
"""

TEST_ERROR_SQL = _COUNTS_CTE + """
SELECT model, CAST(tp + fp + fn + tn AS BIGINT) AS n,
       CASE WHEN tp + fp + fn + tn = 0 THEN NULL
            ELSE CAST(fp + fn AS DOUBLE) / CAST(tp + fp + fn + tn AS DOUBLE) END AS test_error
FROM c
"""

EVALUATE_SQL = _COUNTS_CTE + f"""
SELECT model, CAST(tp + fp + fn + tn AS BIGINT) AS n, tp, fp, fn, tn,
       {rate_sql(rounded=True)}
FROM c
"""

CLASSIFICATION_RATES_SQL = _COUNTS_CTE + f"""
SELECT model, sensitivity, fallout, specificity, miss_rate, precision, false_omission_rate, npv,
       false_discovery_rate
FROM (SELECT model, {rate_sql(rounded=False)} FROM c) r
"""

ROC_AUC_SQL = _COUNTS_CTE + f"""
SELECT model, auc FROM (SELECT model, {rate_sql(rounded=False)} FROM c) r
"""

REFERENCE_NAMED_METRICS_SQL = _COUNTS_CTE + """
SELECT model,
  FLOOR(CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(tp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END * 10000.0 + 0.5) / 10000.0 AS sensitivity_ref,
  FLOOR(CASE WHEN fn + tn = 0 THEN 0.0 ELSE CAST(fn AS DOUBLE) / CAST(fn + tn AS DOUBLE) END * 10000.0 + 0.5) / 10000.0 AS fallout_ref,
  FLOOR(CASE WHEN tn + fn = 0 THEN 0.0 ELSE CAST(tn AS DOUBLE) / CAST(tn + fn AS DOUBLE) END * 10000.0 + 0.5) / 10000.0 AS specificity_ref,
  FLOOR(CASE WHEN tp + fp = 0 THEN 0.0 ELSE CAST(fp AS DOUBLE) / CAST(tp + fp AS DOUBLE) END * 10000.0 + 0.5) / 10000.0 AS miss_rate_ref,
  FLOOR(CASE WHEN tp + fp + fn + tn = 0 THEN NULL ELSE CAST(fp + fn AS DOUBLE) / CAST(tp + fp + fn + tn AS DOUBLE) END * 10000.0 + 0.5) / 10000.0 AS test_error_ref,
  FLOOR(CASE WHEN tp + fn > 0 AND tn + fp > 0 THEN
        (CAST(tp AS DOUBLE) / CAST(tp + fn AS DOUBLE) + CAST(tn AS DOUBLE) / CAST(tn + fp AS DOUBLE)) / 2.0 END
        * 10000.0 + 0.5) / 10000.0 AS auc_ref
FROM c
"""

SCORE_AUC_SQL = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction, score, scored_at FROM model_predictions
           WHERE score IS NOT NULL AND label IN (0, 1)),
h AS (SELECT model, score,
             CAST(SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos,
             CAST(SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS neg
      FROM d GROUP BY model, score),
r AS (SELECT model, score, pos, neg,
             COALESCE(SUM(neg) OVER (PARTITION BY model ORDER BY score
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS below
      FROM h)
SELECT model, CAST(SUM(pos) AS BIGINT) AS positives, CAST(SUM(neg) AS BIGINT) AS negatives,
       CASE WHEN SUM(pos) > 0 AND SUM(neg) > 0 THEN
         SUM(CAST(pos AS DOUBLE) * (CAST(below AS DOUBLE) + neg / 2.0))
         / (CAST(SUM(pos) AS DOUBLE) * CAST(SUM(neg) AS DOUBLE)) END AS score_auc
FROM r GROUP BY model
"""

ROC_CURVE_SQL = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction, score, scored_at FROM model_predictions
           WHERE score IS NOT NULL AND label IN (0, 1)),
h AS (SELECT model, score,
             CAST(SUM(CASE WHEN label = 1 THEN 1 ELSE 0 END) AS BIGINT) AS pos,
             CAST(SUM(CASE WHEN label = 0 THEN 1 ELSE 0 END) AS BIGINT) AS neg
      FROM d GROUP BY model, score),
r AS (SELECT model, score,
             COALESCE(SUM(pos) OVER (PARTITION BY model ORDER BY score
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bpos,
             COALESCE(SUM(neg) OVER (PARTITION BY model ORDER BY score
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS bneg,
             SUM(pos) OVER (PARTITION BY model) AS tp_all,
             SUM(neg) OVER (PARTITION BY model) AS tn_all
      FROM h)
SELECT model, score AS threshold,
       CASE WHEN tp_all > 0 THEN CAST(tp_all - bpos AS DOUBLE) / CAST(tp_all AS DOUBLE) END AS tpr,
       CASE WHEN tn_all > 0 THEN CAST(tn_all - bneg AS DOUBLE) / CAST(tn_all AS DOUBLE) END AS fpr
FROM r
"""

_SCORED_CTE = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction, score, scored_at FROM model_predictions
           WHERE score IS NOT NULL AND label IN (0, 1))"""

THRESHOLD_SWEEP_SQL = _SCORED_CTE + """,
t AS (SELECT CAST(threshold AS DOUBLE) AS threshold FROM (VALUES {values}) v(threshold)),
c AS (
  SELECT d.model, t.threshold,
         CAST(SUM(CASE WHEN label = 1 AND score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tp,
         CAST(SUM(CASE WHEN label = 0 AND score >= t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fp,
         CAST(SUM(CASE WHEN label = 1 AND score < t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS fn,
         CAST(SUM(CASE WHEN label = 0 AND score < t.threshold THEN 1 ELSE 0 END) AS BIGINT) AS tn,
         CAST(COUNT(*) AS BIGINT) AS n
  FROM d CROSS JOIN t GROUP BY d.model, t.threshold
)
SELECT model, threshold, n, tp, fp, fn, tn, {rates} FROM c
""".format(values=", ".join(f"({t!r})" for t in SWEEP_THRESHOLDS), rates=rate_sql(rounded=True, n="n"))

CALIBRATION_BY_BIN_SQL = _SCORED_CTE + f""",
b AS (SELECT model, label, score,
             CAST(LEAST(GREATEST(FLOOR(score * {CALIBRATION_BINS}), 0), {CALIBRATION_BINS - 1}) AS INTEGER) AS bin
      FROM d)
SELECT model, bin,
       CAST(bin AS DOUBLE) / CAST({CALIBRATION_BINS} AS DOUBLE) AS bin_low,
       CAST(bin + 1 AS DOUBLE) / CAST({CALIBRATION_BINS} AS DOUBLE) AS bin_high,
       CAST(COUNT(*) AS BIGINT) AS rows,
       CAST(SUM(label) AS BIGINT) AS frauds,
       CAST(SUM(label) AS DOUBLE) / CAST(COUNT(*) AS DOUBLE) AS fraud_share,
       AVG(score) AS mean_score
FROM b GROUP BY model, bin
"""

FRAUD_AMOUNT_CAUGHT_SQL = """
WITH p AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions WHERE label IN (0, 1)),
a AS (SELECT txn_id, MAX(amount) AS amount FROM card_txn GROUP BY txn_id),
j AS (SELECT p.model, p.label, p.prediction, CAST(ROUND(a.amount * 100) AS BIGINT) AS cents
      FROM p LEFT JOIN a ON p.txn_id = a.txn_id),
c AS (
  SELECT model,
         CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS frauds,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS caught,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction <> 1) AS BIGINT) AS missed,
         CAST(COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS false_alarms,
         CAST(COALESCE(SUM(cents) FILTER (WHERE label = 1), 0) AS BIGINT) AS fc,
         CAST(COALESCE(SUM(cents) FILTER (WHERE label = 1 AND prediction = 1), 0) AS BIGINT) AS cc,
         CAST(COALESCE(SUM(cents) FILTER (WHERE label = 1 AND prediction <> 1), 0) AS BIGINT) AS mc,
         CAST(COALESCE(SUM(cents) FILTER (WHERE label = 0 AND prediction = 1), 0) AS BIGINT) AS ac
  FROM j GROUP BY model
)
SELECT model, frauds, caught, missed, false_alarms,
       CAST(fc AS DOUBLE) / 100.0 AS fraud_amount, CAST(cc AS DOUBLE) / 100.0 AS caught_amount,
       CAST(mc AS DOUBLE) / 100.0 AS missed_amount, CAST(ac AS DOUBLE) / 100.0 AS false_alarm_amount,
       CASE WHEN fc > 0 THEN CAST(cc AS DOUBLE) / CAST(fc AS DOUBLE) END AS caught_amount_share
FROM c
"""

MERCHANT_MODEL_ERRORS_SQL = """
WITH p AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions WHERE label IN (0, 1)),
m AS (SELECT txn_id, MAX(merchant_id) AS merchant_id FROM card_txn GROUP BY txn_id),
c AS (
  SELECT m.merchant_id, p.model,
         CAST(COUNT(*) AS BIGINT) AS scored,
         CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS frauds,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS caught,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction <> 1) AS BIGINT) AS missed,
         CAST(COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS false_alarms
  FROM p LEFT JOIN m ON p.txn_id = m.txn_id
  GROUP BY m.merchant_id, p.model
)
SELECT merchant_id, model, scored, frauds, caught, missed, false_alarms,
       CASE WHEN frauds > 0 THEN CAST(caught AS DOUBLE) / CAST(frauds AS DOUBLE) END AS recall,
       CASE WHEN scored - frauds > 0 THEN CAST(false_alarms AS DOUBLE) / CAST(scored - frauds AS DOUBLE) END
         AS false_alarm_rate
FROM c
"""

DAILY_RECALL_DRIFT_SQL = """
WITH p AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions WHERE label IN (0, 1)),
d AS (SELECT txn_id,
             MAX(CAST(TIMESTAMP '2026-03-01 00:00:00' + to_microseconds(CAST(time * 1000000.0 AS BIGINT)) AS DATE))
               AS event_date
      FROM card_txn GROUP BY txn_id),
c AS (
  SELECT d.event_date, p.model,
         CAST(COUNT(*) AS BIGINT) AS scored,
         CAST(COUNT(*) FILTER (WHERE label = 1) AS BIGINT) AS frauds,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction = 1) AS BIGINT) AS caught,
         CAST(COUNT(*) FILTER (WHERE label = 1 AND prediction <> 1) AS BIGINT) AS missed,
         CAST(COUNT(*) FILTER (WHERE label = 0 AND prediction = 1) AS BIGINT) AS false_alarms
  FROM p LEFT JOIN d ON p.txn_id = d.txn_id
  GROUP BY d.event_date, p.model
)
SELECT event_date, model, scored, frauds, CAST(frauds AS DOUBLE) / CAST(scored AS DOUBLE) AS fraud_share,
       caught, missed, false_alarms,
       CASE WHEN frauds > 0 THEN CAST(caught AS DOUBLE) / CAST(frauds AS DOUBLE) END AS recall,
       CASE WHEN scored - frauds > 0 THEN CAST(false_alarms AS DOUBLE) / CAST(scored - frauds AS DOUBLE) END
         AS false_alarm_rate
FROM c
"""

COST_OPTIMAL_THRESHOLD_SQL = f"""
WITH p AS (SELECT DISTINCT model, txn_id, label, prediction, score, scored_at FROM model_predictions
           WHERE score IS NOT NULL AND label IN (0, 1)),
a AS (SELECT txn_id, MAX(amount) AS amount FROM card_txn GROUP BY txn_id),
j AS (SELECT p.model, p.label, p.score, COALESCE(CAST(ROUND(a.amount * 100) AS BIGINT), 0) AS cents
      FROM p LEFT JOIN a ON p.txn_id = a.txn_id),
h AS (SELECT model, score, SUM(CASE WHEN label = 1 THEN cents ELSE 0 END) AS fc,
             COUNT(*) FILTER (WHERE label = 0) AS g
      FROM j GROUP BY model, score),
r AS (SELECT model, score,
             COALESCE(SUM(fc) OVER w, 0) AS missed,
             SUM(fc) OVER (PARTITION BY model) - COALESCE(SUM(fc) OVER w, 0) AS caught,
             SUM(g) OVER (PARTITION BY model) - COALESCE(SUM(g) OVER w, 0) AS alarms
      FROM h
      WINDOW w AS (PARTITION BY model ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
c AS (SELECT *, missed + {ALARM_COST_CENTS} * alarms AS cost,
             ROW_NUMBER() OVER (PARTITION BY model ORDER BY missed + {ALARM_COST_CENTS} * alarms, score DESC) AS rk
      FROM r)
SELECT model, score AS threshold, CAST(cost AS DOUBLE) / 100.0 AS cost, CAST(missed AS DOUBLE) / 100.0 AS missed_amount,
       CAST(caught AS DOUBLE) / 100.0 AS caught_amount, CAST(alarms AS BIGINT) AS false_alarms
FROM c WHERE rk = 1
"""
