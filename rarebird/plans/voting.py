"""Jobs that combine models' predictions by majority vote and report on ensembles."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.rates import rate_sql
from rarebird.operators import ensembles, stacking
from rarebird.operators.cleaning import dedup_by_key
from rarebird.session import work_dir
from rarebird.sources.tables import card_txn, model_predictions


def _preds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Prediction rows with exact copies counted once."""
    return model_predictions(spark, base_dir).select("model", "txn_id", "label", "prediction").distinct()


def majority_vote(spark: SparkSession, base_dir: str, members=("DT", "RF", "GBT", "LR", "LSVC")) -> DataFrame:
    """Strict-majority vote of ``members`` for every transaction any of them scored."""
    return ensembles.majority_vote(_preds(spark, base_dir), members)


def vote_pair(spark: SparkSession, base_dir: str, members=("DT", "RF")) -> DataFrame:
    """Fraud only when both members say fraud."""
    return ensembles.majority_vote(_preds(spark, base_dir), members)


def vote_triple(spark: SparkSession, base_dir: str, members=("DT", "RF", "LR")) -> DataFrame:
    """Fraud when at least two of three members say fraud."""
    return ensembles.majority_vote(_preds(spark, base_dir), members)


def vote_quadruple(spark: SparkSession, base_dir: str, members=("DT", "RF", "LR", "LSVC")) -> DataFrame:
    """Fraud when at least three of four members say fraud."""
    return ensembles.majority_vote(_preds(spark, base_dir), members)


def vote_quintuple(spark: SparkSession, base_dir: str, members=("DT", "RF", "GBT", "LR", "LSVC")) -> DataFrame:
    """Fraud when at least three of five members say fraud."""
    return ensembles.majority_vote(_preds(spark, base_dir), members)


def align_predictions(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per (transaction, label) with each model's 0/1 prediction."""
    return ensembles.align_predictions(_preds(spark, base_dir))


def check_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Transactions with a model missing, a model repeated, or conflicting labels."""
    raw = model_predictions(spark, base_dir)
    return ensembles.check_alignment(raw, ensembles.present_models(raw))


def ensemble_sweep(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every subset of two or more models, voted and evaluated in one pass."""
    preds = _preds(spark, base_dir)
    return ensembles.ensemble_sweep(preds, ensembles.present_models(preds), min_size=2)


def pairwise_agreement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Agreement of each model pair over transactions both scored once."""
    preds = model_predictions(spark, base_dir)
    return ensembles.pairwise_agreement(preds, ensembles.present_models(preds))


def agreement_by_amount_band(spark: SparkSession, base_dir: str, starts=(0, 10, 100, 1000, 10_000)) -> DataFrame:
    """Agreement of each model pair by transaction amount, and which of the two is right when they differ."""
    amounts = dedup_by_key(card_txn(spark, base_dir).select("txn_id", "amount"))
    return ensembles.agreement_by_band(model_predictions(spark, base_dir), amounts, starts)


def stacked_ensemble(spark: SparkSession, base_dir: str, family: str = "LR", params: dict | None = None) -> DataFrame:
    """A learned combination of the models against their majority vote, on the same held-out transactions."""
    return stacking.compare_with_majority(model_predictions(spark, base_dir), family, params)


def ensemble_report(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each model and every majority vote of two or more, written as one report table.

    Transactions that cannot be voted on are written beside the report (the
    ``excluded`` table) with what is wrong with them.  Returns the report as
    read back from storage.
    """
    out_dir = out_dir or work_dir(spark, "ensemble_report")
    raw = model_predictions(spark, base_dir)
    models = ensembles.present_models(raw)
    preds = raw.select("model", "txn_id", "label", "prediction").distinct()
    report = ensembles.ensemble_sweep(preds, models, min_size=1)
    report.write.mode("overwrite").parquet(os.path.join(out_dir, "report"))
    excluded = ensembles.check_alignment(raw, models).where((F.size("missing") > 0) | F.col("conflict"))
    excluded.write.mode("overwrite").parquet(os.path.join(out_dir, "excluded"))
    return spark.read.parquet(os.path.join(out_dir, "report"))


def _vote_sql(members: list[str]) -> str:
    k = len(members)
    names = ", ".join(f"'{m}'" for m in members)
    return f"""
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions WHERE model IN ({names})),
p AS (SELECT txn_id, model, MAX(CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) AS pred,
             MIN(label) AS lmin, MAX(label) AS lmax
      FROM d GROUP BY txn_id, model)
SELECT txn_id,
       CAST(CASE WHEN MIN(lmin) = MAX(lmax) THEN MIN(lmin) END AS INTEGER) AS label,
       CAST(CASE WHEN COUNT(*) = {k} THEN (CASE WHEN SUM(pred) * 2 > {k} THEN 1 ELSE 0 END) END AS INTEGER) AS vote
FROM p GROUP BY txn_id
"""


MAJORITY_VOTE_SQL = _vote_sql(["DT", "RF", "GBT", "LR", "LSVC"])
VOTE_PAIR_SQL = _vote_sql(["DT", "RF"])
VOTE_TRIPLE_SQL = _vote_sql(["DT", "RF", "LR"])
VOTE_QUADRUPLE_SQL = _vote_sql(["DT", "RF", "LR", "LSVC"])
VOTE_QUINTUPLE_SQL = _vote_sql(["DT", "RF", "GBT", "LR", "LSVC"])

ALIGN_PREDICTIONS_SQL = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions)
SELECT txn_id, label,
  CAST(MAX(CASE WHEN model = 'DT' THEN CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END END) AS INTEGER) AS dt,
  CAST(MAX(CASE WHEN model = 'RF' THEN CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END END) AS INTEGER) AS rf,
  CAST(MAX(CASE WHEN model = 'GBT' THEN CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END END) AS INTEGER) AS gbt,
  CAST(MAX(CASE WHEN model = 'LR' THEN CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END END) AS INTEGER) AS lr,
  CAST(MAX(CASE WHEN model = 'LSVC' THEN CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END END) AS INTEGER) AS lsvc
FROM d GROUP BY txn_id, label
"""

# All five families are present in the prediction table; the lists keep report order.
CHECK_ALIGNMENT_SQL = """
WITH per AS (SELECT txn_id, model, COUNT(*) AS c, MIN(label) AS lmin, MAX(label) AS lmax
             FROM model_predictions GROUP BY txn_id, model),
m AS (SELECT * FROM (VALUES ('DT', 0), ('RF', 1), ('GBT', 2), ('LR', 3), ('LSVC', 4)) t(model, pos)
      WHERE model IN (SELECT DISTINCT model FROM model_predictions)),
ids AS (SELECT txn_id, MIN(lmin) <> MAX(lmax) AS conflict FROM per GROUP BY txn_id),
grid AS (SELECT ids.txn_id, m.model, m.pos, per.c FROM ids CROSS JOIN m
         LEFT JOIN per ON per.txn_id = ids.txn_id AND per.model = m.model),
lists AS (SELECT txn_id,
                 COALESCE(LIST(model ORDER BY pos) FILTER (WHERE c IS NULL), []) AS missing,
                 COALESCE(LIST(model ORDER BY pos) FILTER (WHERE c > 1), []) AS repeated
          FROM grid GROUP BY txn_id)
SELECT lists.txn_id, missing, repeated, ids.conflict
FROM lists JOIN ids USING (txn_id)
WHERE len(missing) > 0 OR len(repeated) > 0 OR ids.conflict
"""

_SWEEP_BODY = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions),
m AS (SELECT * FROM (VALUES ('DT', 0), ('RF', 1), ('GBT', 2), ('LR', 3), ('LSVC', 4)) t(model, pos)
      WHERE model IN (SELECT DISTINCT model FROM d)),
mk AS (SELECT model, CAST(1 AS BIGINT) << CAST(ROW_NUMBER() OVER (ORDER BY pos) - 1 AS INTEGER) AS bit FROM m),
p AS (SELECT txn_id, model, MAX(CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) AS pred,
             MIN(label) AS lmin, MAX(label) AS lmax FROM d GROUP BY txn_id, model),
ids AS (SELECT p.txn_id, COUNT(*) AS models, SUM(CASE WHEN pred = 1 THEN mk.bit ELSE 0 END) AS votes,
               MIN(lmin) AS lmin, MAX(lmax) AS lmax
        FROM p JOIN mk USING (model) GROUP BY p.txn_id),
pat AS (SELECT lmin AS label, CAST(votes AS BIGINT) AS votes, COUNT(*) AS ids FROM ids
        WHERE models = (SELECT COUNT(*) FROM mk) AND lmin = lmax GROUP BY lmin, votes),
s AS (SELECT CAST(mask AS BIGINT) AS mask FROM range(1, 1 << (SELECT COUNT(*) FROM mk)) t(mask)),
sub AS (SELECT s.mask,
               string_agg(mk.model, ' ' ORDER BY mk.bit) AS ensemble,
               LIST(mk.model ORDER BY mk.bit) AS members,
               CAST(COUNT(*) AS INTEGER) AS size
        FROM s JOIN mk ON (s.mask & mk.bit) <> 0 GROUP BY s.mask),
v AS (SELECT sub.ensemble, sub.members, sub.size, pat.label, pat.ids,
             CASE WHEN bit_count(pat.votes & sub.mask) * 2 > sub.size THEN 1 ELSE 0 END AS vote
      FROM pat CROSS JOIN sub WHERE sub.size >= {min_size}),
c AS (SELECT ensemble, members, size,
             CAST(SUM(CASE WHEN label = 1 AND vote = 1 THEN ids ELSE 0 END) AS BIGINT) AS tp,
             CAST(SUM(CASE WHEN label = 0 AND vote = 1 THEN ids ELSE 0 END) AS BIGINT) AS fp,
             CAST(SUM(CASE WHEN label = 1 AND vote = 0 THEN ids ELSE 0 END) AS BIGINT) AS fn,
             CAST(SUM(CASE WHEN label = 0 AND vote = 0 THEN ids ELSE 0 END) AS BIGINT) AS tn
      FROM v GROUP BY ensemble, members, size)
SELECT ensemble, members, size, CAST(tp + fp + fn + tn AS BIGINT) AS n, tp, fp, fn, tn,
       {rates}
FROM c
"""

ENSEMBLE_SWEEP_SQL = _SWEEP_BODY.format(min_size=2, rates=rate_sql(rounded=False))
ENSEMBLE_REPORT_SQL = _SWEEP_BODY.format(min_size=1, rates=rate_sql(rounded=False))

PAIRWISE_AGREEMENT_SQL = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions),
per AS (SELECT txn_id, model, COUNT(*) AS c, MAX(CASE WHEN prediction = 1.0 THEN 1 ELSE 0 END) AS pred
        FROM d GROUP BY txn_id, model),
one AS (SELECT * FROM per WHERE c = 1),
m AS (SELECT * FROM (VALUES ('DT', 0), ('RF', 1), ('GBT', 2), ('LR', 3), ('LSVC', 4)) t(model, pos)
      WHERE model IN (SELECT DISTINCT model FROM d)),
pairs AS (SELECT a.model AS model_a, b.model AS model_b FROM m a JOIN m b ON a.pos < b.pos),
j AS (SELECT x.model AS model_a, y.model AS model_b, x.pred AS pa, y.pred AS pb
      FROM one x JOIN one y ON x.txn_id = y.txn_id)
SELECT pairs.model_a, pairs.model_b,
       CAST(COUNT(j.pa) AS BIGINT) AS common,
       CAST(COALESCE(SUM(CASE WHEN j.pa = j.pb THEN 1 ELSE 0 END), 0) AS BIGINT) AS agree,
       CAST(COALESCE(SUM(CASE WHEN j.pa = 1 AND j.pb = 1 THEN 1 ELSE 0 END), 0) AS BIGINT) AS both_fraud,
       CASE WHEN COUNT(j.pa) > 0 THEN CAST(SUM(CASE WHEN j.pa = j.pb THEN 1 ELSE 0 END) AS DOUBLE)
            / CAST(COUNT(j.pa) AS DOUBLE) END AS agreement
FROM pairs LEFT JOIN j ON j.model_a = pairs.model_a AND j.model_b = pairs.model_b
GROUP BY pairs.model_a, pairs.model_b
"""

AGREEMENT_BY_AMOUNT_BAND_SQL = """
WITH d AS (SELECT DISTINCT model, txn_id, label, prediction FROM model_predictions),
one AS (SELECT txn_id, model, MAX(label) AS label, MAX(prediction) AS said FROM d GROUP BY txn_id, model HAVING COUNT(*) = 1),
m AS (SELECT * FROM (VALUES ('DT', 0), ('RF', 1), ('GBT', 2), ('LR', 3), ('LSVC', 4)) t(model, pos)),
amounts AS (SELECT DISTINCT txn_id, amount FROM card_txn),
pairs AS (
  SELECT a.model AS model_a, b.model AS model_b, a.said = b.said AS same, a.label = b.label AS agreed,
         a.said = a.label AS a_ok, b.said = b.label AS b_ok,
         CASE WHEN amount >= 10000 THEN 10000 WHEN amount >= 1000 THEN 1000 WHEN amount >= 100 THEN 100
              WHEN amount >= 10 THEN 10 WHEN amount IS NOT NULL THEN 0 END AS amount_from
  FROM one a JOIN one b USING (txn_id) JOIN m ma ON a.model = ma.model JOIN m mb ON b.model = mb.model AND ma.pos < mb.pos
  LEFT JOIN amounts USING (txn_id))
SELECT model_a, model_b, amount_from, COUNT(*) AS common, COUNT(*) FILTER (same) AS agree,
       CAST(COUNT(*) FILTER (same) AS DOUBLE) / COUNT(*) AS agreement,
       COUNT(*) FILTER (NOT same AND agreed AND a_ok) AS a_right, COUNT(*) FILTER (NOT same AND agreed AND b_ok) AS b_right
FROM pairs GROUP BY ALL
"""
