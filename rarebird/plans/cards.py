"""Jobs that join transactions with the cards that made them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.operators import history, metrics, models
from rarebird.operators.caching import cached, stored
from rarebird.operators.features import assemble_features
from rarebird.operators.history import HISTORY_COLUMNS
from rarebird.operators.scaling import apply_scaler, fit_scaler
from rarebird.operators.splitting import is_train
from rarebird.plans.modeling import FLAGSHIP_TREE, prepared_variant
from rarebird.sources.tables import COMPONENTS, card_txn, txn_card


def card_history_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each transaction with how often, how much and how recently its card was used before."""
    return history.card_history(card_txn(spark, base_dir), txn_card(spark, base_dir))


def compare_with_history(prepared: DataFrame, past: DataFrame, family: str = "DT", params: dict | None = None) -> DataFrame:
    """Counts and rates of one classifier fitted on the components alone and with card history beside them.

    Both fits see the same training rows and both models the same test rows.
    History values are min-max scaled by the training rows, as the components
    are; a value that is missing becomes -1, which no known value of the
    training rows has, so a tree can tell the two apart.
    """
    rows = stored(prepared.join(past.select("txn_id", *HISTORY_COLUMNS), "txn_id", "left").withColumn("_train", is_train("txn_id")),
                  "prepared_with_history")
    rows = apply_scaler(rows, fit_scaler(rows.where("_train"), HISTORY_COLUMNS), HISTORY_COLUMNS).fillna(-1.0, HISTORY_COLUMNS)
    results = []
    for name, columns in (("components", COMPONENTS), ("components_and_history", [*COMPONENTS, *HISTORY_COLUMNS])):
        train, test = (assemble_features(rows.where(side), columns=columns) for side in ("_train", "not _train"))
        with cached(train):
            model = models.fit(family, train, params or (FLAGSHIP_TREE if family == "DT" else None))
        results.append(models.score(model, test, family).withColumn("feature_set", F.lit(name)))
    return metrics.evaluate(reduce(DataFrame.unionByName, results), by=("feature_set",), rounded=False)


def card_history_experiment(spark: SparkSession, base_dir: str, family: str = "DT", params: dict | None = None) -> DataFrame:
    """Whether a card's recent use helps to find fraud: one classifier with and without it, on the same test rows."""
    return compare_with_history(prepared_variant(spark, base_dir, 1), card_history_features(spark, base_dir), family, params)


def compromised_merchants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Merchants by how many of the cards used there were misused later, to find where cards are stolen."""
    return history.compromised_merchants(card_txn(spark, base_dir), txn_card(spark, base_dir)).select(
        "merchant_id", "cards", "misused_later", "share", "lift")


def cards_to_replace(spark: SparkSession, base_dir: str, least_misused: int = 3, least_lift: int = 2) -> DataFrame:
    """Cards to replace before they are misused: used where cards were probably stolen, still without a fraud."""
    return history.cards_to_replace(card_txn(spark, base_dir), txn_card(spark, base_dir), least_misused, least_lift)


_USES_CTE = """
x AS (SELECT * FROM (SELECT DISTINCT txn_id, merchant_id, time, label FROM card_txn)
      JOIN (SELECT DISTINCT txn_id, card_id FROM txn_card WHERE card_id IS NOT NULL) USING (txn_id)),
frauds AS (SELECT card_id, time FROM x WHERE label = 1),
uses AS (SELECT card_id, merchant_id, time, EXISTS (SELECT 1 FROM frauds f WHERE f.card_id = x.card_id AND f.time > x.time) AS misused
         FROM x WHERE label IS DISTINCT FROM 1),
overall AS (SELECT COUNT(DISTINCT card_id) AS c, COUNT(DISTINCT card_id) FILTER (misused) AS m FROM uses),
merchants AS (SELECT merchant_id, COUNT(DISTINCT card_id) AS cards, COUNT(DISTINCT card_id) FILTER (misused) AS misused_later
              FROM uses GROUP BY merchant_id)"""

COMPROMISED_MERCHANTS_SQL = f"""
WITH {_USES_CTE}
SELECT merchant_id, cards, misused_later, CAST(misused_later AS DOUBLE) / cards AS share,
       CASE WHEN m > 0 THEN (CAST(misused_later AS DOUBLE) / cards) / (CAST(m AS DOUBLE) / c) END AS lift
FROM merchants, overall
"""

CARDS_TO_REPLACE_SQL = f"""
WITH {_USES_CTE},
suspects AS (SELECT merchant_id, CAST(misused_later AS DOUBLE) / cards AS share FROM merchants, overall
             WHERE misused_later >= 3 AND m > 0 AND misused_later * c >= 2 * cards * m)
SELECT card_id, COUNT(DISTINCT merchant_id) AS suspect_merchants, FIRST(merchant_id ORDER BY share DESC, merchant_id) AS merchant_id,
       TIMESTAMP '2026-03-01 00:00:00' + to_microseconds(CAST(MIN(time) * 1000000.0 AS BIGINT)) AS first_used_at
FROM uses JOIN suspects USING (merchant_id) WHERE card_id NOT IN (SELECT card_id FROM frauds) GROUP BY card_id
"""

CARD_HISTORY_FEATURES_SQL = """
WITH x AS (
  SELECT txn_id, card_id, time, amount
  FROM (SELECT DISTINCT txn_id, time, amount FROM card_txn)
  LEFT JOIN (SELECT DISTINCT txn_id, card_id FROM txn_card) USING (txn_id)),
h AS (
  SELECT *, COUNT(*) OVER hour AS h1, COUNT(*) OVER day AS h24, SUM(CAST(amount AS DECIMAL(18, 2))) OVER day AS a24,
         time - MAX(time) OVER past AS since,
         SUM(CAST(amount AS DECIMAL(18, 2))) OVER past AS total, COUNT(amount) OVER past AS known
  FROM x WINDOW
    hour AS (PARTITION BY card_id ORDER BY time RANGE BETWEEN 3600 PRECEDING AND CURRENT ROW EXCLUDE GROUP),
    day AS (PARTITION BY card_id ORDER BY time RANGE BETWEEN 86400 PRECEDING AND CURRENT ROW EXCLUDE GROUP),
    past AS (PARTITION BY card_id ORDER BY time RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW EXCLUDE GROUP))
SELECT txn_id, card_id, time,
       CASE WHEN card_id IS NOT NULL THEN h1 END AS used_1h,
       CASE WHEN card_id IS NOT NULL THEN h24 END AS used_24h,
       CASE WHEN card_id IS NOT NULL THEN CAST(COALESCE(a24, 0) AS DOUBLE) END AS amount_24h,
       CASE WHEN card_id IS NOT NULL THEN since END AS seconds_since,
       CASE WHEN card_id IS NOT NULL AND total > 0 THEN amount / (CAST(total AS DOUBLE) / known) END AS amount_ratio
FROM h
"""
