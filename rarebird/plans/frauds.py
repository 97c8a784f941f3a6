"""Jobs about the frauds themselves: campaigns, reasons, and what to do about their rarity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarebird.functions.rates import confusion_counts, rate_columns, with_n
from rarebird.operators import campaigns, models, oversampling, reasons
from rarebird.operators.caching import cached, stored
from rarebird.operators.cleaning import dedup_by_key
from rarebird.operators.features import assemble_features
from rarebird.operators.history import with_cards
from rarebird.operators.preparation import kept_rows, kept_statistics, valid_base
from rarebird.operators.sampling import undersample
from rarebird.operators.scaling import MINMAX, apply_scaler, fit_scaler
from rarebird.operators.splitting import is_train
from rarebird.plans.modeling import FLAGSHIP_TREE
from rarebird.sources.tables import COMPONENTS, card_txn, txn_card


def fraud_campaigns(spark: SparkSession, base_dir: str, gap: float = 3600) -> DataFrame:
    """Frauds grouped into campaigns through shared merchants and cards, so that each attack is investigated once."""
    frauds = card_txn(spark, base_dir).where("label = 1").select("txn_id", "merchant_id", "time", "amount")
    return campaigns.fraud_campaigns(with_cards(frauds, txn_card(spark, base_dir)), gap)


def explain_flagged(transactions: DataFrame, k: int = 3) -> DataFrame:
    """The components that did most to make a random forest flag a transaction, whatever the transaction's label.

    The forest learns from the balanced training rows; all other transactions
    with known components and a score above 0.5 are explained.
    """
    kept = kept_rows(transactions)
    stats = kept_statistics(kept, [MINMAX])[1][MINMAX]
    train = kept.where(is_train())
    scaled = apply_scaler(train, stats, COMPONENTS)
    rows = assemble_features(scaled)
    with cached(rows):
        model = models.fit("RF", rows, {"impurity": "gini", "maxDepth": 5, "maxBins": 32, "numTrees": 100})
    usual = list(scaled.where("label = 0").agg(*[F.avg(c) for c in COMPONENTS]).first())
    known = transactions.select("txn_id", *COMPONENTS).dropna().withColumn("raw", F.array(*COMPONENTS))
    known = apply_scaler(known, stats, COMPONENTS).select("txn_id", "raw", F.array(*COMPONENTS).alias("scaled"))
    flagged = reasons.probability(model, known, "scaled", "score").where("score > 0.5")
    flagged = stored(dedup_by_key(flagged).join(train.select("txn_id"), "txn_id", "left_anti"), "flagged_transactions")
    return reasons.strongest_reasons(model, flagged, usual, COMPONENTS, k)


def fraud_reasons(spark: SparkSession, base_dir: str, k: int = 3) -> DataFrame:
    """Why transactions were flagged: up to ``k`` components each, the strongest first."""
    return explain_flagged(card_txn(spark, base_dir), k)


def synthetic_frauds(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """As many artificial frauds as the valid transactions lack for balanced classes."""
    return oversampling.synthetic_frauds(stored(valid_base(card_txn(spark, base_dir)), "valid_transactions"), k)


def compare_balanced_fits(train: DataFrame, test: DataFrame, family: str = "DT", params: dict | None = None) -> DataFrame:
    """Counts and rates on the same ``test`` rows of one classifier, fitted on ``train`` balanced in five ways.

    Both hold valid transactions, one per id.  'none' leaves the training rows
    as they are, 'undersample' drops rows of the larger class, 'oversample'
    repeats rows of the smaller one, 'weights' gives both classes the same
    total weight and 'synthetic' adds artificial frauds.  With one label in
    ``train``, every method always predicts it.
    """
    spark = train.sparkSession
    params = params or (FLAGSHIP_TREE if family == "DT" else {})
    counts = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    columns = ["txn_id", *COMPONENTS, "label"]
    if len(counts) < 2:
        always = F.lit(next(iter(counts), 0))
        sizes = dict.fromkeys(("none", "oversample", "weights", "synthetic"), (sum(counts.values()), counts.get(1, 0))) | {"undersample": (0, 0)}
        outcome = tuple(test.agg(*confusion_counts(F.col("label"), always)).first())
        results = [(method, *size, *outcome) for method, size in sizes.items()]
    else:
        rare = min(counts, key=counts.get)
        smaller, larger = (train.where(F.col("label") == c).select(columns) for c in (rare, 1 - rare))
        artificial = oversampling.synthetic_frauds(train).select((-F.col("synthetic_id")).alias("txn_id"), *COMPONENTS, F.lit(1).alias("label"))
        methods = {
            "none": train.select(columns), "undersample": undersample(train).select(columns),
            "oversample": larger.unionByName(oversampling.repeated(smaller, counts[1 - rare]).select(columns)),
            "weights": train.select(columns), "synthetic": train.select(columns).unionByName(artificial),
        }
        fitted = fit_scaler(train, COMPONENTS)
        stats = spark.createDataFrame([fitted.first()], fitted.schema)
        assembled = lambda rows: assemble_features(apply_scaler(rows, stats, COMPONENTS))
        half = sum(counts.values()) / 2
        weight = F.when(F.col("label") == 1, half / counts[1]).otherwise(half / counts[0])
        fits, sizes = [], []
        for method, rows in methods.items():
            rows = assembled(rows).withColumn("weight", weight)
            with cached(rows):
                sizes.append((method, *rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1)).first()))
                fits.append(models.fit(family, rows, params | ({"weightCol": "weight"} if method == "weights" else {})))
        results = [(*size, *outcome) for size, outcome in zip(sizes, models.count_outcomes(fits, assembled(test)))]
    table = spark.createDataFrame(results, "method string, train_n long, train_frauds long, tp long, fp long, fn long, tn long")
    return with_n(table).select("method", "train_n", "train_frauds", "n", "tp", "fp", "fn", "tn", *rate_columns())


def compare_balancing(spark: SparkSession, base_dir: str, family: str = "DT", params: dict | None = None) -> DataFrame:
    """Which way of balancing the rare class helps most, judged on the same untouched test rows."""
    valid = stored(valid_base(card_txn(spark, base_dir)), "valid_transactions")
    return compare_balanced_fits(valid.where(is_train()), valid.where(~is_train()), family, params)


FRAUD_CAMPAIGNS_SQL = """
WITH RECURSIVE
frauds AS (SELECT * FROM (SELECT DISTINCT txn_id, merchant_id, time, amount FROM card_txn WHERE label = 1)
           LEFT JOIN (SELECT DISTINCT txn_id, card_id FROM txn_card) USING (txn_id)),
links AS (SELECT a.txn_id AS a, b.txn_id AS b FROM frauds a JOIN frauds b
          ON abs(a.time - b.time) <= 3600 AND (a.merchant_id = b.merchant_id OR a.card_id = b.card_id)),
reached AS (SELECT txn_id AS a, txn_id AS b FROM frauds UNION SELECT r.a, l.b FROM reached r JOIN links l ON l.a = r.b),
member AS (SELECT a AS txn_id, MIN(b) AS campaign_id FROM reached GROUP BY a),
campaigns AS (SELECT campaign_id, COUNT(*) AS frauds, COUNT(DISTINCT card_id) AS cards, COUNT(DISTINCT merchant_id) AS merchants,
                     CAST(COALESCE(SUM(CAST(amount AS DECIMAL(18, 2))), 0) AS DOUBLE) AS amount
              FROM frauds JOIN member USING (txn_id) GROUP BY campaign_id)
SELECT txn_id, campaign_id, frauds, cards, merchants, amount FROM member JOIN campaigns USING (campaign_id)
"""
