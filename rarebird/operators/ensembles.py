"""Majority votes over several models' predictions, keyed by transaction id.

Predictions arrive long: one row per (model, id).  Votes are strict
majorities with ties going to 0: a subset of k models votes fraud when more
than k/2 of its members predict 1.  Evaluating every subset packs each id's
votes into a bitmask, reduces the table to (label, mask) counts (at most
2 * 2**k rows) and votes each subset mask against those counts, so one scan
serves all 2**k - k - 1 ensembles.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarebird.functions.rates import confusion_counts, rate_columns

# Family codes in report order; ensemble names and member lists follow it.
MODEL_ORDER = ["DT", "RF", "GBT", "LR", "LSVC"]


def order_models(models) -> list[str]:
    """Known family codes in report order, then any others alphabetically."""
    models = set(models)
    known = [m for m in MODEL_ORDER if m in models]
    return known + sorted(models - set(known))


def present_models(df: DataFrame, model: str = "model") -> list[str]:
    """The model codes present in a prediction table (a handful of values)."""
    return order_models(r[0] for r in df.select(model).distinct().collect())


def per_model_predictions(df: DataFrame, model="model", key="txn_id", label="label",
                          prediction="prediction") -> DataFrame:
    """One row per (id, model): fraud if any distinct row says 1, plus label range and row counts."""
    return df.groupBy(key, model).agg(
        F.max((F.col(prediction) == 1.0).cast("int")).alias("pred"),
        F.min(label).alias("label_min"),
        F.max(label).alias("label_max"),
        F.count(F.lit(1)).alias("rows"),
    )


def align_predictions(df: DataFrame, models=MODEL_ORDER, model="model", key="txn_id", label="label",
                      prediction="prediction") -> DataFrame:
    """A wide row per (id, label) with one 0/1 column per model (1 if any row says fraud)."""
    models = list(models)
    wide = (
        df.select(key, label, model, prediction)
        .groupBy(key, label)
        .pivot(model, models)
        .agg(F.max((F.col(prediction) == 1.0).cast("int")))
    )
    return wide.select(key, label, *[F.col(m).cast("int").alias(m.lower()) for m in models])


def check_alignment(df: DataFrame, models, model="model", key="txn_id", label="label") -> DataFrame:
    """Ids whose predictions cannot be voted on: a model missing, a model repeated, or both labels.

    Counts raw rows, so exact copies also show as repeats.
    """
    models = list(models)
    per = df.groupBy(key, model).agg(
        F.count(F.lit(1)).alias("rows"), F.min(label).alias("lmin"), F.max(label).alias("lmax")
    )
    per_id = per.groupBy(key).agg(
        F.collect_set(model).alias("_present"),
        F.collect_set(F.when(F.col("rows") > 1, F.col(model))).alias("_repeated"),
        (F.min("lmin") != F.max("lmax")).alias("conflict"),
    )
    names = F.array(*[F.lit(m) for m in models])
    out = per_id.select(
        key,
        F.filter(names, lambda m: ~F.array_contains(F.col("_present"), m)).alias("missing"),
        F.filter(names, lambda m: F.array_contains(F.col("_repeated"), m)).alias("repeated"),
        F.coalesce(F.col("conflict"), F.lit(False)).alias("conflict"),
    )
    return out.where((F.size("missing") > 0) | (F.size("repeated") > 0) | F.col("conflict"))


def majority_vote(df: DataFrame, members, model="model", key="txn_id", label="label",
                  prediction="prediction") -> DataFrame:
    """Per id scored by any member: the agreed label (else null) and the strict-majority vote.

    The vote is null when a member has no row for the id.  Member order
    does not matter.
    """
    members = list(dict.fromkeys(members))
    k = len(members)
    per = per_model_predictions(df.where(F.col(model).isin(members)), model, key, label, prediction)
    agg = per.groupBy(key).agg(
        F.count(F.lit(1)).alias("_models"),
        F.sum("pred").alias("_frauds"),
        F.min("label_min").alias("_lmin"),
        F.max("label_max").alias("_lmax"),
    )
    return agg.select(
        key,
        F.when(F.col("_lmin") == F.col("_lmax"), F.col("_lmin")).cast("int").alias("label"),
        F.when(F.col("_models") == k, (F.col("_frauds") * 2 > k).cast("int")).alias("vote"),
    )


def subset_table(spark: SparkSession, models, min_size: int = 2) -> DataFrame:
    """Every subset of ``models`` with at least ``min_size`` members, as bitmasks (tiny)."""
    models = list(models)
    rows = []
    for size in range(min_size, len(models) + 1):
        for combo in combinations(range(len(models)), size):
            names = [models[i] for i in combo]
            mask = sum(1 << i for i in combo)
            rows.append((" ".join(names), names, size, mask))
    schema = T.StructType(
        [
            T.StructField("ensemble", T.StringType()),
            T.StructField("members", T.ArrayType(T.StringType())),
            T.StructField("size", T.IntegerType()),
            T.StructField("mask", T.LongType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def vote_patterns(df: DataFrame, models, model="model", key="txn_id", label="label",
                  prediction="prediction") -> DataFrame:
    """Counts per (label, fraud-vote bitmask) over ids every model scored with one label."""
    models = list(models)
    bit = F.create_map(*[x for i, m in enumerate(models) for x in (F.lit(m), F.lit(1 << i).cast("bigint"))])
    per = per_model_predictions(df.where(F.col(model).isin(models)), model, key, label, prediction)
    per_id = per.groupBy(key).agg(
        F.count(F.lit(1)).alias("_models"),
        F.sum(F.when(F.col("pred") == 1, bit[F.col(model)]).otherwise(F.lit(0).cast("bigint"))).alias("votes"),
        F.min("label_min").alias("_lmin"),
        F.max("label_max").alias("_lmax"),
    )
    usable = per_id.where((F.col("_models") == len(models)) & (F.col("_lmin") == F.col("_lmax")))
    return usable.groupBy(F.col("_lmin").alias("label"), "votes").agg(F.count(F.lit(1)).alias("ids"))


def ensemble_sweep(df: DataFrame, models, min_size: int = 2, model="model", key="txn_id",
                   label="label", prediction="prediction", rounded: bool = False) -> DataFrame:
    """Counts and the ten rates for every subset of at least ``min_size`` models.

    Only ids scored by every model, with a single label across their rows,
    are evaluated; without any such id every subset has counts of 0.  Votes
    are first reduced to one row per label and pattern of votes.
    """
    models = order_models(models)
    spark = df.sparkSession
    patterns = vote_patterns(df, models, model, key, label, prediction)
    subsets = subset_table(spark, models, min_size)
    voted = subsets.join(patterns, F.lit(True), "left").withColumn(
        "vote", (F.bit_count(F.col("votes").bitwiseAND(F.col("mask"))) * 2 > F.col("size")).cast("int")
    )
    counts = voted.groupBy("ensemble", "members", "size", "mask").agg(
        *confusion_counts(F.col("label"), F.col("vote"), F.col("ids"))
    )
    return counts.select(
        "ensemble", "members", "size",
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("n"),
        "tp", "fp", "fn", "tn", *rate_columns(rounded=rounded),
    )


def pairwise_agreement(df: DataFrame, models, model="model", key="txn_id", label="label",
                       prediction="prediction") -> DataFrame:
    """Per model pair: ids with exactly one distinct row from each, agreements and joint frauds."""
    models = order_models(models)
    bit = F.create_map(*[x for i, m in enumerate(models) for x in (F.lit(m), F.lit(1 << i).cast("bigint"))])
    distinct_rows = df.select(model, key, label, prediction).distinct()
    per = distinct_rows.groupBy(key, model).agg(
        F.count(F.lit(1)).alias("rows"), F.max((F.col(prediction) == 1.0).cast("int")).alias("pred")
    )
    single = per.where(F.col("rows") == 1)
    per_id = single.groupBy(key).agg(
        F.sum(bit[F.col(model)]).alias("present"),
        F.sum(F.when(F.col("pred") == 1, bit[F.col(model)]).otherwise(F.lit(0).cast("bigint"))).alias("fraud"),
    )
    patterns = per_id.groupBy("present", "fraud").agg(F.count(F.lit(1)).alias("ids"))
    pairs = [(a, b, (1 << i), (1 << j)) for (i, a), (j, b) in combinations(list(enumerate(models)), 2)]
    pair_df = df.sparkSession.createDataFrame(pairs, "model_a string, model_b string, bit_a bigint, bit_b bigint")
    joined = patterns.join(F.broadcast(pair_df), how="cross")
    both = ((F.col("present").bitwiseAND(F.col("bit_a")) != 0) & (F.col("present").bitwiseAND(F.col("bit_b")) != 0))
    fa = F.col("fraud").bitwiseAND(F.col("bit_a")) != 0
    fb = F.col("fraud").bitwiseAND(F.col("bit_b")) != 0
    zero = F.lit(0).cast("bigint")
    agg = joined.groupBy("model_a", "model_b").agg(
        F.sum(F.when(both, F.col("ids")).otherwise(zero)).cast("bigint").alias("common"),
        F.sum(F.when(both & (fa == fb), F.col("ids")).otherwise(zero)).cast("bigint").alias("agree"),
        F.sum(F.when(both & fa & fb, F.col("ids")).otherwise(zero)).cast("bigint").alias("both_fraud"),
    )
    return agg.select(
        "model_a", "model_b", "common", "agree", "both_fraud",
        F.when(F.col("common") > 0, F.col("agree").cast("double") / F.col("common").cast("double")).alias("agreement"),
    )


def agreement_by_band(df: DataFrame, amounts: DataFrame, starts=(0, 10, 100, 1000, 10_000), key: str = "txn_id") -> DataFrame:
    """``pairwise_agreement`` by the amount of the transactions, and which model is right where two differ.

    A transaction belongs to the band with the greatest start not above its
    amount, or to the first one; the band is null without a known amount.
    ``amounts`` has one row per id.  Transactions are reduced to counts per
    band and pattern of rows before models are paired.
    """
    models = present_models(df)
    bit = F.create_map(*[x for i, m in enumerate(models) for x in (F.lit(m), F.lit(1 << i).cast("bigint"))])
    bits = lambda says: F.sum(F.when(says, bit[F.col("model")]).otherwise(F.lit(0).cast("bigint")))
    single = df.select("model", key, "label", "prediction").distinct().groupBy(key, "model").agg(
        F.count(F.lit(1)).alias("rows"), F.max("label").alias("label"), F.max("prediction").alias("prediction")).where("rows = 1")
    per_id = single.groupBy(key).agg(bits(F.lit(True)).alias("present"), bits(F.col("prediction") == 1).alias("fraud"),
                                     bits(F.col("label") == 1).alias("truth"))
    first, *others = sorted(starts)
    band = F.when(F.col("amount").isNotNull(), F.greatest(F.lit(first), *[F.when(F.col("amount") >= s, F.lit(s)) for s in others]))
    patterns = per_id.join(amounts.select(key, "amount"), key, "left").groupBy(band.cast("int").alias("amount_from"), "present", "fraud", "truth").agg(
        F.count(F.lit(1)).alias("ids"))
    pairs = F.inline(F.array(*[F.struct(F.lit(a).alias("model_a"), F.lit(b).alias("model_b"), F.lit(i).alias("a"), F.lit(j).alias("b"))
                               for (i, a), (j, b) in combinations(list(enumerate(models)), 2)]))
    of = lambda column, model: F.col(column).bitwiseAND(F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(model))) != 0
    agree = of("fraud", "a") == of("fraud", "b")
    right = lambda model: ~agree & (of("truth", "a") == of("truth", "b")) & (of("fraud", model) == of("truth", model))
    count = lambda cond: F.sum(F.when(cond, F.col("ids")).otherwise(F.lit(0).cast("bigint")))
    return (
        patterns.select("*", pairs).where(of("present", "a") & of("present", "b")).groupBy("model_a", "model_b", "amount_from")
        .agg(F.sum("ids").alias("common"), count(agree).alias("agree"), count(right("a")).alias("a_right"), count(right("b")).alias("b_right"))
        .select("model_a", "model_b", "amount_from", "common", "agree", (F.col("agree") / F.col("common")).alias("agreement"), "a_right", "b_right")
    )
