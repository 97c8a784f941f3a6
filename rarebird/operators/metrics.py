"""Confusion counts, rates and ROC areas for any number of models in one pass.

Every operator takes grouping columns (``by``), so the predictions of many
models are evaluated together with one partial + final aggregation.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarebird.functions.rates import confusion_counts, rate_columns
from rarebird.functions.rounding import r4
from rarebird.operators.ordered import quantile_buckets, running_sums
from rarebird.operators.caching import checkpointed

#: Groups whose bucket edges (some kilobytes each) are broadcast; more of them are joined by a shuffle.
MAX_BROADCAST_GROUPS = 2000


def dedup_predictions(df: DataFrame, model: str = "model", key: str = "txn_id",
                      label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Prediction rows with copies of a (model, id, label, prediction) row counted once."""
    return df.select(model, key, label, prediction).distinct()


def confusion_matrix(df: DataFrame, by=("model",), label: str = "label", prediction: str = "prediction",
                     weight: str | None = None) -> DataFrame:
    """n, tp, fp, fn, tn per group; empty cells are 0."""
    w = F.col(weight) if weight else None
    counts = df.groupBy(*by).agg(*confusion_counts(F.col(label), F.col(prediction), w))
    return counts.select(
        *by,
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).cast("bigint").alias("n"),
        "tp", "fp", "fn", "tn",
    )


def evaluate(df: DataFrame, by=("model",), label: str = "label", prediction: str = "prediction",
             rounded: bool = True, weight: str | None = None) -> DataFrame:
    """Counts plus the ten rates per group, r4-rounded as reports print them."""
    cm = confusion_matrix(df, by, label, prediction, weight)
    return cm.select(*by, "n", "tp", "fp", "fn", "tn", *rate_columns(rounded=rounded))


def rates_from_counts(counts: DataFrame, keys, rounded: bool = False) -> DataFrame:
    """Add the ten rates to a table that already has tp, fp, fn, tn."""
    return counts.select(*keys, "n", "tp", "fp", "fn", "tn", *rate_columns(rounded=rounded))


def reference_named(counts: DataFrame, keys) -> DataFrame:
    """The six figures under the legacy report's names, all r4-rounded.

    Those reports swapped FP and FN for single models, so their
    "sensitivity" is precision, "fallout" the false omission rate,
    "specificity" the negative predictive value and "miss rate" the false
    discovery rate; their AUC is balanced accuracy.
    """
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))

    def ratio(a, b):
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    n = tp + fp + fn + tn
    auc = F.when(((tp + fn) > 0) & ((tn + fp) > 0), (ratio(tp, tp + fn) + ratio(tn, tn + fp)) / F.lit(2.0))
    return counts.select(
        *keys,
        r4(ratio(tp, tp + fp)).alias("sensitivity_ref"),
        r4(ratio(fn, fn + tn)).alias("fallout_ref"),
        r4(ratio(tn, tn + fn)).alias("specificity_ref"),
        r4(ratio(fp, tp + fp)).alias("miss_rate_ref"),
        r4(F.try_divide((fp + fn).cast("double"), n.cast("double"))).alias("test_error_ref"),
        r4(auc).alias("auc_ref"),
    )


def score_histogram(df: DataFrame, by, label: str = "label", score: str = "score") -> DataFrame:
    """Positive and negative counts per (group, distinct score); null scores dropped."""
    return (
        df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(*by, score)
        .agg(
            F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("bigint").alias("pos"),
            F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("bigint").alias("neg"),
        )
    )


def score_auc(df: DataFrame, by=("model",), label: str = "label", score: str = "score",
              num_buckets: int | None = None) -> DataFrame:
    """Exact ROC area of scores per group: P(score of a positive > a negative), ties half.

    Rows are first reduced to one row per distinct score (``score_histogram``);
    ``auc_from_histogram`` does the rest.
    """
    by = list(by)
    return auc_from_histogram(checkpointed(score_histogram(df, by, label, score)), by, score, num_buckets)


def auc_from_histogram(hist: DataFrame, by=("model",), score: str = "score",
                       num_buckets: int | None = None) -> DataFrame:
    """Exact ROC area per group from (group, score, pos, neg) rows, one per distinct score.

    Each positive needs the count of negatives with a lower score: running
    sums over quantile buckets of the score give it without a single-task
    sort.  The histogram is read several times (count, quantiles, totals,
    sums), so a caller whose histogram is costly to recompute checkpoints it
    first.
    """
    by = list(by)
    bucketed = quantile_buckets(hist, score, num_buckets)
    ranked = running_sums(bucketed, by, [score], ["neg"])
    return (
        ranked.groupBy(*by)
        .agg(
            F.sum("pos").cast("bigint").alias("positives"),
            F.sum("neg").cast("bigint").alias("negatives"),
            F.sum(F.col("pos").cast("double") * (F.col("before_neg").cast("double") + F.col("neg") / F.lit(2.0))).alias("_wins"),
        )
        .select(
            *by, "positives", "negatives",
            F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
                   ).alias("score_auc"),
        )
    )


def approx_score_auc(df: DataFrame, by=("model",), label: str = "label", score: str = "score",
                     max_error: float = 0.01) -> DataFrame:
    """ROC area per group from a small score histogram, within ``max_error`` of the exact area.

    Only pairs of a positive and a negative in one bucket are uncertain, and
    they count half.  The bucket edges are quantiles of each group's own
    negatives, and a score equal to an edge has a bucket of its own, so heavy
    ties are counted exactly and the other buckets hold too few of a group's
    negatives to move its area further, however rare the positives are.
    """
    by = list(by)
    depth = max(1, math.ceil(math.log2(1 / max_error)))
    edges = 2**depth - 1
    s = F.col(score).cast("double")
    rows = df.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).select(
        *[F.col(c).alias(f"_by{i}") for i, c in enumerate(by)], F.col(label).alias("_label"), s.alias("_score")
    )
    keys = [f"_by{i}" for i in range(len(by))]
    quantiles = F.percentile_approx(
        F.when(F.col("_label") == 0, F.col("_score")), [i / (edges + 1) for i in range(1, edges + 1)], 8 * (edges + 1)
    )
    cuts = checkpointed(
        rows.groupBy(*[F.col(k).alias(f"{k}_") for k in keys]).agg(quantiles.alias("_edges"))
    )
    if cuts.count() <= MAX_BROADCAST_GROUPS:
        cuts = F.broadcast(cuts)
    same_group = reduce(lambda a, k: a & F.col(k).eqNullSafe(F.col(f"{k}_")), keys, F.lit(True))
    # binary search for the number of edges below the score
    below = F.aggregate(
        F.array(*[F.lit(2**i) for i in reversed(range(depth))]), F.lit(0),
        lambda found, step: found + F.when(F.get("_edges", found + step - 1) < F.col("_score"), step).otherwise(0),
    )
    hist = (
        rows.join(cuts, same_group, "left").withColumn("_below", below)
        .groupBy(*keys, "_below", F.coalesce(F.get("_edges", F.col("_below")) != F.col("_score"), F.lit(True)).alias("_inside"))
        .agg(F.count_if(F.col("_label") == 1).alias("pos"), F.count_if(F.col("_label") == 0).alias("neg"))
    )
    # the scores strictly between two edges come before the upper edge itself
    w = Window.partitionBy(*keys).orderBy("_below", F.col("_inside").desc()).rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("pos").cast("double") * (F.coalesce(F.sum("neg").over(w), F.lit(0)).cast("double") + F.col("neg") / F.lit(2.0))
    return (
        hist.withColumn("_wins", wins).groupBy(*keys)
        .agg(F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"), F.sum("_wins").alias("_wins"))
        .select(
            *[F.col(k).alias(c) for k, c in zip(keys, by)], "positives", "negatives",
            F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                   F.col("_wins") / (F.col("positives").cast("double") * F.col("negatives").cast("double"))
                   ).alias("score_auc"),
        )
    )


def roc_curve(df: DataFrame, by=("model",), label: str = "label", score: str = "score",
              num_buckets: int | None = None) -> DataFrame:
    """One ROC point per group and distinct score t: shares of positives and negatives scoring >= t."""
    by = list(by)
    hist = checkpointed(score_histogram(df, by, label, score))
    bucketed = quantile_buckets(hist, score, num_buckets)
    ranked = running_sums(bucketed, by, [score], ["pos", "neg"])
    # Totals per group come from a small aggregate joined back, not a group-wide window.
    group_totals = hist.groupBy(*by).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    out = ranked.join(group_totals, on=by, how="inner") if by else ranked.crossJoin(group_totals)
    return out.select(
        *by,
        F.col(score).alias("threshold"),
        F.when(F.col("_P") > 0, (F.col("_P") - F.col("before_pos")).cast("double") / F.col("_P").cast("double")).alias("tpr"),
        F.when(F.col("_N") > 0, (F.col("_N") - F.col("before_neg")).cast("double") / F.col("_N").cast("double")).alias("fpr"),
    )


def threshold_confusion(df: DataFrame, thresholds, by=("model",), label: str = "label",
                        score: str = "score", rounded: bool = True) -> DataFrame:
    """Confusion counts and the ten rates per group at each threshold t (fraud when score >= t).

    One pass over the rows: each row's bin is the number of thresholds at or
    below its score, and rows reduce to (group, label, bin) counts, at most
    groups x 2 x (thresholds + 1) rows.  Counts at the j-th threshold are
    sums over that small table's bins >= j, so the rows are never multiplied
    by the number of thresholds.  Rows without a score or a 0/1 label are
    left out.
    """
    by = list(by)
    ts = sorted({float(t) for t in thresholds})
    if not ts:
        raise ValueError("at least one threshold is needed")
    s = F.col(score)
    bin_of = reduce(lambda acc, t: acc + (s >= F.lit(t)).cast("int"), ts[1:], (s >= F.lit(ts[0])).cast("int"))
    hist = (
        df.where(s.isNotNull() & F.col(label).isin(0, 1))
        .groupBy(*by, F.col(label).alias("_label"), bin_of.alias("_bin"))
        .agg(F.count(F.lit(1)).cast("bigint").alias("_c"))
    )
    per_threshold = hist.select("*", F.explode(F.sequence(F.lit(1), F.lit(len(ts)))).alias("_j"))
    above = F.col("_bin") >= F.col("_j")

    def cell(positive: bool, flagged):
        return F.sum(F.when((F.col("_label") == int(positive)) & flagged, F.col("_c")).otherwise(0)).cast("bigint")

    counts = per_threshold.groupBy(*by, "_j").agg(
        cell(True, above).alias("tp"), cell(False, above).alias("fp"),
        cell(True, ~above).alias("fn"), cell(False, ~above).alias("tn"),
    )
    values = F.array(*[F.lit(t) for t in ts])
    cells = counts.select(
        *by,
        F.element_at(values, F.col("_j")).alias("threshold"),
        (F.col("tp") + F.col("fp") + F.col("fn") + F.col("tn")).alias("n"),
        "tp", "fp", "fn", "tn",
    )
    return cells.select(*cells.columns, *rate_columns(rounded=rounded, n="n"))


def calibration_bins(df: DataFrame, bins: int = 10, by=("model",), label: str = "label",
                     score: str = "score") -> DataFrame:
    """Per group and equal-width score bin: rows, frauds, observed fraud share and mean score.

    Bin k (0-based) holds scores in [k / bins, (k + 1) / bins), with a score
    of 1 in the last bin; scores outside [0, 1] are clamped to the end bins.
    A well-calibrated model's fraud share is close to its mean score in every
    bin.  One aggregation with map-side combining; rows without a score or a
    0/1 label are left out.
    """
    by = list(by)
    s = F.col(score)
    k = F.least(F.greatest(F.floor(s * F.lit(bins)), F.lit(0)), F.lit(bins - 1)).cast("int")
    return (
        df.where(s.isNotNull() & F.col(label).isin(0, 1))
        .groupBy(*by, k.alias("bin"))
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("rows"),
            F.sum(F.col(label)).cast("bigint").alias("frauds"),
            F.avg(s).alias("mean_score"),
        )
        .select(
            *by, "bin",
            (F.col("bin") / F.lit(float(bins))).alias("bin_low"),
            ((F.col("bin") + 1) / F.lit(float(bins))).alias("bin_high"),
            "rows", "frauds",
            (F.col("frauds") / F.col("rows")).alias("fraud_share"),
            "mean_score",
        )
    )


def amount_outcomes(predictions: DataFrame, amounts: DataFrame, by=("model",), key: str = "txn_id",
                    label: str = "label", prediction: str = "prediction", amount: str = "amount") -> DataFrame:
    """Per group: frauds caught and missed, by count and by amount, and false alarms.

    ``amounts`` holds one row per key.  Predictions are joined to it on the
    key (a shuffle join; only the key and amount columns of the amounts table
    travel) and reduced in one aggregation with map-side combining.  Amounts
    are summed as whole cents, so totals are exact in any summation order; a
    row without a known amount adds nothing to the amount totals.  Rows
    without a 0/1 label are left out.
    """
    by = list(by)
    joined = predictions.where(F.col(label).isin(0, 1)).join(amounts.select(key, amount), on=key, how="left")
    fraud = F.col(label) == 1
    flagged = F.col(prediction) == 1
    cents = F.round(F.col(amount) * F.lit(100)).cast("bigint")

    def count_of(cond):
        return F.count_if(cond).cast("bigint")

    def cents_of(cond):
        return F.coalesce(F.sum(F.when(cond, cents)), F.lit(0)).cast("bigint")

    agg = joined.groupBy(*by).agg(
        count_of(fraud).alias("frauds"),
        count_of(fraud & flagged).alias("caught"),
        count_of(fraud & ~flagged).alias("missed"),
        count_of(~fraud & flagged).alias("false_alarms"),
        cents_of(fraud).alias("_fraud_c"),
        cents_of(fraud & flagged).alias("_caught_c"),
        cents_of(fraud & ~flagged).alias("_missed_c"),
        cents_of(~fraud & flagged).alias("_false_alarm_c"),
    )

    def money(c, name):
        return (F.col(c).cast("double") / F.lit(100.0)).alias(name)

    return agg.select(
        *by, "frauds", "caught", "missed", "false_alarms",
        money("_fraud_c", "fraud_amount"), money("_caught_c", "caught_amount"),
        money("_missed_c", "missed_amount"), money("_false_alarm_c", "false_alarm_amount"),
        F.when(F.col("_fraud_c") > 0, F.col("_caught_c").cast("double") / F.col("_fraud_c").cast("double"))
        .alias("caught_amount_share"),
    )


def error_counts(df: DataFrame, by, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per group: scored rows, frauds caught and missed, false alarms, recall and false-alarm rate.

    One aggregation with map-side combining, so a group holding a large
    share of the rows (a hot merchant) is reduced inside each task before
    the shuffle.  Rows without a 0/1 label are left out; recall is null
    for a group without frauds, the false-alarm rate for one without
    genuine rows.
    """
    by = list(by)
    fraud = F.col(label) == 1
    flagged = F.col(prediction) == 1
    counts = df.where(F.col(label).isin(0, 1)).groupBy(*by).agg(
        F.count(F.lit(1)).cast("bigint").alias("scored"),
        F.count_if(fraud).cast("bigint").alias("frauds"),
        F.count_if(fraud & flagged).cast("bigint").alias("caught"),
        F.count_if(fraud & ~flagged).cast("bigint").alias("missed"),
        F.count_if(~fraud & flagged).cast("bigint").alias("false_alarms"),
    )
    genuine = F.col("scored") - F.col("frauds")
    return counts.select(
        *by, "scored", "frauds", "caught", "missed", "false_alarms",
        F.when(F.col("frauds") > 0, F.col("caught") / F.col("frauds")).alias("recall"),
        F.when(genuine > 0, F.col("false_alarms") / genuine).alias("false_alarm_rate"),
    )


def cost_optimal_threshold(scored: DataFrame, amounts: DataFrame, alarm_cost_cents: int = 500, by=("model",),
                           key: str = "txn_id", label: str = "label", score: str = "score",
                           amount: str = "amount") -> DataFrame:
    """Per group, the score threshold t (flag when score >= t) with the lowest money cost.

    Cost is the amount of the frauds left unflagged plus ``alarm_cost_cents``
    per genuine transaction flagged, in whole cents, so costs and their ties
    are exact; candidates are the group's distinct scores and ties go to the
    higher threshold (fewer alarms).  Scored rows are joined to one amount
    per key, reduced to one row per (group, score), and the running sums
    below each score come from quantile buckets, not one sorted task; the
    minimum is an aggregation.  Rows without a score or a 0/1 label are left
    out; a missing amount counts as 0.
    """
    by = list(by)
    rows = scored.where(F.col(score).isNotNull() & F.col(label).isin(0, 1)).join(
        amounts.select(key, amount), on=key, how="left")
    cents = F.coalesce(F.round(F.col(amount) * F.lit(100)).cast("bigint"), F.lit(0).cast("bigint"))
    hist = rows.groupBy(*by, score).agg(
        F.sum(F.when(F.col(label) == 1, cents).otherwise(0)).cast("bigint").alias("fraud_cents"),
        F.count_if(F.col(label) == 0).cast("bigint").alias("genuine"),
    )
    hist = checkpointed(hist)
    ranked = running_sums(quantile_buckets(hist, score), by, [score], ["fraud_cents", "genuine"])
    totals = hist.groupBy(*by).agg(F.sum("fraud_cents").alias("_fc"), F.sum("genuine").alias("_g"))
    joined = ranked.join(totals, on=by, how="inner") if by else ranked.crossJoin(totals)
    alarms = F.col("_g") - F.col("before_genuine")
    cost = F.col("before_fraud_cents") + F.lit(alarm_cost_cents) * alarms
    candidates = joined.select(*by, F.col(score).alias("threshold"), F.col("before_fraud_cents").alias("missed_c"),
                               (F.col("_fc") - F.col("before_fraud_cents")).alias("caught_c"),
                               alarms.alias("false_alarms"), cost.alias("cost_c"))
    best = candidates.groupBy(*by).agg(
        F.min_by(F.struct("threshold", "missed_c", "caught_c", "false_alarms", "cost_c"),
                 F.struct(F.col("cost_c"), -F.col("threshold"))).alias("_b"))
    return best.select(
        *by, F.col("_b.threshold").alias("threshold"),
        (F.col("_b.cost_c") / F.lit(100.0)).alias("cost"),
        (F.col("_b.missed_c") / F.lit(100.0)).alias("missed_amount"),
        (F.col("_b.caught_c") / F.lit(100.0)).alias("caught_amount"),
        F.col("_b.false_alarms").cast("bigint").alias("false_alarms"),
    )
