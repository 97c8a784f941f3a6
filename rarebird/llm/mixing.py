"""Mixing sources to target weights by weighted fair queueing.

Each source gets a target number of words.  Its documents, in shuffled order,
finish at the virtual time (words of the source so far) / (target), and the mix
takes documents in order of that time until the total budget is used: at every
moment each source has had its share.  A source whose target exceeds its size
goes round again, at most ``max_repeats`` times in all.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebird.llm.columns import keeps_extra_columns
from rarebird.llm.staging import written
from rarebird.llm.words import WORD_PATTERN

RESULT = ["size", "source_size", "target", "copies", "taken"]
#: Documents that share one window partition, on average.
GROUP = 4096


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], share: float, max_repeats: int) -> DataFrame:
    """(source, source_size, target) from one row per source.

    Sources in code point order, null last, take the weights in turn.  Targets
    are ``weight * level`` but at most ``max_repeats`` times the source's size;
    the level is the one at which all targets add up to ``share`` of all words.
    Works on one row per source, never on documents.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    table = F.array(*[F.lit(float(w)) for w in weights])
    ranked = (
        sizes.withColumn("weight", F.element_at(table, ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")))
        .withColumn("budget", share * F.sum("source_size").over(everything))
        .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    # in order of the level at which a source is full, the first one that the
    # remaining budget cannot fill fixes the level for itself and all after it
    ahead = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    level = (
        F.col("budget") - F.coalesce(F.sum("cap").over(ahead.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ) / F.sum("weight").over(ahead.rowsBetween(0, Window.unboundedFollowing))
    return (
        ranked.withColumn("level", level).withColumn("turn", F.row_number().over(ahead))
        .withColumn("level", F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("turn", "level"))).over(everything)["level"])
        .select("source", "source_size", F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"))
    )


@keeps_extra_columns
def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, max_repeats: int = 2, seed: int = 0
) -> DataFrame:
    """``docs`` (doc_id, source, text and any other columns) with what the mix takes of each.

    Adds size (words), source_size, target (of its source, in words), copies
    (times taken, 0 to ``max_repeats``) and taken (size * copies); input columns
    of these names are replaced.  A null source is a source of its own.  Null
    and empty texts have size 0 and are not taken.  Rows that agree in doc_id
    and text are interchangeable; the order is a hash of both, so reruns agree.
    An empty table gives an empty result.
    """
    docs = docs.drop(*RESULT)
    kept = docs.columns
    groups = max(1, 2 ** math.ceil(math.log2(max(1, docs.count()) / GROUP)))
    rows = docs.withColumns({
        "size": word_count(F.col("text")),
        "_order": F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"), "text"),
    }).withColumn("_group", F.pmod("_order", F.lit(groups)))

    group_sizes = written(rows.groupBy("source", "_group").agg(F.sum("size").alias("_words")), "mix-groups")
    targets = written(
        source_targets(group_sizes.groupBy("source").agg(F.sum("_words").alias("source_size")), weights, share, max_repeats),
        "mix-targets",
    )
    before = Window.partitionBy("source").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        group_sizes.withColumn("_before", F.coalesce(F.sum("_words").over(before), F.lit(0)))
        .join(targets.withColumnRenamed("source", "_s"), F.col("source").eqNullSafe(F.col("_s")))
        .select(F.col("source").alias("_s"), F.col("_group").alias("_g"), "_before", "source_size", "target")
    )
    inside = Window.partitionBy("source", "_group").orderBy("_order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    queued = (
        rows.withColumn("_sofar", F.sum("size").over(inside))
        .join(written(offsets, "mix-offsets"), F.col("source").eqNullSafe(F.col("_s")) & (F.col("_group") == F.col("_g")))
        .withColumn("_sofar", F.col("_sofar") + F.col("_before"))
    )

    # One row per document and round, in order of finish time: all slots before
    # the one in which the budget runs out are taken whole, that slot in order.
    def finish(turn: Column) -> Column:
        return F.try_divide((F.col("_sofar") + turn * F.col("source_size")).cast("double"), F.col("target"))

    slots = groups * 4
    slim = queued.filter("size > 0").select("doc_id", "_order", "size", "_sofar", "source_size", "target")
    turns = (
        written(slim, "mix-queue")
        .withColumn("_turn", F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1))))
        .withColumn("_finish", finish(F.col("_turn")))
        .withColumn("_slot", F.floor(F.col("_finish") * slots))
        .select("doc_id", "_order", "size", "_turn", "_finish", "_slot")
    )
    per_slot = written(turns.groupBy("_slot").agg(F.sum("size").alias("_words")), "mix-slots")
    running = F.sum("_words").over(Window.orderBy("_slot"))
    budget = share * (per_slot.agg(F.sum("_words")).first()[0] or 0) / max_repeats
    edge = (
        per_slot.select("_slot", "_words", running.alias("_total"))
        .filter(F.col("_total") > budget).orderBy("_slot").limit(1).collect()
    )
    if edge:
        slot, left = edge[0]["_slot"], budget - (edge[0]["_total"] - edge[0]["_words"])
        taken_here = F.sum("size").over(Window.orderBy("_finish", "_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
        last = (
            turns.filter(F.col("_slot") == slot).withColumn("_used", taken_here)
            .filter(F.col("_used") <= left).agg(F.max(F.struct("_finish", "_order", "doc_id"))).first()[0]
        )
        limit = (last["_finish"], last["_order"]) if last else (slot / slots, None)
    else:
        limit = (math.inf, None)

    def within(turn: int) -> Column:
        time = finish(F.lit(turn))
        if limit[1] is None:
            return time < limit[0]
        return (time < limit[0]) | ((time == limit[0]) & (F.col("_order") <= limit[1]))

    copies = sum((F.when(within(k), 1).otherwise(0) for k in range(max_repeats)), F.lit(0))
    return (
        queued.withColumn("copies", F.when(F.col("size") > 0, copies).otherwise(0))
        .withColumn("taken", F.col("size") * F.col("copies"))
        .select(*kept, *RESULT)
    )
