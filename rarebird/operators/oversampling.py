"""Balancing by more rows of the rarer class: repeated ones, or artificial ones between them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.caching import stored
from rarebird.operators.neighbours import nearest_neighbours
from rarebird.operators.sampling import add_row_index
from rarebird.operators.scaling import apply_scaler, fit_scaler
from rarebird.sources.tables import COMPONENTS

#: Copies of a row that one task makes at once.
COPIES_A_TASK = 100_000


def repeated(rows: DataFrame, total: int, key: str = "txn_id") -> DataFrame:
    """``rows`` (unique ``key``) repeated as evenly as possible to ``total`` rows, numbered 1 .. total in ``copy``."""
    size = rows.count()
    numbered = add_row_index(rows, [key], id_col="_number", key=key)
    copies = F.floor((F.lit(total) - F.col("_number") + size) / size).cast("bigint")
    # a row with many copies is first cut into blocks of them, which spread over tasks
    blocks = numbered.withColumn("_copies", copies).where("_copies > 0").withColumn(
        "_begin", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1, F.lit(COPIES_A_TASK).cast("bigint"))))
    if total > COPIES_A_TASK:
        blocks = blocks.repartition("_number", "_begin")
    turn = F.explode(F.sequence("_begin", F.least(F.col("_begin") + COPIES_A_TASK, "_copies") - 1))
    return blocks.withColumn("_turn", turn).select(*rows.columns, (F.col("_number") + F.col("_turn") * size).alias("copy"))


def synthetic_frauds(valid: DataFrame, k: int = 5) -> DataFrame:
    """Artificial frauds, as many as balance the labels of ``valid``, each at random between a fraud and one of its ``k`` nearest.

    ``valid`` has one row per txn_id, without nulls.  Distances are over the
    components, min-max scaled over all of ``valid``.  Choices come from a
    hash of synthetic_id, so they are the same in every run.
    """
    values = [*COMPONENTS, "amount"]
    counts = {r["label"]: r["count"] for r in valid.groupBy("label").count().collect()}
    p, missing = counts.get(1, 0), counts.get(0, 0) - counts.get(1, 0)
    if p == 0 or missing <= 0:
        return valid.sparkSession.createDataFrame(
            [], "synthetic_id long, base_id long, neighbour_id long, weight double, " + ", ".join(f"{c} double" for c in values))
    frauds = stored(valid.where("label = 1").select("txn_id", *values), "frauds")
    scaled = apply_scaler(frauds, fit_scaler(valid, COMPONENTS), COMPONENTS)
    near = nearest_neighbours(scaled.select(F.col("txn_id").alias("id"), F.array(*COMPONENTS).alias("point")), k)
    others = frauds.select(F.col("txn_id").alias("neighbour"), F.array(*values).alias("values"))
    choices = near.join(others, "neighbour").groupBy(F.col("id").alias("txn_id")).agg(
        F.sort_array(F.collect_list(F.struct("place", "neighbour", "values"))).alias("choices"))
    alone = F.array(F.struct(F.lit(1).alias("place"), F.col("txn_id").alias("neighbour"), F.array(*values).alias("values")))
    bases = stored(frauds.join(choices, "txn_id", "left").withColumn("choices", F.coalesce("choices", alone)), "frauds_with_neighbours")

    random = lambda purpose: F.xxhash64(F.lit(purpose), "copy")
    chosen = F.element_at("choices", (F.pmod(random("neighbour"), F.size("choices")) + 1).cast("int"))
    rows = repeated(bases, missing).withColumns({
        "chosen": chosen, "weight": F.shiftrightunsigned(random("weight"), 11) / F.lit(float(1 << 53))})
    between = [(F.col(c) + F.col("weight") * (F.col("chosen.values")[i] - F.col(c))).alias(c) for i, c in enumerate(values)]
    return rows.select(F.col("copy").alias("synthetic_id"), F.col("txn_id").alias("base_id"), F.col("chosen.neighbour").alias("neighbour_id"),
                       "weight", *between)
