"""Choice of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for testing: CRC-32 of its id as text divisible by 5 (about a fifth; false for null)."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def training_sample(docs: DataFrame, label: str, per_label: int, mean_length: int = 20_000,
                    labels: DataFrame | None = None) -> list[tuple[str, object]]:
    """(text, label) of at most about ``per_label`` documents of each label value, none held out.

    The choice is by a hash of the doc_id, so it is the same in every run.
    Where texts are longer than ``mean_length`` characters on average, fewer are
    chosen, so that a label's sample stays at about ``per_label * mean_length``.
    Labels are few; the sample is the only text that reaches the caller.
    ``labels`` has doc_id and the label, one row for each doc_id, where ``docs``
    has no such column; only ids and lengths are joined with it, never all texts.
    """
    rows = docs.filter(F.col("text").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    known = rows.withColumn("_length", F.length("text"))
    if labels is not None:
        known = known.select("doc_id", "_length").join(labels.select("doc_id", label), "doc_id")
    known = known.filter(F.col(label).isNotNull())
    sizes = known.groupBy(label).agg(F.count(F.lit(1)).alias("texts"), F.sum("_length").alias("characters"))
    counts = {r[label]: max(r["texts"], r["characters"] / mean_length) for r in sizes.collect()}
    if not counts:
        return []
    chance = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
    wanted = F.create_map(*[F.lit(x) for k, n in sorted(counts.items()) for x in (k, min(1.0, per_label / n))])
    chosen = known.filter(chance < wanted[F.col(label)])
    if labels is not None:
        chosen = rows.select("doc_id", "text").join(F.broadcast(chosen.select("doc_id", label).distinct()), "doc_id")
    return [(r["text"], r[label]) for r in sorted(chosen.select("text", label, "doc_id").collect(), key=lambda r: (r["doc_id"], r["text"]))]
