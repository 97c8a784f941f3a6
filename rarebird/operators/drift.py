"""How far distributions have moved since a baseline, exactly and without labels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.operators.caching import checkpointed
from rarebird.operators.ordered import quantile_buckets, running_sums


def distribution_distances(df: DataFrame, columns, period: str = "period") -> DataFrame:
    """(component, period, baseline_rows, rows, ks) for each of ``columns`` and each period after the first.

    ks is the two-sample Kolmogorov-Smirnov distance between the column's
    values in the first period and in that one: the greatest difference, over
    all x, between their shares of values <= x.  It is null when either has no
    value; nulls are left out, and ``rows`` count the others.

    All columns and periods are compared together: one aggregation counts each
    distinct value per period, and running sums over buckets of values, none of
    them sorted in a single task, give the shares.
    """
    periods = sorted(r[0] for r in df.where(F.col(period).isNotNull()).select(period).distinct().collect())
    if len(periods) < 2:
        return df.sparkSession.createDataFrame([], f"component string, {period} int, baseline_rows bigint, rows bigint, ks double")
    values = F.inline(F.array(*[F.struct(F.lit(c).alias("component"), F.col(c).cast("double").alias("value")) for c in columns]))
    counts = [f"n{k}" for k in range(len(periods))]
    per_value = checkpointed(
        df.select(F.col(period).alias("_period"), values).where("value is not null").groupBy("component", "value")
        .agg(*[F.count_if(F.col("_period") == p).alias(n) for p, n in zip(periods, counts)])
    )
    totals = per_value.groupBy("component").agg(*[F.sum(n).alias(f"all_{n}") for n in counts])
    upto = running_sums(quantile_buckets(per_value, "value"), ["component"], ["value"], counts, inclusive=True, prefix="upto_")
    share = lambda n: F.try_divide(F.col(f"upto_{n}"), F.col(f"all_{n}"))
    first, *later = counts
    distances = upto.join(F.broadcast(totals), "component").groupBy("component").agg(
        *[F.max(F.abs(share(first) - share(n))).alias(f"ks_{n}") for n in later])
    # a column without any value has no counts, but a row for every period all the same
    every = df.sparkSession.createDataFrame([(c,) for c in columns], "component string")
    found = every.join(totals, "component", "left").join(distances, "component", "left")
    rows = F.inline(F.array(*[
        F.struct(F.lit(p).cast("int").alias(period), F.coalesce(F.col(f"all_{first}"), F.lit(0)).alias("baseline_rows"),
                 F.coalesce(F.col(f"all_{n}"), F.lit(0)).alias("rows"), F.col(f"ks_{n}").alias("ks"))
        for p, n in zip(periods[1:], later)
    ]))
    return found.select("component", rows)
