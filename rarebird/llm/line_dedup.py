"""Removal of lines that a site repeats over its pages, such as menus and notices.

A line is boilerplate on a site when the pages of the site that contain it,
divided by all pages of the site, exceed a ratio.  The same line may stay on
another site where it is rare.  Copies of a page count as one page: their lines
come from copying the page, and taking them out would leave no copy whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebird.llm.columns import keeps_extra_columns
from rarebird.llm.staging import written

RESULT = ["n_lines", "n_dropped"]


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(docs: DataFrame, site: str, max_ratio: float, min_pages: int) -> DataFrame:
    """(_site, _lines): per site the hashes of its boilerplate lines.

    A site has at most (mean distinct lines of a page) / ``max_ratio`` of them,
    whatever its size, so the lists stay short.
    """
    per_page = docs.select(
        F.col(site).alias("_site"),
        F.xxhash64("text").alias("_page"),
        F.array_distinct(F.transform(F.split("text", "\n"), _key)).alias("_keys"),
    ).dropDuplicates(["_site", "_page"])
    # one row of a null key per page counts the pages in the same aggregation
    counts = (
        per_page.select("_site", F.explode(F.concat(F.array(F.lit(None).cast("long")), F.coalesce("_keys", F.array().cast("array<long>")))).alias("_key"))
        .groupBy("_site", "_key").agg(F.count("*").alias("_pages"))
        .filter(F.col("_key").isNull() | (F.col("_pages") >= min_pages))
    )
    counts = written(counts, "line-counts")
    totals = counts.filter("_key is null").select(F.col("_site").alias("_s"), F.col("_pages").alias("_all"))
    return (
        counts.filter(F.col("_key").isNotNull() & (F.col("_key") != F.xxhash64(F.lit(""))))
        .join(totals, F.col("_site").eqNullSafe(F.col("_s")))
        .filter(F.col("_pages") > max_ratio * F.col("_all"))
        .groupBy("_site").agg(F.collect_list("_key").alias("_lines"))
    )


@keeps_extra_columns
def drop_boilerplate(docs: DataFrame, site: str = "source", max_ratio: float = 0.01, min_pages: int = 3) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text``, and n_lines and n_dropped added.

    ``site`` names the column that holds a page's host or source; a null site is
    a site of its own.  Lines are compared without leading and trailing spaces;
    blank lines always stay.  Sites put menus and notices on the pages of a
    section as well as on all pages, and a section can be a few hundredths of a
    site; text written for one page is not found word for word on one page in a
    hundred.  So the ratio is 0.01, whatever the size of a site; ``min_pages``
    only keeps lines of a single page or a pair of pages, which exceed it on a
    small site.  A line counts once per page however often the page repeats it,
    and pages of a site with equal texts count once.  A null text stays null
    with 0 lines.  An empty table gives an empty result.
    """
    docs = docs.drop(*RESULT)
    found = written(boilerplate_lines(docs, site, max_ratio, min_pages), "line-boilerplate")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains(F.col("_lines"), _key(line)))
    return (
        docs.join(found, F.col(site).eqNullSafe(F.col("_site")), "left")
        .withColumn("n_lines", F.when(F.col("text").isNull(), 0).otherwise(F.size(lines)))
        .withColumn("_kept", F.when(F.col("_lines").isNull(), lines).otherwise(kept))
        .withColumn("n_dropped", F.when(F.col("text").isNull(), 0).otherwise(F.col("n_lines") - F.size("_kept")))
        .withColumn("text", F.when(F.col("n_dropped") > 0, F.array_join("_kept", "\n")).otherwise(F.col("text")))
        .select(*docs.columns, *RESULT)
    )
