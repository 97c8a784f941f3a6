"""Exact top-k search by inner product over an M-tree of pages.

The tree has two levels.  Routing objects are a bounded choice of vectors, and
every vector belongs to the nearest.  Its vectors are cut into pages by their
distance to it; a page keeps a member as its centre, the covering radius, and
each entry's distance to the centre.  No entry can score above
``q . centre + |q| * distance``, which follows from the triangle inequality, so
pages and entries that cannot reach a query's k-th best score are passed over
without computing anything for them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarebird.llm.staging import written
from rarebird.llm.vectors import is_finite, pack, unpack

PAGE = 512
#: Pages that one task searches for one block of queries.
PAGES_A_TASK = 16
#: As large as such pages together, so that neither side is copied much more often than the other.
QUERIES = 4096
ROUTING_OBJECTS = 64


def merge_best(best: tuple[np.ndarray, np.ndarray], scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k best (scores, ids) per row of two tables; ties go to the smaller id."""
    scores, ids = np.hstack([best[0], scores]), np.hstack([best[1], np.broadcast_to(ids, scores.shape)])
    if scores.shape[1] > 4 * k:  # most entries are below the k-th score: sort only rows' candidates
        floor = -np.partition(-scores, k - 1, axis=1)[:, k - 1:k]
        most = int((scores >= floor).sum(axis=1).max())
        first = np.argsort(scores < floor, axis=1, kind="stable")[:, :most]
        scores, ids = np.take_along_axis(scores, first, 1), np.take_along_axis(ids, first, 1)
    order = np.lexsort((ids, -scores), axis=1)[:, :k]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def search_pages(queries: np.ndarray, own: np.ndarray, pages: list[dict], k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best (scores, ids) of each query over some pages, best page first; -inf fills missing places."""
    size, length = queries.shape[1], np.sqrt((queries**2).sum(axis=1))
    best = np.full((len(queries), k), -np.inf), np.full((len(queries), k), np.iinfo(np.int64).max)
    centres = np.stack([p["centre"] for p in pages])
    radii = np.array([p["radius"] for p in pages])
    # rounding of distances must never hide a score: scores are whole numbers, half of one is room enough
    limits = queries @ centres.T + length[:, None] * radii + 0.5
    for page in np.argsort(-limits.max(axis=0)):
        open_queries = np.flatnonzero(limits[:, page] >= best[0][:, -1])
        if not len(open_queries):
            continue
        some, entries = queries[open_queries], pages[page]
        floor = best[0][open_queries, -1]
        at_centre = some @ centres[page]
        reach = ((floor - at_centre - 0.5) / np.maximum(length[open_queries], 1e-9)).min()
        use = entries["distance"] >= reach
        if not use.any():
            continue
        ids = entries["ids"][use]
        scores = some @ entries["vectors"][use].T
        scores[own[open_queries][:, None] == ids] = -np.inf
        found = merge_best((best[0][open_queries], best[1][open_queries]), scores, ids, k)
        best[0][open_queries], best[1][open_queries] = found
    return best


def build_pages(vectors: DataFrame) -> DataFrame:
    """M-tree pages from (vec_id, size, vector): page, size, centre, radius, distance, ids, vectors."""
    objects = vectors.groupBy("size", F.pmod(F.xxhash64("vec_id"), F.lit(ROUTING_OBJECTS))).agg(F.min_by("vector", "vec_id").alias("object"))
    routing = {
        row["size"]: np.stack([unpack(v, row["size"])[0] for v in row["objects"]])
        for row in objects.groupBy("size").agg(F.sort_array(F.collect_list("object")).alias("objects")).collect()
    }

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, rows in batch.groupby("size"):
                x, objects = unpack(b"".join(rows["vector"]), size), routing[size]
                squares = (x**2).sum(axis=1)[:, None] + (objects**2).sum(axis=1) - 2 * x @ objects.T
                parent = squares.argmin(axis=1)
                distance = np.sqrt(np.maximum(squares[np.arange(len(x)), parent], 0))
                yield rows.assign(parent=parent, ring=np.floor(distance / 8).astype(int))

    kinds = "vec_id long, size int, vector binary"
    assigned = written(vectors.mapInPandas(assign, f"{kinds}, parent int, ring long"), "search-entries")
    place = ["size", "parent", "ring"]
    parts = assigned.groupBy(place).agg(F.ceil(F.count("*") / PAGE).alias("parts"))

    def gather(rows: pd.DataFrame) -> pd.DataFrame:
        size = int(rows["size"].iloc[0])
        x = unpack(b"".join(rows["vector"]), size)
        centre = x[((x - x.mean(axis=0))**2).sum(axis=1).argmin()]
        distance = np.sqrt(((x - centre)**2).sum(axis=1))
        return pd.DataFrame({
            "size": [size], "centre": [pack(centre)], "radius": [distance.max()], "distance": [pack(distance)],
            "ids": [pack(rows["vec_id"].to_numpy(np.int64))], "vectors": [pack(x)],
        })

    return (
        assigned.join(parts, place).withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts")).drop("parts")
        .groupBy(*place, "part")
        .applyInPandas(gather, "size int, centre binary, radius double, distance binary, ids binary, vectors binary")
    )


def top_inner_products(vectors: DataFrame, every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` best other vectors for every query.

    Components x count as floor(scale * x).  Queries are the rows whose vec_id is
    divisible by ``every``; all rows but the query's own are candidates.  Equal
    scores go to the smaller vec_id.  Rows without a vec_id and vectors that are
    null, empty or hold null or non-finite components take no part, and vectors
    only meet vectors of their length.  A query with fewer than ``k`` candidates
    gets them all.  Scores are exact while they stay below 2^53.
    """

    def whole(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({
                "vec_id": batch["vec_id"], "size": batch["embedding"].map(len),
                "vector": [pack(np.floor(scale * np.asarray(x, dtype=np.float64))) for x in batch["embedding"]],
            })

    usable = vectors.filter(F.col("vec_id").isNotNull() & is_finite(F.col("embedding")))
    entries = written(
        usable.select(F.col("vec_id").cast("long"), "embedding").mapInPandas(whole, "vec_id long, size int, vector binary"),
        "search-vectors",
    )
    pages = written(build_pages(entries), "search-pages")
    groups = max(1, -(-pages.count() // PAGES_A_TASK))

    queries = entries.filter(F.col("vec_id") % every == 0)
    blocks = max(1, -(-queries.count() // QUERIES))

    def block(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({
            "size": rows["size"].iloc[:1], "queries": [pack(rows["vec_id"].to_numpy(np.int64))], "wanted": [b"".join(rows["vector"])],
        })

    query_blocks = (
        queries.withColumn("_block", F.pmod(F.xxhash64(F.lit(1), "vec_id"), F.lit(blocks))).groupBy("size", "_block")
        .applyInPandas(block, "size int, queries binary, wanted binary")
        .withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    )
    grouped = pages.withColumn("group", F.pmod(F.xxhash64("ids"), F.lit(groups)).cast("int"))
    columns = ["centre", "radius", "distance", "ids", "vectors"]
    page_groups = grouped.groupBy("size", "group").agg(F.collect_list(F.struct(*columns)).alias("pages"))

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                size, own = row.size, np.frombuffer(row.queries, np.int64)
                opened = [{
                    "centre": unpack(p["centre"], size)[0], "radius": p["radius"], "ids": np.frombuffer(p["ids"], np.int64),
                    "distance": np.frombuffer(p["distance"]), "vectors": unpack(p["vectors"], size),
                } for p in row.pages]
                scores, ids = search_pages(unpack(row.wanted, size), own, opened, k)
                i, j = np.nonzero(np.isfinite(scores))
                yield pd.DataFrame({"query_id": own[i], "vec_id": ids[i, j], "score": scores[i, j].astype(np.int64)})

    found = (
        query_blocks.join(page_groups, ["size", "group"]).select("size", "queries", "wanted", "pages")
        .repartition(max(1, min(10_000, groups * blocks))).mapInPandas(search, "query_id long, vec_id long, score long")
    )
    # at most k rows per query and group of pages
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
