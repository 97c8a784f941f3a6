"""The exact nearest neighbours of every point, found page by page.

Points are cut into pages of points near each other.  Distances to a few
pivots, which are points themselves, tell how far a point's k-th neighbour can
be at most; pages further away than that never meet.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarebird.operators.caching import stored

PAGE = 2048
MOST_PIVOTS = 1024


def distances(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Squared distances of ``a``'s points to ``b``'s, some rows at a time; equal points get equal distances."""
    for k in range(0, len(a), 64):
        yield k, ((a[k:k + 64, None, :] - b[None, :, :]) ** 2).sum(axis=2)


def points_of(packed: bytes, ids: np.ndarray) -> np.ndarray:
    return np.frombuffer(packed).reshape(len(ids), -1)


def nearest_neighbours(points: DataFrame, k: int) -> DataFrame:
    """(id, place, neighbour): the ``k`` other points nearest to each of ``points`` (id, point), place from 1.

    Ties go to the smaller id.  With fewer than ``k`` others, all are given.
    """
    points = stored(points.select("id", "point"), "points")
    wanted = max(k + 1, min(MOST_PIVOTS, points.count() // PAGE))
    pivots = [r["point"] for r in points.orderBy(F.xxhash64("id"), "id").limit(wanted).collect()]
    if len(pivots) < 2:
        return points.select("id", F.lit(1).alias("place"), F.col("id").alias("neighbour")).limit(0)
    pivots = np.array(pivots)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = np.stack(batch["point"].to_numpy())
            cell, reach = np.empty(len(x), np.int64), np.full(len(x), np.inf)
            for start, squares in distances(x, pivots):
                cell[start:start + 64] = squares.argmin(axis=1)
                if len(pivots) > k:  # one of the k + 1 nearest pivots may be the point itself
                    reach[start:start + 64] = np.sqrt(np.partition(squares, k, axis=1)[:, k])
            yield pd.DataFrame({"id": batch["id"], "cell": cell, "reach": reach, "point": [v.tobytes() for v in x]})

    assigned = stored(points.mapInPandas(assign, "id long, cell long, reach double, point binary"), "points_by_cell")
    parts = assigned.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / PAGE).alias("parts"))

    def page(rows: pd.DataFrame) -> pd.DataFrame:
        ids = rows["id"].to_numpy(np.int64)
        packed = b"".join(rows["point"])
        x = points_of(packed, ids)
        centre = x.mean(axis=0)
        return pd.DataFrame({
            "page": [f"{rows['cell'].iloc[0]}-{rows['part'].iloc[0]}"], "centre": [centre], "reach": [rows["reach"].max()],
            "radius": [np.sqrt(((x - centre) ** 2).sum(axis=1).max())], "ids": [ids.tobytes()], "points": [packed],
        })

    pages = stored(
        assigned.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("id"), "parts")).groupBy("cell", "part")
        .applyInPandas(page, "page string, centre array<double>, reach double, radius double, ids binary, points binary"), "pages_of_points")
    # one small row for each page of points
    known = pages.select("page", "centre", "radius").toPandas()
    names, centres, radii = known["page"].to_numpy(), np.stack(known["centre"].to_numpy()), known["radius"].to_numpy()

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                apart = np.sqrt(((centres - row.centre) ** 2).sum(axis=1)) - radii - row.radius
                yield pd.DataFrame({"page": row.page, "other": names[apart <= row.reach + 1e-9]})

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids, others = np.frombuffer(row.ids, np.int64), np.frombuffer(row.other_ids, np.int64)
                order = np.argsort(others)
                x, y, others = points_of(row.points, ids), points_of(row.other_points, others)[order], others[order]
                for start, squares in distances(x, y):
                    mine = ids[start:start + 64]
                    squares[mine[:, None] == others] = np.inf
                    best = np.argsort(squares, axis=1, kind="stable")[:, :k]
                    found = np.take_along_axis(squares, best, 1)
                    i, j = np.nonzero(np.isfinite(found))
                    yield pd.DataFrame({"id": mine[i], "distance": found[i, j], "neighbour": others[best[i, j]]})

    met = (
        pages.select("page", "centre", "radius", "reach").mapInPandas(near, "page string, other string")
        .join(pages.select("page", "ids", "points"), "page")
        .join(pages.select(F.col("page").alias("other"), F.col("ids").alias("other_ids"), F.col("points").alias("other_points")), "other")
    )
    place = F.row_number().over(Window.partitionBy("id").orderBy("distance", "neighbour"))
    candidates = met.select("ids", "points", "other_ids", "other_points").mapInPandas(compare, "id long, distance double, neighbour long")
    return candidates.withColumn("place", place).where(F.col("place") <= k).select("id", "place", "neighbour")
