"""Near-duplicate embeddings: every two vectors of a label meet once, in a few large tiles.

The vectors of a label are dealt into an odd number of parts.  A part is
compared with itself and receives half of the others, one batch after another,
so a vector travels a few times only, however many it is compared with.  For
unit vectors a cosine is a squared distance.  A rotation spreads it evenly over
the components, so the first of them already show that most pairs are too far
apart; the rest are verified with their whole vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.llm.columns import keeps_extra_columns
from rarebird.llm.graph import connected_components
from rarebird.llm.staging import written
from rarebird.llm.vectors import is_finite

#: A label with up to this many vectors is one part.
SMALL = 1024
#: Vectors of a part at most; a task holds one part.
PART = 1 << 18
#: Share of the rotated components that are compared first.
FIRST = 3 / 8
RESULT = ["n_links", "component_id", "kept"]


@lru_cache(maxsize=8)
def rotation(size: int) -> np.ndarray:
    """A fixed random rotation of vectors of ``size`` components."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def unit(matrix: np.ndarray) -> np.ndarray:
    # scaled first, so that squares of very large or small components stay finite
    matrix = matrix.astype(np.float64)
    matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix**2).sum(axis=1, keepdims=True))


@dataclass
class Vectors:
    """Distinct vectors, how often each occurs, and their first rotated components followed by 1 and their square sum."""

    node: np.ndarray
    copies: np.ndarray
    whole: np.ndarray
    first: np.ndarray

    @staticmethod
    def read(rows: pa.RecordBatch) -> Vectors:
        whole = rows["embedding"].flatten().to_numpy().reshape(rows.num_rows, -1)
        size = whole.shape[1]
        turned = unit(whole) @ rotation(size)[:, :int(np.ceil(size * FIRST))]
        first = np.column_stack([turned, np.ones(len(turned)), (turned**2).sum(axis=1)]).astype(np.float32)
        return Vectors(rows["node"].to_numpy(), rows["copies"].to_numpy(), whole, first)

    @staticmethod
    def together(parts: list[Vectors]) -> Vectors:
        return Vectors(*(np.concatenate([getattr(p, c) for p in parts]) for c in ("node", "copies", "whole", "first")))

    def __getitem__(self, rows: slice) -> Vectors:
        return Vectors(self.node[rows], self.copies[rows], self.whole[rows], self.first[rows])


def linked_pairs(a: Vectors, b: Vectors, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Places in ``a`` and ``b`` of the pairs with a cosine of at least ``least``."""
    ask = np.column_stack([-2 * a.first[:, :-2], a.first[:, -1], a.first[:, -2]])
    # squared distances over the first components; the margin covers the rounding of single precision
    near = ask @ b.first.T <= 2 - 2 * least + 1e-4
    rows = np.flatnonzero(near.any(axis=1))
    columns = np.flatnonzero(near[rows].any(axis=0))
    x, y = unit(a.whole[rows]), unit(b.whole[columns])
    cosine = x @ y.T
    i, j = np.nonzero(cosine >= least - 1e-12)
    # the order of additions in a matrix product may vary: what it can't decide is added up pair by pair
    close = np.flatnonzero(cosine[i, j] < least + 1e-12)
    keep = np.ones(len(i), dtype=bool)
    keep[close] = (x[i[close]] * y[j[close]]).sum(axis=1) >= least
    return rows[i[keep]], columns[j[keep]]


def smallest_reachable(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` places the smallest place that the pairs (i, j) connect it to."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[i], label[j])
        np.minimum.at(label, i, low)
        np.minimum.at(label, j, low)
        label = label[label]
        if (label == before).all():
            return label


class Part:
    """A part of a label's vectors, with the links found so far."""

    def __init__(self, own: Vectors, least: float):
        self.own, self.least = own, least
        self.links = np.zeros(len(own.node), dtype=np.int64)
        self.root = np.arange(len(own.node))
        for k in range(0, len(own.node), SMALL):
            self.meet(own[k:k + SMALL], k)

    def meet(self, others: Vectors, place: int | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Links of up to ``SMALL`` other vectors, and for each an own vector that it links to (-1: none).

        Vectors of this part, from ``place`` on, only meet those after them.
        """
        links, partner = np.zeros(len(others.node), dtype=np.int64), np.full(len(others.node), -1)
        for k in range(place or 0, len(self.own.node), 2 * SMALL):
            own = self.own[k:k + 2 * SMALL]
            i, j = linked_pairs(others, own, self.least)
            if place is not None:
                i, j = (x[i + place < j + k] for x in (i, j))
            if not len(i):
                continue
            links += np.bincount(i, own.copies[j], len(links)).astype(np.int64)
            self.links[k:k + 2 * SMALL] += np.bincount(j, others.copies[i], len(own.node)).astype(np.int64)
            if place is None:
                new = partner[i] < 0
                partner[i[new]] = j[new] + k
            self.connect(i + place if place is not None else partner[i], j + k)
        if place is not None:
            self.links[place:place + len(links)] += links
        return links, partner

    def connect(self, i: np.ndarray, j: np.ndarray) -> None:
        a, b = self.root[i], self.root[j]
        if (a != b).any():
            self.root = smallest_reachable(a[a != b], b[a != b], len(self.root))[self.root]

    def visit(self, others: Vectors) -> pa.RecordBatch:
        met = [self.meet(others[k:k + SMALL]) for k in range(0, len(others.node), SMALL)]
        links, partner = (np.concatenate(x) for x in zip(*met))
        return found(others.node, self.own.node[partner], links)

    def result(self) -> pa.RecordBatch:
        return found(self.own.node, self.own.node[self.root], self.links)


def found(node: np.ndarray, root: np.ndarray, links: np.ndarray) -> pa.RecordBatch:
    some = links > 0
    return pa.RecordBatch.from_arrays([pa.array(x[some]) for x in (node, root, links)], names=["node", "root", "links"])


def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, bool, pa.RecordBatch]]:
    """(tile, whether they visit it, rows) for successive rows of one tile that are alike in this."""
    for batch in batches:
        keys = np.column_stack([batch[c].to_numpy(zero_copy_only=False).astype(np.int64) for c in ("label", "size", "tile", "visits")])
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for a, b in zip(cuts, cuts[1:]):
            if a < b:
                yield tuple(keys[a, :3].tolist()), bool(keys[a, 3]), batch.slice(a, b - a)


def tiles(classes: DataFrame) -> DataFrame:
    """``classes`` with label, size and tile, once for each tile that a vector is compared in.

    It belongs to one tile and visits half of its label's others, so that each
    two vectors of equal length and label share exactly one tile in which not
    both are visitors.  Rows of a tile lie together, visitors last.
    """
    sized = classes.withColumn("size", F.size("embedding"))
    parts = F.when(F.count("*") <= SMALL, 1).otherwise(2 * F.greatest(F.lit(1), F.ceil((F.count("*") / PART - 1) / 2)) + 1)
    kinds = written(sized.groupBy("label", "size").agg(parts.cast("int").alias("parts")), "vector-labels")
    count = kinds.agg(F.sum("parts")).first()[0] or 1
    return (
        sized.join(kinds, ["label", "size"])
        .withColumn("step", F.explode(F.sequence(F.lit(0), ((F.col("parts") - 1) / 2).cast("int"))))
        .select("label", "size", F.pmod(F.pmod(F.xxhash64("node"), "parts") + F.col("step"), "parts").cast("int").alias("tile"),
                (F.col("step") > 0).alias("visits"), "node", "copies", "embedding")
        .repartition(min(10_000, 2 * count), "label", "size", "tile")
        .sortWithinPartitions("label", "size", "tile", "visits")
    )


def embedding_links(classes: DataFrame, least: float) -> DataFrame:
    """(node, root, links): per tile, nodes with links, how many vectors they link to, and a connected node.

    ``classes`` has node, copies, label and embedding, one row for each distinct vector.
    """
    dealt = tiles(classes)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(stretches(batches), key=lambda x: x[0]):
            own, part = [], None
            for _, visits, batch in rows:
                vectors = Vectors.read(batch)
                if not visits:
                    own.append(vectors)
                elif own:
                    part = part or Part(Vectors.together(own), least)
                    yield part.visit(vectors)
            if own:
                yield (part or Part(Vectors.together(own), least)).result()

    return dealt.mapInArrow(compare, "node long, root long, links long")


@keeps_extra_columns
def near_duplicate_vectors(vectors: DataFrame, least: float = 0.93) -> DataFrame:
    """``vectors`` (vec_id, embedding, label and any other columns) with n_links, component_id and kept.

    Two vectors link when their labels are equal and their cosine, in double
    precision, is at least ``least``.  component_id is the smallest vec_id that
    links reach, itself included; kept marks the vectors that have it.  Null or
    zero vectors, those with null or non-finite components, with no label or of
    different lengths link with nothing; so do rows without a vec_id, which are
    kept with a null component.  Equal vectors are compared once and count as
    often as they occur.  An empty table gives an empty result.
    """
    vectors = vectors.drop(*RESULT)
    usable = (
        is_finite(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda x: x != 0), F.lit(False))
        & F.col("label").isNotNull() & F.col("vec_id").isNotNull()
    )
    key = F.when(usable, F.unhex(F.sha2(F.concat_ws(",", F.col("label").cast("string"), F.transform("embedding", lambda x: (x + 0.0).cast("string"))), 256)))
    rows = vectors.withColumn("_key", key)
    classes = written(
        rows.filter("_key is not null").groupBy("_key").agg(
            F.min("vec_id").cast("long").alias("node"), F.count("*").alias("copies"),
            F.first("label").cast("long").alias("label"), F.first("embedding").alias("embedding"),
        ), "vector-classes",
    )
    links = written(embedding_links(classes.drop("_key"), least), "vector-links")
    groups = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    result = (
        classes.select("_key", "node", "copies")
        .join(links.groupBy("node").agg(F.sum("links").alias("_links")), "node", "left")
        .join(groups, "node", "left")
        .select("_key", (F.col("copies") - 1 + F.coalesce("_links", F.lit(0))).alias("n_links"), F.coalesce("component", "node").alias("component_id"))
    )
    return (
        rows.join(written(result, "vector-groups"), "_key", "left")
        .withColumn("n_links", F.coalesce("n_links", F.lit(0)).cast("long"))
        .withColumn("component_id", F.coalesce("component_id", F.col("vec_id").cast("long")))
        .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True)))
        .select(*vectors.columns, *RESULT)
    )
