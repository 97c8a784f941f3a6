"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.llm.staging import written


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); component is its smallest node.

    Randomised contraction: each round gives the nodes a new random order and
    merges every node into the first of its neighbours and itself, which
    removes a fixed share of the nodes on average, hubs and long chains alike.
    The merges of all rounds are then followed backwards.  Every aggregation
    combines before its shuffle, so a hub with many edges is no hot spot.
    """
    edges = written(edges.filter("a != b").select("a", "b"), "graph-edges")
    rounds: list[DataFrame] = []
    while not edges.isEmpty():
        rank = lambda c: F.struct(F.xxhash64(F.lit(len(rounds)), F.col(c)).alias("r"), F.col(c).alias("v"))
        both = edges.select(F.col("a").alias("node"), rank("b").alias("other")).unionAll(
            edges.select(F.col("b").alias("node"), rank("a").alias("other"))
        )
        merged = written(
            both.groupBy("node").agg(F.min("other").alias("other"))
            .select("node", F.least("other", rank("node"))["v"].alias("into")),
            "graph-merges",
        )
        rounds.append(merged)
        edges = written(
            edges.join(merged.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(merged.select(F.col("node").alias("b"), F.col("into").alias("y")), "b")
            .filter("x != y").select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct(),
            "graph-edges",
        )
    if not rounds:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    labels = rounds[-1].select("node", F.col("into").alias("root"))
    for merged in reversed(rounds[:-1]):
        later = labels.select(F.col("node").alias("into"), "root")
        labels = merged.join(later, "into", "left").select("node", F.coalesce("root", "into").alias("root"))
    labels = written(labels, "graph-labels")
    smallest = labels.groupBy("root").agg(F.min("node").alias("component"))
    return labels.join(smallest, "root").select("node", "component")
