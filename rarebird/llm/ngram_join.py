"""Near-duplicate documents by an exact Jaccard join on word shingles.

All shingles have one global order: by hash, with those that many documents
share at the end.  Two similar documents must share a shingle in the head of
their sets, so only documents that meet there are candidates.  The order is
then cut into fragments; the overlap of a pair is counted in each fragment by
itself, and the sum decides.

Groups of copies must not be compared pair by pair.  Equal sets are joined by
their hash first.  Then every document is compared with the most typical one
of each list it is in, which connects large groups of near copies, and only
documents that are still in different groups are compared with each other.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebird.llm.batches import record_batch
from rarebird.llm.columns import keeps_extra_columns
from rarebird.llm.graph import connected_components
from rarebird.llm.staging import written
from rarebird.llm.words import shingle_set

#: Shingles counted together before their counts are shuffled.
BLOCK = 4_000_000
#: Most shingles that can be called common: the only data broadcast, 8 bytes each.
MOST_COMMON = 4_000_000
#: Documents that share a shingle before it can be called common.
COMMON_FROM = 24
FRAGMENTS = 8
#: Documents whose ids are sent to every task rather than joined by a shuffle.
FEW = 200_000
RESULT = ["n_shingles", "component_id"]


def head_size(n: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Shingles, first in the global order, of which a similar set must share one."""
    return n + (-n * percent) // 100 + 1


def describe(docs: DataFrame, width: int) -> DataFrame:
    """Rows (doc_id, n, key) for each document, and (token, n) for shingles met again within a block of documents."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def repeated() -> pa.RecordBatch:
            tokens, counts = np.unique(np.concatenate(block), return_counts=True) if block else (np.empty(0, np.uint64),) * 2
            tokens, counts = tokens[counts > 1].view(np.int64), counts[counts > 1].astype(np.int64)
            nulls = pa.nulls(len(tokens), pa.int64())
            return pa.RecordBatch.from_arrays(
                [nulls, pa.array(counts), nulls.cast(pa.string()), pa.array(tokens)], names=["doc_id", "n", "key", "token"]
            )

        block, held = [], 0
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = shingle_set(text.as_py(), width)
                # a sum and a xor of well mixed hashes identify a set, together with its size
                key = f"{int(tokens.sum()):x}.{int(np.bitwise_xor.reduce(tokens)):x}" if len(tokens) else None
                rows.append((doc_id, len(tokens), key, None))
                block.append(tokens)
                held += len(tokens)
                if held >= BLOCK:
                    yield repeated()
                    block, held = [], 0
            yield record_batch(rows, doc_id=pa.int64(), n=pa.int64(), key=pa.string(), token=pa.int64())
        yield repeated()

    return docs.mapInArrow(read, "doc_id long, n long, key string, token long")


def heads(docs: DataFrame, width: int, percent: int, common: np.ndarray) -> DataFrame:
    """(token, doc_id, n, place): the head of every document's set in the global order."""
    shared = docs.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = shared.value
        for batch in batches:
            ids, texts = batch["doc_id"].to_pylist(), batch["text"]
            for k in range(0, len(ids), 500):
                parts, owners = [], []
                for doc_id, text in zip(ids[k:k + 500], texts[k:k + 500]):
                    tokens = shingle_set(text.as_py(), width)
                    if len(tokens) and doc_id is not None:
                        if len(last):
                            at = np.searchsorted(last, tokens)
                            is_common = last[np.minimum(at, len(last) - 1)] == tokens
                            tokens = np.concatenate([tokens[~is_common], tokens[is_common]])
                        parts.append(tokens[:head_size(len(tokens), percent)])
                        owners.append((doc_id, len(tokens)))
                if parts:
                    sizes = [len(p) for p in parts]
                    owner = np.repeat(np.array(owners, dtype=np.int64), sizes, axis=0)
                    place = np.concatenate([np.arange(s, dtype=np.int32) for s in sizes])
                    # 48 bits are enough to propose pairs; they are verified with whole hashes
                    token = (np.concatenate(parts) >> np.uint64(16)).astype(np.int64)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(token), pa.array(owner[:, 0]), pa.array(owner[:, 1].astype(np.int32)), pa.array(place)],
                        names=["token", "doc_id", "n", "place"],
                    )

    return docs.mapInArrow(read, "token long, doc_id long, n int, place int")


def needed(n: Column, m: Column, percent: int) -> Column:
    """Smallest overlap of sets of n and m shingles that are similar."""
    return F.ceil(percent * (n + m) / (100 + percent) - 1e-9)


def meetings(small: DataFrame, large: DataFrame, percent: int) -> DataFrame:
    """Entries of ``small`` beside those of ``large`` (columns ending in 2) that can be the larger of two similar sets.

    Both hold token, doc_id, n, place and group.  From the first shingle that
    two sets share, no more than the rest can match, which bounds the size of
    the larger set.  Sizes are part of the join key, so sets of a hot list that
    share too little, such as pages of one template, never meet.
    """
    size_class = lambda n: F.floor(F.log(n.cast("double")) / math.log(1.1)).cast("int")
    most = F.floor(F.least((F.col("n") - F.col("place")) * (100 + percent) / percent - F.col("n"), 100 * F.col("n") / percent) + 1e-9)
    some = small.withColumn("most", most).filter("most >= n").withColumn(
        "sizes", F.explode(F.sequence(size_class(F.col("n")), size_class(F.col("most")))))
    others = large.select("token", size_class(F.col("n")).alias("sizes"), *(F.col(c).alias(f"{c}2") for c in ("doc_id", "n", "place", "group")))
    return some.join(others, ["token", "sizes"]).filter("n <= n2 and n2 <= most")


def similar_pairs(pairs: DataFrame, docs: DataFrame, shared: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b, n, m) whose sets are similar, by overlaps counted in each fragment and summed."""
    # First fragment: the heads.  Beyond them a pair can share no more than the longer rest.
    one = shared.select(F.col("doc_id").alias("a"), "token")
    two = shared.select(F.col("doc_id").alias("b"), "token")
    rest = lambda n: F.floor(percent * n / 100)
    promising = written(
        pairs.join(one, "a").join(two, ["b", "token"]).groupBy("a", "b", "n", "m").agg(F.count("*").alias("met"))
        .filter(F.col("met") + F.greatest(rest(F.col("n")), rest(F.col("m"))) >= needed(F.col("n"), F.col("m"), percent)),
        "shingle-pairs",
    )
    ids = written(promising.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "shingle-candidates")
    texts = docs.join(F.broadcast(ids) if ids.count() <= FEW else ids, "doc_id")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                tokens = shingle_set(text.as_py(), width)
                edges = np.searchsorted(tokens >> np.uint64(61), np.arange(FRAGMENTS + 1))
                rows = [(doc_id, k, tokens[a:b].view(np.int64)) for k, (a, b) in enumerate(zip(edges, edges[1:])) if b > a]
                yield record_batch(rows, doc_id=pa.int64(), fragment=pa.int32(), tokens=pa.list_(pa.int64()))

    fragments = written(
        texts.select("doc_id", "text").mapInArrow(cut, "doc_id long, fragment int, tokens array<long>")
        .dropDuplicates(["doc_id", "fragment"]),
        "shingle-fragments",
    )
    left = fragments.select(F.col("doc_id").alias("a"), "fragment", F.col("tokens").alias("_a"))
    right = fragments.select(F.col("doc_id").alias("b"), "fragment", F.col("tokens").alias("_b"))
    return (
        promising.join(left, "a").join(right, ["b", "fragment"])
        .select("a", "b", "n", "m", F.size(F.array_intersect("_a", "_b")).alias("part"))
        .groupBy("a", "b", "n", "m").agg(F.sum("part").alias("overlap"))
        .filter((100 + percent) * F.col("overlap") >= percent * (F.col("n") + F.col("m")))
        .select("a", "b")
    )


@keeps_extra_columns
def near_duplicate_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """``docs`` (doc_id, text and any other columns) with n_shingles and component_id.

    Documents link when their sets of ``width``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100; component_id is the smallest
    doc_id that links reach, itself included.  The result is these groups, not
    all links: documents already connected are not compared with each other.
    A text of fewer words has its whole sequence as its one shingle; null texts
    and texts without words have an empty set and link with nothing.  Rows
    without a doc_id link with nothing and have a null component.  Rows that
    repeat a doc_id count as one document; if their texts differ, any of them may stand for it.  An empty
    table gives an empty result.
    """
    docs = docs.drop(*RESULT)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    described = written(describe(texts, width), "shingle-sets")
    sets = described.filter("token is null")
    total = sets.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    common = (
        described.filter("token is not null").groupBy("token").agg(F.sum("n").alias("n"))
        .filter(F.col("n") >= max(COMMON_FROM, total / MOST_COMMON)).select("token").toPandas()["token"]
    )
    common = np.sort(common.to_numpy(np.int64).view(np.uint64))

    keyed = sets.filter("key is not null and doc_id is not null")
    classes = written(keyed.groupBy("n", "key").agg(F.min("doc_id").alias("first")), "shingle-classes")
    head = written(heads(texts, width, percent, common), "shingle-heads")
    met = head.groupBy("token").agg(F.count("*").alias("df")).filter("df > 1")
    shared = written(
        head.join(met, "token").join(classes.select(F.col("first").alias("doc_id")).distinct(), "doc_id"), "shingle-shared"
    )

    # First the most typical document of each list, the one whose shingles most others have
    typical = shared.groupBy("doc_id").agg((F.sum("df") / F.max("n")).alias("weight"))
    hubs = (
        shared.select("token", "doc_id", "n").join(typical, "doc_id")
        .groupBy("token").agg(F.max(F.struct("weight", "doc_id", "n")).alias("hub"))
    )
    alike = lambda n, m: 100 * F.least(n, m) >= percent * F.greatest(n, m)
    ordered = lambda a, b, n, m: (
        F.least(a, b).alias("a"), F.greatest(a, b).alias("b"),
        F.when(a < b, n).otherwise(m).alias("n"), F.when(a < b, m).otherwise(n).alias("m"),
    )
    to_hubs = written(
        shared.join(hubs, "token").filter((F.col("doc_id") != F.col("hub.doc_id")) & alike(F.col("n"), F.col("hub.n")))
        .select(*ordered(F.col("doc_id"), F.col("hub.doc_id"), F.col("n"), F.col("hub.n"))).distinct(),
        "shingle-hubs",
    )
    links = written(similar_pairs(to_hubs, texts, shared, width, percent), "shingle-links")
    groups = written(connected_components(links), "shingle-groups")

    # Then all pairs of different groups.  In each list the largest group meets
    # the others, and the others meet each other; nothing meets within a group.
    member = shared.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "group", F.coalesce("component", "doc_id")
    )
    largest = (
        member.groupBy("token", "group").agg(F.count("*").alias("k"))
        .groupBy("token").agg(F.max(F.struct("k", "group"))["group"].alias("top"), F.count("*").alias("groups")).filter("groups > 1")
    )
    member = written(member.join(largest, "token").select("token", "doc_id", "n", "place", "group", "top"), "shingle-members")
    outside, inside = member.filter(F.col("group") != F.col("top")), member.filter(F.col("group") == F.col("top"))
    room = F.least(F.col("n") - F.col("place"), F.col("n2") - F.col("place2"))
    others = (
        meetings(outside, member, percent).unionAll(meetings(inside, outside, percent))
        .filter((F.col("group") != F.col("group2")) & alike(F.col("n"), F.col("n2")))
        .filter(room >= needed(F.col("n"), F.col("n2"), percent))
        .select(*ordered(F.col("doc_id"), F.col("doc_id2"), F.col("n"), F.col("n2"))).distinct()
    )
    more = similar_pairs(others.join(to_hubs.select("a", "b"), ["a", "b"], "left_anti"), texts, shared, width, percent)

    # Equal sets, and rows that repeat a doc_id, link through the first document of their set
    copies = keyed.join(classes, ["n", "key"]).select(F.col("doc_id").alias("a"), F.col("first").alias("b"))
    tree = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
    final = connected_components(tree.unionAll(more).unionAll(copies))
    counted = sets.filter("doc_id is not null").groupBy("doc_id").agg(F.max("n").alias("n_shingles"))
    result = written(
        counted.join(final.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .select(F.col("doc_id").alias("_id"), "n_shingles", F.coalesce("component", "doc_id").alias("component_id")),
        "shingle-result",
    )
    return (
        docs.join(result, F.col("doc_id").cast("long") == F.col("_id"), "left")
        .withColumn("n_shingles", F.coalesce("n_shingles", F.lit(0)).cast("long"))
        .select(*docs.columns, *RESULT)
    )
