"""Packing of token sequences into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the search works on the number
of pieces of each length, at most as many numbers as a sequence has tokens
however large the corpus is.  Bin completion takes the largest piece left and
branches over the undominated fillings of the room beside it, the best fit
first, and over how often to repeat them.  Spark then deals the pieces to the
places found.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rarebird.llm.batches import record_batch
from rarebird.llm.staging import written
from rarebird.llm.tokenizing import encoder

Filling = dict[int, int]
#: Pieces that share one window partition, on average.
GROUP = 4096
#: Steps in search of the next filling before other branches get a turn.
PAUSE = 5000


def with_pieces(sums: int, length: int, n: int) -> int:
    """Sums, one bit each, that ``sums`` and up to ``n`` more pieces of a length can make."""
    step = 1
    while n > 0:
        step = min(step, n)
        sums |= sums << (length * step)
        n -= step
        step *= 2
    return sums


def fillings(counts: dict[int, int], room: int) -> Iterator[Filling | None]:
    """All undominated fillings of ``room``: the fullest first, and of these large pieces first.

    A filling is dominated when a piece left out fits in the place of some of
    its pieces, or of none, and is at least as long as they are together:
    swapping them never needs more sequences (Martello and Toth).  A fuller
    filling alone does not dominate: one piece of 399 stands beside two of 205.
    None comes after every ``PAUSE`` steps, so that the caller can look elsewhere.
    """
    lengths = sorted(x for x in counts if x <= room and counts[x])
    within = (1 << (room + 1)) - 1
    sums = [1]  # bit s of sums[i]: pieces of the first i lengths can add up to s
    for x in lengths:
        sums.append(with_pieces(sums[-1], x, min(counts[x], room // x)) & within)
    steps = 0

    def fill(i: int, total: int, chosen: Filling, made: int, out: int) -> Iterator[Filling | None]:
        # made: sums of chosen pieces; out: lengths from i on of which a piece is left out
        nonlocal steps
        if total == 0:
            if all(chosen.get(x, 0) == counts[x] for x in short):
                yield dict(chosen)
            return
        while i and sums[i] >> total & 1:
            i -= 1
            x = lengths[i]
            for k in range(min(counts[x], total // x), 0, -1):
                steps += 1
                if steps % PAUSE == 0:
                    yield None
                if sums[i] >> (total - k * x) & 1:
                    new = with_pieces(made << x, x, k - 1)
                    # one bit for every length that could take the place of pieces with a new sum
                    if not with_pieces(new, 1, waste) & out:
                        left_out = out | (counts[x] > k) << x
                        yield from fill(i, total - k * x, chosen | {x: k}, made | new, left_out)
            out |= 1 << x

    for total in range(sums[-1].bit_length() - 1, -1, -1):
        waste = room - total
        short = [x for x in lengths[:waste] if x <= waste]  # none of these may be left out
        if sum(x * counts[x] for x in short) > total:
            return
        if sums[-1] >> total & 1:
            yield from fill(len(lengths), total, {}, 1, 0)


def choices(left: dict[int, int], capacity: int) -> Iterator[tuple[Filling, int] | None]:
    """Undominated sequences with the largest piece left, and how often to repeat each.

    Each comes as often as the counts allow and later half as often, down to
    once, so that any number of repeats can be put together.
    """
    largest = max(left)
    found: list[tuple[Filling, int]] = []
    for filling in fillings(left | {largest: left[largest] - 1}, capacity - largest):
        if filling is None:
            yield None
            continue
        filling[largest] = filling.get(largest, 0) + 1
        found.append((filling, min(left[x] // k for x, k in filling.items())))
        yield from reversed(found)
        found = [(f, times // 2) for f, times in found if times > 1]
    while found:
        yield from reversed(found)
        found = [(f, times // 2) for f, times in found if times > 1]


def complete_bins(counts: dict[int, int], capacity: int, most_nodes: int = 3000) -> list[tuple[Filling, int]]:
    """Fillings and how many sequences get each, covering ``counts`` (pieces by length).

    Branch and bound over all undominated fillings.  The first descent always
    takes the best fit and gives the first incumbent; then come the descents
    that differ from it in one choice, in two, and so on, so that an early
    choice is revised as soon as a late one.  A branch is cut when its sequences
    plus the bound for what is left (its tokens spread without waste, or the
    pieces over half a sequence) reach the incumbent.  The search ends at the
    first proven optimum or after ``most_nodes`` nodes with the best found.
    """

    def bound(left: dict[int, int]) -> int:
        return max(-(-sum(x * n for x, n in left.items()) // capacity), sum(n for x, n in left.items() if 2 * x > capacity))

    start = {x: n for x, n in counts.items() if n}
    best: tuple | None = None
    best_size, least, nodes = math.inf if start else 0, bound(start), 0
    reached: dict[int, int] = {}  # fewest sequences after which the same pieces were left
    # a node: choices passed over, depth, a number, choices tried, what is left,
    # sequences used, their bound, the fillings so far as a linked list, and the choices to come
    open_nodes: list[tuple] = [(0, 0, 0, 0, start, 0, least, None, None)]
    while open_nodes and best_size > least and (nodes < most_nodes or best_size == math.inf):
        passed, depth, _, tried, left, used, lower, chain, options = heapq.heappop(open_nodes)
        if lower >= best_size:
            continue
        options = options or islice(choices(left, capacity), tried, None)
        choice = next(options, ())
        if choice == ():
            continue
        nodes += 1
        # most nodes are never tried again: their choices are not kept but found anew
        again = options if tried else None
        heapq.heappush(open_nodes, (passed + 1, depth, 2 * nodes, tried + 1, left, used, lower, chain, again))
        if choice is None:
            continue
        filling, times = choice
        after = {x: n for x in left if (n := left[x] - times * filling.get(x, 0))}
        size, same = used + times, hash(frozenset(after.items()))
        lower = size + bound(after)
        if lower >= best_size or size >= reached.get(same, math.inf):
            continue
        reached[same] = size
        if after:
            heapq.heappush(open_nodes, (passed, depth - 1, 2 * nodes + 1, 0, after, size, lower, (choice, chain), None))
        else:
            best_size, best = size, (choice, chain)
    found = []
    while best:
        found.append(best[0])
        best = best[1]
    return found


def cut_texts(docs: DataFrame, tokenizer: str, end_id: int, capacity: int) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): the ids of each text and ``end_id``, cut to ``capacity``.

    All pieces but the first of a document are full.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encode(text.as_py()), np.uint32(end_id)).astype("<u4")
                edges = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                rows += [
                    (doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(edges, edges[1:]))
                ]
            yield record_batch(
                rows, doc_id=pa.int64(), piece=pa.int32(), start=pa.int64(), length=pa.int64(), ids_crc32=pa.int64()
            )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids_crc32 long"
    )


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (doc_id, piece, length, ...) with sequence_id and offset.

    Full pieces have a sequence of their own.  The others are numbered within
    their length, in groups so that a common length is no hot spot, and the
    number decides the place.
    """
    spark = pieces.sparkSession
    groups = max(1, 2 ** math.ceil(math.log2(max(1, pieces.count()) / GROUP)))
    part = pieces.filter(F.col("length") < capacity).withColumn(
        "_group", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(groups))
    )
    sizes = written(part.groupBy("length", "_group").agg(F.count("*").alias("_n")), "pack-sizes")
    counts = {r["length"]: r["n"] for r in sizes.groupBy("length").agg(F.sum("_n").alias("n")).collect()}

    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in complete_bins(counts, capacity):
        offset = 0
        for x, k in sorted(filling.items(), reverse=True):
            places.append((x, taken[x], taken[x] + k * times, sequence, k, offset))
            taken[x] += k * times
            offset += k * x
        sequence += times
    table = spark.createDataFrame(places, "_x long, _from long, _to long, _first long, _each long, _offset long")

    before = Window.partitionBy("length").orderBy("_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        F.col("length").alias("_l"), F.col("_group").alias("_g"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    numbered = (
        part.withColumn("_row", F.row_number().over(Window.partitionBy("length", "_group").orderBy("doc_id", "piece", "ids_crc32")))
        .join(offsets, (F.col("length") == F.col("_l")) & (F.col("_group") == F.col("_g")))
        .withColumn("_row", F.col("_row") - 1 + F.col("_before"))
    )
    # at most a few fillings per length: a table bounded by the sequence length
    placed = numbered.join(
        F.broadcast(table), (F.col("length") == F.col("_x")) & (F.col("_row") >= F.col("_from")) & (F.col("_row") < F.col("_to"))
    )
    turn = F.col("_row") - F.col("_from")
    placed = placed.withColumn("sequence_id", F.col("_first") + F.floor(turn / F.col("_each"))).withColumn(
        "offset", F.col("_offset") + turn % F.col("_each") * F.col("length")
    )
    full = pieces.filter(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return placed.select(full.columns).unionAll(full)


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int = 2, capacity: int = 1024) -> DataFrame:
    """One row per piece of every document's text: where it lies in which training sequence.

    A text's ids are followed by ``end_id``; a null text counts as empty, so
    every document has at least that one token.  Only texts longer than a
    sequence are cut.  sequence_id is any unique number; pieces fill a sequence
    from offset 0 without gaps.  Repeated rows are packed as often as they
    occur, and an empty table gives an empty result.
    """
    return pack(written(cut_texts(docs, tokenizer, end_id, capacity), "pack-pieces"), capacity)
