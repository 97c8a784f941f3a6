"""Benchmark passages in documents, found by a Wu-Manber search for many strings at once.

Documents that hold test questions spoil the measurement of a model trained on
them.  A passage is a run of words of a benchmark item; letter case, marks and
line breaks between words do not matter.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarebird.llm.batches import parts_by_size
from rarebird.llm.staging import written

#: Text of benchmark items that one search holds in memory (about 40 times as much in every worker).
BLOCK_BYTES = 4 << 20
#: Text that is searched at a time, and the part of it that one lane walks through.
SEARCH_BYTES, LANE = 4 << 20, 1024
#: Passages are searched in groups by length, so that short ones don't shorten the jumps of all.
SHORTEST = (3, 8, 24)
#: Bytes at the start of a string that its tables look at.
MOST_REACH = 64
PAD = b"\0" * 8

#: Lower-case letters, digits and bytes of other alphabets stay; any other byte parts words.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)
)
RESULT = ["n_words", "n_hit", "passages", "items"]


def words(text: str | None) -> list[bytes]:
    """The words of a text in lower case."""
    return (text or "").encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


def spaced(parts: list[bytes]) -> bytes:
    """Words with one space around each, so that a passage is only found at whole words."""
    return b" %b " % b" ".join(parts)


def passages_of(items: list[tuple[str | None, str | None]], width: int) -> dict[bytes, list[str | None]]:
    """Every run of ``width`` words of the items (id, text), with the ids of the items that hold it."""
    found: dict[bytes, list[str | None]] = {}
    for item, text in items:
        parts = words(text)
        size = min(width, len(parts))
        for k in range(len(parts) - size + 1 if parts else 0):
            holders = found.setdefault(spaced(parts[k:k + size]), [])
            if item not in holders[-1:]:
                holders.append(item)
    return found


class PassageGroup:
    """Wu-Manber tables for strings of at least ``shortest`` bytes.

    A block is a string's last 8 bytes (3 for very short strings) within the
    first ``reach`` bytes, which all strings of the group have (64 at most).  ``jump`` says
    how far the search can move on from a block without passing the end of any
    string's first ``reach`` bytes; where it is 0, ``buckets`` holds the strings
    that end there in this block and begin with the same one.
    """

    def __init__(self, strings: list[bytes], shortest: int):
        self.reach = min(MOST_REACH, *map(len, strings))
        self.block = min(shortest, 8)
        heads = np.frombuffer(b"".join(PAD + s[:self.reach] for s in strings), dtype=np.uint8).reshape(len(strings), -1)
        longest = self.reach - self.block + 1
        self.bits = min(24, max(16, math.ceil(math.log2(4 * len(strings) * longest))))
        self.jump = np.full(1 << self.bits, longest, dtype=np.int16)
        for end in range(self.block, self.reach + 1):  # later blocks have shorter jumps and overwrite earlier ones
            last = np.ascontiguousarray(heads[:, end:end + 8]).view(np.uint64).ravel()
            self.jump[self._slot(last)] = self.reach - end
        lengths: dict[int, set[int]] = {}
        whole = b"".join(PAD + s + PAD for s in strings)
        sizes = np.array([len(s) + 16 for s in strings])
        starts = np.cumsum(sizes) - sizes + 8
        for key, s in zip(self._keys(blocks_of(whole), starts).tolist(), strings):
            lengths.setdefault(key, set()).add(len(s))
        self.keys = np.array(sorted(lengths), dtype=np.uint64)
        self.buckets = lengths

    def _slot(self, last: np.ndarray) -> np.ndarray:
        """The place of a block, given the 8 bytes that end with it."""
        return ((last >> np.uint64(64 - 8 * self.block)) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def _keys(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """The bucket of strings that begin at ``starts``."""
        last = blocks[starts + self.reach - 8] >> np.uint64(64 - 8 * self.block)
        first = blocks[starts] << np.uint64(64 - 8 * self.block)
        return last * np.uint64(0x9E3779B97F4A7C15) ^ first

    def starts(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where a string may begin, and its bucket; many lanes walk through the text side by side."""
        found = []
        end = np.arange(len(PAD) + self.reach, len(blocks), LANE)
        stop = np.minimum(end + LANE, len(blocks))
        while len(end):
            jump = self.jump[self._slot(blocks[end - 8])]
            found.append(end[jump == 0])
            end = end + np.maximum(jump, 1)
            on = end < stop
            end, stop = end[on], stop[on]
        start = np.concatenate([*found, np.empty(0, dtype=np.int64)]) - self.reach
        keys = self._keys(blocks, start)
        known = self.keys[np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)] == keys
        return start[known], keys[known]


def blocks_of(data: bytes) -> np.ndarray:
    """The 8 bytes from every place of ``data`` on, as one number each."""
    return np.ndarray((len(data) - 7,), dtype=np.uint64, buffer=data, strides=(1,))


class PassageSearch:
    """Finds the passages of a block of benchmark items in texts."""

    def __init__(self, items: list[tuple[str | None, str | None]], width: int):
        self.items = passages_of(items, width)
        edges = [*SHORTEST, math.inf]
        groups = [[s for s in self.items if low <= len(s) < high] for low, high in zip(edges, edges[1:])]
        self.groups = [PassageGroup(g, low) for g, low in zip(groups, SHORTEST) if g]

    def matches(self, whole: bytes) -> list[tuple[int, bytes]]:
        """(start, passage) of every occurrence, in order."""
        blocks = blocks_of(whole)
        found = []
        for group in self.groups:
            for start, key in zip(*(x.tolist() for x in group.starts(blocks))):
                for size in group.buckets[key]:
                    passage = whole[start:start + size]
                    if passage in self.items:
                        found.append((start, passage))
        return sorted(found)

    def search(self, texts: list[bytes]) -> list[tuple[list[int], list[int], list[str]]]:
        """Per text of spaced words: first words and ends of the passages in it, joined where they meet, and the items."""
        result = [([], [], set()) for _ in texts]
        whole = PAD + b"\n".join(texts) + b"\n" + PAD
        matches = self.matches(whole)
        if matches:
            sizes = np.array([len(t) + 1 for t in texts])
            edges = np.cumsum(sizes) - sizes + len(PAD)
            spaces = np.flatnonzero(np.frombuffer(whole, dtype=np.uint8) == 32)
            start = np.array([m[0] for m in matches])
            text = np.searchsorted(edges, start, side="right") - 1
            first = np.searchsorted(spaces, start) - np.searchsorted(spaces, edges[text])
            for k, word, (_, passage) in zip(text.tolist(), first.tolist(), matches):
                firsts, ends, items = result[k]
                end = word + passage.count(b" ") - 1
                if ends and word <= ends[-1]:
                    ends[-1] = max(end, ends[-1])
                else:
                    firsts.append(word)
                    ends.append(end)
                items.update(self.items[passage])
        return [(firsts, ends, sorted(items - {None})) for firsts, ends, items in result]


def _searched(shared: Broadcast) -> Callable[..., Column]:
    """A function of a text column that gives the passages of one block of items."""

    @F.pandas_udf("words long, firsts array<long>, ends array<long>, items array<string>")
    def searched(texts: pd.Series) -> pd.DataFrame:
        counts, rows = [], []

        def prepared() -> Iterator[bytes]:
            for text in texts:
                parts = words(text)
                counts.append(len(parts))
                yield spaced(parts)

        for part in parts_by_size(prepared(), SEARCH_BYTES):
            rows += shared.value.search(part)
        result = pd.DataFrame(rows, columns=["firsts", "ends", "items"])
        result.insert(0, "words", counts)
        return result

    return searched


def _joined(spans: Column) -> Column:
    """Ranges of words in order, those that overlap or meet made one."""
    empty = F.array().cast("array<struct<first:long,end:long>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        longer = F.struct(last["first"].alias("first"), F.greatest(last["end"], span["end"]).alias("end"))
        meets = F.coalesce(last["end"] >= span["first"], F.lit(False))
        return F.when(meets, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(F.concat(done, F.array(span)))

    return F.when(F.size(spans) < 2, spans).otherwise(F.aggregate(F.array_sort(spans), empty, add))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, width: int = 10, text: str = "text",
                            item_id: str = "item_id", item_text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` with n_words, n_hit, passages and items added.

    A passage is ``width`` words in a row of a benchmark item, or all words of
    an item that has fewer.  ``passages`` lists the ranges (first word, word
    after the last) of a document that such passages cover, n_hit their words,
    ``items`` the ids of the items they come from, as sorted distinct strings.
    Items without an id count as passages but are not listed; null texts and
    texts without words have none.  Columns of ``docs`` named like an added one
    are replaced.

    Benchmarks are small beside a corpus.  Still only ``block_bytes`` of their
    text are held in memory at a time; a larger benchmark takes several passes
    over ``docs``.
    """
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).filter("text is not null")
    items = written(items, "benchmark-items")
    blocks = max(1, math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / block_bytes))
    kept = F.struct(*[F.col(c) for c in docs.columns if c not in RESULT]).alias("doc")
    found = docs.select(kept, F.col(text).alias("text"), F.array().cast("array<struct<words:long,firsts:array<long>,ends:array<long>,items:array<string>>>").alias("found"))
    for k in range(blocks):
        block = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == k).distinct().collect()
        shared = docs.sparkSession.sparkContext.broadcast(PassageSearch([tuple(r) for r in block], width))

        if k:
            found = written(found, "benchmark-passages")
        found = found.select("doc", "text", F.concat("found", F.array(_searched(shared)("text"))).alias("found"))
    spans = F.flatten(F.transform("found", lambda f: F.transform(
        f["firsts"], lambda first, i: F.struct(first.alias("first"), F.get(f["ends"], i).alias("end")))))
    return (
        found.select("doc", F.col("found")[0]["words"].alias("n_words"), _joined(spans).alias("passages"),
                     F.array_sort(F.array_distinct(F.flatten(F.transform("found", lambda f: f["items"])))).alias("items"))
        .select("doc.*", "n_words", F.aggregate("passages", F.lit(0).cast("long"), lambda n, p: n + p["end"] - p["first"]).alias("n_hit"), "passages", "items")
    )
