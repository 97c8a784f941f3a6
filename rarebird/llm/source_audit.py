"""How far the sources of a language differ in their words, and which words set each source apart.

Terms are counted twice: first the documents of a language that hold each term,
to keep the common ones, then the occurrences of the kept terms in every source,
by streaming the texts through a transducer of the vocabulary.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebird.llm.batches import record_batch
from rarebird.llm.staging import written
from rarebird.llm.transducer import TermTransducer

#: Plain letters, in lower case, and bytes of other alphabets make terms; any other byte parts them.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Distinct terms that a task counts before it hands its counts on, and the text it reads between looks at their number.
MOST_TALLIED, LOOK_BYTES = 500_000, 4 << 20
#: Terms of one transducer, and the transducers held in memory at a time.
MOST_TERMS, LOAD_BYTES = 250_000, 256 << 20
#: Cells of a table of sources by terms that one task compares, unless there are more sources than terms in it.
CELLS = 1 << 16
#: Shares are whole numbers of billionths.
SCALE = 1_000_000_000


def tallies(batches: Iterator[pa.RecordBatch], once: bool) -> Iterator[dict[tuple, Counter]]:
    """Counts of the terms of ``text`` per value of the other columns; a document counts each term ``once`` or every time."""
    counts: dict[tuple, Counter] = defaultdict(Counter)
    seen = 0
    for batch in batches:
        *groups, texts = (column.to_pylist() for column in batch.columns)
        for *group, text in zip(*groups, texts):
            terms = text.encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()
            counts[tuple(group)].update(set(terms) if once else terms)
            seen += len(text)
            if seen > LOOK_BYTES:
                seen = 0
                if sum(map(len, counts.values())) > MOST_TALLIED:
                    yield counts
                    counts = defaultdict(Counter)
    yield counts


def common_terms(docs: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term) of the terms in at least ``min_docs`` documents of a language; terms are UTF-8 bytes."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in tallies(batches, once=True):
            for (lang,), terms in counts.items():
                yield record_batch([(lang, t, n) for t, n in terms.items()], lang=pa.string(), term=pa.binary(), docs=pa.int64())

    found = docs.select("lang", "text").mapInArrow(counted, "lang string, term binary, docs long")
    return found.groupBy("lang", "term").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= min_docs).select("lang", "term")


def transducers(terms: DataFrame) -> DataFrame:
    """(lang, first, terms, machine): one transducer for each range of up to ``MOST_TERMS`` sorted terms."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, run = None, []

        def machine() -> pa.RecordBatch:
            row = [(now, run[0], len(run), pickle.dumps(TermTransducer(run)))] if run else []
            return record_batch(row, lang=pa.string(), first=pa.binary(), terms=pa.int64(), machine=pa.binary())

        for batch in batches:
            for lang, term in zip(batch["lang"].to_pylist(), batch["term"].to_pylist()):
                if lang != now or len(run) == MOST_TERMS:
                    yield machine()
                    now, run = lang, []
                run.append(term)
        yield machine()

    parts = max(1, terms.count() // MOST_TERMS)
    return terms.repartitionByRange(parts, "lang", "term").sortWithinPartitions("lang", "term").mapInArrow(
        built, "lang string, first binary, terms long, machine binary")


class Vocabulary:
    """Transducers of ranges of sorted terms, by language, with the ordinal each one starts at."""

    def __init__(self, rows: list[tuple[str, bytes, int, bytes]]):
        self.ranges: dict[str, tuple[list[bytes], list[int], list[TermTransducer]]] = {}
        for lang, first, start, machine in sorted(rows):
            for values, value in zip(self.ranges.setdefault(lang, ([], [], [])), (first, start, pickle.loads(machine))):
                values.append(value)

    def ordinals(self, lang: str, words: list[bytes]) -> np.ndarray:
        """Each word's ordinal among the terms of its language; -1 if it is none of those here."""
        firsts, starts, machines = self.ranges.get(lang, ([], [], []))
        found = np.full(len(words), -1, dtype=np.int64)
        place = np.array([bisect_right(firsts, w) for w in words], dtype=np.int64) - 1
        for k in np.unique(place[place >= 0]).tolist():
            here = np.flatnonzero(place == k)
            ordinal = machines[k].ordinals([words[i] for i in here.tolist()])
            found[here] = np.where(ordinal < 0, -1, ordinal + starts[k])
        return found

    def term(self, lang: str, ordinal: int) -> str | None:
        firsts, starts, machines = self.ranges.get(lang, ([], [], []))
        k = bisect_right(starts, ordinal) - 1
        if k < 0 or ordinal - starts[k] >= machines[k].size:
            return None
        return machines[k].term(ordinal - starts[k]).decode("utf-8", "surrogatepass")


def vocabularies(machines: DataFrame) -> list[Broadcast]:
    """All transducers, in broadcasts of at most ``LOAD_BYTES``; one suffices unless millions of terms are kept."""
    spark = machines.sparkSession
    ranges = sorted(machines.select("lang", "first", "terms", F.octet_length("machine")).collect())
    loads, room, start = [], 0, Counter()
    for lang, first, terms, size in ranges:
        if size > room:
            loads.append({})
            room = LOAD_BYTES
        loads[-1][lang, bytes(first)] = start[lang]
        start[lang] += terms
        room -= size
    shared = []
    for load in loads or [{}]:
        low, high = min(load, default=("", b"")), max(load, default=("", b""))
        place = F.struct("lang", "first")
        edge = lambda key: F.struct(F.lit(key[0]).alias("lang"), F.lit(bytearray(key[1])).alias("first"))
        rows = machines.filter((place >= edge(low)) & (place <= edge(high))).select("lang", "first", "machine").collect()
        shared.append(spark.sparkContext.broadcast(Vocabulary([(r[0], bytes(r[1]), load[r[0], bytes(r[1])], bytes(r[2])) for r in rows])))
    return shared


def recounted(docs: DataFrame, vocabulary: Broadcast) -> DataFrame:
    """(lang, source, term, n): occurrences of each term, by ordinal; a row of term -1 for every source of a language."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for counts in tallies(batches, once=False):
            for (lang, source), terms in counts.items():
                ordinal = vocabulary.value.ordinals(lang, list(terms))
                n = np.fromiter(terms.values(), np.int64, len(terms))
                kept = ordinal >= 0
                ordinal, n = np.append(ordinal[kept], -1), np.append(n[kept], 0)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * len(n), pa.string()), pa.array([source] * len(n), pa.string()), pa.array(ordinal), pa.array(n)],
                    names=["lang", "source", "term", "n"])

    return docs.select("lang", "source", "text").mapInArrow(counted, "lang string, source string, term long, n long")


def _share(n: str | Column, total: Column) -> Column:
    """1 + floor(10^9 (n + 2) / total), exact for any counts."""
    n = F.col(n) if isinstance(n, str) else n
    wide = (F.lit(SCALE).cast("decimal(10,0)") * (n + 2).cast("decimal(20,0)")).alias("a")
    return F.lit(1) + F.call_function("div", wide, total.cast("decimal(20,0)"))


def _distances(block: pd.DataFrame) -> pd.DataFrame:
    """The distance of every pair of sources over one range of terms; rows of term -1 hold a source's share of absent terms."""
    absent = block[block["term"] < 0].sort_values("source")
    shares = np.repeat(absent["share"].to_numpy()[:, None], absent["width"].iloc[0], axis=1)
    present = block[block["term"] >= 0]
    names = absent["source"].to_numpy()
    row = pd.Index(names).get_indexer(present["source"])
    shares[row, present["term"].to_numpy() - absent["start"].iloc[0]] = present["share"].to_numpy()
    parts = []
    for k in range(len(names) - 1):
        apart, both = shares[k + 1:] - shares[k], shares[k + 1:] + shares[k]
        parts.append(pd.DataFrame({"source": names[k], "item": names[k + 1:], "value": (apart * apart // both).sum(axis=1)}))
    result = pd.concat(parts) if parts else pd.DataFrame({"source": [], "item": [], "value": []})
    result.insert(0, "lang", absent["lang"].iloc[0])
    return result


def _pairs(groups: DataFrame, counts: DataFrame) -> DataFrame:
    """(lang, source, item, value) for both directions of every pair of sources of a language."""
    size = F.greatest(F.floor(F.lit(CELLS) / F.col("sources")), F.col("sources")).cast("long")
    groups = groups.withColumn("size", size)
    blocks = F.sequence(F.lit(0).cast("long"), F.greatest(F.floor((F.col("kept") - 1) / F.col("size")), F.lit(0)).cast("long"))
    absent = groups.filter("sources > 1").withColumn("block", F.explode(blocks)).withColumn("start", F.col("block") * F.col("size")).select(
        "lang", "source", "block", F.lit(-1).cast("long").alias("term"), F.col("absent").alias("share"), "start",
        F.greatest(F.least("size", F.col("kept") - F.col("start")), F.lit(0).cast("long")).alias("width"))
    present = counts.filter("sources > 1").select(
        "lang", "source", F.floor(F.col("term") / size).cast("long").alias("block"), "term", "share",
        F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("width"))
    sums = (
        absent.unionByName(present).groupBy("lang", "block")
        .applyInPandas(_distances, "lang string, source string, item string, value long")
        .groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    )
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    return sums.select("lang", "value", both.alias("pair")).select("lang", "pair.source", "pair.item", "value")


def _named(vocabulary: Broadcast) -> Callable[..., Column]:
    @F.pandas_udf("string")
    def named(langs: pd.Series, ordinals: pd.Series) -> pd.Series:
        return pd.Series([vocabulary.value.term(lang, k) for lang, k in zip(langs, ordinals)], dtype=object)

    return named


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source",
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how each source of a language differs from the others.

    Terms are runs of letters, in lower case; a language keeps those in at
    least ``min_docs`` of its documents.  A term's share of a source, or of the
    whole language, is 1 + floor(10^9 (count + 2) / (all counts + 2 terms kept)),
    and two shares p and q are floor((p - q)^2 / (p + q)) apart, all in whole
    numbers.  Part ``pair`` ranks the other sources of the language by their
    distance summed over all kept terms, part ``term`` the ``top_terms`` terms
    that the source uses more than the language does.  Ties go by the item's
    UTF-8 bytes, which for terms is the order of their ordinals.

    A null text, language or source counts as empty; repeated rows count each
    time.  Sources without a kept term take part in pairs.  Other columns of
    ``docs`` are left out.  An empty table gives an empty result.
    """
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name)
                         for c, name in ((lang, "lang"), (source, "source"), (text, "text"))])
    terms = written(common_terms(docs, min_docs), "common-terms")
    shared = vocabularies(written(transducers(terms), "term-transducers"))
    found = recounted(docs, shared[0])
    for vocabulary in shared[1:]:
        found = found.unionAll(recounted(docs, vocabulary))
    counts = written(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n")), "term-counts")

    kept = terms.groupBy("lang").agg(F.count("*").alias("kept"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = totals.groupBy("lang").agg(F.count("*").alias("sources"), F.sum("total").alias("lang_total"))
    langs = langs.join(kept, "lang", "left").withColumn("kept", F.coalesce("kept", F.lit(0).cast("long")))
    everything = lambda total: F.nullif(F.col(total) + 2 * F.col("kept"), F.lit(0).cast("long"))
    groups = written(totals.join(langs, "lang").withColumn("absent", F.coalesce(_share(F.lit(0), everything("total")), F.lit(1).cast("long"))), "term-groups")
    present = counts.filter("term >= 0").join(groups, ["lang", "source"]).withColumn("share", _share("n", everything("total")))

    whole = counts.filter("term >= 0").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"))
    p, q = F.col("share"), _share("lang_n", everything("lang_total"))
    apart = present.join(whole, ["lang", "term"]).withColumn("q", q).filter(p > F.col("q")).withColumn(
        "value", F.call_function("div", (p - F.col("q")) * (p - F.col("q")), p + F.col("q")))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "term")
    best = apart.select("lang", "source", "term", "value", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= top_terms)
    named = F.coalesce(*[_named(v)("lang", "term") for v in shared])
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return _pairs(groups, present).withColumn("part", F.lit("pair")).withColumn("rank", F.row_number().over(order)).select(columns).unionAll(
        best.withColumn("part", F.lit("term")).withColumn("item", named).select(columns))
