"""Shingle and embedding joins against comparing every pair."""

from __future__ import annotations

import math
import random
import re
from pathlib import Path

import numpy as np

from rarebird.llm.graph import connected_components
from rarebird.llm.ngram_join import meetings, near_duplicate_documents
from rarebird.llm.vector_dedup import near_duplicate_vectors, tiles
from rarebird.session import checkpoint_root


def components(nodes, linked):
    """Smallest node reachable from each, by following links one after another."""
    found = {}
    for start in sorted(nodes):
        if start in found:
            continue
        todo = [start]
        while todo:
            a = todo.pop()
            if a not in found:
                found[a] = start
                todo += [b for b in nodes if b not in found and linked(a, b)]
    return found


def shingles(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def check_documents(df):
    rows = df.select("doc_id", "text").filter("doc_id is not null").collect()
    sets = {r["doc_id"]: shingles(r["text"]) for r in rows}
    alike = lambda a, b: bool(sets[a]) and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    expected = components(list(sets), alike)
    got = near_duplicate_documents(df).filter("doc_id is not null").collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {k: (len(sets[k]), c) for k, c in expected.items()}
    return expected


def test_documents_with_odd_rows(odd_docs):
    found = check_documents(odd_docs)
    assert found[4] == 3 and found[7] == 6 and len({found[k] for k in (6, 8, 9, 10)}) == 1
    result = near_duplicate_documents(odd_docs)
    assert result.count() == odd_docs.count() and result.columns[:7] == odd_docs.columns
    assert result.filter("doc_id is null").first()["component_id"] is None


def test_groups_of_near_copies_and_shared_passages(spark):
    """Copies of one text with many small changes, chains of changes, and texts that share a passage only."""
    rng = random.Random(3)
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    base, passage = [word() for _ in range(150)], [word() for _ in range(60)]
    texts = []
    for _ in range(60):
        copy = base.copy()
        for k in rng.sample(range(len(copy)), 4):
            copy[k] = word()
        texts.append(copy)
    chain = base[::-1]
    for _ in range(30):
        chain = chain.copy()
        for k in rng.sample(range(len(chain)), 3):
            chain[k] = word()
        texts.append(chain)
    texts += [[word() for _ in range(rng.randint(5, 90))] + passage for _ in range(60)]
    texts += [base[:n] for n in (149, 120, 113, 100, 4, 3)]
    rng.shuffle(texts)
    docs = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string").repartition(5)
    assert len(set(check_documents(docs).values())) < len(texts) - 60


def test_no_documents(no_docs):
    assert near_duplicate_documents(no_docs).count() == 0


def test_long_chains_and_hubs_become_components(spark):
    edges = [(k, k + 1) for k in range(300)] + [(1000, k) for k in range(1001, 1200)] + [(5000, 5000)]
    found = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert all(found[k] == 0 for k in range(301)) and all(found[k] == 1000 for k in range(1000, 1200))


def test_vectors_with_odd_rows(spark):
    rng = np.random.default_rng(1)
    centres = rng.standard_normal((12, 64))
    rows = []
    for k in range(300):
        v = centres[k % 12] + rng.standard_normal(64) * rng.choice([0.1, 0.25, 0.3])
        rows.append((k, v.astype(np.float32).tolist(), int(k % 3)))
    hot = rows[0][1]
    rows += [(300 + k, hot, 0) for k in range(40)]
    rows += [
        (400, None, 0), (401, [0.0] * 64, 0), (402, [None] + hot[1:], 0), (403, [math.nan] + hot[1:], 0),
        (404, [math.inf] + hot[1:], 0), (405, hot, None), (406, hot[:3], 0), (407, [], 0), (408, [x * 2 for x in hot], 0),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], "vec_id long, embedding array<float>, label int, node string")
    usable = {i: (np.array(v, dtype=np.float64), label) for i, v, label in rows if v and label is not None and None not in v and np.isfinite(v).all() and any(v)}

    def linked(a, b):
        (x, p), (y, q) = usable.get(a, (None, None)), usable.get(b, (None, None))
        return a != b and x is not None and y is not None and p == q and len(x) == len(y) and x @ y / np.sqrt((x @ x) * (y @ y)) >= 0.93

    ids = [r[0] for r in rows]
    expected = components(ids, linked)
    result = near_duplicate_vectors(table)
    got = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in result.collect()}
    assert got == {i: (sum(linked(i, j) for j in ids), expected[i], expected[i] == i) for i in ids}
    assert got[300][0] > 39 and near_duplicate_vectors(table.limit(0)).count() == 0


def test_many_vectors_of_a_label_meet_once_and_travel_little(spark):
    rng = np.random.default_rng(5)
    vectors = rng.standard_normal((3000, 64))
    vectors[1::3] = vectors[::3] + rng.standard_normal((1000, 64)) * 0.35
    vectors[2000:2400] = vectors[7] + rng.standard_normal((400, 64)) * 0.25
    vectors = vectors.astype(np.float32)
    table = spark.createDataFrame([(k, v.tolist(), 1) for k, v in enumerate(vectors)], "vec_id long, embedding array<float>, label int")
    stored = lambda: sum(f.stat().st_size for f in Path(checkpoint_root(spark)).rglob("*.parquet"))
    before = stored()
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_duplicate_vectors(table).collect()}
    assert stored() - before < 3 * vectors.nbytes
    unit = vectors.astype(np.float64) / np.linalg.norm(vectors.astype(np.float64), axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.93
    expected = components(range(3000), lambda a, b: linked[a, b])
    assert got == {k: (int(linked[k].sum()) - 1, expected[k]) for k in range(3000)}
    assert len(set(expected.values())) < 2600 and sum(n > 100 for n, _ in got.values()) > 300

    dealt = tiles(table.selectExpr("vec_id AS node", "1L AS copies", "CAST(label AS long) AS label", "embedding"))
    assert dealt.count() == 2 * len(vectors)
    places = dealt.select("node", "tile", "visits").toPandas()
    met = places[~places["visits"]].merge(places, on="tile").query("node_x != node_y")
    met = met[met["visits_y"] | (met["node_x"] < met["node_y"])]
    assert len(met) == 3000 * 2999 // 2


def _template_pages(rng, count, own, shared=80):
    word = lambda: "".join(rng.choices("abcdefgh", k=6))
    template = [word() for _ in range(shared)]
    return [" ".join(template + [word() for _ in range(own)]) for _ in range(count)]


def test_pages_of_a_template_that_share_too_little_never_meet(spark):
    entry = "token long, doc_id long, n int, place int, group long"
    # one list in which every page has a fifth of its own shingles before the first shared one
    pages = spark.createDataFrame([(1, k, 100 + k % 3, 20 + k % 3, k) for k in range(2000)], entry)
    assert meetings(pages, pages, 75).count() == 0
    # sets that can still be similar do meet, the larger one in second place
    near = spark.createDataFrame([(1, 1, 100, 3, 1), (1, 2, 110, 9, 2), (1, 3, 140, 0, 3), (2, 4, 100, 0, 4)], entry)
    met = {(r.doc_id, r.doc_id2) for r in meetings(near, near, 75).collect()}
    assert {(1, 2)} <= met and not any(4 in pair and pair != (4, 4) or pair == (1, 3) for pair in met)


def test_templates_around_the_least_similarity(spark):
    rng = random.Random(8)
    texts = [t for own in (8, 11, 12, 13, 14, 17, 25) for t in _template_pages(rng, 30, own)]
    texts += _template_pages(rng, 30, 11, 300) + _template_pages(rng, 4, 2)
    rng.shuffle(texts)
    found = check_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4))
    assert 30 < len(set(found.values())) < len(texts)
