"""Language, toxicity, boilerplate and mixing on small made-up corpora, and vector search against all scores."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from rarebird.llm.language import identify_language
from rarebird.llm.line_dedup import drop_boilerplate
from rarebird.llm.mixing import mix_sources
from rarebird.llm.toxicity import score_toxicity
from rarebird.llm.vector_search import top_inner_products

SYLLABLES = {"en": "the and ing ion er th re ou st", "de": "sch ung ein ich keit ver zu ße ü", "es": "ción que os la ado ñ ez ar mi"}


def prose(rng, n, lang="en"):
    return " ".join("".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4))) for _ in range(n))


def test_languages_are_told_apart(spark, odd_docs, no_docs):
    rng = random.Random(1)
    rows = [(k, prose(rng, rng.randint(5, 80), lang := rng.choice(list(SYLLABLES))), lang) for k in range(400)]
    rows += [(400, None, "en"), (401, "123 !!", "en"), (402, prose(rng, 30, "de"), None)]
    got = {r["doc_id"]: r for r in identify_language(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    tested = [k for k, _, _ in rows[:400] if got[k]["held_out"]]
    assert 50 < len(tested) < 110
    assert np.mean([got[k]["lang_pred"] == got[k]["lang"] for k in tested]) > 0.97
    assert [got[k]["lang_pred"] for k in (400, 401, 402)] == ["und", "und", "de"]
    assert all(0 <= r["score"] <= 1 for r in got.values())
    assert identify_language(odd_docs).count() == odd_docs.count() and identify_language(no_docs).count() == 0


def test_toxic_words_are_found_in_unseen_texts(spark, odd_docs, no_docs):
    """The insults are made up for the test."""
    rng = random.Random(2)
    rows, labels = [], []
    for k in range(500):
        words, toxic = prose(rng, rng.randint(20, 90)).split(), int(k % 5 == 0)
        for _ in range(3 * toxic):
            words.insert(rng.randint(0, len(words)), rng.choice(["blarghhead", "Blarghface,", "snorkwit"]))
        rows.append((k, " ".join(words)))
        labels.append((k, toxic))
    labels += [(3, None), (None, 1)]
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    got = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), table).collect()
    tested = [r for r in got if r["held_out"]]
    assert np.mean([r["predicted"] == int(r["doc_id"] % 5 == 0) for r in tested]) > 0.97
    some = next(r for r in tested if r["doc_id"] % 5 == 0 and r["spans"])
    assert all(some["text"][s["start"]:s["end"]].lower()[:5] in ("blarg", "snork") for s in some["spans"])
    odd = score_toxicity(odd_docs, table)
    assert odd.count() == odd_docs.count() and odd.filter("text is null or text = ''").filter("score > 0").isEmpty()
    assert score_toxicity(no_docs, table.limit(0)).count() == 0


def test_lines_common_on_a_site_go(spark, odd_docs, no_docs):
    rng = random.Random(3)
    rows = []
    for k in range(200):
        site = ["a", "b", None][k % 3]
        lines = [prose(rng, 5), "", "menu " if k % 2 else "menu", "menu"] + ["rare notice"] * (k % 40 == 0)
        rows.append((k, "\n".join(lines if site != "b" or k % 60 == 1 else lines[:1]), site))
    rows += [(300, "menu\nown line", "tiny"), (301, None, "a")]
    pages, counts = Counter(s for _, _, s in rows), defaultdict(set)
    for k, text, site in rows:
        for line in (text or "").split("\n"):
            counts[site, line.strip(" ")].add(k)

    def clean(text, site):
        common = lambda x: x and len(counts[site, x]) >= 3 and len(counts[site, x]) > 0.01 * pages[site]
        return None if text is None else "\n".join(x for x in text.split("\n") if not common(x.strip(" ")))

    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()}
    assert got == {k: clean(text, site) for k, text, site in rows}
    assert "menu" not in got[0] and got[300].startswith("menu")
    assert drop_boilerplate(odd_docs).count() == odd_docs.count() and drop_boilerplate(no_docs).count() == 0


def test_small_sites_lose_their_menus_but_not_copied_pages(spark):
    pages = [f"menu\nstory {k}" + "\nquoted" * (k < 2) for k in range(6)] + ["copied\npage"] * 5
    docs = spark.createDataFrame([(k, t, "small") for k, t in enumerate(pages)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(docs).collect()}
    assert got == {k: t.removeprefix("menu\n") for k, t in enumerate(pages)}


@pytest.mark.parametrize("size", [500, 3000])
def test_lines_of_more_than_a_hundredth_of_a_site_go(spark, size):
    most = size // 100
    pages = [f"story {k}" + "\nsection menu" * (k <= most) + "\nsaying" * (k < most) for k in range(size)]
    docs = spark.createDataFrame([(k, t, "site") for k, t in enumerate(pages)], "doc_id long, text string, source string")
    got = {r["doc_id"]: r["text"] for r in drop_boilerplate(docs).collect()}
    assert got == {k: t.replace("\nsection menu", "") for k, t in enumerate(pages)}


@pytest.mark.parametrize("share", [1.5, 0.5, 2.5])
def test_sources_come_near_their_targets(spark, share):
    rng = random.Random(4)
    sources = ["a"] * 30 + ["b"] * 5 + ["c"] * 3 + ["é", None]
    rows = [(k, rng.choice(sources), " ".join("w" for _ in range(rng.randint(0, 60)))) for k in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string")
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(text.split())
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}
    target, free, budget = {}, set(order), share * sum(sizes.values())
    while free:  # the excess of full sources goes to the others by weight
        level = budget / sum(weight[s] for s in free)
        full = {s for s in free if weight[s] * level > 2 * sizes[s]}
        for s in full or free:
            target[s] = 2 * sizes[s] if full else weight[s] * level
        budget -= sum(2 * sizes[s] for s in full)
        free = free - full if full else set()
    got = mix_sources(docs, share=share).collect()
    taken = Counter()
    for r in got:
        assert r["size"] == len(r["text"].split()) and r["taken"] in (0, r["size"], 2 * r["size"])
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        taken[r["source"]] += r["taken"]
    assert len(got) == len(rows) and all(abs(taken[s] - target[s]) <= 130 for s in order)


def test_sources_that_fill_at_the_same_level_share_the_budget(spark):
    rows = [(k, source, "w " * 10) for k, source in enumerate("a" * 30 + "b" * 10 + "c" * 20)]
    got = mix_sources(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    assert {r["source"]: r["target"] for r in got} == pytest.approx({"a": 450, "b": 150, "c": 300})


def test_mixing_odd_rows(odd_docs, no_docs):
    once = {r["doc_id"]: r["taken"] for r in mix_sources(odd_docs).collect()}
    assert once == {r["doc_id"]: r["taken"] for r in mix_sources(odd_docs.repartition(5)).collect()}
    assert len(once) == odd_docs.count() and once[0] == 0 and mix_sources(no_docs).count() == 0


def test_search_finds_the_best_of_all_scores(spark):
    rng = np.random.default_rng(5)
    vectors = {k: rng.standard_normal(16).astype(np.float32) * (1 + k % 7) for k in range(700)}
    vectors |= {k: vectors[40] for k in range(700, 730)}  # ties
    rows = [(k, v.tolist()) for k, v in vectors.items()]
    rows += [(740, None), (760, [float("nan")] * 16), (780, [None] * 16), (None, vectors[1].tolist()), (800, [1.0, 2.0]), (801, [3.0, 1.0])]
    whole = {k: np.floor(64 * v.astype(np.float64)) for k, v in vectors.items()}
    expected = {(800, 1, 801, 64 * 64 * 5)}
    for q in range(0, 730, 20):
        best = sorted(((-int(whole[q] @ x), k) for k, x in whole.items() if k != q))[:20]
        expected |= {(q, rank, k, -score) for rank, (score, k) in enumerate(best, 1)}
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(4)
    assert {tuple(r) for r in top_inner_products(table).collect()} == expected
    assert top_inner_products(table.limit(0)).count() == 0
