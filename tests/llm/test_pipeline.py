"""Stages of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import os
import random
from collections import Counter

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(rng, n):
    return " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 8))) for _ in range(n))


def _docs(spark, rows):
    return spark.createDataFrame([(k, t, "en", s, len(t or "")) for k, t, s in rows], SCHEMA)


def test_texts_stay_when_no_language_can_be_learned(spark):
    rows = [(1, "some words", None), (2, "123 !!", None), (3, None, None), (4, "ein Satz", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert {r["doc_id"] for r in corpus_pipeline.with_language(spark, docs, "").collect()} == {1, 4}


def test_repeated_lines_go_and_sizes_follow(spark):
    docs = _docs(spark, [(k, f"menu\nown line {k}", "a") for k in range(20)] + [(50, None, "a")])
    rows = {r.doc_id: r for r in corpus_pipeline.without_boilerplate(spark, docs, "").collect()}
    assert len(rows) == 21 and rows[50].text is None
    assert all(rows[k].text == f"own line {k}" and rows[k].n_chars == len(rows[k].text) for k in range(20))


def test_one_document_of_each_group_stays(spark):
    rng = random.Random(1)
    text, other = _prose(rng, 80), _prose(rng, 80)
    near = text + " end"
    rows = [(5, text, "a"), (3, near, "a"), (9, other, "b"), (9, other, "b"), (7, None, "a"), (8, "", "a")]
    rows += [(None, "no id", "a"), (None, "no id", "b"), (None, "no id either", "a"), (None, None, "a")]
    got = corpus_pipeline.without_near_copies(spark, _docs(spark, rows), "")
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert Counter((r.doc_id, r.text) for r in got.collect()) == Counter(
        [(3, near), (9, other), (7, None), (8, ""), (None, "no id"), (None, "no id either"), (None, None)])
    unique = _docs(spark, rows[:3])
    assert {r.doc_id for r in corpus_pipeline.without_near_copies(spark, unique, "").collect()} == {3, 9}


def test_mixing_repeats_documents_as_often_as_they_are_taken(spark):
    rng = random.Random(2)
    docs = _docs(spark, [(k, _prose(rng, 20), "abc"[k % 3]) for k in range(90)])
    words = Counter()
    for r in corpus_pipeline.mixed(spark, docs, "").collect():
        words[r.source] += len(r.text.split())
    # 600 words each and 2,700 to share by weights 3, 1, 2: a stops at twice its own, b and c share the rest
    assert all(abs(words[s] - share) <= 40 for s, share in {"a": 1200, "b": 500, "c": 1000}.items()), words


def test_all_stages_together(spark, scratch, tokenizer_dir):
    rng = random.Random(3)
    rows = [(k, f"site menu\n{_prose(rng, 60)}", f"s{k % 2}") for k in range(60)]
    rows += [(100 + k, rows[k][1] + " end", rows[k][2]) for k in range(10)] + [(200, None, "s0"), (201, "12 !?", "s1")]
    base = os.path.join(scratch, "pipeline")
    _docs(spark, rows).write.parquet(os.path.join(base, "documents.parquet"))
    placed = corpus_pipeline.run(spark, base).collect()
    assert {r.doc_id for r in placed} <= set(range(60)) and placed
    ends: dict = {}
    for r in sorted(placed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 1024
