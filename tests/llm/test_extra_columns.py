"""Columns an operator doesn't know pass through it with their values, also under names it uses itself."""

import pytest
from pyspark.sql import functions as F

from rarebird.llm.decontamination import find_benchmark_passages
from rarebird.llm.fill_middle import fill_in_middle
from rarebird.llm.language import identify_language
from rarebird.llm.line_dedup import drop_boilerplate
from rarebird.llm.mixing import mix_sources
from rarebird.llm.ngram_join import near_duplicate_documents
from rarebird.llm.toxicity import score_toxicity
from rarebird.llm.vector_dedup import near_duplicate_vectors

NAMES = ["_group", "_found", "_site", "_s", "_lines", "_kept", "_id", "_key", "_pages", "_all", "_turn", "_text", "node", "doc", "found", "weight"]
LABELS = "doc_id long, toxic int"


@pytest.mark.parametrize("operator", [
    near_duplicate_documents, identify_language, drop_boilerplate, mix_sources, fill_in_middle,
    lambda docs: score_toxicity(docs, docs.sparkSession.createDataFrame([(3, 1), (4, 0), (6, 0), (8, 1)], LABELS)),
    lambda docs: find_benchmark_passages(docs, docs.sparkSession.createDataFrame([(1, "one two three")], "item_id long, text string")),
])
def test_documents_keep_other_columns(odd_docs, operator):
    docs = odd_docs.select("doc_id", "text", "lang", "source", *[F.concat(F.lit(n), F.coalesce("doc_id", F.lit(-1))).alias(n) for n in NAMES])
    rows = operator(docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert all(r[n] == f"{n}{-1 if r.doc_id is None else r.doc_id}" for n in NAMES)


def test_vectors_keep_other_columns(spark):
    rows = [(k, [1.0, float(k % 3)], 0, *[f"{n}{k}" for n in NAMES]) for k in range(12)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int, " + ", ".join(f"{n} string" for n in NAMES))
    got = near_duplicate_vectors(table).collect()
    assert len(got) == 12 and all(r[n] == f"{n}{r.vec_id}" for r in got for n in NAMES)


def test_a_column_with_a_leading_mark_can_be_the_site(spark):
    pages = [(k, f"menu\npage {k}", "a" if k < 20 else f"s{k}") for k in range(40)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, _site string")
    got = {r.doc_id: (r.text, r._site) for r in drop_boilerplate(docs, site="_site").collect()}
    assert got[3] == ("page 3", "a") and got[30] == ("menu\npage 30", "s30")
