"""Memory stays bounded where texts are very long: work is cut by size, and so are samples to learn from."""

from rarebird.llm.batches import parts_by_size
from rarebird.llm.token_counts import TokenCounter, count_tokens
from rarebird.llm.training import training_sample


def test_parts_hold_all_texts_in_order_within_the_limit():
    texts = ["", "aaaa", "b" * 30, "cc", "", "dddddd", "eee"]
    parts = list(parts_by_size(texts, 10))
    assert [t for part in parts for t in part] == texts
    assert all(len(part) == 1 or sum(map(len, part)) <= 10 for part in parts)
    assert list(parts_by_size([], 10)) == []


def test_long_and_short_texts_are_counted_together(spark, tokenizer_dir):
    path = f"{tokenizer_dir}/byte_bpe_50k.json"
    texts = ["some words " * 60_000, None, "x", "some words " * 120_000, "y z"]
    got = {r["doc_id"]: r["n_tokens"] for r in count_tokens(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1), path).collect()}
    assert got == {k: int(TokenCounter(path).count([t or ""])[0]) for k, t in enumerate(texts)}


def test_samples_of_long_texts_are_smaller(spark):
    docs = spark.createDataFrame([(k, "x" * (1_000 if k % 2 else 10), k % 2) for k in range(4_000)], "doc_id long, text string, kind int")
    sample = training_sample(docs, "kind", per_label=400, mean_length=100)
    short, long = (sum(label == kind for _, label in sample) for kind in (0, 1))
    assert 300 < short < 500 and 20 < long < 65
    assert len(training_sample(docs.limit(0), "kind", 400)) == 0


def test_samples_are_the_same_when_labels_are_a_table_of_their_own(spark):
    docs = spark.createDataFrame([(k % 900, f"text {k}" if k % 7 else None, k % 900 % 3 or None) for k in range(1_000)], "doc_id long, text string, kind int")
    labels = docs.select("doc_id", "kind").distinct()
    sample = training_sample(docs.drop("kind"), "kind", per_label=100, labels=labels)
    assert sample == training_sample(docs, "kind", per_label=100) and 120 < len(sample) < 280
