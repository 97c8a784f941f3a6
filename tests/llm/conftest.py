"""Small made-up documents, with rows that are odd on purpose."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, _group string, label string"


def prose(rng: random.Random, n: int, syllables: str = "the and ing ion er th re ou st") -> str:
    parts = syllables.split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and long texts, exact and near copies, a null doc_id and columns with clashing names."""
    rng = random.Random(7)
    base = prose(rng, 120)
    near = [" ".join([*base.split()[:k], "changed", *base.split()[k + 1:]]) for k in (10, 50, 90)]
    texts = [None, "", " \n\t ", "one two", "One TWO", "one two three four five", base, base, *near, prose(rng, 6000)]
    texts += ["x" * 5000, "!!! ... 123", "It's he'll\n\n a  b <|endoftext|> é日本😀", *(prose(rng, rng.randint(1, 60)) for _ in range(60))]
    rows = [(k, t, "en", [None, "a", "b"][k % 3], 1, "g", "l") for k, t in enumerate(texts)]
    rows.append((None, "a row without an id", None, None, None, None, None))
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
