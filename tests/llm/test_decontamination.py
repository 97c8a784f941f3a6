import random
import re

import pytest

from rarebird.llm import decontamination
from rarebird.llm.decontamination import PassageSearch, find_benchmark_passages, spaced, words

WORD = re.compile("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _words(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def _expected(text, items, width):
    """Every window of every item compared with every place of the text."""
    doc, hit, found = _words(text), set(), set()
    for item, passage in items:
        w = _words(passage)
        size = min(width, len(w))
        for k in range(len(w) - size + 1 if w else 0):
            for at in range(len(doc) - size + 1):
                if doc[at:at + size] == w[k:k + size]:
                    hit |= set(range(at, at + size))
                    found |= {str(item)} if item is not None else set()
    return len(doc), hit, sorted(found)


def _tables(seed):
    rng = random.Random(seed)
    vocabulary = ["a", "b", "the", "Thé", "longer", "7", "word", "WORD", "x1", "日本"]

    def say(n, joint=(" ", ", ", "\n", " - ")):
        return "".join(rng.choice(vocabulary) + rng.choice(joint) for _ in range(n))

    items = [(k, say(rng.randint(4, 12))) for k in range(25)]
    items += [(100, "a"), (101, "x1 Longer"), (102, None), (103, "!?"), (104, ""), (None, say(6)), (5, items[4][1]), (7, items[7][1])]
    docs = [None, "", " ", "?!", "word", "b a b", say(3000), "aa ba ab", items[3][1] * 3]
    docs += [say(rng.randint(1, 60)) for _ in range(40)]
    for _ in range(20):
        docs.append(say(rng.randint(0, 9)) + items[rng.randrange(25)][1].upper().replace(" ", ";") + say(rng.randint(0, 9)))
    return items, docs


@pytest.mark.parametrize("width,block_bytes", [(5, 1 << 20), (3, 300)])
def test_passages_equal_a_comparison_at_every_place(spark, width, block_bytes):
    items, docs = _tables(width)
    table = spark.createDataFrame([(k, t, "kept", "own") for k, t in enumerate(docs)] + [(None, "b a b", "kept", "own"), (1, "word", "kept", "own")],
                                  "doc_id long, text string, found string, items string").repartition(3)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    got = find_benchmark_passages(table, benchmark, width, block_bytes=block_bytes).collect()
    assert len(got) == len(docs) + 2
    for r in got:
        n, hit, found = _expected(r.text, items, width)
        covered = [w for p in r.passages for w in range(p["first"], p["end"])]
        assert (r.n_words, r.n_hit, r["items"], r.found) == (n, len(hit), found, "kept")
        assert covered == sorted(hit) and all(a["end"] < b["first"] for a, b in zip(r.passages, r.passages[1:]))


def test_long_passages_are_found_and_most_places_are_skipped(monkeypatch):
    rng = random.Random(5)
    say = lambda n: " ".join("".join(rng.choices("etaoinshrdlu", k=rng.randint(2, 9))) for _ in range(n))
    items = [(str(k), say(40)) for k in range(50)]
    search = PassageSearch(items, 10)
    texts = [say(20_000), "before " + items[3][1] + " after", say(5), items[9][1][:60]]
    looked = []
    slot = decontamination.PassageGroup._slot
    monkeypatch.setattr(decontamination.PassageGroup, "_slot", lambda self, last: looked.append(len(last)) or slot(self, last))
    found = search.search([spaced(words(t)) for t in texts])
    assert found[1] == ([1], [41], ["3"]) and found[0] == found[2] == ([], [], [])
    assert sum(looked) < 0.15 * len(texts[0])


def test_empty_tables(spark, no_docs):
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(no_docs, items).count() == 0
    docs = spark.createDataFrame([(1, "some text")], "doc_id long, text string")
    assert find_benchmark_passages(docs, items).first()[2:] == (2, 0, [], [])
