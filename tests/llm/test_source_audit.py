import random
import re
from collections import Counter

import pytest

from rarebird.llm import source_audit
from rarebird.llm.source_audit import source_divergence
from rarebird.llm.transducer import TermTransducer

TERM = re.compile("[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def test_transducer_numbers_its_terms_and_no_other_words():
    rng = random.Random(1)
    terms = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 7))).encode() for _ in range(3000)})
    machine = TermTransducer(terms)
    others = [b"", b"x", b"ab" * 20, *({"".join(rng.choices("abcé", k=5)).encode() for _ in range(500)} - set(terms))]
    words = terms + others
    rng.shuffle(words)
    places = {t: k for k, t in enumerate(terms)}
    assert machine.ordinals(words).tolist() == [places.get(w, -1) for w in words]
    assert [machine.term(k) for k in range(machine.size)] == terms
    assert TermTransducer([]).ordinals([b"a", b""]).tolist() == [-1, -1]


def test_transducer_is_minimal():
    endings = [b"", b"s", b"ed", b"ing"]
    machine = TermTransducer(sorted(stem + end for stem in (b"walk", b"talk", b"jump", b"pack") for end in endings))
    # no two states accept the same endings
    accepts = {}
    for state in range(len(machine.final)):
        arcs = [(int(k) & 255, int(t)) for k, t in zip(machine.keys, machine.targets) if k >> 8 == state]
        accepts[state] = frozenset([b""] * bool(machine.final[state]) + [bytes([b]) + rest for b, t in arcs for rest in accepts[t]])
    assert len(set(accepts.values())) == len(accepts)


def _expected(rows, min_docs, top):
    """The report by its definition, one pair and one term at a time."""
    docs = [(lang or "", source or "", [_lower(t) for t in TERM.findall(text or "")]) for text, lang, source in rows]
    result = set()
    for lang in {d[0] for d in docs}:
        here = [(s, t) for l, s, t in docs if l == lang]
        held = Counter(term for _, terms in here for term in set(terms))
        kept = sorted((t for t, n in held.items() if n >= min_docs), key=str.encode)
        counts = {s: Counter() for s, _ in here}
        for s, terms in here:
            counts[s].update(t for t in terms if held[t] >= min_docs)
        whole = sum(counts.values(), Counter())

        def share(c, t):
            return 1 + 1_000_000_000 * (c[t] + 2) // (sum(c.values()) + 2 * len(kept))

        def apart(a, b, t):
            p, q = share(a, t), share(b, t)
            return (p - q) * (p - q) // (p + q)

        for s, c in counts.items():
            pairs = sorted((-sum(apart(c, d, t) for t in kept), o.encode(), o) for o, d in counts.items() if o != s)
            result |= {(lang, s, "pair", o, -v, k + 1) for k, (v, _, o) in enumerate(pairs)}
            terms = sorted((-apart(c, whole, t), t.encode(), t) for t in kept if c[t] and share(c, t) > share(whole, t))
            result |= {(lang, s, "term", t, -v, k + 1) for k, (v, _, t) in enumerate(terms[:top])}
    return result


def _lower(term):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in term)


@pytest.mark.parametrize("limits", [{}, {"MOST_TALLIED": 10, "LOOK_BYTES": 50, "MOST_TERMS": 7, "LOAD_BYTES": 4000, "CELLS": 40}])
def test_report_equals_its_definition(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(source_audit, name, value)
    rng = random.Random(4)
    words = ["a", "A", "the", "Thé", "ÉTÉ", "word", "don't", "x2y", "日本", "zz", "I", "wo-rd", *("w" + c for c in "abcdefghij")]
    rows = [(None, "en", "s1"), ("", "en", "empty"), ("a b", None, None), ("12 34", "de", "s1"), ("??", "de", "s2"), ("rare", "it", "s1")]
    for k in range(150):
        rows.append((" ".join(rng.choices(words, k=rng.randint(0, 30))), rng.choice(["en", "en", "fr", None]), rng.choice(["s1", "s1", "s2", "s3", "ß", None])))
    rows += [("a the word " * 5000, "en", "s2")] * 2
    docs = spark.createDataFrame([(*r, "extra", 1) for r in rows], "text string, lang string, source string, part string, rank int").repartition(4)
    got = [tuple(r) for r in source_divergence(docs, min_docs=5, top_terms=4).collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(rows, 5, 4)


def test_empty_table(spark, no_docs):
    assert source_divergence(no_docs).count() == 0
