import hashlib
import random

from pyspark.sql import functions as F

from rarebird.llm import fill_middle
from rarebird.llm.fill_middle import fill_in_middle, restored_text


def _expected(doc_id, text):
    """The same rule in plain steps: lines by cutting at line breaks, cuts by the document's hash."""
    text = text or ""
    *whole, rest = text.split("\n")
    lines = [line + "\n" for line in whole] + [rest] * (rest != "")
    h = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, _, h4 = (int(h[k:k + 8], 16) for k in (0, 8, 16, 24))
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")):
        return len(lines), "plain", text, None, None
    i, j = sorted((h1 % (len(lines) + 1), h2 % (len(lines) + 1)))
    prefix, middle, suffix = "".join(lines[:i]), "".join(lines[i:j]), "".join(lines[j:])
    if h4 % 100 < 50:
        return len(lines), "spm", f"<S>{suffix}<P>{prefix}<M>{middle}", len(prefix), len(middle)
    return len(lines), "psm", f"<P>{prefix}<S>{suffix}<M>{middle}", len(prefix), len(middle)


def _texts():
    rng = random.Random(3)
    texts = [None, "", "\n", "\n\n\n", "one line", "ends\n", "a <P> b\nc", "x<S>", "<M>", "almost <P\n<S\n>", "<<\n<P\n<\n<"]
    texts += ["é\U0001f600\nsecond   line\r\nthird", "x" * 70000 + "\n" + "y" * 70000, "line\n" * 30000]
    return texts + ["".join(rng.choice(["a", "b ", "\n", "<", "\U0001f600"]) for _ in range(rng.randint(1, 200))) for _ in range(150)]


def test_every_text_is_cut_by_the_rule_and_restored(spark):
    rows = [(k, t, f"extra {k}", -k) for k, t in enumerate(_texts())] + [(None, "no\nid\nhere", "extra", 0), (3, "same\nid", "extra", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, doc string, n long").repartition(3)
    got = fill_in_middle(docs).withColumn("restored", restored_text(F.col("output"), F.col("form"))).collect()
    assert len(got) == len(rows)
    for r in got:
        assert (r.n, r.form, r.output, r.prefix_chars, r.middle_chars) == _expected(r.doc_id, r.text)
        assert r.restored == (r.text or "")
        assert r.doc.startswith("extra")
    assert {r.form for r in got} == {"plain", "psm", "spm"}


def test_shares_of_forms_and_empty_tables(spark, no_docs):
    docs = spark.range(2000).select(F.col("id").alias("doc_id"), F.lit("a\nb\nc").alias("text"))
    forms = dict(fill_in_middle(docs, percent=40, spm_percent=25).groupBy("form").count().collect())
    assert abs(forms["plain"] - 1200) < 150 and abs(forms["spm"] - 200) < 80
    assert fill_in_middle(no_docs).count() == 0


def test_long_texts_are_matched_in_parts(monkeypatch):
    texts = [t for t in _texts() if t]
    whole = [fill_middle.line_ends(t) for t in texts]
    monkeypatch.setattr(fill_middle, "LONGEST_MATCH", 7)
    assert [fill_middle.line_ends(t) for t in texts] == whole
