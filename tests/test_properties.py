"""Property tests over generated inputs: sampling, numbering and metrics against brute force.

Each example runs Spark jobs, so the example counts are small; the inputs
mix class sizes, duplicate scores and partition counts.
"""

import hashlib

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rarebird.operators import metrics, sampling

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


def _hash(salt: str, key: int) -> int:
    return int(hashlib.md5(f"{salt}:{key}".encode()).hexdigest()[:8], 16)


labelled_ids = st.lists(st.tuples(st.integers(0, 10_000), st.sampled_from([0, 1])), min_size=1, max_size=120,
                        unique_by=lambda t: t[0])


@SETTINGS
@given(rows=labelled_ids, partitions=st.integers(1, 6))
def test_undersample_equals_brute_force_under_any_partitioning(spark, rows, partitions):
    df = spark.createDataFrame(rows, "txn_id long, label int").repartition(partitions)
    got = sorted(tuple(r) for r in sampling.undersample(df).collect())
    by_class = {c: sorted((_hash("sample:9", i), i) for i, lab in rows if lab == c) for c in (0, 1)}
    k = min(len(by_class[0]), len(by_class[1]))
    want = sorted((i, c) for c in (0, 1) for _, i in by_class[c][:k]) if k else []
    assert got == want


@SETTINGS
@given(rows=labelled_ids, partitions=st.integers(1, 6), buckets=st.integers(1, 9))
def test_row_index_is_dense_and_ordered(spark, rows, partitions, buckets):
    df = spark.createDataFrame(rows, "txn_id long, label int").repartition(partitions)
    got = {r.txn_id: r.id for r in sampling.add_row_index(df, sampling.label_desc_order(), num_buckets=buckets).collect()}
    order = sorted(rows, key=lambda t: (-t[1], t[0]))
    assert got == {i: n + 1 for n, (i, _) in enumerate(order)}


scored_rows = st.lists(st.tuples(st.sampled_from(["A", "B"]), st.sampled_from([0, 1]),
                                 st.sampled_from([0.0, 0.1, 0.25, 0.5, 0.5, 0.75, 0.9, 1.0])),
                       min_size=1, max_size=80)


@SETTINGS
@given(rows=scored_rows, partitions=st.integers(1, 5))
def test_score_auc_equals_pairwise_count(spark, rows, partitions):
    df = spark.createDataFrame(rows, "model string, label int, score double").repartition(partitions)
    got = {r.model: r.score_auc for r in metrics.score_auc(df).collect()}
    for m in {r[0] for r in rows}:
        pos = [s for mm, lab, s in rows if mm == m and lab == 1]
        neg = [s for mm, lab, s in rows if mm == m and lab == 0]
        if not pos or not neg:
            assert got[m] is None
            continue
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
        assert abs(got[m] - wins / (len(pos) * len(neg))) < 1e-12


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["A", "B", "C"]), st.sampled_from([0, 1]), st.sampled_from([0.0, 1.0])),
                     min_size=1, max_size=80))
def test_confusion_cells_sum_to_rows(spark, rows):
    df = spark.createDataFrame([(m, i, lab, p) for i, (m, lab, p) in enumerate(rows)],
                               "model string, txn_id long, label int, prediction double")
    for r in metrics.confusion_matrix(df).collect():
        mine = [(lab, p) for m, lab, p in rows if m == r.model]
        assert r.n == len(mine) == r.tp + r.fp + r.fn + r.tn
        assert r.tp == sum(1 for lab, p in mine if lab == 1 and p == 1.0)
        assert r.fn == sum(1 for lab, p in mine if lab == 1 and p == 0.0)


@SETTINGS
@given(rows=labelled_ids, k=st.integers(0, 130), partitions=st.integers(1, 6))
def test_exact_k_sample_is_the_k_smallest_by_hash(spark, rows, k, partitions):
    df = spark.createDataFrame(rows, "txn_id long, label int").repartition(partitions)
    got = sorted(r.txn_id for r in sampling.smallest_by_hash(df, k).collect())
    want = sorted(i for _, i in sorted((_hash("sample:9", i), i) for i, _ in rows)[:k])
    assert got == want
