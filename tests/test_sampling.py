from pyspark.sql import Window
from pyspark.sql import functions as F

from rarebird.functions import stable_hash
from rarebird.operators import sampling, splitting


def _labelled(spark, positives=3, negatives=20, partitions=1):
    rows = [(i, 1) for i in range(positives)] + [(100 + i, 0) for i in range(negatives)]
    return spark.createDataFrame(rows, "txn_id long, label int").repartition(partitions)


def test_undersample_keeps_every_positive_and_ignores_partitioning(spark):
    one = {tuple(r) for r in sampling.undersample(_labelled(spark, partitions=1)).collect()}
    seven = {tuple(r) for r in sampling.undersample(_labelled(spark, partitions=7)).collect()}
    assert one == seven and len(one) == 6
    assert sum(1 for _, label in one if label == 1) == 3


def test_smallest_by_hash_equals_a_full_sort(spark):
    df = spark.range(5000).withColumnRenamed("id", "txn_id")
    for k in [1, 37, 4999, 6000]:
        got = {r.txn_id for r in sampling.smallest_by_hash(df, k).collect()}
        want_rows = (df.withColumn("h", stable_hash("sample:9", F.col("txn_id")))
                     .orderBy("h", "txn_id").limit(k).collect())
        assert got == {r.txn_id for r in want_rows}


def test_add_row_index_is_dense_and_ordered(spark):
    rows = [(i, 1 if i % 13 == 0 else (None if i % 17 == 0 else 0)) for i in range(1, 3000)]
    df = spark.createDataFrame(rows, "txn_id long, label int").repartition(5)
    got = {r.txn_id: r.id for r in sampling.add_row_index(df, sampling.label_desc_order(), num_buckets=8).collect()}
    w = Window.orderBy(F.col("label").desc_nulls_last(), "txn_id")
    want = {r.txn_id: r.id for r in df.withColumn("id", F.row_number().over(w)).collect()}
    assert got == want and sorted(got.values()) == list(range(1, len(rows) + 1))


def test_fraction_sample_keeps_frauds_and_is_near_balanced(spark):
    df = _labelled(spark, positives=100, negatives=5000)
    out = sampling.sample_fraction_by_class(df)
    counts = {r.label: r["count"] for r in out.groupBy("label").count().collect()}
    assert counts[1] == 100 and abs(counts[0] - 100) <= 40


def test_repeated_splits_are_independent_of_partitioning_and_about_70_percent(spark):
    df = spark.range(20000).withColumnRenamed("id", "txn_id").withColumn("label", F.lit(0))
    a = splitting.repeated_splits(df.repartition(1), 3)
    b = splitting.repeated_splits(df.repartition(9), 3)
    assert a.exceptAll(b).count() == 0
    share = a.where("repeat = 2").agg(F.avg(F.col("is_train").cast("double"))).first()[0]
    assert 0.68 < share < 0.72
    r1 = {r.txn_id for r in a.where("repeat = 1 and is_train").collect()}
    r2 = {r.txn_id for r in a.where("repeat = 2 and is_train").collect()}
    assert r1 != r2


def test_folds_cover_training_rows_only(spark):
    df = spark.range(1000).withColumnRenamed("id", "txn_id").withColumn("label", F.lit(1))
    folds = splitting.cv_fold_assignment(df)
    train = splitting.train_test_split(df).where("is_train")
    assert folds.count() == train.count()
    assert {r.fold for r in folds.select("fold").distinct().collect()} == {0, 1, 2, 3, 4}


def test_undersample_cuts_the_larger_class_whichever_it_is(spark):
    df = _labelled(spark, positives=20, negatives=3, partitions=4)
    out = sampling.undersample(df).collect()
    counts = {1: 0, 0: 0}
    for r in out:
        counts[r.label] += 1
    assert counts == {1: 3, 0: 3}
    want = (df.where("label = 1").withColumn("h", stable_hash("sample:9", F.col("txn_id")))
            .orderBy("h", "txn_id").limit(3).collect())
    assert {r.txn_id for r in out if r.label == 1} == {r.txn_id for r in want}


def test_undersample_with_one_class_is_empty(spark):
    df = _labelled(spark, positives=0, negatives=5)
    assert sampling.undersample(df).count() == 0


# Ids 27030 and 93837 share the first 8 hex digits of md5("sample:9:<id>"),
# so a cut can fall between two rows with the same 32-bit hash.
HASH_TWINS = (27030, 93837)


def _brute_force_smallest(df, k):
    rows = (df.withColumn("h", stable_hash("sample:9", F.col("txn_id")))
            .orderBy("h", "txn_id").limit(k).collect())
    return {r.txn_id for r in rows}


def test_smallest_by_hash_cuts_between_rows_sharing_a_hash(spark):
    ids = list(range(1, 400)) + list(HASH_TWINS)
    df = spark.createDataFrame([(i,) for i in ids], "txn_id long").repartition(3)
    twin_hash = df.where(F.col("txn_id") == HASH_TWINS[0]).select(stable_hash("sample:9", F.col("txn_id"))).first()[0]
    below = df.where(stable_hash("sample:9", F.col("txn_id")) < twin_hash).count()
    for k in [below, below + 1, below + 2, below + 3]:
        got = {r.txn_id for r in sampling.smallest_by_hash(df, k).collect()}
        assert got == _brute_force_smallest(df, k) and len(got) == min(k, len(ids))
    got = {r.txn_id for r in sampling.smallest_by_hash(df, below + 1).collect()}
    assert HASH_TWINS[0] in got and HASH_TWINS[1] not in got


def test_undersample_cuts_between_rows_sharing_a_hash(spark):
    negatives = list(range(1000, 1400)) + list(HASH_TWINS)
    rows = [(i, 0) for i in negatives]
    df = spark.createDataFrame(rows, "txn_id long, label int")
    twin_hash = df.where(F.col("txn_id") == HASH_TWINS[0]).select(stable_hash("sample:9", F.col("txn_id"))).first()[0]
    below = df.where(stable_hash("sample:9", F.col("txn_id")) < twin_hash).count()
    positives = spark.createDataFrame([(i, 1) for i in range(1, below + 2)], "txn_id long, label int")
    out = sampling.undersample(df.unionByName(positives).repartition(4)).collect()
    kept = {r.txn_id for r in out if r.label == 0}
    assert kept == _brute_force_smallest(df, below + 1)
    assert HASH_TWINS[0] in kept and HASH_TWINS[1] not in kept
    assert sum(1 for r in out if r.label == 1) == below + 1


def test_fixed_splits_repeat_the_first_split(spark):
    df = spark.range(2000).withColumnRenamed("id", "txn_id").withColumn("label", F.lit(0))
    fixed = splitting.repeated_splits(df, 3, vary=False).collect()
    sides = {}
    for r in fixed:
        sides.setdefault(r.txn_id, set()).add(r.is_train)
    assert all(len(s) == 1 for s in sides.values()) and len(sides) == 2000
    first = {r.txn_id: r.is_train for r in splitting.train_test_split(df).collect()}
    assert {k: next(iter(v)) for k, v in sides.items()} == first
    varied = splitting.repeated_splits(df, 3).collect()
    changed = {r.txn_id for r in varied if r.is_train != first[r.txn_id]}
    assert len(changed) > 100


def test_row_index_and_roc_on_empty_and_single_bucket_inputs(spark):
    from rarebird.operators import metrics

    empty = spark.createDataFrame([], "txn_id long, label int")
    assert sampling.add_row_index(empty, sampling.label_desc_order()).count() == 0
    one = spark.createDataFrame([(7, 1), (3, 0)], "txn_id long, label int")
    got = {r.txn_id: r.id for r in sampling.add_row_index(one, sampling.label_desc_order(), num_buckets=1).collect()}
    assert got == {7: 1, 3: 2}
    scores = spark.createDataFrame([], "model string, label int, score double")
    assert metrics.score_auc(scores).count() == 0 and metrics.roc_curve(scores).count() == 0
