from rarebird.operators import scaling


def test_minmax_and_constant_column(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "txn_id long, a double, b double")
    out = {r.txn_id: (r.a, r.b) for r in scaling.minmax_scale(df, ["a", "b"]).collect()}
    assert out == {1: (0.0, 0.0), 2: (0.5, 0.0), 3: (1.0, 0.0)}


def test_zscore_sample_stdev_and_constant_column(spark):
    df = spark.createDataFrame([(1, 1.0, 5.0), (2, 2.0, 5.0), (3, 3.0, 5.0)], "txn_id long, a double, b double")
    out = {r.txn_id: (r.a, r.b) for r in scaling.standard_scale(df, ["a", "b"]).collect()}
    assert out == {1: (-1.0, 0.0), 2: (0.0, 0.0), 3: (1.0, 0.0)}


def test_nulls_pass_through(spark):
    df = spark.createDataFrame([(1, None), (2, 2.0), (3, 4.0)], "txn_id long, a double")
    out = {r.txn_id: r.a for r in scaling.minmax_scale(df, ["a"]).collect()}
    assert out == {1: None, 2: 0.0, 3: 1.0}


def test_range_audit_flags_only_outside_columns(spark):
    df = spark.createDataFrame([(0.0, 0.0), (1.1, 1.2)], "a double, b double")
    out = {r.column: r.flagged for r in scaling.range_audit(df, ["a", "b"]).collect()}
    assert out == {"a": False, "b": True}


def test_train_only_statistics_apply_to_both_sides(spark):
    df = spark.createDataFrame([(1, 0.0, True), (2, 10.0, True), (3, 20.0, False)], "id long, a double, t boolean")
    stats = scaling.fit_scaler(df.where("t"), ["a"], scaling.MINMAX)
    out = {r.id: r.a for r in scaling.apply_scaler(df, stats, ["a"], scaling.MINMAX).collect()}
    assert out == {1: 0.0, 2: 1.0, 3: 2.0}
