import duckdb
from pyspark.sql import functions as F

from rarebird.functions import r4, stable_hash
from rarebird.functions.rates import rate_columns
from rarebird.functions.rounding import exact_mean, exact_stdev


def test_hash_matches_sql_md5(spark):
    keys = [0, 1, 42, 100000000004, 9_000_000_000_123]
    got = {r["k"]: r["h"] for r in spark.createDataFrame([(k,) for k in keys], "k long")
           .select("k", stable_hash("split:1234:1", F.col("k")).alias("h")).collect()}
    con = duckdb.connect()
    for k in keys:
        want = con.execute(
            f"SELECT CAST('0x' || substr(md5('split:1234:1:' || CAST({k} AS VARCHAR)), 1, 8) AS BIGINT)"
        ).fetchall()[0][0]
        assert got[k] == want
        assert 0 <= got[k] < 2 ** 32


def test_r4_rounds_half_up(spark):
    vals = [(0.123449,), (0.12346,), (29 / 160,), (1.0,), (None,)]
    out = [r[0] for r in spark.createDataFrame(vals, "x double").select(r4(F.col("x"))).collect()]
    assert out == [0.1234, 0.1235, 0.1813, 1.0, None]


def test_rates_zero_denominators_and_auc(spark):
    # A8 cases: a constant "genuine" predictor and a table without negatives.
    df = spark.createDataFrame([(0, 0, 17, 9983), (3, 0, 1, 0)], "tp long, fp long, fn long, tn long")
    rows = df.select(*rate_columns(rounded=True)).collect()
    a, b = rows
    assert a["precision"] == 0.0 and a["npv"] == 0.9983 and a["test_error"] == 0.0017 and a["auc"] == 0.5
    assert b["sensitivity"] == 0.75 and b["specificity"] == 0.0 and b["auc"] is None


def test_exact_stdev_matches_fixture(spark):
    # One family, three repeats per version (error in ten-thousandths, time in thousandths).
    rows = [(1, 1000, 3000), (1, 2000, 4000), (1, 3000, 5000), (2, 500, 6000), (2, 1000, 6000), (2, 1500, 6000)]
    df = spark.createDataFrame(rows, "v int, e long, t long")
    out = {r["v"]: r for r in df.groupBy("v").agg(
        exact_mean(F.col("e"), 10000).alias("em"), exact_stdev(F.col("e"), 10000).alias("es"),
        exact_mean(F.col("t"), 1000).alias("tm"), exact_stdev(F.col("t"), 1000).alias("ts")).collect()}
    assert abs(out[1]["em"] - 0.2) < 1e-12 and abs(out[1]["es"] - 0.1) < 1e-12
    assert abs(out[1]["tm"] - 4.0) < 1e-12 and abs(out[1]["ts"] - 1.0) < 1e-12
    assert abs(out[2]["es"] - 0.05) < 1e-12 and out[2]["ts"] == 0.0
    single = spark.createDataFrame([(1, 7)], "v int, e long").groupBy("v").agg(exact_stdev(F.col("e"), 1).alias("s"))
    assert single.first()["s"] == 0.0
