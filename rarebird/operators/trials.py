"""The trial log: current trials, per-configuration summaries, winners and run progress.

A trial is one configuration (family, version) on one repeated split of a
run.  Failed trials are logged with an error and may be retried; restarted
runs log some trials again later.  The current trial of a key is its latest
successful row.  Summaries average r4-rounded rates over repeats using exact
integer sums (see ``rarebird.functions.rounding``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarebird.functions.rates import rate_columns
from rarebird.functions.rounding import exact_mean, exact_stdev, r4, r4_units
from rarebird.operators.ensembles import MODEL_ORDER

TRIAL_KEY = ["run_id", "family", "version", "repeat"]
CONFIG_KEY = ["run_id", "family", "version"]
LOG_COLUMNS = ["run_id", "family", "version", "repeat", "params", "n", "tp", "fp", "fn", "tn",
               "exec_time", "logged_at", "error"]
SUMMARY_METRICS = ["precision", "false_omission_rate", "npv", "false_discovery_rate", "test_error", "auc",
                   "exec_time"]
TIME_SCALE = 1000

# Number of configurations in each family's grid (see rarebird.operators.grid).
GRID_SIZES = {"DT": 18, "RF": 36, "GBT": 12, "LR": 54, "LSVC": 18}


def _latest(df: DataFrame, key: list[str], order: str = "logged_at") -> DataFrame:
    """The row with the greatest ``order`` per key, via max_by (a hash aggregate, no sort)."""
    cols = [c for c in df.columns if c not in key]
    packed = F.struct(*[F.col(c) for c in cols])
    return df.groupBy(*key).agg(F.max_by(packed, F.col(order)).alias("_row")).select(
        *key, *[F.col(f"_row.{c}").alias(c) for c in cols]
    )


def current_trials(log: DataFrame) -> DataFrame:
    """Per trial key, the latest row among rows without an error."""
    return _latest(log.where(F.col("error").isNull()), TRIAL_KEY)


def latest_attempts(log: DataFrame) -> DataFrame:
    """Per trial key, the latest row whether failed or not (the merge rule of the current-trials table)."""
    return _latest(log, TRIAL_KEY)


def trial_metrics(log: DataFrame) -> DataFrame:
    """Current successful trials with counts, exec_time and all ten rates r4-rounded."""
    cur = current_trials(log)
    return cur.select(*TRIAL_KEY, "params", "n", "tp", "fp", "fn", "tn",
                      *rate_columns(rounded=True, n="n"), "exec_time")


def _metric_units(name: str) -> Column:
    if name == "exec_time":
        return F.floor(F.col(name) * F.lit(float(TIME_SCALE)) + F.lit(0.5)).cast("bigint")
    return r4_units(F.col(name))


def summarize_trials(log: DataFrame) -> DataFrame:
    """Per configuration: repeats, and mean and sample stdev of six rates and exec_time."""
    per_trial = current_trials(log).select(
        *TRIAL_KEY, *rate_columns(rounded=False, n="n"), "exec_time"
    )
    aggs = [F.count(F.lit(1)).cast("bigint").alias("repeats")]
    for m in SUMMARY_METRICS:
        scale = TIME_SCALE if m == "exec_time" else 10000
        units = _metric_units(m)
        aggs += [exact_mean(units, scale).alias(f"{m}_mean"), exact_stdev(units, scale).alias(f"{m}_stdev")]
    return per_trial.groupBy(*CONFIG_KEY).agg(*aggs)


def summarize_families(summary: DataFrame) -> DataFrame:
    """Per (run, family, metric): mean and sample stdev of configurations' r4-rounded means."""
    stacked = summary.select(
        "run_id", "family",
        F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(f"{m}_mean").alias("value")) for m in SUMMARY_METRICS
        ])).alias("m"),
    ).select("run_id", "family", F.col("m.metric").alias("metric"), r4_units(F.col("m.value")).alias("units"))
    return stacked.groupBy("run_id", "family", "metric").agg(
        exact_mean(F.col("units"), 10000).alias("mean"),
        exact_stdev(F.col("units"), 10000).alias("stdev"),
    ).where(F.col("mean").isNotNull())


def config_params(log: DataFrame) -> DataFrame:
    """Each configuration's params as logged by its current successful trials."""
    cur = current_trials(log)
    return cur.groupBy(*CONFIG_KEY).agg(F.max_by(F.col("params"), F.struct("logged_at", "repeat")).alias("params"))


def _ranked(summary: DataFrame, log: DataFrame) -> DataFrame:
    params = config_params(log)
    w = Window.partitionBy("run_id", "family").orderBy(
        r4(F.col("test_error_mean")).asc_nulls_last(), r4(F.col("exec_time_mean")).asc_nulls_last(),
        F.col("version").asc(),
    )
    return summary.join(params, on=CONFIG_KEY, how="left").withColumn("rank", F.row_number().over(w))


def top_k_configurations(summary: DataFrame, log: DataFrame, k: int = 3) -> DataFrame:
    """The first k configurations per (run, family) by rounded mean error, rounded mean time, version."""
    return _ranked(summary, log).where(F.col("rank") <= k).select(
        "run_id", "family", "version", "params", "test_error_mean", "exec_time_mean",
        F.col("rank").cast("int").alias("rank"),
    )


def best_configuration(summary: DataFrame, log: DataFrame) -> DataFrame:
    """Each (run, family)'s winner with its own params and unrounded means."""
    return top_k_configurations(summary, log, 1).drop("rank")


def family_rank(family: Column) -> Column:
    """Position of a family code in report order (unknown codes last)."""
    order = F.create_map(*[x for i, m in enumerate(MODEL_ORDER) for x in (F.lit(m), F.lit(i))])
    return F.coalesce(order[family], F.lit(len(MODEL_ORDER)))


def best_overall(best: DataFrame) -> DataFrame:
    """The single best configuration per run across families."""
    w = Window.partitionBy("run_id").orderBy(
        r4(F.col("test_error_mean")).asc_nulls_last(), r4(F.col("exec_time_mean")).asc_nulls_last(),
        family_rank(F.col("family")), F.col("family"),
    )
    return best.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r")


def failed_trials(log: DataFrame) -> DataFrame:
    """Keys whose latest attempt failed: attempts, when, and the first line of the error."""
    attempts = log.groupBy(*TRIAL_KEY).agg(
        F.count_distinct("logged_at").cast("bigint").alias("attempts"),
        F.max_by(F.struct("logged_at", "error"), F.col("logged_at")).alias("_last"),
    )
    return attempts.where(F.col("_last.error").isNotNull()).select(
        *TRIAL_KEY, "attempts", F.col("_last.logged_at").alias("logged_at"),
        F.substring_index(F.col("_last.error"), "\n", 1).alias("first_line"),
    )


def expected_trials(runs: DataFrame, grid_sizes: dict[str, int] = GRID_SIZES) -> DataFrame:
    """Every (run, family, version, repeat) a run should log: its families x grid x repeats."""
    sizes = F.create_map(*[x for f, n in grid_sizes.items() for x in (F.lit(f), F.lit(n))])
    fam = runs.select("run_id", "multiplier", F.explode("families").alias("family"))
    return (
        fam.where(sizes[F.col("family")].isNotNull())
        .select("run_id", "family", "multiplier",
                F.explode(F.sequence(F.lit(1), sizes[F.col("family")])).alias("version"))
        .select("run_id", "family", F.col("version").cast("int").alias("version"),
                F.explode(F.sequence(F.lit(1), F.col("multiplier"))).alias("repeat"))
        .withColumn("repeat", F.col("repeat").cast("int"))
    )


def missing_trials(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Expected trials with no successful row: the work a restart must do."""
    done = log.where(F.col("error").isNull()).select(*TRIAL_KEY)
    return expected_trials(runs).join(done, on=TRIAL_KEY, how="left_anti")


def run_status(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per run: expected, done, failed and missing trials, complete and ended flags."""
    per_key = log.groupBy(*TRIAL_KEY).agg(
        F.max(F.col("error").isNull().cast("int")).alias("ok"),
    )
    exp = expected_trials(runs).join(per_key, on=TRIAL_KEY, how="left")
    counts = exp.groupBy("run_id").agg(
        F.count(F.lit(1)).cast("bigint").alias("expected"),
        F.sum(F.when(F.col("ok") == 1, 1).otherwise(0)).cast("bigint").alias("done"),
        F.sum(F.when(F.col("ok") == 0, 1).otherwise(0)).cast("bigint").alias("failed"),
    )
    zero = F.lit(0).cast("bigint")
    out = runs.select("run_id", F.col("ended_at").isNotNull().alias("ended")).join(counts, "run_id", "left")
    return out.select(
        "run_id",
        F.coalesce("expected", zero).alias("expected"),
        F.coalesce("done", zero).alias("done"),
        F.coalesce("failed", zero).alias("failed"),
        (F.coalesce("expected", zero) - F.coalesce("done", zero) - F.coalesce("failed", zero)).alias("missing"),
        (F.coalesce("done", zero) == F.coalesce("expected", zero)).alias("complete"),
        "ended",
    )


def timing_by_family(runs: DataFrame, log: DataFrame) -> DataFrame:
    """Per (dataset, family): trials, mean and sample stdev of exec_time, and the total."""
    cur = current_trials(log).select("run_id", "family", "exec_time")
    codes = runs.select("run_id", "dataset_code")
    units = F.floor(F.col("exec_time") * F.lit(float(TIME_SCALE)) + F.lit(0.5)).cast("bigint")
    return (
        cur.join(codes, "run_id", "inner")
        .groupBy("dataset_code", "family")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("trials"),
            exact_mean(units, TIME_SCALE).alias("exec_time_mean"),
            exact_stdev(units, TIME_SCALE).alias("exec_time_stdev"),
            (F.sum(units.cast("decimal(38,0)")).cast("double") / F.lit(float(TIME_SCALE))).alias("total"),
        )
    )


def constant_models(log: DataFrame) -> DataFrame:
    """Configurations whose every counted trial predicted a single class."""
    cur = current_trials(log).where(F.col("n") != 0)
    only_fraud = (F.col("fn") == 0) & (F.col("tn") == 0)
    only_genuine = (F.col("tp") == 0) & (F.col("fp") == 0)
    agg = cur.groupBy(*CONFIG_KEY).agg(
        F.count(F.lit(1)).cast("bigint").alias("repeats"),
        F.min(only_fraud.cast("int")).alias("_all1"),
        F.min(only_genuine.cast("int")).alias("_all0"),
    )
    return agg.where((F.col("_all1") == 1) | (F.col("_all0") == 1)).select(
        *CONFIG_KEY,
        F.when(F.col("_all1") == 1, F.lit(1)).otherwise(F.lit(0)).cast("int").alias("predicted_class"),
        "repeats",
    )


def parameter_effects(log: DataFrame) -> DataFrame:
    """Per run and family, how the trials with each value of each parameter did on average.

    Values are compared as logged; a null value is one of its own.
    """
    return trial_metrics(log).select("run_id", "family", F.explode("params").alias("parameter", "value"), "test_error", "auc", "exec_time").groupBy(
        "run_id", "family", "parameter", "value").agg(
        F.count(F.lit(1)).alias("trials"), *[F.avg(c).alias(f"{c}_mean") for c in ("test_error", "auc", "exec_time")])
