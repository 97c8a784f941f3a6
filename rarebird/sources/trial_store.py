"""Storage of trial logs, summary tables and the merged current-trials table.

Tables are Parquet folders partitioned by run (summaries) or family (trial
logs) and written with dynamic partition overwrite, so writing a run's
reports twice replaces that run's rows and never duplicates them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from rarebird.operators import trials
from rarebird.sources.tables import TRIAL_LOG_SCHEMA

SUMMARY = "summary"
BEST = "best"
FAMILIES = "family_statistics"


def _overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    (
        df.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_cols)
        .parquet(path)
    )


def write_trial_log(df: DataFrame, path: str, mode: str = "append") -> None:
    """Write trial rows partitioned by family (append keeps earlier attempts)."""
    df.write.mode(mode).partitionBy("family").parquet(path)


def read_trial_log(spark: SparkSession, path: str) -> DataFrame:
    """A trial log folder with the declared column order and types."""
    df = spark.read.parquet(path)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in TRIAL_LOG_SCHEMA.fields])


def write_reports(log: DataFrame, out_dir: str) -> None:
    """Write the summary, best and family-statistics tables of every run in ``log``."""
    summary = trials.summarize_trials(log)
    _overwrite_partitions(summary, os.path.join(out_dir, SUMMARY), "run_id")
    best = trials.best_configuration(summary, log)
    _overwrite_partitions(best, os.path.join(out_dir, BEST), "run_id")
    fam = trials.summarize_families(summary)
    _overwrite_partitions(fam, os.path.join(out_dir, FAMILIES), "run_id")


def read_best(spark: SparkSession, out_dir: str, run_id: int | None = None) -> DataFrame:
    """Winners as read back from the best table, optionally for one run (partition-pruned)."""
    df = spark.read.parquet(os.path.join(out_dir, BEST))
    if run_id is not None:
        df = df.where(F.col("run_id") == F.lit(run_id))
    return df.select("run_id", "family", "version", "params", "test_error_mean", "exec_time_mean")


def try_read_parquet(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet table at ``path``, or None when nothing has been written there yet."""
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def current_trials_table(spark: SparkSession, table_dir: str) -> tuple[DataFrame | None, int]:
    """The newest snapshot of the current-trials table and its version number (0 when empty)."""
    df = try_read_parquet(spark, table_dir)
    if df is None:
        return None, 0
    latest = df.agg(F.max("snapshot")).first()[0]
    if latest is None:
        return None, 0
    return df.where(F.col("snapshot") == F.lit(latest)).drop("snapshot"), int(latest)


def merge_current_trials(spark: SparkSession, batch: DataFrame, table_dir: str) -> DataFrame:
    """Merge a batch of logged trials into the current-trials table and return the new content.

    Each merge writes a new snapshot folder ``snapshot=<n+1>`` holding the
    latest attempt per key over the previous snapshot plus the batch; readers
    take the highest complete version.  Merging the same batch again, or
    batches out of order, gives the same content, and the log itself is
    never touched.
    """
    current, version = current_trials_table(spark, table_dir)
    merged = batch.select(*trials.LOG_COLUMNS)
    if current is not None:
        merged = current.select(*trials.LOG_COLUMNS).unionByName(merged)
    out = os.path.join(table_dir, f"snapshot={version + 1}")
    trials.latest_attempts(merged).select(*trials.LOG_COLUMNS).write.mode("overwrite").parquet(out)
    return current_trials_table(spark, table_dir)[0]
