"""Intermediate tables in the shared work folder, so lost executors lose no work."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rarebird.session import work_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to the shared folder and read back.

    Cuts the lineage, computes ``df`` only once however often it is used, and
    gives the planner the true size of what it reads.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
