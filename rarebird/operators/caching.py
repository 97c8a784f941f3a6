"""Scoped persistence of DataFrames that several actions reuse."""

from __future__ import annotations

from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame

from rarebird.session import checkpoint_root, work_dir

#: Rows that one task reads fast enough for starting more tasks to cost more than it saves.
ROWS_PER_PARTITION = 65536


@contextmanager
def cached(*dfs: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK):
    """Persist DataFrames for the duration of a block.

    Blocks lost with an executor are recomputed from lineage; every
    operator here is deterministic (hash-keyed sampling, no ``rand``), so a
    recomputed block holds the same rows.
    """
    for d in dfs:
        d.persist(level)
    try:
        yield dfs
    finally:
        for d in dfs:
            d.unpersist()


def compacted(df: DataFrame, rows: int) -> DataFrame:
    """``df``, which has ``rows`` rows, in no more partitions than its size calls for.

    For small inputs that hundreds of short jobs read, such as the iterations
    of many fits: each job then starts one task instead of one per file, and
    Spark ML needs no second stage to add up the partitions' results.  Large
    inputs keep their partitions; no row is shuffled.
    """
    return df.coalesce(max(1, -(-rows // ROWS_PER_PARTITION)))


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and written to the shared checkpoint folder, lineage cut.

    For inputs that several jobs read (a count, histograms, quantiles, the
    final rows): each job then reads the written rows instead of recomputing
    them, e.g. a scan and a de-duplication shuffle per job.  Written to
    shared storage, the rows also survive the loss of an executor.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint()


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet to a fresh folder under the shared checkpoint root and read back.

    Cuts the lineage as ``checkpointed`` does, and later jobs read only the
    columns they need.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
