"""Embedding columns as matrices, for functions that run inside tasks."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(embedding: Column) -> Column:
    """Whether an embedding is not null or empty and holds only finite components."""
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return F.coalesce((F.size(embedding) > 0) & ~F.exists(embedding, bad), F.lit(False))


def pack(matrix: np.ndarray) -> bytes:
    return np.ascontiguousarray(matrix).tobytes()


def unpack(data: bytes, columns: int, kind: type = np.float64) -> np.ndarray:
    return np.frombuffer(data, dtype=kind).reshape(-1, columns)
