"""Column expressions shared by the operators: hashing, rounding and rates."""

from rarebird.functions.hashing import stable_hash, hash_below
from rarebird.functions.rounding import r4, r4_units
from rarebird.functions.rates import (
    RATE_COLUMNS,
    confusion_counts,
    rate_columns,
    safe_ratio,
)

__all__ = [
    "stable_hash",
    "hash_below",
    "r4",
    "r4_units",
    "RATE_COLUMNS",
    "confusion_counts",
    "rate_columns",
    "safe_ratio",
]
