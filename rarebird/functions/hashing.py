"""A portable, partition-independent hash for sampling, splitting and folds.

``stable_hash(salt, key)`` is the first 8 hex digits of
``md5(salt + ':' + decimal key)`` read as a non-negative integer.  It depends
only on the salt and the key, so a sample or a split is the same whatever the
partitioning or row order, and any SQL engine with ``md5`` reproduces it.
Each purpose gets its own salt (``sample:9``, ``split:1234:<repeat>``,
``fold:1234``) so that the draws are independent.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HASH_RANGE = 10000


def stable_hash(salt: str | Column, key: str | Column) -> Column:
    """First 8 hex digits of md5(salt:key) as a bigint in [0, 2**32)."""
    salt_col = F.lit(salt) if isinstance(salt, str) else salt
    key_col = F.col(key) if isinstance(key, str) else key
    digest = F.md5(F.concat(salt_col, F.lit(":"), key_col.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def hash_below(salt: str | Column, key: str | Column, fraction: float) -> Column:
    """True for about ``fraction`` of keys: ``stable_hash % 10000 < fraction * 10000``."""
    cut = int(round(fraction * HASH_RANGE))
    return (stable_hash(salt, key) % HASH_RANGE) < F.lit(cut)


def split_salt(seed: int | Column, repeat: int | Column) -> Column:
    """The salt ``split:<seed>:<repeat>`` of one repeated train/test split."""
    seed_col = F.lit(str(seed)) if isinstance(seed, int) else seed.cast("string")
    rep_col = F.lit(str(repeat)) if isinstance(repeat, int) else repeat.cast("string")
    return F.concat(F.lit("split:"), seed_col, F.lit(":"), rep_col)
