"""Reproducible train/test splits, repeated splits and cross-validation folds.

A row's side depends only on its id and a salt: it is training in repeat r
when ``hash('split:<seed>:<r>', id) % 10000 < 7000``.  Repeats use different
salts, so they are independent; folds use ``hash('fold:<seed>', id) % 5``.
With ``vary=False`` every repeat reuses repeat 1's salt, so all repeats draw
the same split and the spread over repeats only shows the models' own
randomness.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rarebird.functions.hashing import HASH_RANGE, split_salt, stable_hash

TRAIN_FRACTION = 0.7
SPLIT_SEED = 1234


def is_train(key: str = "txn_id", repeat: int = 1, seed: int = SPLIT_SEED, fraction: float = TRAIN_FRACTION):
    """Column: True when the row is on the training side of repeat ``repeat``."""
    cut = int(round(fraction * HASH_RANGE))
    return (stable_hash(split_salt(seed, repeat), F.col(key)) % HASH_RANGE) < F.lit(cut)


def train_test_split(df: DataFrame, key: str = "txn_id", repeat: int = 1, seed: int = SPLIT_SEED,
                     fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Add ``is_train`` for one repeat; no shuffle, a per-row expression."""
    return df.withColumn("is_train", is_train(key, repeat, seed, fraction))


def repeated_splits(df: DataFrame, repeats: int = 5, key: str = "txn_id", seed: int = SPLIT_SEED,
                    fraction: float = TRAIN_FRACTION, keep=("label",), vary: bool = True) -> DataFrame:
    """One row per (id, repeat) in 1..repeats with its side; a narrow explode, no shuffle.

    ``vary=False`` gives every repeat the first repeat's split.
    """
    cut = int(round(fraction * HASH_RANGE))
    exploded = df.select(key, *keep, F.explode(F.sequence(F.lit(1), F.lit(repeats))).alias("repeat"))
    salt_repeat = F.col("repeat") if vary else F.lit(1)
    return exploded.select(
        key, F.col("repeat").cast("int").alias("repeat"), *keep,
        ((stable_hash(split_salt(seed, salt_repeat), F.col(key)) % HASH_RANGE) < F.lit(cut)).alias("is_train"),
    )


def split_sizes(splits: DataFrame, label: str = "label") -> DataFrame:
    """Rows per (repeat, side, label)."""
    return splits.groupBy("repeat", "is_train", label).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def fold_of(key: str = "txn_id", seed: int = SPLIT_SEED, folds: int = 5):
    """Column: the cross-validation fold of a row, ``hash('fold:<seed>', id) % folds``."""
    return (stable_hash(f"fold:{seed}", F.col(key)) % folds).cast("int")


def cv_fold_assignment(df: DataFrame, key: str = "txn_id", repeat: int = 1, seed: int = SPLIT_SEED,
                       folds: int = 5, label: str = "label") -> DataFrame:
    """Training rows of one split with their fold; test rows never appear."""
    return df.where(is_train(key, repeat, seed)).select(key, fold_of(key, seed, folds).alias("fold"), label)
