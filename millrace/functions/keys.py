"""Reproducible, key-based random numbers.

A row's random draw is a hash of a seed string and its key, so a split or fold assignment
never depends on partitioning, row order, repeats or the Python process. The draw is
``u = first 8 hex digits of md5('<seed>:<key>') / 2^32``, a value in [0, 1).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TWO_POW_32 = 4294967296.0


def unit_hash(key: Column, seed: str = "42") -> Column:
    """Uniform draw in [0, 1) determined by ``seed`` and the key's text."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(TWO_POW_32)


def split_part(key: Column, train_share: float = 0.7, seed: str = "42") -> Column:
    """``'train'`` when the key's draw is below ``train_share``, else ``'test'``."""
    return F.when(unit_hash(key, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def fold_of(key: Column, num_folds: int, seed: str = "folds:42") -> Column:
    """Fold number 0..num_folds-1 from a draw salted apart from the train/test split."""
    return F.least(F.floor(unit_hash(key, seed) * num_folds), F.lit(num_folds - 1)).cast("int")


def keyed_split(df: DataFrame, key: Column, train_share: float = 0.7, seed: str = "42"):
    """Return ``(train, test)`` parts of ``df`` split by the seeded hash of ``key``."""
    tagged = df.withColumn("_part", split_part(key, train_share, seed))
    train = tagged.where(F.col("_part") == "train").drop("_part")
    test = tagged.where(F.col("_part") == "test").drop("_part")
    return train, test
