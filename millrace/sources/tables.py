"""Keyed input tables: repeated rows removed by key, arrays turned into feature rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def complete_array(values: Column, width: int) -> Column:
    """True when the array is not null, has ``width`` entries and holds no null."""
    return (values.isNotNull() & (F.size(values) == width)
            & F.forall(values, lambda x: x.isNotNull()))


def labeled_feature_table(df: DataFrame, key: str, values: str, label: str, width: int) -> DataFrame:
    """One row per distinct ``key`` with a complete ``values`` array: ``key, features, label``.

    Rows sharing a key are copies, so dropping repeats by key alone is exact; the label is kept
    as written (null included).
    """
    return (
        df.select(key, values, label)
        .where(complete_array(F.col(values), width))
        .dropDuplicates([key])
        .select(key, F.col(values).alias("features"), F.col(label).alias("label"))
    )


def usable_labeled(df: DataFrame, key: str, values: str, label: str, width: int) -> DataFrame:
    """``labeled_feature_table`` restricted to rows with a non-null label."""
    return labeled_feature_table(df.where(F.col(label).isNotNull()), key, values, label, width)
