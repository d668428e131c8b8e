"""Row preparation: reproducible splits, previews, key subsets and keyed upserts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.keys import split_part


def train_test_split(df: DataFrame, key: str, train_share: float = 0.7, seed: str = "42") -> DataFrame:
    """Tag each row ``part = 'train' | 'test'`` by the seeded hash of its key.

    The assignment depends only on the key and seed, never on partitioning or row order, and
    costs no shuffle.
    """
    return df.withColumn("part", split_part(F.col(key), train_share, seed))


def preview_rows(df: DataFrame, columns: list[str], order_by: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows of ``columns`` in a fixed order (a per-partition top-n, then a merge)."""
    return df.select(*columns).orderBy(*order_by).limit(n)


def distinct_key_subset(df: DataFrame, keys: dict[str, str], n: int = 3) -> DataFrame:
    """``kind, id``: the ``n`` smallest distinct values of each key column, one kind per column."""
    parts = [
        df.where(F.col(col).isNotNull()).select(F.col(col).cast("bigint").alias("id")).distinct()
        .orderBy("id").limit(n).select(F.lit(kind).alias("kind"), "id")
        for kind, col in keys.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def upsert_latest(existing: DataFrame | None, updates: DataFrame, keys: list[str],
                  order_cols: list[str], value_cols: list[str]) -> DataFrame:
    """Merge ``updates`` into ``existing`` keeping, per key, the row with the largest ``order_cols``.

    Taking the maximum of ``struct(order_cols, value_cols)`` makes the merge commutative,
    associative and idempotent: applying lines in any order, in any number of batches or twice
    gives the same table. One shuffle by key; the partial maximum is combined map-side.
    """
    cols = keys + order_cols + value_cols
    rows = updates.select(*cols)
    if existing is not None:
        rows = existing.select(*cols).unionByName(rows)
    best = F.max(F.struct(*[F.col(c) for c in order_cols + value_cols])).alias("_best")
    return rows.groupBy(*keys).agg(best).select(
        *keys, *[F.col(f"_best.{c}").alias(c) for c in order_cols + value_cols])
