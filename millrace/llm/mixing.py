"""Mixing sources by temperature into budgeted block permutations.

A source's weight is its share of all tokens to the power ``alpha``: 1 keeps the natural mixture and 0
makes all sources equal. Tokens are words, numbers by three digits, single characters of scripts without
spaces, and marks, so that sources of any language or of code have comparable sizes. The exponent is found by bisection as the smallest one at which the
weights' entropy stays within its target and no source is repeated more often than allowed. The
budget is the least at which every source is used in full once, so no document is lost.

A source's documents are dealt into blocks by a hash of their key. Each epoch of a source is a new
permutation of its blocks, and the last epoch ends where the budget does. Work on a source is spread
over its blocks, however large it is.

Rows without a source form a source of their own. A row's size is the tokens of its text, at least 1,
so null and empty texts are dealt like others. An empty table stays empty.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.storage import materialize

BLOCKS = 1024
_UNSPACED = r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
TOKEN = rf"[{_UNSPACED}]|[\p{{L}}\p{{M}}&&[^{_UNSPACED}]]++|\p{{N}}{{1,3}}|[^\s\p{{L}}\p{{M}}\p{{N}}]"


def find_exponent(sizes: DataFrame, entropy_share: float, max_epochs: float) -> float:
    """The exponent for a table with one row for each source and its ``share`` of all tokens.

    ``entropy_share`` is the target, as a share of the entropy of equal weights. Each step halves the
    range with two sums over the sources.
    """
    count, least, most = sizes.agg(F.count(F.lit(1)), F.min("share"), F.max("share")).first()
    if not count or count == 1 or least == most:
        return 1.0
    # (most / least) ** (1 - alpha) epochs of the smallest source go with one of the largest
    repeated = 1 - math.log(max_epochs) / math.log(most / least)
    low, high = 0.0, 1.0
    for _ in range(12):
        alpha = (low + high) / 2
        power = F.pow("share", F.lit(alpha))
        total, logs = sizes.agg(F.sum(power), F.sum(power * F.log("share"))).first()
        entropy = math.log(total) - alpha * logs / total
        if entropy > entropy_share * math.log(count) or alpha < repeated:
            low = alpha
        else:
            high = alpha
    return high


def token_count(text: Column) -> Column:
    return F.regexp_count(F.coalesce(text, F.lit("")), F.lit(TOKEN))


def _block(key: str, seed: int) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), F.col(key)), F.lit(BLOCKS)).cast("int")


def _order(source: Column, block: Column, epoch: Column, seed: int) -> Column:
    return F.xxhash64(F.lit(seed), source, epoch, block)


def plan_mixture(df: DataFrame, source: str, key: str, text: str, entropy_share: float, max_epochs: float, seed: int) -> DataFrame:
    """One row for each source: ``share, weight, epochs`` and the place in the last epoch where it ends."""
    spark = df.sparkSession
    size = F.greatest(token_count(F.col(text)), F.lit(1)).cast("long")
    blocks = materialize(df.groupBy(F.col(source).alias("source"), _block(key, seed).alias("block")).agg(F.sum(size).alias("size")),
                         spark, "blocks")
    sizes = blocks.groupBy("source").agg(F.sum("size").alias("size"))
    total = sizes.agg(F.sum("size")).first()[0] or 1
    shares = materialize(sizes.withColumn("share", F.col("size") / total), spark, "shares")
    alpha = find_exponent(shares, entropy_share, max_epochs)
    norm, most = shares.agg(F.sum(F.pow("share", F.lit(alpha))), F.max("share")).first()
    weighted = (shares.withColumn("weight", F.pow("share", F.lit(alpha)) / (norm or 1.0))
                .withColumn("epochs", F.pow(F.lit(most or 1.0) / F.col("share"), F.lit(1 - alpha)))
                .withColumn("whole", F.floor(F.col("epochs") + 1e-9).cast("int")))
    # blocks of the last, partial epoch: taken in permuted order while their middle is within the budget
    last = (blocks.withColumnRenamed("size", "block_size").withColumnRenamed("source", "own")
            .join(weighted, F.col("own").eqNullSafe(F.col("source")))
            .withColumn("place", _order(F.col("source"), F.col("block"), F.col("whole"), seed)))
    before = F.sum("block_size").over(Window.partitionBy("source").orderBy("place", "block")) - F.col("block_size") / 2
    within = before <= (F.col("epochs") - F.col("whole")) * F.col("size")
    ends = last.withColumn("within", within).where("within").groupBy("source").agg(F.max("place").alias("last_place"))
    ends = ends.withColumnRenamed("source", "own")
    return (weighted.join(ends, F.col("own").eqNullSafe(F.col("source")), "left").drop("own"))


def mix_sources(df: DataFrame, source: str = "source", key: str = "doc_id", text: str = "text", entropy_share: float = 0.95,
                max_epochs: float = 2.0, seed: int = 11) -> DataFrame:
    """Every row of ``df`` once for each epoch that uses it, with ``mix_weight``, ``mix_epoch`` and ``mix_order``.

    Reading each source by ``mix_epoch`` and ``mix_order`` gives its block permutations. Columns that
    already have one of these names are replaced.
    """
    rows = df.drop("mix_weight", "mix_epoch", "mix_order")
    name = "mix_plan"
    while name in rows.columns:
        name += "_"
    plan = (materialize(plan_mixture(rows, source, key, text, entropy_share, max_epochs, seed), df.sparkSession, "mixture")
            .select(F.struct("source", "weight", "whole", "last_place").alias(name)))
    own, block = F.col(name), _block(key, seed)
    partial = _order(own["source"], block, own["whole"], seed) <= own["last_place"]
    epochs = F.sequence(F.lit(0), own["whole"] - 1 + F.when(partial, 1).otherwise(0))
    return (rows.join(plan, rows[source].eqNullSafe(own["source"]))
            .select(*rows.columns, name, own["weight"].alias("mix_weight"), F.explode(epochs).alias("mix_epoch"))
            .withColumn("mix_order", _order(own["source"], block, F.col("mix_epoch"), seed)).drop(name))
