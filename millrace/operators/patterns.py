"""Frequent item sets, association rules and basket suggestions (FP-growth).

Baskets are reduced to sets of distinct non-null items before mining, because FP-growth
requires unique items per basket; empty baskets still count in the total. Mining is MLlib's
parallel FP-growth, which shuffles conditional transactions by item group rather than
sending baskets to one place.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.fpm import FPGrowth, FPGrowthModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def item_sets(baskets: DataFrame, key: str, items: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per distinct basket key: ``key, keep..., items`` = sorted distinct non-null items ([] if none)."""
    cleaned = F.array_sort(F.array_distinct(F.filter(F.coalesce(F.col(items), F.array()),
                                                     lambda x: x.isNotNull())))
    return baskets.dropDuplicates([key]).select(key, *keep, cleaned.alias("items"))


@dataclass
class Mined:
    model: FPGrowthModel
    itemsets: DataFrame     # items (sorted), freq
    rules: DataFrame        # antecedent (sorted), consequent, confidence, lift, support
    num_baskets: DataFrame  # one row: baskets


def mine(basket_sets: DataFrame, min_support: float, min_confidence: float,
         items: str = "items", num_partitions: int | None = None) -> Mined:
    """Fit FP-growth; a set is frequent when it lies in at least ``ceil(min_support * B)`` baskets."""
    fp = FPGrowth(itemsCol=items, minSupport=min_support, minConfidence=min_confidence,
                  predictionCol="suggested")
    if num_partitions:
        fp.setNumPartitions(num_partitions)
    model = fp.fit(basket_sets)
    itemsets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"),
        F.col("consequent").getItem(0).alias("consequent"),
        "confidence", "lift", "support")
    return Mined(model, itemsets, rules, basket_sets.agg(F.count(F.lit(1)).alias("baskets")))


def matching_rules(mined: Mined, basket_sets: DataFrame, key: str, items: str = "items") -> DataFrame:
    """``key, items, antecedent, consequents`` for every rule antecedent that lies inside a basket.

    Antecedents are indexed by their rarest item. A basket meets only those whose rarest item it holds, and
    is then checked for the others.
    """
    counts = mined.itemsets.where(F.size("items") == 1).select(F.col("items").getItem(0).alias("item"), "freq")
    index = mined.rules.groupBy("antecedent").agg(F.collect_list("consequent").alias("consequents"))
    rarest = (index.select("antecedent", "consequents", F.explode("antecedent").alias("item")).join(counts, "item")
              .groupBy("antecedent").agg(F.min(F.struct("freq", "item")).alias("rarest"), F.first("consequents").alias("consequents"))
              .select("antecedent", "consequents", F.col("rarest.item").alias("item")))
    return (basket_sets.select(key, items, F.explode(items).alias("item")).join(rarest, "item")
            .where(F.size(F.array_except("antecedent", items)) == 0).select(key, items, "antecedent", "consequents"))


def suggest(mined: Mined, basket_sets: DataFrame, key: str, items: str = "items") -> DataFrame:
    """``key, suggested``: sorted consequents of rules whose antecedent lies in the basket,
    minus the basket's own items."""
    found = (matching_rules(mined, basket_sets, key, items)
             .select(key, F.explode(F.array_except("consequents", items)).alias("item"))
             .groupBy(key).agg(F.array_sort(F.collect_set("item")).alias("suggested")))
    return basket_sets.select(key).join(found, key, "left").select(
        key, F.coalesce("suggested", F.array().cast("array<bigint>")).alias("suggested"))


def rule_hits(mined: Mined, basket_sets: DataFrame, key: str, items: str = "items") -> DataFrame:
    """``antecedent, consequent, confidence, baskets, hits`` for every rule: how many of the given baskets hold
    the antecedent, and how many of these hold the consequent too."""
    met = (matching_rules(mined, basket_sets, key, items)
           .select(items, "antecedent", F.explode("consequents").alias("consequent"))
           .groupBy("antecedent", "consequent")
           .agg(F.count(F.lit(1)).alias("baskets"), F.count_if(F.array_contains(items, F.col("consequent"))).alias("hits")))
    return (mined.rules.join(met, ["antecedent", "consequent"], "left")
            .select("antecedent", "consequent", "confidence", *(F.coalesce(c, F.lit(0)).alias(c) for c in ("baskets", "hits"))))
