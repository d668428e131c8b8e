"""Basket mining jobs over the ``baskets`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.times import utc_date
from millrace.operators import patterns as P
from millrace.storage import new_work_folder, read_table, write_reports

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.15


def _mined(spark: SparkSession, folder: str):
    sets = P.item_sets(read_table(spark, folder, "baskets"), "basket_id", "items").cache()
    return sets, P.mine(sets, MIN_SUPPORT, MIN_CONFIDENCE)


def frequent_itemsets(spark: SparkSession, folder: str) -> DataFrame:
    return _mined(spark, folder)[1].itemsets


def association_rules(spark: SparkSession, folder: str) -> DataFrame:
    return _mined(spark, folder)[1].rules


def fpgrowth_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Suggested items for each basket; the frequent ``itemsets`` and the ``rules`` go to ``work``."""
    sets, mined = _mined(spark, folder)
    write_reports(work or new_work_folder(spark, "baskets"), itemsets=mined.itemsets, rules=mined.rules)
    return P.suggest(mined, sets, "basket_id")


#: Calendar days at the end of the table whose baskets test the rules.
TEST_DAYS = 2


def basket_rule_backtest_job(spark: SparkSession, folder: str) -> DataFrame:
    """Rules from earlier baskets, and how often they come true in the baskets of the last two days.

    One row for each rule: ``later_baskets`` hold its antecedent, ``later_hits`` of them its consequent too.
    """
    sets = P.item_sets(read_table(spark, folder, "baskets"), "basket_id", "items", ("placed_at",))
    sets = sets.select("basket_id", "items", utc_date(F.col("placed_at")).alias("day")).cache()
    days = [row.day for row in sets.select("day").distinct().orderBy(F.desc("day")).limit(TEST_DAYS).collect()]
    later = F.col("day").isin(days)
    hits = P.rule_hits(P.mine(sets.where(~later), MIN_SUPPORT, MIN_CONFIDENCE), sets.where(later), "basket_id")
    return hits.select("antecedent", "consequent", "confidence", F.col("baskets").alias("later_baskets"),
                       F.col("hits").alias("later_hits"), F.try_divide("hits", "baskets").alias("later_confidence"))
