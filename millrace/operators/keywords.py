"""The words that characterise each document, by term frequency and inverse document frequency."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.storage import materialize

#: A word that takes more than this part of all (document, word) pairs is common; fewer words than this can be.
COMMON_PART = 10_000


def top_terms(docs: DataFrame, key: str, tokens: str, top: int = 5) -> DataFrame:
    """``key, rank, word, tf, weight``: the ``top`` words of largest ``tf * ln((N + 1) / (df + 1))``.

    ``docs`` has one row for each document. All of them count in N, also those without words, and empty tokens
    are no words. Weights that agree to 12 significant digits are equal; the word earlier in code-point order
    then comes first.

    Document frequencies are joined back by word. Common words are joined by broadcast, so that no task gets
    all documents that hold a common word; their number is bounded whatever the size of the input.
    """
    spark = docs.sparkSession
    pairs = materialize(
        docs.select(key, F.explode(tokens).alias("word")).where(F.col("word") != "")
        .groupBy(key, "word").agg(F.count(F.lit(1)).alias("tf")), spark, "terms")
    frequencies = materialize(pairs.groupBy("word").agg(F.count(F.lit(1)).alias("df")), spark, "document-frequencies")
    common = F.col("df") > pairs.count() / COMMON_PART
    few = F.broadcast(frequencies.where(common))
    known = pairs.join(few, "word").unionByName(
        pairs.join(few, "word", "left_anti").join(frequencies.where(~common), "word"))
    weight = F.col("tf") * F.log((F.lit(float(docs.count())) + 1) / (F.col("df") + 1))
    rounded = F.format_string("%.11e", F.col("weight")).cast("double")
    order = Window.partitionBy(key).orderBy(F.desc("rounded"), "word")
    return (known.withColumn("weight", weight).withColumn("rounded", rounded)
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(key, "rank", "word", "tf", "weight"))
