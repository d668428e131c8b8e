"""Connected components of an undirected graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.storage import materialize


def _to_lowest(neighbours: DataFrame) -> DataFrame:
    """Neighbour lists ``node, other`` with the lowest of each list, the node itself included."""
    lowest = neighbours.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
    return neighbours.join(lowest, "node")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge; the component is its lowest node.

    ``edges`` has two long columns, in any order and with repeats. Every round links each node's
    higher neighbours to its lowest one, and then its lower neighbours likewise, which ends in one
    star around the lowest node of each component after a number of rounds that grows with the
    logarithm of the component's size. Each round's edges are written to the shared checkpoint
    folder; only their number and a checksum reach the driver.
    """
    spark = edges.sparkSession
    a, b = edges.columns
    edges = materialize(edges.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other"))
                        .where("node <> other"), spark, "edges")
    before = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select("node", F.col("other").alias("component")).union(
                edges.select("other", "other").distinct())
        before = state
        both = edges.union(edges.select("other", "node"))
        large = (_to_lowest(both).where("other > node")
                 .select(F.col("other").alias("node"), F.col("low").alias("other")).distinct())
        small = _to_lowest(large)
        pairs = (small.select("node", F.col("low").alias("other"))
                 .union(small.where("other <> low").select("other", "low")).distinct())
        edges = materialize(pairs, spark, "edges")
