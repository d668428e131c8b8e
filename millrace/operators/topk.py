"""Exact search for the largest dot products between two tables of vectors.

A dot product is at most the product of the two vectors' lengths. Candidates are therefore taken from the
longest to the shortest, and a query is done as soon as even the next length could not reach the worst of
its best ``k``. Candidates come in slabs of bounded size: each slab is sent to all tasks, the queries pass it
in blocks, and only queries that are not done see the next slab. So neither table is ever held as a whole by
one task, and few pairs are scored.

A score is the sum of products in double precision, in the order of the vector's elements, rounded to single
precision. Equal scores are ordered by the lower id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.storage import materialize, new_work_folder

#: Candidates of one slab; at rank 10 a slab takes about 10 MB in a task.
SLAB = 100_000
#: Candidates and queries that are scored at once.
BLOCK, QUERIES = 2_048, 1_024
#: Room for rounding when a bound is compared with a score.
SLACK = 1e-6


@dataclass
class Candidates:
    """Vectors by falling length."""

    ids: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> Candidates:
        vectors = vectors.astype(np.float64)
        lengths = np.sqrt((vectors ** 2).sum(axis=1))
        order = np.lexsort((ids, -lengths))
        return cls(ids[order], vectors[order], lengths[order])


def exact_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Dot product of each pair of rows, the same wherever a pair stands."""
    total = np.zeros(len(a))
    for i in range(a.shape[1]):
        total += a[:, i] * b[:, i]
    return total.astype(np.float32)


@dataclass
class Best:
    """The best candidates so far of some queries; places not filled have the score minus infinity."""

    ids: np.ndarray       # queries x k
    scores: np.ndarray    # queries x k, falling

    @classmethod
    def none(cls, queries: int, k: int) -> Best:
        return cls(np.full((queries, k), np.iinfo(np.int64).max), np.full((queries, k), -np.inf, np.float32))

    def add(self, rows: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Offer one candidate for each entry of ``rows``."""
        changed, place = np.unique(rows, return_inverse=True)
        k = self.ids.shape[1]
        owner = np.concatenate([np.repeat(np.arange(len(changed)), k), place])
        every = np.concatenate([self.ids[changed].ravel(), ids])
        value = np.concatenate([self.scores[changed].ravel(), scores])
        order = np.lexsort((every, -value, owner))
        counts = np.bincount(owner)
        rank = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
        order = order[rank < k]
        self.ids[changed], self.scores[changed] = every[order].reshape(-1, k), value[order].reshape(-1, k)


def search(queries: np.ndarray, best: Best, candidates: Candidates,
           excluded: tuple[np.ndarray, np.ndarray] | None = None) -> int:
    """Bring ``best`` up to date with ``candidates``; returns the number of pairs scored.

    ``excluded`` has the rows of queries and the ids that these must not get.
    """
    queries = queries.astype(np.float64)
    lengths = np.sqrt((queries ** 2).sum(axis=1))
    barred_rows, barred_places = _places(candidates.ids, *excluded) if excluded else (np.zeros(0, int),) * 2
    k, scored = best.ids.shape[1], 0
    for at in range(0, len(candidates.ids), BLOCK):
        bound = lengths * candidates.lengths[at]
        within = bound + SLACK * (1 + bound) >= best.scores[:, -1]
        rows = np.flatnonzero(within)
        if not len(rows):
            break
        block = candidates.vectors[at:at + BLOCK]
        near = queries[rows] @ block.T
        scored += near.size
        own = slice(*np.searchsorted(barred_places, [at, at + BLOCK]))
        row, column = barred_rows[own], barred_places[own] - at
        near[np.searchsorted(rows, row[within[row]]), column[within[row]]] = -np.inf
        least = best.scores[rows, -1].astype(np.float64)
        if len(block) > k:
            least = np.maximum(least, np.partition(near, -k, axis=1)[:, -k])
        row, column = np.nonzero((near >= (least - SLACK * (1 + bound[rows]))[:, None]) & (near > -np.inf))
        best.add(rows[row], candidates.ids[at + column], exact_scores(queries[rows[row]], block[column]))
    return scored


def _places(known: np.ndarray, rows: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows and places within ``known`` of the ids found there, by place."""
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, ids, sorter=order), len(known) - 1)]
    found = known[at] == ids
    by_place = np.argsort(at[found])
    return rows[found][by_place], at[found][by_place]


def _matrix(column: pa.Array, rank: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, rank)


def _numbers(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and value of every element of an array column."""
    return column.value_parent_indices().to_numpy(), column.flatten().to_numpy(zero_copy_only=False)


def top_products(queries: DataFrame, candidates: DataFrame, k: int, slab: int = SLAB) -> DataFrame:
    """``id, rank, other, score``: for each query the ``k`` candidates of largest dot product, from rank 1.

    Both tables have ``id`` and ``features``, an array of floats of one length for all. A query may have a
    column ``excluded``, an array of ids that it must not get. With fewer candidates than ``k`` all are
    returned; without any, or without queries, the result is empty.
    """
    spark = queries.sparkSession
    ids, scores = F.array().cast("array<long>"), F.array().cast("array<float>")
    excluded = F.coalesce("excluded", ids) if "excluded" in queries.columns else ids
    waiting = queries.select(F.col("id").cast("long"), "features", excluded.cast("array<long>").alias("excluded"),
                             ids.alias("ids"), scores.alias("scores"))
    schema = "id long, features array<float>, excluded array<long>, ids array<long>, scores array<float>, done boolean"
    squared = F.aggregate("features", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    slabs = materialize(
        candidates.select(F.col("id").cast("long"), "features", squared.alias("squared"))
        .repartitionByRange(max(1, -(-candidates.count() // slab)), F.desc("squared"), "id")
        .withColumn("slab", F.spark_partition_id()), spark, "candidates")
    order = slabs.groupBy("slab").agg(F.max("squared").alias("squared")).orderBy("slab").collect()  # a row for each slab
    rounds = new_work_folder(spark, "best-candidates")
    if not order:
        waiting.withColumn("done", F.lit(True)).write.parquet(f"{rounds}/round=0")
    for number, current in enumerate(order):
        own = slabs.where(F.col("slab") == current.slab).select("id", "features").toArrow().combine_chunks()
        rank = len(own["features"][0])
        found = Candidates.of(own["id"].to_numpy(), _matrix(own["features"].combine_chunks(), rank))
        following = order[number + 1].squared if number + 1 < len(order) else None
        waiting.mapInArrow(_round(found, rank, k, following), schema).write.parquet(f"{rounds}/round={number}")
        waiting = spark.read.schema(schema).parquet(f"{rounds}/round={number}").where(~F.col("done")).drop("done")
        if following is not None and waiting.isEmpty():
            break
    return (spark.read.schema(schema).parquet(rounds).where("done")
            .select("id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "one"))
            .select("id", (F.col("place") + 1).alias("rank"), F.col("one.ids").alias("other"), F.col("one.scores").alias("score")))


def _round(found: Candidates, rank: int, k: int, following: float | None):
    """The task that shows one slab to queries; ``following`` is the next slab's largest squared length."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), QUERIES):
                batch = whole.slice(at, QUERIES)
                vectors = _matrix(batch["features"], rank)
                best = Best.none(len(batch), k)
                rows, ids = _numbers(batch["ids"])
                if len(rows):  # best candidates of earlier slabs
                    best.add(rows, ids, _numbers(batch["scores"])[1])
                search(vectors, best, found, _numbers(batch["excluded"]))
                done = np.full(len(batch), True)
                if following is not None:
                    bound = np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1) * following)
                    done = bound + SLACK * (1 + bound) < best.scores[:, -1]
                filled = np.isfinite(best.scores)
                starts = pa.array(np.concatenate([[0], np.cumsum(filled.sum(axis=1))]), pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [*(batch[name] for name in ("id", "features", "excluded")),
                     pa.ListArray.from_arrays(starts, pa.array(best.ids[filled])),
                     pa.ListArray.from_arrays(starts, pa.array(best.scores[filled])), pa.array(done)],
                    ["id", "features", "excluded", "ids", "scores", "done"])

    return run
