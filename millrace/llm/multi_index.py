"""Nearest neighbours by inner product with an inverted multi-index.

Both halves of the vectors are quantised separately, so ``centroids`` centres per half make
``centroids ** 2`` cells. A query walks through pairs of centres from the best summed inner product
downwards, with a heap, until the cells passed hold ``visited`` of all rows and enough of them to fill
the answer; the rows of these cells are ranked by their exact inner product. Rows and queries meet in blocks.

Vectors that are null or zero, hold a null or a non-finite component, or differ in length from most
others take no part, neither as rows nor as queries. Repeated rows are ranked like others. Ties go to
the smaller key. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from millrace.storage import materialize

BLOCK_ROWS = 4096
BLOCK_QUERIES = 512


def usable_vectors(df: DataFrame, key: str, vector: str) -> DataFrame:
    """``key, vector`` (array of double) of the rows that take part."""
    values = F.col(vector)
    sound = (df.where(values.isNotNull() & F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
             .where(F.exists(values, lambda x: x != 0)).select(F.col(key).cast("long").alias("key"), values.cast("array<double>").alias("vector")))
    length = sound.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return sound.where(F.size("vector") == (length[0] if length else 0))


def fit_centroids(rows: DataFrame, centroids: int, sample: int) -> tuple[np.ndarray, np.ndarray]:
    """Centres of both halves, fitted on the ``sample`` rows of lowest key hash."""
    chosen = rows.orderBy(F.xxhash64("key"), "key").limit(sample)
    half = F.ceil(F.size("vector") / 2).cast("int")
    halves = chosen.select(array_to_vector(F.slice("vector", F.lit(1), half)).alias("first"),
                           array_to_vector(F.slice("vector", half + 1, F.greatest(F.size("vector") - half, F.lit(0)))).alias("second")).persist()
    found = []
    for column in ("first", "second"):
        model = KMeans(k=centroids, seed=1, maxIter=15, featuresCol=column).fit(halves)
        found.append(np.array(model.clusterCenters()))
    halves.unpersist()
    return found[0], found[1]


def walk(first: np.ndarray, second: np.ndarray, sizes: np.ndarray, wanted: float) -> np.ndarray:
    """Cells to visit, as flags: pairs of centres by falling sum until they hold ``wanted`` rows.

    ``first`` and ``second`` are a query's inner products with the centres of each half.
    """
    a, b = np.argsort(-first, kind="stable").tolist(), np.argsort(-second, kind="stable").tolist()
    first, second, counts = first.tolist(), second.tolist(), sizes.tolist()
    visited = np.zeros((len(a), len(b)), bool)
    reached = [0] * len(a)  # how far each row of the sorted grid has been walked
    heap, held = [(-first[a[0]] - second[b[0]], 0, 0)], 0
    while heap and held < wanted:
        _, i, j = heapq.heappop(heap)
        visited[a[i], b[j]] = True
        held += counts[a[i]][b[j]]
        reached[i] = j + 1
        if j + 1 < len(b) and (i == 0 or reached[i - 1] > j + 1):
            heapq.heappush(heap, (-first[a[i]] - second[b[j + 1]], i, j + 1))
        if i + 1 < len(a) and reached[i + 1] == j:
            heapq.heappush(heap, (-first[a[i + 1]] - second[b[j]], i + 1, j))
    return visited.ravel()


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    vectors = batch.column("vector")
    return batch.column("key").to_numpy(), vectors.flatten().to_numpy().reshape(len(batch), -1)


def best_of_block(queries: np.ndarray, visited: np.ndarray, names: np.ndarray, keys: np.ndarray, cells: np.ndarray,
                  vectors: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(query, key, score)`` of each query's best rows of one block; rows are ordered by cell."""
    scores = np.full((len(queries), len(keys)), -np.inf)
    bounds = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
    for start, stop in zip(bounds[:-1], bounds[1:]):
        who = np.flatnonzero(visited[:, cells[start]])
        scores[who, start:stop] = queries[who] @ vectors[start:stop].T
    scores[names[:, None] == keys[None, :]] = -np.inf
    if len(keys) > count:
        edge = np.partition(scores, len(keys) - count, axis=1)[:, len(keys) - count]
        close = scores >= (edge - 1e-9 * (1 + np.abs(np.where(np.isfinite(edge), edge, 0))))[:, None]
    else:
        close = np.ones(scores.shape, bool)
    query, row = np.nonzero(close & np.isfinite(scores))
    exact = (queries[query] * vectors[row]).sum(axis=1)  # the same for equal vectors, unlike a matrix product
    order = np.lexsort((keys[row], -exact, query))
    query, row, exact = query[order], row[order], exact[order]
    first = np.searchsorted(query, query)
    kept = np.arange(len(query)) - first < count
    return names[query[kept]], keys[row[kept]], exact[kept]


def nearest_neighbours(df: DataFrame, queries: DataFrame, key: str = "vec_id", vector: str = "embedding", count: int = 20,
                       centroids: int = 32, visited: float = 0.6, sample: int = 20_000) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``count`` nearest rows of ``df`` for each row of ``queries``.

    A row is never its own neighbour: rows with the query's key are left out. ``visited`` trades time
    for recall; only the centres are fitted on a sample, every row is indexed.
    """
    spark = df.sparkSession
    rows = usable_vectors(df, key, vector)
    asked = usable_vectors(queries, key, vector)
    schema = "query_id long, rank int, vec_id long, score double"
    if rows.isEmpty():
        return spark.createDataFrame([], schema)
    first, second = fit_centroids(rows, centroids, sample)
    width, cut = len(second), first.shape[1]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                _, vectors = _matrix(batch)
                a, b = (np.argmin((c * c).sum(axis=1) - 2 * (part @ c.T), axis=1)
                        for part, c in ((vectors[:, :cut], first), (vectors[:, cut:], second)))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array((a * width + b).astype(np.int32))],
                                                 [*batch.schema.names, "cell"])

    index = materialize(rows.mapInArrow(assign, "key long, vector array<double>, cell int"), spark, "index")
    sizes = np.zeros(len(first) * width, np.int64)
    for cell, held in index.groupBy("cell").count().collect():  # one row for each of a fixed number of cells
        sizes[cell] = held
    total = int(sizes.sum())
    grid = sizes.reshape(len(first), width)
    own = index.groupBy("key").count().agg(F.max("count")).first()[0]  # rows that a query may have to leave out
    wanted = max(visited * total, count + own)

    def pack(batches: Iterator[pa.RecordBatch], size: int, extra) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), size):
                part = batch.slice(start, size)
                keys, vectors = _matrix(part)
                values = [keys.astype(np.int64), vectors, extra(part, vectors)]
                yield pa.RecordBatch.from_arrays([pa.array([v.tobytes()], pa.binary()) for v in values], ["keys", "vectors", "extra"])

    def pack_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return pack(batches, BLOCK_ROWS, lambda part, _: part.column("cell").to_numpy().astype(np.int32))

    def pack_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def cells(_: pa.RecordBatch, vectors: np.ndarray) -> np.ndarray:
            near, far = vectors[:, :cut] @ first.T, vectors[:, cut:] @ second.T
            return np.packbits([walk(a, b, grid, wanted) for a, b in zip(near, far)], axis=1)
        return pack(batches, BLOCK_QUERIES, cells)

    parts = max(1, -(-total // (4 * BLOCK_ROWS)))
    blocks = (index.repartitionByRange(parts, "cell", F.xxhash64("key")).sortWithinPartitions("cell")
              .mapInArrow(pack_rows, "keys binary, vectors binary, extra binary").withColumn("part", F.spark_partition_id() % parts))
    asked_blocks = (materialize(asked.mapInArrow(pack_queries, "keys binary, vectors binary, extra binary"), spark, "queries")
                    .toDF("query_keys", "query_vectors", "query_cells").withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, names = np.frombuffer(row["keys"], np.int64), np.frombuffer(row["query_keys"], np.int64)
                flags = np.unpackbits(np.frombuffer(row["query_cells"], np.uint8).reshape(len(names), -1), axis=1).astype(bool)
                found = best_of_block(np.frombuffer(row["query_vectors"]).reshape(len(names), -1), flags, names, keys,
                                      np.frombuffer(row["extra"], np.int32), np.frombuffer(row["vectors"]).reshape(len(keys), -1), count)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (blocks.join(asked_blocks, "part").drop("part").mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))
