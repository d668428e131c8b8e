"""Collaborative filtering and rating baselines.

Explicit alternating least squares (MLlib ALS) factorises the rating matrix block-wise;
top-k lists come from an exact search (:mod:`millrace.operators.topk`), which scores few of all pairs.
Ids must fit in 32 bits, which the rating readers check up front.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.functions.keys import fold_of
from millrace.operators.metrics import rmse
from millrace.operators.topk import top_products
from millrace.storage import checkpoint_root, fit_ready


def fit_als(ratings: DataFrame, rank: int = 10, max_iter: int = 10, reg_param: float = 0.01,
            seed: int = 42, user: str = "user_id", item: str = "movie_id",
            rating: str = "rating", num_blocks: int = 4) -> ALSModel:
    """Explicit ALS; cold users or movies are dropped at prediction time.

    User and movie factors are split into ``num_blocks`` blocks each; a cluster wants about one
    block per core. Lineage is cut every few iterations
    into the session's checkpoint folder, so a lost executor does not replay the whole
    factorisation.
    """
    checkpoint_root(ratings.sparkSession)
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg_param, userCol=user, itemCol=item,
              ratingCol=rating, coldStartStrategy="drop", seed=seed, checkpointInterval=5,
              nonnegative=False, implicitPrefs=False, numUserBlocks=num_blocks, numItemBlocks=num_blocks)
    return als.fit(ratings)


def factor_table(model: ALSModel) -> DataFrame:
    """``side, id, factors``: user and movie vectors in one table."""
    users = model.userFactors.select(F.lit("user").alias("side"), F.col("id").cast("int"),
                                     F.col("features").cast("array<float>").alias("factors"))
    movies = model.itemFactors.select(F.lit("movie").alias("side"), F.col("id").cast("int"),
                                      F.col("features").cast("array<float>").alias("factors"))
    return users.unionByName(movies)


def predict(model: ALSModel, pairs: DataFrame) -> DataFrame:
    """Add ``prediction`` (dot product of the factors); pairs with a cold side are dropped."""
    return model.transform(pairs)


def _best(of: DataFrame, among: DataFrame, key: str, other: str, k: int,
          chosen: DataFrame | None) -> DataFrame:
    """``key, rank, other, score`` by exact search; ``chosen`` keeps only the ids it names."""
    if chosen is not None:
        of = of.join(chosen.select(F.col(key).alias("id")), "id", "left_semi")
    return top_products(of, among, k).select(F.col("id").cast("int").alias(key), F.col("rank").cast("int").alias("rank"),
                                             F.col("other").cast("int").alias(other), "score")


def recommend_for_users(model: ALSModel, k: int = 10, users: DataFrame | None = None) -> DataFrame:
    """``user_id, rank, movie_id, score``: each user's ``k`` highest-scoring movies, equal scores by movie id."""
    return _best(model.userFactors, model.itemFactors, model.getUserCol(), model.getItemCol(), k, users)


def recommend_for_items(model: ALSModel, k: int = 10, items: DataFrame | None = None) -> DataFrame:
    """``movie_id, rank, user_id, score``: each movie's ``k`` highest-scoring users, equal scores by user id."""
    return _best(model.itemFactors, model.userFactors, model.getItemCol(), model.getUserCol(), k, items)


@dataclass
class AlsCandidate:
    rank: int
    reg_param: float


def cross_validate_als(train: DataFrame, candidates: list[AlsCandidate], num_folds: int = 3,
                       key: str = "pair_key", max_iter: int = 10, seed: int = 42,
                       parallelism: int = 4) -> DataFrame:
    """``candidate, rank, reg_param, mean_rmse, scored_pairs`` by seeded folds of ``key``.

    Folds are a hash of the key, so they are reproducible and independent of partitioning.
    Cold pairs of each held-out fold are dropped before scoring. Fits run concurrently as
    separate Spark jobs.
    """
    spark = train.sparkSession
    data = fit_ready(train.withColumn("_fold", fold_of(F.col(key), num_folds, "folds:42")))

    def score(job):
        c, f = job
        cand = candidates[c]
        model = fit_als(data.where(F.col("_fold") != f), rank=cand.rank, max_iter=max_iter,
                        reg_param=cand.reg_param, seed=seed)
        r = rmse(predict(model, data.where(F.col("_fold") == f)), "rating", "prediction").first()
        return c, f, r["rmse"], int(r["rows"])

    jobs = [(c, f) for c in range(len(candidates)) for f in range(num_folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        results = list(pool.map(score, jobs))
    data.unpersist()
    rows = []
    for c, cand in enumerate(candidates):
        mine = [r for r in results if r[0] == c]
        errors = [r[2] for r in mine if r[3]]  # a fold without any scored pair has no error
        rows.append((c, cand.rank, float(cand.reg_param), sum(errors) / len(errors) if errors else None,
                     sum(r[3] for r in mine) / len(mine)))
    return spark.createDataFrame(rows, "candidate int, rank int, reg_param double, "
                                       "mean_rmse double, scored_pairs double")


def item_mean_baseline(train: DataFrame, test: DataFrame, item: str = "movie_id",
                       rating: str = "rating") -> DataFrame:
    """``rows, dropped, rmse``: held-out ratings scored by their movie's mean training rating.

    The per-movie means are one row per movie, which the join may broadcast.
    """
    means = train.groupBy(item).agg(F.avg(rating).alias("prediction"))
    scored = test.join(means, item, "left")
    return scored.agg(
        F.count_if(F.col("prediction").isNotNull()).alias("rows"),
        F.count_if(F.col("prediction").isNull()).alias("dropped"),
        F.sqrt(F.avg(F.pow(F.col(rating) - F.col("prediction"), 2))).alias("rmse"))


def co_liked_pairs(ratings: DataFrame, like_at_least: float, min_share: float) -> DataFrame:
    """``movie_a, movie_b, both, support, lift`` for movie pairs liked by at least
    ``ceil(min_share * U)`` users, U = users with any rating.

    Only movies that are themselves liked often enough can be in such a pair. Each user's frequent
    liked movies are sorted into an array, the pairs within it are counted, and partial counts are
    summed by pair, so no user's likes are ever joined with themselves.
    """
    num_users = ratings.select("user_id").distinct().count()
    min_count = max(math.ceil(min_share * num_users - 1e-9), 1)
    likes = (ratings.where(F.col("rating") >= like_at_least)
             .select("user_id", "movie_id").distinct())
    likers = (likes.groupBy("movie_id").agg(F.count(F.lit(1)).alias("likers"))
              .where(F.col("likers") >= min_count))
    liked = F.array_sort(F.collect_list("movie_id"))
    per_user = likes.join(likers.select("movie_id"), "movie_id").groupBy("user_id").agg(liked.alias("movies"))
    first = per_user.select("movies", F.posexplode("movies").alias("place", "movie_a"))
    pairs = (first.select("movie_a", F.explode(F.slice("movies", F.col("place") + 2, F.size("movies"))).alias("movie_b"))
             .groupBy("movie_a", "movie_b").agg(F.count(F.lit(1)).alias("both")).where(F.col("both") >= min_count))
    a = likers.select(F.col("movie_id").alias("movie_a"), F.col("likers").alias("likers_a"))
    b = likers.select(F.col("movie_id").alias("movie_b"), F.col("likers").alias("likers_b"))
    users = F.lit(float(num_users))
    return (pairs.join(a, "movie_a").join(b, "movie_b")
            .select(F.col("movie_a").cast("bigint"), F.col("movie_b").cast("bigint"), "both", (F.col("both") / users).alias("support"),
                    (F.col("both") * users / (F.col("likers_a").cast("double") * F.col("likers_b"))).alias("lift")))
