"""Rating jobs: factor model, predictions, top-k lists, tuning and baselines."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.functions.keys import keyed_split
from millrace.operators import recommend as R
from millrace.operators.metrics import rmse
from millrace.operators.prepare import distinct_key_subset, upsert_latest
from millrace.operators.topk import top_products
from millrace.sources.lines import ratings_parsed, read_ratings, read_ratings_int
from millrace.storage import fit_ready, materialize, new_work_folder, read_table, write_reports

# Settings of the rating factorisation.
RANK, MAX_ITER, REG_PARAM = 10, 10, 0.01
TOP_K = 10


def _pair_key():
    return F.concat_ws(":", F.col("user_id").cast("string"), F.col("movie_id").cast("string"))


def rating_split(spark: SparkSession, folder: str):
    """Valid ratings (ids 1..2147483647) split 80/20 by a seeded hash of 'user:movie'."""
    ratings = read_ratings_int(read_table(spark, folder, "rating_lines")).withColumn("pair_key", _pair_key())
    return keyed_split(ratings, F.col("pair_key"), 0.8, "42")


@dataclass
class AlsRun:
    model: object
    train: DataFrame
    test: DataFrame


def als_run(spark: SparkSession, folder: str) -> AlsRun:
    train, test = rating_split(spark, folder)
    train = fit_ready(train)
    model = R.fit_als(train, rank=RANK, max_iter=MAX_ITER, reg_param=REG_PARAM)
    return AlsRun(model, train, test)


def als_factors(spark: SparkSession, folder: str) -> DataFrame:
    return R.factor_table(als_run(spark, folder).model)


def als_predict(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Predictions of held-out ratings; their error and number go to ``heldout`` in ``work``."""
    run = als_run(spark, folder)
    scored = R.predict(run.model, run.test).select("user_id", "movie_id", "rating", "prediction")
    write_reports(work or new_work_folder(spark, "rating-predictions"), heldout=rmse(scored, "rating", "prediction"))
    return scored


def als_heldout_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """``rows, rmse`` of the factor model on held-out pairs with both sides known."""
    run = als_run(spark, folder)
    return rmse(R.predict(run.model, run.test), "rating", "prediction")


def recommend_for_users(spark: SparkSession, folder: str) -> DataFrame:
    return R.recommend_for_users(als_run(spark, folder).model, TOP_K)


def recommend_for_items(spark: SparkSession, folder: str) -> DataFrame:
    return R.recommend_for_items(als_run(spark, folder).model, TOP_K)


def _chosen(spark: SparkSession, folder: str, kind: str, col: str) -> DataFrame:
    ratings = read_ratings(read_table(spark, folder, "rating_lines"))
    subset = distinct_key_subset(ratings, {"user": "user_id", "movie": "movie_id"}, 3)
    return (subset.where((F.col("kind") == kind) & F.col("id").between(1, 2147483647))
            .select(F.col("id").cast("int").alias(col)))


def recommend_for_user_subset(spark: SparkSession, folder: str) -> DataFrame:
    model = als_run(spark, folder).model
    return R.recommend_for_users(model, TOP_K, _chosen(spark, folder, "user", "user_id"))


def recommend_for_item_subset(spark: SparkSession, folder: str) -> DataFrame:
    model = als_run(spark, folder).model
    return R.recommend_for_items(model, TOP_K, _chosen(spark, folder, "movie", "movie_id"))


@dataclass
class RecommendationJob:
    recommendations: DataFrame   # user_id, rank, movie_id, score
    heldout: DataFrame           # rows, rmse
    factors: DataFrame           # side, id, factors
    invalid: DataFrame           # invalid (count)


def als_recommendation_run(spark: SparkSession, folder: str) -> RecommendationJob:
    run = als_run(spark, folder)
    lines = read_table(spark, folder, "rating_lines")
    invalid = ratings_parsed(lines).agg(F.count_if(F.col("reason").isNotNull()).alias("invalid"))
    return RecommendationJob(R.recommend_for_users(run.model, TOP_K),
                             rmse(R.predict(run.model, run.test), "rating", "prediction"),
                             R.factor_table(run.model), invalid)


def als_recommendation_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Every user's best movies; reports ``heldout`` (error), ``factors`` and ``invalid`` (lines) go to ``work``."""
    run = als_recommendation_run(spark, folder)
    write_reports(work or new_work_folder(spark, "recommendations"), heldout=run.heldout, factors=run.factors, invalid=run.invalid)
    return run.recommendations


ALS_CANDIDATES = [R.AlsCandidate(5, 0.01), R.AlsCandidate(5, 0.1),
                  R.AlsCandidate(10, 0.01), R.AlsCandidate(10, 0.1)]


def als_cross_validate(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Mean error of each candidate; the best one is refitted on the whole training part and its
    ``factors`` go to ``work``. Without any scored pair there is no best one."""
    train, _ = rating_split(spark, folder)
    results = R.cross_validate_als(train, ALS_CANDIDATES, num_folds=3, max_iter=MAX_ITER)
    best = results.where(F.col("mean_rmse").isNotNull()).orderBy("mean_rmse", "candidate").first()
    if best:
        model = R.fit_als(train, rank=best["rank"], max_iter=MAX_ITER, reg_param=best["reg_param"])
        write_reports(work or new_work_folder(spark, "rating-tuning"), factors=R.factor_table(model))
    return results


LIKE_AT_LEAST = 4.0
#: One rating in so many of a user, the latest ones, tests the recommendations.
TEST_SHARE = 5


def recommendation_backtest_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Ten movies recommended to each user from earlier ratings, and how many of them the user liked later.

    The ten most rated movies that the user has not rated earlier stand beside them as ``popular``. The
    ``factors`` of the model go to ``work``.
    """
    ratings = upsert_latest(None, read_ratings_int(read_table(spark, folder, "rating_lines")), ["user_id", "movie_id"],
                            ["rated_at", "rating"], [])
    user = Window.partitionBy("user_id")
    place = F.row_number().over(user.orderBy("rated_at", "movie_id"))
    count = F.count(F.lit(1)).over(user)
    ratings = materialize(ratings.withColumn("later", place > count - F.floor(count / TEST_SHARE)), spark, "ratings")
    earlier = ratings.where(~F.col("later"))
    train = fit_ready(earlier)
    model = R.fit_als(train, rank=RANK, max_iter=MAX_ITER, reg_param=REG_PARAM)
    train.unpersist()
    write_reports(work or new_work_folder(spark, "recommendation-backtest"), factors=R.factor_table(model))

    liked = F.col("later") & (F.col("rating") >= LIKE_AT_LEAST)
    users = ratings.groupBy("user_id").agg(
        F.collect_set(F.when(~F.col("later"), F.col("movie_id"))).alias("excluded"),
        F.collect_set(F.when(liked, F.col("movie_id"))).alias("liked"))
    # places by number of ratings, as vectors of one element; one row for each movie
    by_count = Window.orderBy("count", F.desc("movie_id"))
    popular = (earlier.groupBy("movie_id").count()
               .select(F.col("movie_id").alias("id"), F.array(F.row_number().over(by_count).cast("float")).alias("features")))
    own = users.select(F.col("user_id").alias("id"), "excluded")
    lists = {"recommended": top_products(model.userFactors.join(own, "id"), model.itemFactors, TOP_K),
             "popular": top_products(own.withColumn("features", F.array(F.lit(1.0).cast("float"))), popular, TOP_K)}
    for name, best in lists.items():
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("rank", "other"))), lambda one: one["other"].cast("int"))
        users = users.join(best.groupBy(F.col("id").alias("user_id")).agg(ordered.alias(name)), "user_id", "left")
    none = F.array().cast("array<int>")
    hits = {f"{short}_hits": F.size(F.array_intersect(F.coalesce(name, none), "liked")).cast("bigint")
            for short, name in (("model", "recommended"), ("popular", "popular"))}
    return users.select(F.col("user_id").cast("int").alias("user_id"), *(F.coalesce(name, none).alias(name) for name in lists),
                        F.size("liked").cast("bigint").alias("liked_later"), *(column.alias(name) for name, column in hits.items()))


def item_mean_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    ratings = read_ratings(read_table(spark, folder, "rating_lines")).withColumn("pair_key", _pair_key())
    train, test = keyed_split(ratings, F.col("pair_key"), 0.8, "42")
    return R.item_mean_baseline(train, test)


PAIR_SUPPORT = 0.1


def co_liked_movie_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Movie pairs liked (rating >= 4) by at least 10% of all users, with support and lift."""
    ratings = read_ratings(read_table(spark, folder, "rating_lines"))
    return R.co_liked_pairs(ratings, LIKE_AT_LEAST, PAIR_SUPPORT)


def als_vs_baseline_rmse(spark: SparkSession, folder: str) -> DataFrame:
    """``rows, als_rmse, baseline_rmse``: the factor model and the movie-mean baseline scored on
    the same held-out pairs (those with both a user and a movie factor), so the two errors are
    directly comparable."""
    run = als_run(spark, folder)
    means = run.train.groupBy("movie_id").agg(F.avg("rating").alias("baseline"))
    scored = R.predict(run.model, run.test).join(means, "movie_id", "left")
    err = lambda c: F.pow(F.col("rating") - F.col(c).cast("double"), 2)
    return scored.agg(F.count(F.lit(1)).alias("rows"), F.sqrt(F.avg(err("prediction"))).alias("als_rmse"),
                      F.sqrt(F.avg(err("baseline"))).alias("baseline_rmse"))
