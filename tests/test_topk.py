"""Exact top-k lists against brute force, with ties at the edge."""

import numpy as np
import pytest

from millrace.operators import topk
from millrace.plans import recommend


def plain_best(queries, candidates, k, excluded=None):
    """``query -> [(candidate, score)]`` from all pairs; both are dictionaries of vectors."""
    ids = np.array(sorted(candidates))
    matrix = np.array([candidates[i] for i in ids], np.float32)
    found = {}
    for query, vector in queries.items():
        scores = topk.exact_scores(np.repeat(np.array([vector], np.float32).astype(float), len(ids), 0), matrix.astype(float))
        allowed = ~np.isin(ids, (excluded or {}).get(query, []))
        order = [i for i in np.lexsort((ids, -scores)) if allowed[i]][:k]
        found[query] = [(int(ids[i]), float(scores[i])) for i in order]
    return found


def lists(df, key, other):
    found = {}
    for row in df.orderBy(key, "rank").collect():
        found.setdefault(row[key], []).append((row[other], row.score))
        assert row["rank"] == len(found[row[key]])
    return found


def table(spark, vectors, excluded=None):
    rows = [(i, [float(x) for x in v], (excluded or {}).get(i)) for i, v in vectors.items()]
    df = spark.createDataFrame(rows, "id int, features array<float>, excluded array<int>")
    return df if excluded else df.drop("excluded")


@pytest.mark.parametrize("slab", [100_000, 60])
def test_random_vectors_with_ties_and_exclusions(spark, slab):
    rng = np.random.default_rng(3)
    candidates = {i: rng.integers(-3, 4, 4) * (1 + i % 5) / 4 for i in range(400)}  # coarse values, so many ties
    candidates |= {i: np.full(4, 4.0) for i in range(500, 540)}                      # forty equal ones
    queries = {i: rng.integers(-2, 5, 4) for i in range(150)} | {900: np.zeros(4)}
    excluded = {i: [500, 503, 7, 9999] for i in range(0, 150, 3)}
    found = lists(topk.top_products(table(spark, queries, excluded), table(spark, candidates), 10, slab), "id", "other")
    assert found == plain_best(queries, candidates, 10, excluded)


def test_few_or_no_rows(spark):
    few = table(spark, {3: [1.0, 2.0], 1: [2.0, 0.5]})
    assert lists(topk.top_products(few, few, 10), "id", "other") == {1: [(1, 4.25), (3, 3.0)], 3: [(3, 5.0), (1, 3.0)]}
    assert topk.top_products(few, few.limit(0), 10).count() == topk.top_products(few.limit(0), few, 10).count() == 0


def test_long_candidates_end_the_search():
    rng = np.random.default_rng(4)
    vectors = rng.normal(1, 0.3, (50_000, 8)) * rng.lognormal(0, 1, 50_000)[:, None]
    best = topk.Best.none(100, 10)
    scored = topk.search(rng.normal(1, 0.3, (100, 8)), best, topk.Candidates.of(np.arange(50_000), vectors))
    assert scored < 0.1 * 100 * 50_000


def test_lists_of_the_rating_model(spark, sf001):
    model = recommend.als_run(spark, sf001).model
    users = {row.id: row.features for row in model.userFactors.collect()}
    movies = {row.id: row.features for row in model.itemFactors.collect()}
    assert lists(recommend.R.recommend_for_users(model), "user_id", "movie_id") == plain_best(users, movies, 10)
    assert lists(recommend.R.recommend_for_items(model), "movie_id", "user_id") == plain_best(movies, users, 10)
    some = [min(users), min(users), max(users), -1]
    chosen = spark.createDataFrame([(i,) for i in some], "user_id int")
    assert lists(recommend.R.recommend_for_users(model, 10, chosen), "user_id", "movie_id") == plain_best(
        {i: users[i] for i in some[:3]}, movies, 10)
