"""Gap filling, keywords, rule and recommendation backtests against plain versions of the whole job."""

import math
import re
import tempfile
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import ChiSquareTest
from pyspark.sql import functions as F

from millrace.operators import features as FE
from millrace.operators import metrics as M
from millrace.operators import patterns as P
from millrace.operators.impute import fill_gaps, fit_regressions
from millrace.plans import features, patterns, recommend, text
from millrace.sources.lines import read_ratings_int
from tests.test_topk import plain_best


def rows_of(spark, folder, name, key):
    """The rows of a table by key; rows that share a key are copies."""
    return {row[key]: row for row in spark.read.parquet(f"{folder}/{name}.parquet").collect()}


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def is_gap(x):
    return x is None or not math.isfinite(x)


def test_missing_measurements_are_predicted(spark, folder):
    specimens = rows_of(spark, folder, "specimens", "specimen_id")
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/work"
    found = {row.specimen_id: row for row in features.impute_measurements_job(spark, folder, work).collect()}
    quarantine = {row.specimen_id: row.reason for row in spark.read.parquet(f"{work}/quarantine").collect()}
    assert not found.keys() & quarantine.keys() and found.keys() | quarantine.keys() == specimens.keys()
    complete = np.array([row.measurements for row in specimens.values()
                         if row.measurements and len(row.measurements) == 4 and not any(map(is_gap, row.measurements))])
    for key, row in specimens.items():
        gaps = [i for i, x in enumerate(row.measurements or []) if is_gap(x)]
        if len(row.measurements or []) != 4 or len(gaps) > 1:
            assert quarantine[key]
            continue
        want = list(row.measurements)
        if gaps:
            others = [i for i in range(4) if i != gaps[0]]
            design = np.column_stack([np.ones(len(complete)), complete[:, others]])
            fit = np.linalg.lstsq(design, complete[:, gaps[0]], rcond=None)[0]
            want[gaps[0]] = float(fit @ [1, *(row.measurements[i] for i in others)])
        assert np.allclose(found[key].measurements, want, rtol=1e-9, atol=0)
        assert (found[key].filled_slot, found[key].species) == (gaps[0] if gaps else None, row.species)
    assert any(row.filled_slot is not None for row in found.values())


def test_gaps_without_rows_to_learn_from(spark):
    df = spark.createDataFrame([(1, [1.0, None]), (2, [None, None]), (3, None), (4, [1.0]), (5, [float("inf"), 2.0])],
                               "id int, v array<double>")
    assert fit_regressions(df, "v", 2) is None
    reasons = {row.id: row.reason for row in fill_gaps(df, "v", 2, None).collect()}
    assert reasons == {1: "no complete rows to learn from", 2: "several readings missing", 3: "no readings",
                       4: "wrong number of readings", 5: "no complete rows to learn from"}


def test_sentence_keywords(spark, folder):
    sentences = rows_of(spark, folder, "sentences", "sentence_id")
    words = {key: Counter(filter(None, re.split("[ \t\n\x0b\f\r]", (row.sentence or "").lower()))) for key, row in sentences.items()}
    documents = Counter(word for own in words.values() for word in own)
    want = set()
    for key, own in words.items():
        weights = {word: tf * math.log((len(words) + 1) / (documents[word] + 1)) for word, tf in own.items()}
        ordered = sorted(own, key=lambda word: (-float(f"{weights[word]:.11e}"), word))[:5]
        want |= {(key, rank, word, own[word], f"{weights[word]:.9e}") for rank, word in enumerate(ordered, 1)}
    found = [(*row[:4], f"{row.weight:.9e}") for row in text.sentence_keywords_job(spark, folder).collect()]
    assert len(found) == len(want) and set(found) == want


def plain_frequent(baskets, least):
    """Frequent item sets, each from the frequent ones with one item fewer."""
    frequent, level = {}, [frozenset([item]) for item in set().union(*baskets)] if baskets else []
    while level:
        counts = {items: sum(items <= basket for basket in baskets) for items in level}
        kept = {items: n for items, n in counts.items() if n >= least}
        frequent |= kept
        level = {a | b for a, b in combinations(kept, 2) if len(a | b) == len(a) + 1}
    return frequent


def test_rules_of_earlier_baskets_tested_on_later_ones(spark, folder):
    baskets = rows_of(spark, folder, "baskets", "basket_id").values()
    last = sorted({row.placed_at.date() for row in baskets})[-2:]
    earlier, later = ([frozenset(x for x in row["items"] or [] if x is not None) for row in baskets
                       if (row.placed_at.date() in last) == is_later] for is_later in (False, True))
    frequent = plain_frequent(earlier, max(1, -(-len(earlier) // 100)))
    want = {}
    for items, count in frequent.items():
        for item in items if len(items) > 1 else ():
            confidence = count / frequent[items - {item}]
            if confidence >= 0.15:
                holding = [basket for basket in later if items - {item} <= basket]
                hits = sum(item in basket for basket in holding)
                want[tuple(sorted(items - {item})), item] = (confidence, len(holding), hits, hits / len(holding) if holding else None)
    found = {(tuple(row.antecedent), row.consequent): tuple(row)[2:] for row in patterns.basket_rule_backtest_job(spark, folder).collect()}
    assert found == want and want


def test_no_baskets_give_no_rules(spark):
    none = spark.createDataFrame([], "id long, items array<bigint>")
    mined = P.mine(none, 0.01, 0.15)
    assert P.rule_hits(mined, none, "id").count() == P.suggest(mined, none, "id").count() == 0


def test_recommendation_backtest(spark, sf001):
    latest = {}
    for row in read_ratings_int(spark.read.parquet(f"{sf001}/rating_lines.parquet")).collect():
        key = row.user_id, row.movie_id
        latest[key] = max(latest.get(key, (0, 0)), (row.rated_at, row.rating))
    users = {}
    for (user, movie), (time, rating) in latest.items():
        users.setdefault(user, []).append((time, movie, rating))
    earlier = {user: [movie for _, movie, _ in sorted(own)[:len(own) - len(own) // 5]] for user, own in users.items()}
    liked = {user: {movie for _, movie, rating in sorted(own)[len(own) - len(own) // 5:] if rating >= 4} for user, own in users.items()}
    counts = Counter(movie for own in earlier.values() for movie in own)
    by_count = sorted(counts, key=lambda movie: (-counts[movie], movie))

    work = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/work"
    found = {row.user_id: row for row in recommend.recommendation_backtest_job(spark, sf001, work).collect()}
    factors = {side: {row.id: row.factors for row in spark.read.parquet(f"{work}/factors").where(F.col("side") == side).collect()}
               for side in ("user", "movie")}
    best = plain_best(factors["user"], factors["movie"], 10, earlier)
    assert found.keys() == users.keys() and factors["movie"].keys() == counts.keys()
    for user, row in found.items():
        popular = [movie for movie in by_count if movie not in earlier[user]][:10]
        assert row.recommended == [movie for movie, _ in best[user]] and row.popular == popular
        assert row.liked_later == len(liked[user])
        assert (row.model_hits, row.popular_hits) == (len(liked[user] & set(row.recommended)), len(liked[user] & set(popular)))


def test_chi_squared_equals_mllib_and_takes_many_values(spark):
    rng = np.random.default_rng(2)
    labels = rng.integers(0, 3, 3000)
    slots = np.column_stack([labels * (rng.random(3000) < 0.3), rng.integers(0, 40, 3000), np.zeros(3000), rng.random(3000) < 0.01])
    df = spark.createDataFrame([(s.tolist(), float(y)) for s, y in zip(slots.astype(float), labels)], "v array<double>, y double").cache()
    own = FE.chi_squared_select(df, "v", "y", 2)
    theirs = ChiSquareTest.test(df.select(array_to_vector("v").alias("v"), "y"), "v", "y", True).orderBy("featureIndex").collect()
    for a, b in zip(own.tests.orderBy("slot").collect(), theirs, strict=True):
        assert (a.slot, a.dof) == (b.featureIndex, b.degreesOfFreedom)
        assert math.isclose(a.statistic, b.statistic, rel_tol=1e-9, abs_tol=1e-9)
        assert math.isclose(a.p_value, b.pValue, rel_tol=1e-7, abs_tol=1e-12)

    late = (F.col("id") >= 100_000).cast("double")  # each of 100,000 values once with either label
    many = spark.range(200_000).select(F.array((F.col("id") % 100_000).cast("double"), late).alias("v"), late.alias("y"))
    first, second = FE.chi_squared_select(many, "v", "y", 1).tests.orderBy("slot").collect()
    assert (first.dof, first.selected, second.dof, second.selected) == (99_999, False, 1, True)
    assert abs(first.statistic) < 1e-6 and first.p_value == 1 and math.isclose(second.statistic, 200_000)


@pytest.mark.parametrize("statistic, dof, tail", [(3.841458820694124, 1, 0.05), (18.307038053275146, 10, 0.05),
                                                  (0.0, 3, 1.0), (5.0, 0, 1.0), (100_000, 100_000, 0.49940530)])
def test_chi_squared_tail(statistic, dof, tail):
    assert math.isclose(FE.chi_squared_tail(statistic, dof), tail, rel_tol=1e-6)


@pytest.mark.parametrize("rows", [[], [(None, 1), (0.5, 2)]])
def test_curves_without_scores_have_their_end_points(spark, rows):
    df = spark.createDataFrame(rows, "score double, label int")
    for curve in (M.roc_curve, M.approx_roc_curve):
        assert [tuple(row) for row in curve(df).orderBy("point").collect()] == [(0, None, 0.0, 0.0), (1, None, 1.0, 1.0)]
    assert M.area_under_roc(df).first().auc == M.approx_area_under_roc(df).first().auc == 0.0
