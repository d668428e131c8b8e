"""Metrics against brute force, basket mining and chi-squared selection against worked examples."""

import math
import random

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator
from pyspark.sql import functions as F

from millrace.operators import features as FE
from millrace.operators import metrics as M
from millrace.operators import patterns as P


def _scored(spark, n=300, seed=7, distinct=40):
    rnd = random.Random(seed)
    rows = [(float(rnd.randint(0, distinct)) / 4.0, rnd.randint(0, 1)) for _ in range(n)]
    rows += [(1.0, 2), (None, 1)]  # labels other than 0/1 and missing scores are left out
    return spark.createDataFrame(rows, "score double, label int"), [r for r in rows[:n]]


def _brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    wins = sum(1.0 if p > q else 0.5 if p == q else 0.0 for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 3, 16])
def test_curve_counts_do_not_depend_on_bucketing(spark, buckets):
    df, rows = _scored(spark)
    counts = M.score_counts(df, "score", "label", num_buckets=buckets).orderBy("point").collect()
    scores = sorted({s for s, _ in rows}, reverse=True)
    assert [r["threshold"] for r in counts] == scores
    for r in counts:
        assert r["tp"] == sum(1 for s, y in rows if y == 1 and s >= r["threshold"])
        assert r["fp"] == sum(1 for s, y in rows if y == 0 and s >= r["threshold"])


def test_auc_equals_pair_count_and_mllib(spark):
    df, rows = _scored(spark)
    auc = M.area_under_roc(df).first()["auc"]
    assert math.isclose(auc, _brute_auc(rows), rel_tol=1e-12)
    clean = df.where(F.col("label").isin(0, 1) & F.col("score").isNotNull()).select(
        F.col("score").alias("rawPrediction"), F.col("label").cast("double").alias("label"))
    mllib = BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0).evaluate(clean)
    assert math.isclose(auc, mllib, rel_tol=1e-9)


def test_roc_and_f1_tables(spark):
    df, rows = _scored(spark)
    roc = M.roc_curve(df).orderBy("point").collect()
    assert (roc[0]["fpr"], roc[0]["tpr"]) == (0.0, 0.0) and roc[0]["threshold"] is None
    assert (roc[-1]["fpr"], roc[-1]["tpr"]) == (1.0, 1.0) and roc[-1]["threshold"] is None
    area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(roc, roc[1:]))
    assert math.isclose(area, _brute_auc(rows), rel_tol=1e-12)
    f1 = M.fmeasure_by_threshold(df).collect()
    best = M.best_threshold(M.fmeasure_by_threshold(df)).first()
    top = max(r["f1"] for r in f1)
    assert best["f1"] == top
    assert best["threshold"] == max(r["threshold"] for r in f1 if r["f1"] == top)


def test_single_class_rates_are_zero(spark):
    df = spark.createDataFrame([(0.1, 1), (0.5, 1)], "score double, label int")
    roc = M.roc_curve(df).orderBy("point").collect()
    assert [r["fpr"] for r in roc[1:-1]] == [0.0, 0.0]
    assert M.area_under_roc(df).first()["auc"] == 0.0


def test_weighted_f1_matches_mllib(spark):
    rnd = random.Random(3)
    rows = [(float(rnd.randint(0, 3)), float(rnd.randint(0, 4))) for _ in range(400)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    ours = M.weighted_f1(df).first()
    for metric, col in [("f1", "weighted_f1"), ("weightedPrecision", "weighted_precision"),
                        ("weightedRecall", "weighted_recall")]:
        theirs = MulticlassClassificationEvaluator(metricName=metric).evaluate(df)
        assert math.isclose(ours[col], theirs, rel_tol=1e-9)
    acc = M.accuracy_error(df).first()
    assert math.isclose(acc["accuracy"], MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df))


def test_silhouette_matches_brute_force(spark):
    rnd = np.random.default_rng(5)
    pts = np.vstack([rnd.normal(0, 1, (30, 3)), rnd.normal(4, 1, (25, 3)), rnd.normal((0, 5, 0), 1, (20, 3))])
    labels = [0] * 30 + [1] * 25 + [2] * 20 + []
    pts = np.vstack([pts, [[9, 9, 9]]]); labels.append(3)  # a cluster of one point scores 0
    df = spark.createDataFrame([(p.tolist(), c) for p, c in zip(pts, labels)], "features array<double>, cluster int")
    got = M.silhouette(df).first()["silhouette"]
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    lab = np.array(labels)
    s = []
    for i in range(len(pts)):
        own = lab == lab[i]
        if own.sum() == 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, lab == c].mean() for c in set(labels) if c != lab[i])
        s.append((b - a) / max(a, b))
    assert math.isclose(got, float(np.mean(s)), rel_tol=1e-9)


def test_rmse(spark):
    df = spark.createDataFrame([(1.0, 2.0), (3.0, 3.0), (5.0, 2.0)], "rating double, prediction double")
    r = M.rmse(df).first()
    assert r["rows"] == 3 and math.isclose(r["rmse"], math.sqrt(10 / 3))


def test_best_by_score_prefers_first_candidate(spark):
    df = spark.createDataFrame([(2, 0.5), (0, 0.9), (1, 0.9)], "candidate int, score double")
    assert M.best_by_score(df).first()["candidate"] == 0


def test_fp_growth_reference_baskets(spark):
    baskets = spark.createDataFrame([(0, [1, 2, 5]), (1, [1, 2, 3, 5]), (2, [1, 2]), (2, [1, 2]),
                                     (3, [1, 1, None])], "id long, items array<bigint>")
    sets = P.item_sets(baskets.where(F.col("id") < 3), "id", "items")
    mined = P.mine(sets, 0.5, 0.6)
    got = {tuple(r["items"]): r["freq"] for r in mined.itemsets.collect()}
    assert got == {(1,): 3, (2,): 3, (1, 2): 3, (5,): 2, (1, 5): 2, (2, 5): 2, (1, 2, 5): 2}
    rules = {(tuple(r["antecedent"]), r["consequent"]): r["confidence"] for r in mined.rules.collect()}
    assert len(rules) == 9
    assert math.isclose(rules[((1, 2), 5)], 2 / 3) and rules[((1, 5), 2)] == 1.0
    sugg = {r["id"]: r["suggested"] for r in P.suggest(mined, sets, "id").collect()}
    assert sugg == {0: [], 1: [], 2: [5]}
    cleaned = {r["id"]: r["items"] for r in P.item_sets(baskets, "id", "items").collect()}
    assert cleaned[3] == [1]


def test_chi_squared_reference_clicks(spark):
    df = spark.createDataFrame([([0.0, 0.0, 18.0, 1.0], 1.0), ([0.0, 1.0, 12.0, 0.0], 0.0),
                                ([1.0, 0.0, 15.0, 0.1], 0.0)], "features array<double>, clicked double")
    chi = FE.chi_squared_select(df, "features", "clicked", 2)
    rows = chi.tests.orderBy("slot").collect()
    assert [round(r["statistic"], 6) for r in rows] == [0.75, 0.75, 3.0, 3.0]
    assert [r["dof"] for r in rows] == [1, 1, 2, 2]
    assert [round(r["p_value"], 3) for r in rows] == [0.386, 0.386, 0.223, 0.223]
    assert chi.selected_slots == [2, 3]


def test_label_frequencies_and_slot_index(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), ("c",), ("a",), (None,)], "s string")
    got = [(r["label"], r["frequency"], r["index"]) for r in FE.label_frequencies(df, "s").orderBy("index").collect()]
    assert got == [("a", 2, 0), ("b", 2, 1), ("c", 1, 2)]
    vec = spark.createDataFrame([(1, [5.0, 0.3]), (2, [0.0, 0.1]), (3, [7.0, 0.2]), (4, [5.0, 0.4]),
                                 (5, [5.0, 0.5])], "id int, v array<double>")
    index = FE.fit_slot_index(vec, "v", max_categories=3)
    assert index.category_maps == {0: {0.0: 0, 5.0: 1, 7.0: 2}}
    rows = {(r["id"], r["slot"]): (r["is_categorical"], r["coded"]) for r in FE.slot_rows(vec, "id", "v", index).collect()}
    assert rows[(3, 0)] == (True, 2.0) and rows[(3, 1)] == (False, 0.2)
