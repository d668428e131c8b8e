"""Invariants of trained models: fitted values follow from the reported parameters."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from millrace.operators import metrics as M
from millrace.operators import recommend as R
from millrace.plans import classify as PC
from millrace.plans import recommend as PR
from millrace.plans import tuning as PT
from millrace.storage import fit_ready


def test_point_logistic_laws(spark, sf001):
    run = PC.point_logistic(spark, sf001)
    coef = {r["term"]: r["value"] for r in run.coefficients.collect()}
    for r in run.predictions.limit(200).collect():
        z = coef["intercept"] + coef["w0"] * r["x0"] + coef["w1"] * r["x1"]
        assert math.isclose(r["probability"], 1 / (1 + math.exp(-z)), abs_tol=1e-9)
        assert r["prediction"] == (1.0 if r["probability"] > 0.5 else 0.0)
    hist = [r["objective"] for r in run.history.orderBy("iteration").collect()]
    assert 1 <= len(hist) <= 11
    assert all(b <= a + 1e-12 for a, b in zip(hist, hist[1:]))
    assert M.area_under_roc(run.scored_train).first()["auc"] > 0.5


def test_softmax_probabilities_follow_coefficients(spark, sf001):
    run = PC.specimen_softmax(spark, sf001)
    coef = run.coefficients.collect()
    k = max(r["class_index"] for r in coef) + 1
    w = np.zeros((k, 4)); b = np.zeros(k); labels = [None] * k
    for r in coef:
        w[r["class_index"], r["feature"]] = r["coefficient"]; b[r["class_index"]] = r["intercept"]
        labels[r["class_index"]] = r["label"]
    feats = {r["specimen_id"]: r["features"] for r in PC.usable_specimens(spark, sf001).collect()}
    for r in run.predictions.limit(100).collect():
        z = w @ np.array(feats[r["specimen_id"]]) + b
        p = np.exp(z - z.max()); p /= p.sum()
        assert np.allclose(p, r["probabilities"], atol=1e-9)
        assert abs(sum(r["probabilities"]) - 1) < 1e-9
        assert r["predicted_species"] == labels[int(np.argmax(r["probabilities"]))]


def test_trees_beat_majority_and_report_shapes(spark, sf001):
    tree = PC.decision_tree_run(spark, sf001)
    out = tree.predictions.collect()
    acc = sum(r["species"] == r["predicted_species"] for r in out) / len(out)
    majority = max(sum(r["species"] == s for r in out) for s in {r["species"] for r in out}) / len(out)
    assert acc > majority
    assert math.isclose(tree.test_error.first()["test_error"], 1 - acc)
    forest = PC.random_forest_run(spark, sf001)
    summary = forest.summary.collect()
    assert len(summary) == 10 and all(r["depth"] <= 5 and r["num_nodes"] % 2 == 1 for r in summary)
    boosted = PC.boosted_trees_run(spark, sf001).predictions.collect()
    acc = sum(r["label"] == r["prediction"] for r in boosted) / len(boosted)
    share = sum(r["label"] == 1 for r in boosted) / len(boosted)
    assert acc > max(share, 1 - share)


def test_factor_model_laws(spark, sf001):
    run = PR.als_run(spark, sf001)
    users = {r["id"]: np.array(r["features"]) for r in run.model.userFactors.collect()}
    items = {r["id"]: np.array(r["features"]) for r in run.model.itemFactors.collect()}
    preds = R.predict(run.model, run.test).collect()
    for r in preds[:200]:
        assert math.isclose(r["prediction"], float(users[r["user_id"]] @ items[r["movie_id"]]), rel_tol=1e-5, abs_tol=1e-5)
    cold = run.test.where(~F.col("user_id").isin(list(users)) | ~F.col("movie_id").isin(list(items))).count()
    assert len(preds) == run.test.count() - cold
    recs = R.recommend_for_users(run.model, 10).collect()
    by_user = {}
    for r in recs:
        by_user.setdefault(r["user_id"], []).append(r)
    ids = sorted(items)
    mat = np.array([items[i] for i in ids])
    for u, rows in list(by_user.items())[:30]:
        scores = mat @ users[u]
        top = sorted(zip(-scores, ids))[:10]
        got = sorted(rows, key=lambda r: r["rank"])
        # Scores are computed in single precision, so only near-equal scores may swap places.
        assert np.allclose([r["score"] for r in got], [-s for s, _ in top], rtol=1e-5, atol=1e-5)
        for r, (s, i) in zip(got, top):
            if r["movie_id"] != i:
                assert abs(r["score"] + s) < 1e-4
                assert abs(float(mat[ids.index(r["movie_id"])] @ users[u]) + s) < 1e-4
        assert all(a["score"] >= b["score"] for a, b in zip(got, got[1:]))


def test_subset_recommendations_equal_filtered_full_lists(spark, sf001):
    run = PR.als_run(spark, sf001)
    full = R.recommend_for_users(run.model, 10)
    chosen = PR._chosen(spark, sf001, "user", "user_id")
    subset = R.recommend_for_users(run.model, 10, chosen)
    want = full.join(chosen, "user_id").select(*subset.columns).collect()
    got = subset.collect()
    assert len(got) > 0
    assert sorted(map(tuple, got)) == sorted(map(tuple, want))


def test_cross_validation_scores_each_candidate(spark, sf001):
    run = PT.specimen_tuning(spark, sf001)
    cands = run.candidates.orderBy("candidate").collect()
    assert [(r["elastic_net"], r["reg_param"]) for r in cands] == [
        (0.2, 0.01), (0.2, 0.1), (0.2, 0.5), (0.8, 0.01), (0.8, 0.1), (0.8, 0.5)]
    assert all(0 <= r["mean_f1"] <= 1 for r in cands)
    best = max(cands, key=lambda r: (r["mean_f1"], -r["candidate"]))
    winner = run.winner.first()
    assert (winner["elastic_net"], winner["reg_param"]) == (best["elastic_net"], best["reg_param"])


def test_added_comparisons(spark, sf001):
    from millrace.plans import text as PTX
    cmp = PR.als_vs_baseline_rmse(spark, sf001).first()
    heldout = PR.als_heldout_rmse(spark, sf001).first()
    assert cmp["rows"] == heldout["rows"] and math.isclose(cmp["als_rmse"], heldout["rmse"], rel_tol=1e-9)
    assert cmp["baseline_rmse"] >= 0
    auc = PTX.text_classifier_auc(spark, sf001).first()
    assert auc["auc"] > 0.5 and auc["positives"] > 0 and auc["negatives"] > 0


def test_training_rows_in_one_partition_are_dealt_to_several_tasks(spark):
    table = fit_ready(spark.range(250, numPartitions=1), rows_per_task=100)
    sizes = [row["count"] for row in table.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 250 and max(sizes) <= 100
    table.unpersist()


def test_a_large_partition_is_dealt_out_before_it_is_cached(spark, capsys):
    table = fit_ready(spark.range(250, numPartitions=1), rows_per_task=100)
    table.explain()
    assert capsys.readouterr().out.count("InMemoryRelation") == 1  # one cache, filled straight from the input
    table.unpersist()
