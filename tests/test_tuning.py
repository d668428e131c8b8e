"""Forest grid search: candidates derived from one fit, and accounting on a small grid."""

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from millrace.operators import forests, tuning
from millrace.plans.tuning import digit_rows
from millrace.sources.ingest import ingest_point_lines
from millrace.storage import new_work_folder


def test_derived_forest_predicts_like_the_model(spark, sf001):
    rows = digit_rows(spark, sf001).persist()
    model = RandomForestClassifier(featuresCol="features_vec", numTrees=5, maxDepth=30, seed=1).fit(rows)
    scored = model.transform(rows).select("features_vec", "prediction").collect()
    nodes = tuning.ForestNodes.of(model, spark)
    values = np.stack([row.features_vec.toArray() for row in scored])
    assert nodes.predict(values, 30, 0.0, [5])[5].tolist() == [row.prediction for row in scored]
    assert len(set(nodes.predict(values, 30, 1.1, [1])[1].tolist())) == 1  # no node may be split
    top = tuning.ForestNodes.of(model, spark, 0.1)
    split = (nodes.feature >= 0) & (nodes.weight >= 0.1)
    assert len(top.weight) == 5 + 2 * split.sum() < len(nodes.weight)
    for share in (0.1, 0.3):
        assert top.predict(values, 30, share, [5])[5].tolist() == nodes.predict(values, 30, share, [5])[5].tolist()


def test_small_grid_has_a_row_for_each_candidate(spark, sf001):
    grid = {"bootstrap": [True], "criterion": ["gini"], "max_depth": [2, None], "max_features": [10],
            "min_samples_leaf": [1], "min_samples_split": [0.1], "n_estimators": [2, 8]}
    results = tuning.forest_grid_search(digit_rows(spark, sf001), "image_id", "features_vec", "label", tuning.forest_grid(grid))
    rows = {row.candidate: row for row in results.collect()}
    assert sorted(rows) == [0, 1, 2, 3] and rows[3].mean_train_score >= rows[0].mean_train_score
    best = {row.chosen_by: row.score for row in tuning.best_candidates(results).collect()}
    assert best["mean_validation_score"] == max(row.mean_validation_score for row in rows.values())


def test_empty_line_table_is_ingested(spark):
    empty = spark.createDataFrame([], "line string")
    landed = ingest_point_lines(empty, new_work_folder(spark, "points"))
    assert landed.table.count() == 0 and landed.counts.first()["read"] == 0


def test_grown_forest_splits_only_nodes_above_the_share(spark):
    # label 1 from 50 on, but for the last five rows; the second feature is constant
    rows = spark.createDataFrame([(i, float(i % 100), i % 3) for i in range(300)], "id long, value double, fold int").select(
        "id", F.array("value", F.lit(7.0)).alias("values"), "fold", F.when(F.col("value").between(50, 94), 1.0).otherwise(0.0).alias("label"))
    data = rows.withColumn("features", array_to_vector("values"))
    limits = forests.bin_limits(data, "features")
    blocks = forests.binned_rows(data, "id", "features", "label", "fold", limits).persist()
    values = np.array([[np.searchsorted(limits[0][:-1], value), 0] for value in range(100)])

    def grow(min_share, bootstrap=False):
        return forests.grow_forests(blocks, 3, 4, 2, 2, bootstrap=bootstrap, criterion="gini", max_depth=30, max_features=2, min_leaf=1, min_share=min_share)

    whole, top = grow(0.0), grow(0.6)
    assert len(limits[0]) == 32 and limits[1].tolist() == [7.0]
    assert top.classes[:12].sum(axis=1).tolist() == [200] * 12  # every tree learns from the rows outside its fold
    guess = tuning.ForestNodes.grown(whole, range(4)).predict(values, 30, 0.0, [4])[4]
    assert (guess == [50 <= value <= 94 for value in range(100)]).mean() >= 0.95  # bins are about three values wide
    for share, trees in ((0.0, whole), (0.6, top), (0.3, grow(0.3, bootstrap=True))):
        weight = trees.classes.sum(axis=1)
        split = trees.feature >= 0
        assert (weight[split] / weight[trees.tree[split]] >= share).all() and (trees.feature[split] == 0).all()
        assert np.array_equal(trees.classes[split], trees.classes[trees.low[split]] + trees.classes[trees.high[split]])
    assert len(top.tree) == 12 * 3 < len(whole.tree)  # both halves of the first split are below the share
