"""The comparison of classifiers on one split."""

import tempfile

import pytest
from pyspark.sql import functions as F

from millrace.functions.keys import keyed_split
from millrace.plans import classify


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_all_classifiers_are_measured_on_the_same_rows(spark, data_root, name):
    folder, work = f"{data_root}/{name}", tempfile.mkdtemp(prefix="run-", dir="/tmp")
    found = classify.classifier_comparison_job(spark, folder, work=f"{work}/out").collect()
    assert [row.model for row in found] == ["logistic_regression", "decision_tree", "random_forest", "boosted_trees"]
    rows = classify.sonar_rows(spark, folder)
    held_out = [row.label for row in keyed_split(rows, F.col("line"), 0.7, "42")[1].select("label").collect()]
    commoner = max(held_out.count(0), held_out.count(1)) / len(held_out)
    for row in found:
        assert row.test_rows == len(held_out)
        assert row.test_error * row.test_rows == pytest.approx(round(row.test_error * row.test_rows))
        assert 0 <= row.weighted_f1 <= 1 and 0 <= row.area_under_roc <= 1
        if name == "sf0.1":
            assert row.test_error < 1 - commoner and row.area_under_roc > 0.5
    lines = spark.read.parquet(f"{folder}/sonar_lines.parquet").count()
    assert spark.read.parquet(f"{work}/out/invalid_lines").count() + rows.count() == lines
