"""Classifiers and the tables that describe fitted models.

Training is MLlib's (distributed L-BFGS/OWL-QN for logistic regression, histogram-based tree
growing for trees and ensembles). Functions here fit, predict, and turn model attributes
(coefficients, loss history, tree shapes) into small DataFrames.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       LogisticRegressionModel, RandomForestClassifier)
from pyspark.ml.feature import IndexToString, VectorIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.features import fit_label_index
from millrace.storage import existing_table


def fit_logistic(train: DataFrame, features: str, label: str, **params) -> LogisticRegressionModel:
    """Logistic regression (binary, or softmax with ``family='multinomial'``)."""
    return LogisticRegression(featuresCol=features, labelCol=label, **params).fit(train)


def positive_probability(probability: str = "probability"):
    return vector_to_array(probability).getItem(1)


def binary_coefficients(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """``term, value``: the intercept and each weight of a binary model."""
    rows = [("intercept", float(model.intercept))] + [
        (f"w{i}", float(w)) for i, w in enumerate(model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, value double")


def objective_history(spark: SparkSession, model: LogisticRegressionModel) -> DataFrame:
    """``iteration, objective``: regularised training loss after each iteration."""
    hist = model.summary.objectiveHistory
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(hist)],
                                 "iteration int, objective double")


def softmax_coefficients(spark: SparkSession, model: LogisticRegressionModel,
                         labels: list[str]) -> DataFrame:
    """``class_index, label, feature, coefficient, intercept`` of a softmax model."""
    w = model.coefficientMatrix.toArray()
    b = model.interceptVector.toArray()
    rows = [(c, labels[c], f, float(w[c][f]), float(b[c]))
            for c in range(w.shape[0]) for f in range(w.shape[1])]
    return spark.createDataFrame(rows, "class_index int, label string, feature int, "
                                       "coefficient double, intercept double")


def indexed_tree_model(train: DataFrame, label_index_on: DataFrame, slot_index_on: DataFrame,
                       label: str, features: str, max_categories: int, classifier) -> PipelineModel:
    """Label indexer + categorical slot indexer + classifier + label decoder, as one model.

    Indexers are fitted on the given tables (for example all usable rows, so that no held-out
    label is unseen); the classifier is fitted on ``train``. The decoded prediction is
    ``predicted_label``.
    """
    label_model = fit_label_index(label_index_on, label, "indexed_label")
    slot_model = VectorIndexer(inputCol=features, outputCol="indexed_features",
                               maxCategories=max_categories).fit(slot_index_on)
    classifier.setLabelCol("indexed_label").setFeaturesCol("indexed_features")
    decoder = IndexToString(inputCol="prediction", outputCol="predicted_label",
                            labels=list(label_model.labels))
    return Pipeline(stages=[label_model, slot_model, classifier, decoder]).fit(train)


def saved_model(spark: SparkSession, path: str, fit: Callable[[], PipelineModel]) -> PipelineModel:
    """The model saved in the folder ``path``; the first call fits and saves it there.

    A model counts as saved once the table ``saved`` names its folder, so a run that was cut short while it
    saved leaves nothing that a later one would load. Every call returns the model as read back.
    """
    saved = existing_table(spark, f"{path}/saved")
    if saved is None:
        name = f"model-{uuid.uuid4().hex}"
        fit().save(f"{path}/{name}")
        spark.createDataFrame([(name,)], "name string").coalesce(1).write.mode("append").parquet(f"{path}/saved")
        saved = spark.read.parquet(f"{path}/saved")
    return PipelineModel.load(f"{path}/{saved.agg(F.min('name')).first()[0]}")


def decision_tree(max_depth: int = 5, max_bins: int = 32, impurity: str = "gini", seed: int = 42):
    return DecisionTreeClassifier(maxDepth=max_depth, maxBins=max_bins, impurity=impurity, seed=seed)


def random_forest(num_trees: int = 10, max_depth: int = 5, impurity: str = "gini", seed: int = 42,
                  **params):
    return RandomForestClassifier(numTrees=num_trees, maxDepth=max_depth, impurity=impurity,
                                  seed=seed, **params)


def boosted_trees(max_iter: int = 10, max_depth: int = 5, seed: int = 42):
    return GBTClassifier(maxIter=max_iter, maxDepth=max_depth, lossType="logistic", seed=seed)


def tree_summary(spark: SparkSession, model) -> DataFrame:
    """``tree, depth, num_nodes, weight``: one row per tree of a tree model or ensemble."""
    if hasattr(model, "trees"):
        trees, weights = model.trees, list(model.treeWeights)
    else:
        trees, weights = [model], [1.0]
    rows = [(i, int(t.depth), int(t.numNodes), float(w)) for i, (t, w) in enumerate(zip(trees, weights))]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int, weight double")
