"""Tuning jobs: softmax regression on specimens and random forests on digit images."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.keys import keyed_split
from millrace.operators import classify as C
from millrace.operators import metrics as M
from millrace.operators import tuning as TU
from millrace.operators.features import fit_label_index
from millrace.plans.classify import usable_specimens
from millrace.sources.tables import complete_array
from millrace.storage import fit_ready, new_work_folder, read_table, write_reports

ELASTIC_NET = [0.2, 0.8]
REG_PARAMS = [0.01, 0.1, 0.5]

# The forest grid, as value lists per parameter name (None depth means unlimited).
FOREST_GRID = {
    "max_depth": [3, None],
    "max_features": [1, 3, 10],
    "min_samples_split": [0.1, 0.2, 0.3],
    "min_samples_leaf": [1, 3, 10],
    "bootstrap": [True, False],
    "criterion": ["gini", "entropy"],
    "n_estimators": [10, 20, 40, 80],
}


@dataclass
class SpecimenTuning:
    predictions: DataFrame    # specimen_id, species, predicted_species
    candidates: DataFrame     # candidate, elastic_net, reg_param, mean_f1
    winner: DataFrame         # elastic_net, reg_param
    heldout_f1: DataFrame     # weighted_f1, weighted_precision, weighted_recall
    coefficients: DataFrame   # class_index, label, feature, coefficient, intercept


def specimen_tuning(spark: SparkSession, folder: str) -> SpecimenTuning:
    rows = usable_specimens(spark, folder).withColumn("features_vec", array_to_vector("features"))
    indexer = fit_label_index(rows, "label", "indexed_label")
    labels = list(indexer.labels)
    indexed = indexer.transform(rows)
    train, test = keyed_split(indexed, F.col("specimen_id"), 0.7, "42")
    train = fit_ready(train)
    cv = TU.cross_validate_logistic(train, "specimen_id", "features_vec", "indexed_label",
                                    ELASTIC_NET, REG_PARAMS, num_folds=3, max_iter=50)
    best = cv.best_model
    decoded = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    predictions = best.transform(test).select("specimen_id", F.col("label").alias("species"),
                                              decoded.alias("predicted_species"))
    winner = spark.createDataFrame([(float(best.getElasticNetParam()), float(best.getRegParam()))],
                                   "elastic_net double, reg_param double")
    return SpecimenTuning(predictions, cv.results, winner,
                          M.weighted_f1(predictions, "species", "predicted_species"),
                          C.softmax_coefficients(spark, best, labels))


def cross_validate(spark: SparkSession, folder: str) -> DataFrame:
    return specimen_tuning(spark, folder).candidates


def cross_validation_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Held-out predictions of the refitted winner; reports ``candidates``, ``winner``, ``heldout_f1`` and
    ``coefficients`` go to ``work``."""
    run = specimen_tuning(spark, folder)
    write_reports(work or new_work_folder(spark, "specimen-tuning"), candidates=run.candidates, winner=run.winner,
                  heldout_f1=run.heldout_f1, coefficients=run.coefficients)
    return run.predictions


def digit_rows(spark: SparkSession, folder: str) -> DataFrame:
    imgs = read_table(spark, folder, "digit_images").where(
        complete_array(F.col("pixels"), 64) & F.col("digit").isNotNull())
    return imgs.dropDuplicates(["image_id"]).select(
        "image_id", array_to_vector("pixels").alias("features_vec"),
        F.col("digit").cast("double").alias("label"))


def forest_grid_search_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Scores of all candidates; the best two are written to ``best`` in the work folder."""
    results = TU.forest_grid_search(digit_rows(spark, folder), "image_id", "features_vec", "label",
                                    TU.forest_grid(FOREST_GRID), num_folds=3)
    write_reports(work or new_work_folder(spark, "forest-search"), best=TU.best_candidates(results))
    return results
