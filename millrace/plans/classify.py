"""Classification jobs: logistic regression on points, softmax and trees on specimens,
a forest on sonar profiles and boosted trees on points.

A job returns its main table and writes its reports (errors, curves, coefficients, invalid lines) to
folders below ``work``, a fresh folder of the session's checkpoint folder unless the caller names one.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.keys import keyed_split
from millrace.functions.parsing import strip_one_cr
from millrace.operators import classify as C
from millrace.operators import metrics as M
from millrace.operators.features import fit_label_index
from millrace.sources.lines import labeled_points, points_parsed, sonar_parsed, valid_rows
from millrace.sources.tables import usable_labeled
from millrace.storage import checkpoint_root, fit_ready, materialize, new_work_folder, read_table, write_reports

# Settings of the elastic-net point classifier.
LOGREG_POINTS = dict(maxIter=10, regParam=0.3, elasticNetParam=0.8, fitIntercept=True,
                     standardization=True)


@dataclass
class PointLogistic:
    predictions: DataFrame   # x0, x1, label, probability, prediction (held-out rows)
    coefficients: DataFrame  # term, value
    history: DataFrame       # iteration, objective
    scored_train: DataFrame  # score, label (training rows)
    invalid_lines: DataFrame  # line, reason


def point_logistic(spark: SparkSession, folder: str) -> PointLogistic:
    """Fit elastic-net logistic regression on the seeded 70% of valid point lines."""
    raw = read_table(spark, folder, "point_lines")
    pts = labeled_points(raw)
    train, test = keyed_split(pts, F.col("line"), 0.7, "42")
    train = fit_ready(train.withColumn("features", array_to_vector(F.array("x0", "x1"))))
    model = C.fit_logistic(train, "features", "label", **LOGREG_POINTS)
    p1 = C.positive_probability()
    scored_test = model.transform(test.withColumn("features", array_to_vector(F.array("x0", "x1"))))
    predictions = scored_test.select("x0", "x1", "label", p1.alias("probability"),
                                     F.when(p1 > 0.5, 1.0).otherwise(0.0).alias("prediction"))
    scored_train = model.transform(train).select(p1.alias("score"), "label")
    invalid = invalid_lines(points_parsed(raw))
    return PointLogistic(predictions, C.binary_coefficients(spark, model), C.objective_history(spark, model),
                         scored_train, invalid)


def logreg_binary(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Held-out predictions; report ``coefficients``."""
    run = point_logistic(spark, folder)
    write_reports(work or new_work_folder(spark, "point-classifier"), coefficients=run.coefficients)
    return run.predictions


def logreg_objective_history(spark: SparkSession, folder: str) -> DataFrame:
    return point_logistic(spark, folder).history


def logistic_regression_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Held-out predictions; reports ``coefficients``, ``history`` (loss), ``invalid_lines`` and, over the
    training rows, ``roc``, ``auc``, ``f1_by_threshold`` and ``best_threshold``."""
    run = point_logistic(spark, folder)
    work = work or new_work_folder(spark, "point-classifier")
    counts = materialize(M.score_counts(run.scored_train, "score", "label"), spark, "score-counts")
    write_reports(work, coefficients=run.coefficients, history=run.history, invalid_lines=run.invalid_lines,
                  roc=M.roc_of_counts(counts), auc=M.area_of_counts(counts), f1_by_threshold=M.fmeasure_of_counts(counts))
    write_reports(work, best_threshold=M.best_threshold(spark.read.parquet(f"{work}/f1_by_threshold")))
    return run.predictions


# ---------------------------------------------------------------- specimens

def usable_specimens(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct specimens with a species and four non-null readings: ``specimen_id, features, label``."""
    return usable_labeled(read_table(spark, folder, "specimens"), "specimen_id", "measurements",
                          "species", 4)


@dataclass
class Softmax:
    predictions: DataFrame   # specimen_id, species, probabilities, predicted_species
    coefficients: DataFrame  # class_index, label, feature, coefficient, intercept


def specimen_softmax(spark: SparkSession, folder: str) -> Softmax:
    """Softmax regression (50 iterations, no regularisation) on the seeded 70% of specimens;
    labels indexed on the training rows."""
    rows = usable_specimens(spark, folder).withColumn("features_vec", array_to_vector("features"))
    train, test = keyed_split(rows, F.col("specimen_id"), 0.7, "42")
    train = fit_ready(train)
    indexer = fit_label_index(train, "label", "indexed_label")
    labels = list(indexer.labels)
    model = C.fit_logistic(indexer.transform(train), "features_vec", "indexed_label",
                           family="multinomial", maxIter=50)
    scored = model.transform(test)
    predicted = F.element_at(F.array(*[F.lit(x) for x in labels]), F.col("prediction").cast("int") + 1)
    predictions = scored.select("specimen_id", F.col("label").alias("species"),
                                vector_to_array("probability").alias("probabilities"),
                                predicted.alias("predicted_species"))
    return Softmax(predictions, C.softmax_coefficients(spark, model, labels))


def logreg_multinomial(spark: SparkSession, folder: str) -> DataFrame:
    return specimen_softmax(spark, folder).predictions


def logreg_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    return specimen_softmax(spark, folder).coefficients


@dataclass
class TreeRun:
    predictions: DataFrame
    test_error: DataFrame
    summary: DataFrame       # shape and weight of each tree
    invalid_lines: DataFrame | None = None  # line, reason; none for typed tables

    def report(self, spark: SparkSession, work: str | None) -> DataFrame:
        """Write ``test_error``, ``summary`` and ``invalid_lines``; give back the predictions."""
        lines = {} if self.invalid_lines is None else {"invalid_lines": self.invalid_lines}
        write_reports(work or new_work_folder(spark, "trees"), test_error=self.test_error, summary=self.summary, **lines)
        return self.predictions


def invalid_lines(parsed: DataFrame) -> DataFrame:
    """Lines that do not parse, each with a reason."""
    return parsed.where(F.col("reason").isNotNull()).select("line", "reason")


def decision_tree_run(spark: SparkSession, folder: str) -> TreeRun:
    """One gini tree (depth 5, 32 bins) on specimens; indexers see all usable rows."""
    rows = fit_ready(usable_specimens(spark, folder).withColumn("features_vec", array_to_vector("features")))
    train, test = keyed_split(rows, F.col("specimen_id"), 0.7, "42")
    model = C.indexed_tree_model(train, rows, rows, "label", "features_vec", 4, C.decision_tree())
    out = model.transform(test).select("specimen_id", F.col("label").alias("species"),
                                       F.col("predicted_label").alias("predicted_species"))
    err = M.accuracy_error(out, "species", "predicted_species").select("test_error")
    return TreeRun(out, err, C.tree_summary(spark, model.stages[2]))


def decision_tree_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return decision_tree_run(spark, folder).report(spark, work)


# ---------------------------------------------------------------- sonar forest

def sonar_rows(spark: SparkSession, folder: str) -> DataFrame:
    parsed = sonar_parsed(read_table(spark, folder, "sonar_lines"))
    rows = valid_rows(parsed, [strip_one_cr(F.col("line")).alias("line"), "label", "readings"])
    return rows.select("line", "label", array_to_vector("readings").alias("features_vec"))


def random_forest_run(spark: SparkSession, folder: str) -> TreeRun:
    """Ten gini trees of depth at most 5 with bootstrap; slots with at most 4 values are categorical."""
    rows = fit_ready(sonar_rows(spark, folder))
    train, test = keyed_split(rows, F.col("line"), 0.7, "42")
    model = C.indexed_tree_model(train, rows, rows, "label", "features_vec", 4,
                                 C.random_forest(num_trees=10, max_depth=5, bootstrap=True))
    out = model.transform(test).select("label", F.col("predicted_label").cast("bigint").alias("prediction"))
    err = M.accuracy_error(out, "label", "prediction").select("test_error")
    return TreeRun(out, err, C.tree_summary(spark, model.stages[2]),
                   invalid_lines(sonar_parsed(read_table(spark, folder, "sonar_lines"))))


def random_forest_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return random_forest_run(spark, folder).report(spark, work)


def tree_model_summary(spark: SparkSession, folder: str) -> DataFrame:
    return random_forest_run(spark, folder).summary


# ---------------------------------------------------------------- boosted trees on points

def boosted_trees_run(spark: SparkSession, folder: str) -> TreeRun:
    """Ten rounds of logistic-loss boosted trees (depth 5); slots with at most 2 values are categorical."""
    checkpoint_root(spark)  # boosting cuts its lineage into the shared checkpoint folder
    raw = read_table(spark, folder, "point_lines")
    pts = labeled_points(raw).where(F.col("label").isin(0, 1))
    rows = fit_ready(pts.withColumn("features_vec", array_to_vector(F.array("x0", "x1"))))
    train, test = keyed_split(rows, F.col("line"), 0.7, "42")
    model = C.indexed_tree_model(train, rows, rows, "label", "features_vec", 2, C.boosted_trees())
    out = model.transform(test).select("x0", "x1", "label",
                                       F.col("predicted_label").cast("bigint").alias("prediction"))
    err = M.accuracy_error(out, "label", "prediction").select("test_error")
    parsed = points_parsed(raw)
    other_label = F.when(~F.col("label").isin(0, 1), F.lit("label is not 0 or 1"))
    invalid = invalid_lines(parsed.withColumn("reason", F.coalesce("reason", other_label)))
    return TreeRun(out, err, C.tree_summary(spark, model.stages[2]), invalid)


def boosted_trees_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return boosted_trees_run(spark, folder).report(spark, work)


# ---------------------------------------------------------------- all classifiers on sonar profiles

def classifier_comparison_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Held-out error, F1 and area under ROC of four kinds of classifier, all on the same split; report ``invalid_lines``."""
    checkpoint_root(spark)  # boosting cuts its lineage into the shared checkpoint folder
    rows = fit_ready(sonar_rows(spark, folder))
    train, test = keyed_split(rows, F.col("line"), 0.7, "42")
    models = {"logistic_regression": C.fit_logistic(train, "features_vec", "label", **LOGREG_POINTS)}
    for name, learner in (("decision_tree", C.decision_tree()), ("random_forest", C.random_forest()), ("boosted_trees", C.boosted_trees())):
        models[name] = learner.setLabelCol("label").setFeaturesCol("features_vec").fit(train)
    figures = []
    for name, model in models.items():
        scored = model.transform(test).select("label", F.col("prediction").cast("bigint").alias("prediction"), C.positive_probability().alias("score"))
        scored = materialize(scored, spark, "compared-classifier")
        errors = M.accuracy_error(scored).first()
        figures.append((name, errors["rows"], errors["test_error"], M.weighted_f1(scored).first()["weighted_f1"], M.area_under_roc(scored).first()["auc"]))
    rows.unpersist()
    write_reports(work or new_work_folder(spark, "compared-classifiers"),
                  invalid_lines=invalid_lines(sonar_parsed(read_table(spark, folder, "sonar_lines"))))
    return spark.createDataFrame(figures, "model string, test_rows bigint, test_error double, weighted_f1 double, area_under_roc double")
