"""Model selection: cross-validation over parameter grids and picking the winner.

Folds are a seeded hash of each row's key, so fold membership is reproducible and does not
depend on partitioning. Candidate fits are independent Spark jobs and are run concurrently
from a small thread pool; every fit itself is distributed by MLlib.
"""

from __future__ import annotations

import itertools
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import (LogisticRegression, LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.ml.evaluation import MulticlassClassificationEvaluator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.functions.keys import fold_of
from millrace.operators.forests import Trees, bin_limits, binned_rows, grow_forests, read_blocks
from millrace.storage import fit_ready, new_work_folder


@dataclass
class CrossValidated:
    best_model: LogisticRegressionModel   # the winner refitted on all training rows
    results: DataFrame                    # candidate, elastic_net, reg_param, mean_f1


def cross_validate_logistic(train: DataFrame, key: str, features: str, label: str,
                            elastic_net: list[float], reg_params: list[float], num_folds: int = 3,
                            max_iter: int = 50, family: str = "multinomial",
                            parallelism: int = 8, seed: str = "folds:42") -> CrossValidated:
    """Score every (elastic_net, reg_param) pair by mean weighted F1 over seeded folds of ``key``.

    Candidates are numbered with the regularisation varying fastest; the best mean wins and ties
    go to the earlier candidate. All (candidate, fold) fits run concurrently as separate Spark
    jobs; the winner is then refitted on all of ``train``.
    """
    grid = [(e, r) for e in elastic_net for r in reg_params]
    evaluator = MulticlassClassificationEvaluator(labelCol=label, predictionCol="prediction",
                                                  metricName="f1")
    data = fit_ready(train.withColumn("_fold", fold_of(F.col(key), num_folds, seed)))
    folds = [(data.where(F.col("_fold") != f), data.where(F.col("_fold") == f)) for f in range(num_folds)]

    def estimator(e, r):
        return LogisticRegression(featuresCol=features, labelCol=label, maxIter=max_iter,
                                  family=family, elasticNetParam=e, regParam=r)

    def score(job):
        c, f = job
        fit_on, held_out = folds[f]
        model = estimator(*grid[c]).fit(fit_on)
        return c, evaluator.evaluate(model.transform(held_out))

    jobs = [(c, f) for c in range(len(grid)) for f in range(num_folds)]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = list(pool.map(score, jobs))
    data.unpersist()
    means = [sum(v for c2, v in scores if c2 == c) / num_folds for c in range(len(grid))]
    best = max(range(len(grid)), key=lambda c: (means[c], -c))
    best_model = estimator(*grid[best]).fit(train)
    rows = [(c, float(e), float(r), float(means[c])) for c, (e, r) in enumerate(grid)]
    results = train.sparkSession.createDataFrame(
        rows, "candidate int, elastic_net double, reg_param double, mean_f1 double")
    return CrossValidated(best_model, results)


# ---------------------------------------------------------------- forest grid

@dataclass(frozen=True)
class ForestCandidate:
    bootstrap: bool
    criterion: str
    max_depth: int | None
    max_features: int
    min_samples_leaf: int
    min_samples_split: float
    n_estimators: int

    def describe(self) -> str:
        return (f"bootstrap={self.bootstrap}, criterion={self.criterion}, "
                f"max_depth={self.max_depth}, max_features={self.max_features}, "
                f"min_samples_leaf={self.min_samples_leaf}, "
                f"min_samples_split={self.min_samples_split}, n_estimators={self.n_estimators}")


def forest_grid(grid: dict[str, list]) -> list[ForestCandidate]:
    """Cartesian product of a parameter grid, names in alphabetical order, last one fastest."""
    names = sorted(grid)
    return [ForestCandidate(**dict(zip(names, values)))
            for values in itertools.product(*[grid[n] for n in names])]


UNLIMITED_DEPTH = 30  # stands in for "no depth limit"


def _depth(candidate: ForestCandidate) -> int:
    return UNLIMITED_DEPTH if candidate.max_depth is None else candidate.max_depth


@dataclass
class ForestNodes:
    """The nodes of a fitted forest as arrays; a leaf has feature -1."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    low: np.ndarray
    high: np.ndarray
    weight: np.ndarray    # share of the tree's training weight that reached the node
    classes: np.ndarray   # class shares of that weight

    @classmethod
    def of(cls, model: RandomForestClassificationModel, spark: SparkSession, min_share: float = 0.0) -> ForestNodes:
        """Read the node table that saving a model writes.

        Nodes below one with less than ``min_share`` of its tree's weight are left out, which bounds the
        table whatever the number of training rows.
        """
        path = new_work_folder(spark, "forest")
        model.save(path)
        nodes = spark.read.parquet(f"{path}/data")
        weights = nodes.select("treeID", "nodeData.*").withColumn("weight", F.aggregate("impurityStats", F.lit(0.0), lambda a, b: a + b))
        roots = weights.where("id = 0").select("treeID", F.col("weight").alias("whole"))
        split = weights.where("leftChild >= 0").join(F.broadcast(roots), "treeID").where(F.col("weight") / F.col("whole") >= min_share)
        kept = (split.select("treeID", F.explode(F.array("leftChild", "rightChild")).alias("id"))
                .union(roots.select("treeID", F.lit(0).alias("id"))))
        table = (nodes.withColumn("id", F.col("nodeData.id")).join(kept, ["treeID", "id"], "left_semi")
                 .select("treeID", "nodeData.id", "nodeData.leftChild", "nodeData.rightChild", "nodeData.impurityStats",
                         "nodeData.split.featureIndex", F.get("nodeData.split.leftCategoriesOrThreshold", F.lit(0)).alias("threshold"))
                 .orderBy("treeID", "id").toArrow().to_pandas())
        stats = np.stack(table["impurityStats"])
        totals = stats.sum(axis=1)
        roots = np.flatnonzero(table["id"].to_numpy() == 0)
        root = np.repeat(roots, np.diff(np.append(roots, len(table))))
        inner = (table["leftChild"].to_numpy() >= 0) & (totals / totals[root] >= min_share)
        tree, low, high = (table[name].to_numpy().astype(np.int64) << shift for name, shift in (("treeID", 32), ("leftChild", 0), ("rightChild", 0)))
        places = tree + table["id"].to_numpy()
        low, high = (np.where(inner, np.searchsorted(places, tree + side), -1) for side in (low, high))
        return cls(roots, np.where(inner, table["featureIndex"].to_numpy(), -1), table["threshold"].fillna(0.0).to_numpy(),
                   low, high, totals / totals[root], stats / totals[:, None])

    @classmethod
    def grown(cls, trees: Trees, roots: range) -> ForestNodes:
        """The forest of the trees with these roots; it takes the bins of features in place of their values."""
        totals = trees.classes.sum(axis=1)
        return cls(np.array(roots), trees.feature, trees.split, trees.low, trees.high,
                   totals / np.maximum(totals[trees.tree], 1), trees.classes / np.maximum(totals, 1)[:, None])

    def predict(self, rows: np.ndarray, depth: int, min_share: float, trees: list[int]) -> dict[int, np.ndarray]:
        """Class of each row by the first ``n`` trees, for each ``n`` in ``trees``.

        Trees are cut where growth with this depth limit and this least share of weight for a node
        to be split would have stopped.
        """
        votes, found = np.zeros((len(rows), self.classes.shape[1])), {}
        number = np.arange(len(rows))
        for tree, root in enumerate(self.roots[:max(trees)], 1):
            at = np.full(len(rows), root)
            for _ in range(depth):
                split = (self.feature[at] >= 0) & (self.weight[at] >= min_share)
                if not split.any():
                    break
                below = rows[number, self.feature[at]] <= self.threshold[at]
                at = np.where(split, np.where(below, self.low[at], self.high[at]), at)
            votes += self.classes[at]
            if tree in trees:
                found[tree] = votes.argmax(axis=1)
        return found


def forest_grid_search(data: DataFrame, key: str, features: str, label: str,
                       candidates: list[ForestCandidate], num_folds: int = 3,
                       parallelism: int = 8, seed: str = "folds:42") -> DataFrame:
    """``candidate, params, mean_train_score, mean_validation_score`` (accuracy) per candidate.

    Candidates that differ only in depth, split share or number of trees come from the same forest: its
    first trees are a smaller forest, and a tree cut at an ancestor is the tree that stops growing
    there. So one forest is grown for each combination of the other parameters and fold, those of all
    folds together, and one pass over the rows scores all candidates that they cover.
    """
    spark = data.sparkSession
    tagged = fit_ready(data.select(key, features, label, fold_of(F.col(key), num_folds, seed).alias("_fold")))
    num_classes = int(tagged.agg(F.max(label)).first()[0]) + 1
    limits = bin_limits(tagged, features)
    blocks = binned_rows(tagged, key, features, label, "_fold", limits).persist()
    groups: dict[tuple, list[int]] = {}
    for c, cand in enumerate(candidates):
        groups.setdefault((cand.bootstrap, cand.criterion, cand.max_features, cand.min_samples_leaf), []).append(c)

    def run(group):
        (bootstrap, criterion, max_features, leaf), members = group
        trees = max(candidates[c].n_estimators for c in members)
        grown = grow_forests(blocks, num_folds, trees, len(limits), num_classes, bootstrap=bootstrap, criterion=criterion,
                             max_depth=max(_depth(candidates[c]) for c in members), max_features=max_features, min_leaf=leaf,
                             min_share=min(candidates[c].min_samples_split for c in members))
        shared = spark.sparkContext.broadcast([ForestNodes.grown(grown, range(fold * trees, (fold + 1) * trees)) for fold in range(num_folds)])
        shapes: dict[tuple, dict[int, int]] = {}
        for c in members:
            shapes.setdefault((_depth(candidates[c]), candidates[c].min_samples_split), {})[candidates[c].n_estimators] = c

        def score(batches):
            for bins, truth, folds, _ in read_blocks(batches):
                hits = []
                for fold, forest in enumerate(shared.value):
                    held = folds == fold
                    for (depth, share), sizes in shapes.items():
                        for size, guess in forest.predict(bins, depth, share, list(sizes)).items():
                            right = guess == truth
                            hits.append((sizes[size], fold, int(right[~held].sum()), int(right[held].sum()), int((~held).sum()), int(held.sum())))
                yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*hits)], ["c", "fold", *sums])

        sums = ["train", "held", "n_train", "n_held"]
        found = (blocks.mapInArrow(score, "c long, fold long, train long, held long, n_train long, n_held long")
                 .groupBy("c", "fold").agg(*(F.sum(n).alias(n) for n in sums)).orderBy("fold").collect())
        return [(r["c"], r["train"] / max(r["n_train"], 1), r["held"] / max(r["n_held"], 1)) for r in found]

    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        scores = [score for found in pool.map(run, groups.items()) for score in found]
    blocks.unpersist()
    tagged.unpersist()
    rows = []
    for c, cand in enumerate(candidates):
        mine = [score for score in scores if score[0] == c]
        if mine:
            rows.append((c, cand.describe(), sum(x[1] for x in mine) / len(mine), sum(x[2] for x in mine) / len(mine)))
    return spark.createDataFrame(rows, "candidate int, params string, mean_train_score double, "
                                       "mean_validation_score double")


def best_candidates(results: DataFrame) -> DataFrame:
    """``chosen_by, candidate, params, score``: the best candidate by validation and by training score;
    the lower number wins a tie."""
    def best(column: str) -> DataFrame:
        return (results.orderBy(F.desc(column), "candidate").limit(1)
                .select(F.lit(column).alias("chosen_by"), "candidate", "params", F.col(column).alias("score")))

    return best("mean_validation_score").union(best("mean_train_score"))
