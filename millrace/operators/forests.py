"""Random forests in which only nodes above a share of the training weight are split.

Spark's own forests have no such limit: they grow every tree to its last leaf, and most of their work is on nodes
far below it. Here all trees of several forests grow together, level by level. Tasks count the classes in each bin of
the features drawn for a node, a shuffle by tree adds these counts up, and the driver gets the chosen splits alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BINS = 32
#: Chances of at most 0, 1, 2, ... copies of a row in a sample with replacement.
COPIES = np.cumsum([math.exp(-1) / math.factorial(times) for times in range(16)])


def bin_limits(data: DataFrame, features: str, bins: int = BINS) -> list[np.ndarray]:
    """Upper limits of the bins of each feature: all its values if there are at most ``bins``, else quantiles."""
    cells = data.select(F.posexplode(vector_to_array(features)).alias("feature", "value"))
    distinct = cells.distinct()
    few = F.broadcast(distinct.groupBy("feature").count().where(F.col("count") <= bins).select("feature"))
    exact = distinct.join(few, "feature").groupBy("feature").agg(F.collect_list("value").alias("limits"))
    quantiles = (cells.join(few, "feature", "left_anti").groupBy("feature")
                 .agg(F.percentile_approx("value", [(n + 1) / bins for n in range(bins)], 10_000).alias("limits")))
    return [np.unique(row.limits) for row in sorted(exact.union(quantiles).collect())]


def binned_rows(data: DataFrame, key: str, features: str, label: str, fold: str, limits: list[np.ndarray]) -> DataFrame:
    """``bins, label, fold, key``: arrays of many rows as bytes, in one row for each batch of ``data``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column("values").flatten().to_numpy().reshape(len(batch), -1)
                bins = np.stack([np.searchsorted(own[:-1], column) for own, column in zip(limits, values.T)], axis=1).astype(np.uint8)
                parts = [bins, *(batch.column(name).to_numpy().astype(np.int64) for name in ("label", "fold", "key"))]
                yield pa.RecordBatch.from_arrays([pa.array([part.tobytes()], pa.binary()) for part in parts], ["bins", "label", "fold", "key"])

    return (data.select(vector_to_array(features).alias("values"), F.col(label).alias("label"), F.col(fold).alias("fold"), F.xxhash64(key).alias("key"))
            .mapInArrow(run, "bins binary, label binary, fold binary, key binary"))


def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Bins, labels, folds and keys of each block of :func:`binned_rows`."""
    for batch in batches:
        for parts in zip(*(batch.column(name).to_pylist() for name in ("bins", "label", "fold", "key"))):
            label, fold, key = (np.frombuffer(part, np.int64) for part in parts[1:])
            yield np.frombuffer(parts[0], np.uint8).reshape(len(label), -1), label, fold, key


def copies_drawn(keys: np.ndarray, tree: int) -> np.ndarray:
    """How often each row is in a tree's sample with replacement; this depends on the row's key and the tree alone."""
    mixed = keys.view(np.uint64) ^ np.uint64((tree + 1) * 0x9E3779B97F4A7C15 % 2**64)
    for factor in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
        mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(factor)
    return np.searchsorted(COPIES, (mixed >> np.uint64(11)) * 2.0**-53, side="right")


def weighted_impurity(counts: np.ndarray, criterion: str) -> np.ndarray:
    """Impurity of class counts (last axis) times their sum."""
    whole = counts.sum(axis=-1)
    if criterion == "gini":
        return whole - (counts**2).sum(axis=-1) / np.maximum(whole, 1)
    return whole * np.log(np.maximum(whole, 1)) - (counts * np.log(np.maximum(counts, 1))).sum(axis=-1)


@dataclass
class Trees:
    """Nodes of trees as arrays, roots first; a leaf has feature -1. Rows in bins up to ``split`` go to ``low``."""

    feature: np.ndarray
    split: np.ndarray
    low: np.ndarray
    high: np.ndarray
    tree: np.ndarray
    classes: np.ndarray    # training weight of each class at the node

    @classmethod
    def leaves(cls, tree: np.ndarray, classes: np.ndarray) -> Trees:
        return cls(*(np.full(len(tree), -1) for _ in range(4)), tree, classes)

    def add(self, other: Trees) -> None:
        for name, values in vars(other).items():
            setattr(self, name, np.concatenate([getattr(self, name), values]))


def grow_forests(blocks: DataFrame, folds: int, trees: int, num_features: int, num_classes: int, *, bootstrap: bool, criterion: str,
                 max_depth: int, max_features: int, min_leaf: int, min_share: float, seed: int = 42) -> Trees:
    """For each fold a forest of ``trees`` trees from the rows outside it, one forest after the other.

    A node is split if it has at least ``min_share`` of its tree's training weight, at the best of all bins of
    ``max_features`` features drawn for it, such that both sides have a weight of ``min_leaf`` or more.
    """
    drawn = min(max_features, num_features)
    grown = Trees.leaves(np.arange(folds * trees), np.zeros((folds * trees, num_classes)))
    opened = np.arange(folds * trees)
    for level in range(max_depth):
        if not len(opened):
            break
        subset = np.random.default_rng([seed, level]).random((len(opened), num_features)).argsort(axis=1)[:, :drawn]
        sizes = np.bincount(grown.tree[opened], minlength=folds * trees)
        first = np.cumsum(sizes) - sizes
        place = np.full(len(grown.tree), -1)
        place[opened] = np.arange(len(opened))

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for bins, label, fold, key in read_blocks(batches):
                for tree in np.flatnonzero(sizes).tolist():
                    weight = (fold != tree // trees) * (copies_drawn(key, tree % trees) if bootstrap else 1)
                    rows = np.flatnonzero(weight)
                    at = np.full(len(rows), tree)
                    for _ in range(level):
                        inner = grown.feature[at] >= 0
                        rows, at = rows[inner], at[inner]
                        at = np.where(bins[rows, grown.feature[at]] <= grown.split[at], grown.low[at], grown.high[at])
                    rows, at = rows[place[at] >= 0], place[at][place[at] >= 0]
                    cells = (((at - first[tree])[:, None] * drawn + np.arange(drawn)) * BINS + bins[rows[:, None], subset[at]]) * num_classes + label[rows, None]
                    found = np.bincount(cells.ravel(), np.repeat(weight[rows], drawn), sizes[tree] * drawn * BINS * num_classes)
                    sums[tree] = sums[tree] + found if tree in sums else found
            for tree, found in sums.items():
                yield pa.RecordBatch.from_arrays([pa.array([tree]), pa.array([found.tobytes()], pa.binary())], ["tree", "cells"])

        def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums: dict[int, np.ndarray] = {}
            for batch in batches:
                for tree, cells in zip(batch.column("tree").to_pylist(), batch.column("cells").to_pylist()):
                    found = np.frombuffer(cells)
                    sums[tree] = sums[tree] + found if tree in sums else found
            for tree, cells in sums.items():
                low = cells.reshape(-1, drawn, BINS, num_classes).cumsum(axis=2)
                whole = low[:, :1, -1:]
                high = whole - low
                gain = weighted_impurity(whole, criterion) - weighted_impurity(low, criterion) - weighted_impurity(high, criterion)
                gain = np.where(np.minimum(low.sum(axis=-1), high.sum(axis=-1)) >= min_leaf, gain, 0).reshape(len(low), -1)
                best, number = gain.argmax(axis=1), np.arange(len(low))
                parts = [np.where(gain[number, best] > 1e-9, best, -1), low.reshape(len(low), -1, num_classes)[number, best], whole[:, 0, 0]]
                yield pa.RecordBatch.from_arrays([pa.array([tree]), *(pa.array([part.tobytes()], pa.binary()) for part in parts)], ["tree", "best", "low", "whole"])

        best, low, whole = np.full(len(opened), -1), np.zeros((len(opened), num_classes)), np.zeros((len(opened), num_classes))
        counted = blocks.mapInArrow(count, "tree long, cells binary").repartition("tree")
        for row in counted.mapInArrow(choose, "tree long, best binary, low binary, whole binary").collect():
            own = slice(first[row.tree], first[row.tree] + sizes[row.tree])
            best[own] = np.frombuffer(row.best, np.int64)
            low[own], whole[own] = (np.frombuffer(part).reshape(-1, num_classes) for part in (row.low, row.whole))
        grown.classes[opened] = whole
        split = np.flatnonzero(best >= 0)
        parents, start = opened[split], len(grown.tree)
        grown.feature[parents], grown.split[parents] = subset[split, best[split] // BINS], best[split] % BINS
        grown.low[parents] = start + 2 * np.arange(len(split))
        grown.high[parents] = grown.low[parents] + 1
        sides = np.stack([low[split], whole[split] - low[split]], axis=1).reshape(-1, num_classes)
        grown.add(Trees.leaves(np.repeat(grown.tree[parents], 2), sides))
        share = sides.sum(axis=1) / grown.classes[grown.tree[start:]].sum(axis=1)
        opened = start + np.flatnonzero((share >= min_share) & ((sides > 0).sum(axis=1) > 1))
    return grown
