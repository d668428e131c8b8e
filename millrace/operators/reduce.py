"""Shorter feature vectors: principal components that keep a share of the variance."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.feature import PCA, PCAModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass
class Components:
    """Directions of length 1 in columns, by falling variance, and each one's share of the variance."""

    model: PCAModel | None
    means: np.ndarray
    directions: np.ndarray
    shares: np.ndarray


def fit_components(df: DataFrame, vector: str, share: float) -> Components:
    """The fewest principal components that keep ``share`` of the variance; none where rows don't vary.

    Vectors are centred but not rescaled. The largest entry of each direction is positive, the first one if
    several are as large.
    """
    nothing = Components(None, np.zeros(0), np.zeros((0, 0)), np.zeros(0))
    if len(df.select(vector).take(2)) < 2:
        return nothing
    means, spread = df.agg(Summarizer.mean(F.col(vector)), Summarizer.variance(F.col(vector))).first()
    if not spread.toArray().any():
        return nothing
    model = PCA(k=len(means), inputCol=vector, outputCol="_components").fit(df)
    shares = model.explainedVariance.toArray()
    kept = min(int(np.searchsorted(np.cumsum(shares), share)) + 1, len(shares))
    directions = model.pc.toArray()[:, :kept]
    largest = directions[np.abs(directions).argmax(axis=0), np.arange(kept)]
    return Components(model, means.toArray(), directions * np.sign(largest), shares[:kept])


def component_coordinates(df: DataFrame, fitted: Components, output: str) -> DataFrame:
    """``df`` with each vector's centred coordinates along the components; an empty array without components."""
    if fitted.model is None:
        return df.withColumn(output, F.array().cast("array<double>"))
    kept = len(fitted.shares)
    signs = np.sign((fitted.directions * fitted.model.pc.toArray()[:, :kept]).sum(axis=0))
    frame = F.lit([[float(sign), float(centre)] for sign, centre in zip(signs, fitted.means @ fitted.directions)])
    found = F.zip_with(F.slice(vector_to_array("_components"), 1, kept), frame, lambda value, own: value * own[0] - own[1])
    return fitted.model.transform(df).withColumn(output, found).drop("_components")
