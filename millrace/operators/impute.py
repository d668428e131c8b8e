"""Filling one missing reading of a row from its other readings by linear regression.

For every slot an ordinary least-squares regression with intercept predicts the reading from all others.
The regressions share their sums (means and covariances), which one pass over the complete rows gives; only
these few numbers reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass
class Regressions:
    """For each slot the intercept, and the weight of every slot (its own is 0)."""

    intercepts: list[float]
    weights: list[list[float]]


def is_missing(reading: Column) -> Column:
    """Null, NaN or infinite."""
    return reading.isNull() | F.isnan(reading) | (F.abs(reading) == float("inf"))


def _gaps(values: Column) -> Column:
    return F.size(F.filter(values, is_missing))


def fit_regressions(df: DataFrame, values: str, width: int) -> Regressions | None:
    """Regressions from all rows of ``width`` readings without a gap; None without such rows."""
    column = F.col(values)
    slots = [F.get(column, F.lit(i)) for i in range(width)]
    pairs = [(i, j) for i in range(width) for j in range(i, width)]
    found = df.where((F.size(column) == width) & (_gaps(column) == 0)).agg(
        *(F.avg(slot) for slot in slots), *(F.covar_pop(slots[i], slots[j]) for i, j in pairs)).first()
    if found[0] is None:
        return None
    means, spread = np.array(found[:width]), np.zeros((width, width))
    for (i, j), value in zip(pairs, found[width:]):
        spread[i, j] = spread[j, i] = value
    weights = np.zeros((width, width))
    for slot in range(width):
        others = [i for i in range(width) if i != slot]
        weights[slot, others] = np.linalg.lstsq(spread[np.ix_(others, others)], spread[others, slot], rcond=None)[0]
    return Regressions((means - weights @ means).tolist(), weights.tolist())


def fill_gaps(df: DataFrame, values: str, width: int, fitted: Regressions | None) -> DataFrame:
    """``df`` with the missing reading filled in, its place ``filled_slot`` and a ``reason``.

    ``filled_slot`` is null where nothing was missing. ``reason`` is null for usable rows; otherwise it says why
    a row can't be repaired, and its readings stay as they were.
    """
    column = F.col(values)
    reason = (F.when(column.isNull(), "no readings").when(F.size(column) != width, "wrong number of readings")
              .when(_gaps(column) > 1, "several readings missing"))
    if fitted is None:
        reason = reason.when(_gaps(column) > 0, "no complete rows to learn from")
        return df.withColumn("filled_slot", F.lit(None).cast("int")).withColumn("reason", reason)
    filled = []
    for slot in range(width):
        own = F.get(column, F.lit(slot))
        predicted = F.lit(fitted.intercepts[slot])
        for other in range(width):
            if other != slot:
                predicted = predicted + F.lit(fitted.weights[slot][other]) * F.get(column, F.lit(other))
        filled.append(F.when(is_missing(own), predicted).otherwise(own))
    place = F.array_position(F.transform(column, is_missing), True)
    return (df.withColumn("reason", reason)
            .withColumn("filled_slot", F.when(F.col("reason").isNull() & (place > 0), (place - 1).cast("int")))
            .withColumn(values, F.when(F.col("filled_slot").isNull(), column).otherwise(F.array(*filled))))
