"""Feature encoders and selectors: label indexing, categorical slot indexing, chi-squared tests.

The fitted state of each encoder (label list, category maps, selected slots) is model-sized
and lives on the driver; applying it to rows is a projection that needs no shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import IndexToString, StringIndexer, StringIndexerModel, VectorIndexer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def label_frequencies(df: DataFrame, label: str) -> DataFrame:
    """``label, frequency, index``: index 0..k-1 by falling frequency, ties by ascending label.

    Nulls are left out. The ranking window sees one row per distinct label only.
    """
    counts = (df.where(F.col(label).isNotNull()).groupBy(F.col(label).alias("label"))
              .agg(F.count(F.lit(1)).alias("frequency")))
    order = Window.orderBy(F.col("frequency").desc(), F.col("label").asc())
    return counts.select("label", "frequency", (F.row_number().over(order) - 1).cast("int").alias("index"))


def fit_label_index(df: DataFrame, label: str, out: str = "indexed_label") -> StringIndexerModel:
    """MLlib label indexer (falling frequency, ties by string); an unseen label is an error."""
    return StringIndexer(inputCol=label, outputCol=out, stringOrderType="frequencyDesc",
                         handleInvalid="error").fit(df)


def decode_labels(df: DataFrame, index_col: str, labels: list[str], out: str) -> DataFrame:
    """Map class indices back to labels; an index outside 0..k-1 fails the job."""
    return IndexToString(inputCol=index_col, outputCol=out, labels=labels).transform(df)


@dataclass
class SlotIndex:
    category_maps: dict[int, dict[float, int]]
    num_slots: int


def fit_slot_index(df: DataFrame, values: str, max_categories: int) -> SlotIndex:
    """Find slots with at most ``max_categories`` distinct values and code their values
    (0.0 first when present, then ascending). Uses MLlib's ``VectorIndexer``."""
    model = VectorIndexer(inputCol="_v", outputCol="_coded", maxCategories=max_categories).fit(
        df.select(array_to_vector(values).alias("_v")))
    maps = {int(k): {float(v): int(i) for v, i in m.items()} for k, m in model.categoryMaps.items()}
    return SlotIndex(maps, int(model.numFeatures))


def apply_slot_index(df: DataFrame, values: str, index: SlotIndex) -> Column:
    """Column: the array with categorical slots replaced by their codes."""
    coded = []
    for slot in range(index.num_slots):
        v = F.col(values).getItem(slot)
        cmap = index.category_maps.get(slot)
        if cmap is None:
            coded.append(v)
        else:
            expr = F.lit(None).cast("double")
            for value, code in sorted(cmap.items(), key=lambda kv: kv[1], reverse=True):
                expr = F.when(v == F.lit(value), F.lit(float(code))).otherwise(expr)
            coded.append(expr)
    return F.array(*coded)


def slot_rows(df: DataFrame, key: str, values: str, index: SlotIndex) -> DataFrame:
    """``key, slot, value, is_categorical, coded`` for every slot of every row."""
    cats = F.array(*[F.lit(s) for s in sorted(index.category_maps)]) if index.category_maps \
        else F.array().cast("array<int>")
    coded = apply_slot_index(df, values, index)
    return (df.select(key, F.posexplode(F.arrays_zip(F.col(values).alias("value"), coded.alias("coded")))
                      .alias("slot", "_z"))
            .select(key, F.col("slot").cast("int"), F.col("_z.value").alias("value"),
                    F.array_contains(cats, F.col("slot")).alias("is_categorical"),
                    F.col("_z.coded").alias("coded")))


@dataclass
class ChiSquared:
    tests: DataFrame          # slot, statistic, dof, p_value, selected
    selected_slots: list[int]


def slot_statistics(df: DataFrame, values: str, label: str) -> DataFrame:
    """``slot, statistic, dof``: Pearson's chi-squared statistic of each slot against the label.

    Every distinct value of a slot is a category, however many there are: the table of values by labels is
    counted and summed in Spark, and a value's cells are as many as there are labels.
    """
    cells = (df.select(F.posexplode(values).alias("slot", "value"), F.col(label).alias("label"))
             .groupBy("slot", "value", "label").agg(F.count(F.lit(1)).alias("seen")))
    columns = cells.groupBy("slot", "label").agg(F.sum("seen").alias("of_label"))
    totals = columns.groupBy("slot").agg(F.sum("of_label").alias("rows"), F.count(F.lit(1)).alias("labels"))
    of_value = F.sum("seen").over(Window.partitionBy("slot", "value"))
    # one row for each slot and label
    known = cells.withColumn("of_value", of_value).join(F.broadcast(columns.join(totals, "slot")), ["slot", "label"])
    expected = F.col("of_value") * F.col("of_label") / F.col("rows")
    by_value = known.groupBy("slot", "value").agg(
        F.sum((F.col("seen") - expected) ** 2 / expected).alias("counted"), F.sum(expected).alias("expected"),
        F.first("of_value").alias("of_value"), F.first("labels").alias("labels"))
    # a cell without rows adds what was expected in it
    return by_value.groupBy("slot").agg(
        F.sum(F.col("counted") + F.col("of_value") - F.col("expected")).alias("statistic"),
        ((F.count(F.lit(1)) - 1) * (F.first("labels") - 1)).alias("dof"))


def chi_squared_tail(statistic: float, dof: int) -> float:
    """Probability that a chi-squared variable of ``dof`` degrees of freedom is at least ``statistic``."""
    a, x = dof / 2, statistic / 2
    if dof == 0 or x <= 0:
        return 1.0
    scale = math.exp(a * math.log(x) - x - math.lgamma(a))
    if x < a + 1:  # series of the lower tail
        term = total = 1 / a
        count = a
        while term > total * 1e-17:
            count += 1
            term *= x / count
            total += term
        return max(0.0, 1 - scale * total)
    # continued fraction of the upper tail, by Lentz's rule
    tiny = 1e-300
    b = x + 1 - a
    c, d = 1 / tiny, 1 / b
    result, i = d, 0
    while True:
        i += 1
        factor = i * (a - i)
        b += 2
        d = 1 / (factor * d + b or tiny)
        c = b + factor / c or tiny
        result *= c * d
        if abs(c * d - 1) < 1e-15:
            return scale * result


def chi_squared_select(df: DataFrame, values: str, label: str, num_top: int) -> ChiSquared:
    """Pearson's chi-squared test of each slot (every distinct value a category) against the
    label; the ``num_top`` slots with the smallest p-values are kept, ties to the lower slot."""
    rows = [(r.slot, float(r.statistic), int(r.dof), chi_squared_tail(r.statistic, r.dof))
            for r in slot_statistics(df, values, label).orderBy("slot").collect()]  # one row per slot
    chosen = sorted(slot for slot, _, _, _ in sorted(rows, key=lambda r: (r[3], r[0]))[:num_top])
    table = df.sparkSession.createDataFrame([(*row, row[0] in chosen) for row in rows],
                                            "slot int, statistic double, dof int, p_value double, selected boolean")
    return ChiSquared(table, chosen)


def select_slots(values: str, slots: list[int]):
    """Column: the chosen slots of an array, in slot order."""
    return F.array(*[F.col(values).getItem(s) for s in sorted(slots)])
