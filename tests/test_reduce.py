"""Principal components against a plain decomposition."""

import tempfile

import numpy as np
import pytest
from pyspark.ml.functions import array_to_vector

from millrace.operators.reduce import component_coordinates, fit_components


def test_rows_that_do_not_vary_have_no_components(spark):
    for rows in ([], [(1, [1.0, 2.0])], [(1, [1.0, 2.0]), (2, [1.0, 2.0])]):
        df = spark.createDataFrame(rows, "id int, own array<double>").withColumn("vector", array_to_vector("own"))
        found = component_coordinates(df, fit_components(df, "vector", 0.9), "coordinates").collect()
        assert [row.coordinates for row in found] == [[]] * len(rows)
