"""Feature encoding jobs over ``specimens`` and ``impressions``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators import features as FE
from millrace.operators.impute import fill_gaps, fit_regressions
from millrace.sources.tables import complete_array
from millrace.storage import materialize, new_work_folder, read_table, write_reports


def distinct_specimens(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "specimens").dropDuplicates(["specimen_id"])


def string_index(spark: SparkSession, folder: str) -> DataFrame:
    return FE.label_frequencies(distinct_specimens(spark, folder), "species")


def impressions(spark: SparkSession, folder: str, with_click: bool) -> DataFrame:
    """Distinct impressions with four non-null feature codes (and a click, if asked)."""
    df = read_table(spark, folder, "impressions").where(complete_array(F.col("features"), 4))
    if with_click:
        df = df.where(F.col("clicked").isNotNull())
    return df.dropDuplicates(["imp_id"])


def vector_index(spark: SparkSession, folder: str) -> DataFrame:
    imps = impressions(spark, folder, with_click=False).cache()
    index = FE.fit_slot_index(imps, "features", max_categories=4)
    return FE.slot_rows(imps, "imp_id", "features", index)


def _selection(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The test of each slot, and each impression with its selected features."""
    imps = impressions(spark, folder, with_click=True).cache()
    chosen = FE.chi_squared_select(imps, "features", "clicked", 2)
    return chosen.tests, imps.select("imp_id", FE.select_slots("features", chosen.selected_slots).alias("selected"), "clicked")


def chisq_selector_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """The test of each feature slot; every impression's selected features go to ``selected`` in ``work``."""
    tests, selected = _selection(spark, folder)
    write_reports(work or new_work_folder(spark, "feature-selection"), selected=selected)
    return tests


def chisq_select(spark: SparkSession, folder: str) -> DataFrame:
    return _selection(spark, folder)[1]


READINGS = 4


def impute_measurements_job(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    """Specimens with at most one missing reading, which is predicted from the other three.

    Those that can't be repaired go to ``quarantine`` in ``work``, each with its reason.
    """
    specimens = distinct_specimens(spark, folder)
    fitted = fit_regressions(specimens, "measurements", READINGS)
    judged = materialize(fill_gaps(specimens, "measurements", READINGS, fitted), spark, "filled-specimens")
    write_reports(work or new_work_folder(spark, "specimens"),
                  quarantine=judged.where(F.col("reason").isNotNull()).select("specimen_id", "measurements", "species", "reason"))
    return judged.where(F.col("reason").isNull()).select("specimen_id", "measurements", "filled_slot", "species")
