"""Jobs over the raw line tables and keyed tables: readers, ingest, splits and previews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.operators.prepare import (distinct_key_subset as _distinct_key_subset,
                                        preview_rows as _preview_rows, train_test_split as _split,
                                        upsert_latest)
from millrace.sources import ingest, lines
from millrace.sources.tables import labeled_feature_table as _labeled_feature_table
from millrace.storage import add_snapshot, latest_snapshot, new_work_folder, read_table, write_reports


def read_labeled_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return lines.read_labeled_tsv(read_table(spark, folder, "point_lines"))


def read_labeled_csv(spark: SparkSession, folder: str) -> DataFrame:
    return lines.read_labeled_csv(read_table(spark, folder, "sonar_lines"))


def read_points_tsv(spark: SparkSession, folder: str) -> DataFrame:
    return lines.read_points_tsv(read_table(spark, folder, "point_lines"))


def read_ratings(spark: SparkSession, folder: str) -> DataFrame:
    return lines.read_ratings(read_table(spark, folder, "rating_lines"))


def binarize_label(spark: SparkSession, folder: str) -> DataFrame:
    """Class text after the last comma and its 0/1 label ('R' exactly is 0), every row kept."""
    class_text = lines.last_field(F.col("line"))
    return read_table(spark, folder, "sonar_lines").select(
        class_text.alias("class_text"), lines.binarize_label(class_text).alias("label"))


def labeled_feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """Specimens as ``specimen_id, features, label`` (four complete readings, label as written)."""
    return _labeled_feature_table(read_table(spark, folder, "specimens"),
                                  "specimen_id", "measurements", "species", 4)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct specimen ids tagged 'train' (about 70%) or 'test' by a seeded hash of the id."""
    ids = read_table(spark, folder, "specimens").select("specimen_id").distinct()
    return _split(ids, "specimen_id", 0.7, "42")


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    return _preview_rows(read_table(spark, folder, "specimens"), ["specimen_id", "species"],
                         ["specimen_id"], 5)


def distinct_key_subset(spark: SparkSession, folder: str) -> DataFrame:
    ratings = lines.read_ratings(read_table(spark, folder, "rating_lines"))
    return _distinct_key_subset(ratings, {"user": "user_id", "movie": "movie_id"}, 3)


def _ingest(job, spark: SparkSession, folder: str, name: str, work: str | None) -> DataFrame:
    """Land a line table in ``lines`` below ``work``, next to the ``counts`` of read, written and
    quarantined lines, and return its valid rows."""
    work = work or new_work_folder(spark, name)
    landed = job(read_table(spark, folder, name), f"{work}/lines")
    write_reports(work, counts=landed.counts)
    return landed.table


def ingest_point_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return _ingest(ingest.ingest_point_lines, spark, folder, "point_lines", work)


def ingest_rating_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return _ingest(ingest.ingest_rating_lines, spark, folder, "rating_lines", work)


def ingest_sonar_lines(spark: SparkSession, folder: str, work: str | None = None) -> DataFrame:
    return _ingest(ingest.ingest_sonar_lines, spark, folder, "sonar_lines", work)


def upsert_latest_ratings(spark: SparkSession, folder: str, table: str | None = None) -> DataFrame:
    """Merge the valid rating lines into the ratings table in the folder ``table`` and return it.

    Each merge reads the table's newest snapshot and adds the next, so a merge that fails leaves the
    table as it was. Without ``table`` a new one is begun below the checkpoint folder.
    """
    table = table or new_work_folder(spark, "latest-ratings")
    ratings = lines.read_ratings_int(read_table(spark, folder, "rating_lines"))
    existing, number = latest_snapshot(spark, table)
    merged = upsert_latest(existing, ratings, ["user_id", "movie_id"], ["rated_at", "rating"], [])
    return add_snapshot(merged.select("user_id", "movie_id", "rating", "rated_at"), table, number + 1)
