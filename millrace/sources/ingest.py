"""Ingest jobs: parse raw lines once, land valid rows and quarantined lines in one pass.

Each job parses its input with the readers of :mod:`millrace.sources.lines`, tags every line
``valid`` or ``quarantine`` and writes both kinds in a single scan, partitioned by that outcome.
The written folder is then read back per outcome (partition pruning keeps the two reads apart),
and the counts are taken from the written data, so that every input line is accounted for:
valid plus quarantined equals read.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.sources.lines import points_parsed, ratings_parsed, sonar_parsed


@dataclass
class Ingested:
    """Result of an ingest run: the typed table, the quarantine and per-outcome counts."""

    table: DataFrame
    quarantine: DataFrame
    counts: DataFrame
    path: str


def _land(parsed: DataFrame, out_path: str, table_cols: list[str],
          quarantine_cols: list[str]) -> Ingested:
    outcome = F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("quarantine"))
    tagged = parsed.withColumn("outcome", outcome)
    tagged.write.partitionBy("outcome").parquet(out_path)
    landed = parsed.sparkSession.read.schema(tagged.schema).parquet(out_path)  # an empty table has no files to infer from
    table = landed.where(F.col("outcome") == "valid").select(*table_cols)
    quarantine = landed.where(F.col("outcome") == "quarantine").select(*quarantine_cols)
    counts = landed.agg(
        F.count(F.lit(1)).alias("read"),
        F.count_if(F.col("outcome") == "valid").alias("written"),
        F.count_if(F.col("outcome") == "quarantine").alias("quarantined"),
    )
    return Ingested(table, quarantine, counts, out_path)


def ingest_point_lines(lines: DataFrame, out_path: str, line_col: str = "line") -> Ingested:
    """Typed ``x0, x1, label`` points and quarantined ``line, reason`` rows."""
    parsed = points_parsed(lines, line_col, labeled=True)
    return _land(parsed, out_path, ["x0", "x1", "label"], ["line", "reason"])


def ingest_rating_lines(lines: DataFrame, out_path: str, line_col: str = "line",
                        source_col: str = "source_file") -> Ingested:
    """Typed ratings (ids 1..2147483647 as int) and quarantined ``source_file, line, reason``."""
    parsed = ratings_parsed(lines, line_col, check_id_range=True, keep=(source_col,))
    parsed = parsed.select(
        F.col(source_col).alias("source_file"), "line",
        F.col("user_id").try_cast("int").alias("user_id"),
        F.col("movie_id").try_cast("int").alias("movie_id"),
        "rating", "rated_at", "reason")
    return _land(parsed, out_path,
                 ["user_id", "movie_id", "rating", "rated_at", "source_file"],
                 ["source_file", "line", "reason"])


def ingest_sonar_lines(lines: DataFrame, out_path: str, line_col: str = "line") -> Ingested:
    """Typed ``readings, class_text, label`` rows and quarantined ``line, reason`` rows."""
    parsed = sonar_parsed(lines, line_col)
    return _land(parsed, out_path, ["readings", "class_text", "label"], ["line", "reason"])
