"""Readers that turn raw text lines into typed rows.

Each reader takes a DataFrame with a string column of lines (for example from
``spark.read.text`` or a Parquet table of captured lines) and returns typed rows. Parsing is
done with built-in expressions only, so the work is split across the cluster and never leaves
the JVM. A ``*_parsed`` helper returns every line with its parsed fields and a ``reason``
(null for a valid line), which the ingest jobs use to route bad lines to a quarantine.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.functions.parsing import all_finite, finite_double, strict_long, strip_one_cr

MAX_INT32 = 2147483647


def _first_reason(*checks: tuple[Column, str]) -> Column:
    """The message of the first failing check, or null when all pass."""
    out = None
    for ok, message in checks:
        out = (F.when(~F.coalesce(ok, F.lit(False)), F.lit(message)) if out is None
               else out.when(~F.coalesce(ok, F.lit(False)), F.lit(message)))
    return out.otherwise(F.lit(None).cast("string"))


def valid_rows(parsed: DataFrame, columns: list) -> DataFrame:
    """Rows of ``parsed`` whose ``reason`` is null, projected to ``columns``.

    A plain ``where(reason IS NULL)`` would be pushed below the parsing projection with the
    whole parse expression substituted into the condition, parsing every line twice. Emitting
    each valid row from a one-element array keeps the parse evaluated once per line. The row is
    built before the check, so ``columns`` must not fail on invalid rows (use ``try_cast``).
    """
    row = F.struct(*[c if isinstance(c, Column) else F.col(c) for c in columns])
    return parsed.select(F.inline(F.filter(F.array(row), lambda _: F.col("reason").isNull())))


# ---------------------------------------------------------------- tab-separated points
#
# Parsers run in stages: the line is split once into ``_f``, fields are parsed from ``_f``,
# and the reason is derived from the parsed columns. Each stage is its own projection, so a
# costly expression (the split, a parse) is evaluated once per row, not once per use.

def point_fields(line: Column) -> Column:
    """TAB fields of a point line after removing one trailing CR and outer spaces."""
    return F.split(F.trim(strip_one_cr(line)), "\t", -1)


def points_parsed(lines: DataFrame, line_col: str = "line", labeled: bool = True) -> DataFrame:
    """Every line with ``x0, x1`` (and ``label``) parsed and a ``reason`` when it is not valid."""
    split = lines.select(F.col(line_col).alias("line"), point_fields(F.col(line_col)).alias("_f"))
    f = F.col("_f")
    cols = [F.col("line"), F.size(f).alias("_n"), finite_double(f.getItem(0)).alias("x0"),
            F.when(F.size(f) >= 2, finite_double(f.getItem(1))).alias("x1")]
    if labeled:
        cols.append(F.when(F.size(f) >= 3, strict_long(f.getItem(2))).alias("label"))
    parsed = split.select(*cols)
    checks = [
        (F.col("_n") >= (3 if labeled else 2), "too few fields"),
        (F.col("x0").isNotNull(), "first field is not a finite number"),
        (F.col("x1").isNotNull(), "second field is not a finite number"),
    ]
    out = ["line", "x0", "x1"]
    if labeled:
        checks.append((F.col("label").isNotNull(), "label is not a whole number"))
        out.append("label")
    return parsed.select(*out, _first_reason(*checks).alias("reason"))


def read_labeled_tsv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``features array<double>[2], label bigint`` from ``x0 TAB x1 TAB label`` lines."""
    parsed = points_parsed(lines, line_col, labeled=True)
    return valid_rows(parsed, [F.array("x0", "x1").alias("features"), "label"])


def read_points_tsv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``features array<double>[2]`` from the first two TAB fields; later fields are ignored."""
    parsed = points_parsed(lines, line_col, labeled=False)
    return valid_rows(parsed, [F.array("x0", "x1").alias("features")])


def labeled_points(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Valid labelled points as scalar columns ``line, x0, x1, label`` (line is cleaned)."""
    parsed = points_parsed(lines, line_col, labeled=True)
    return valid_rows(parsed, [F.trim(strip_one_cr(F.col("line"))).alias("line"), "x0", "x1", "label"])


# ---------------------------------------------------------------- comma-separated profiles

def csv_fields(line: Column) -> Column:
    return F.split(strip_one_cr(line), ",", -1)


def read_labeled_csv(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``features array<double>, width int, class_text string`` from lines of any width.

    The last field is the class, kept as written; all others must be finite numbers.
    """
    split = lines.select(csv_fields(F.col(line_col)).alias("_f"))
    f = F.col("_f")
    n = F.size(f)
    parsed = split.select(
        F.transform(F.slice(f, 1, F.greatest(n - 1, F.lit(1))), finite_double).alias("features"),
        (n - 1).cast("int").alias("width"), F.element_at(f, -1).alias("class_text"), n.alias("_n"))
    checked = parsed.withColumn("reason", F.when(~((F.col("_n") >= 2) & all_finite(F.col("features"))),
                                                 F.lit("not a numeric line")))
    return valid_rows(checked, ["features", "width", "class_text"])


def binarize_label(class_text: Column, negative: str = "R") -> Column:
    """0 when the class equals ``negative`` exactly, else 1 (case and spaces matter)."""
    return F.when(class_text == F.lit(negative), F.lit(0)).otherwise(F.lit(1)).cast("bigint")


def last_field(line: Column, sep: str = ",") -> Column:
    """Text after the last separator (the whole text when there is none), one trailing CR removed."""
    return F.substring_index(strip_one_cr(line), sep, -1)


def sonar_parsed(lines: DataFrame, line_col: str = "line", width: int = 60) -> DataFrame:
    """Every sonar line with ``readings``, ``class_text``, ``label`` and a ``reason`` if invalid."""
    split = lines.select(F.col(line_col).alias("line"), csv_fields(F.col(line_col)).alias("_f"))
    f = F.col("_f")
    parsed = split.select(
        "line", F.size(f).alias("_n"), F.transform(F.slice(f, 1, width), finite_double).alias("readings"),
        F.when(F.size(f) == width + 1, F.element_at(f, -1)).alias("class_text"))
    reason = _first_reason(
        (F.col("_n") == width + 1, f"expected {width + 1} fields"),
        (all_finite(F.col("readings")), "a reading is not a finite number"),
    )
    return parsed.select("line", "readings", "class_text",
                         binarize_label(F.col("class_text")).alias("label"), reason.alias("reason"))


# ---------------------------------------------------------------- rating dumps

def ratings_parsed(lines: DataFrame, line_col: str = "line", check_id_range: bool = True,
                   keep: tuple[str, ...] = ()) -> DataFrame:
    """Every ``user::movie::rating::seconds`` line, parsed, with a ``reason`` when invalid."""
    split = lines.select(*keep, F.col(line_col).alias("line"),
                         F.split(strip_one_cr(F.col(line_col)), "::", -1).alias("_f"))
    f = F.col("_f")
    enough = F.size(f) >= 4
    parsed = split.select(
        *keep, "line", enough.alias("_enough"),
        F.when(enough, strict_long(f.getItem(0))).alias("user_id"),
        F.when(enough, strict_long(f.getItem(1))).alias("movie_id"),
        F.when(enough, finite_double(f.getItem(2))).alias("rating"),
        F.when(enough, strict_long(f.getItem(3))).alias("rated_at"))
    checks = [
        (F.col("_enough"), "fewer than four '::' fields"),
        (F.col("user_id").isNotNull(), "user is not a whole number"),
        (F.col("movie_id").isNotNull(), "movie is not a whole number"),
        (F.col("rating").isNotNull(), "rating is not a finite number"),
        (F.col("rated_at").isNotNull(), "time is not a whole number"),
    ]
    if check_id_range:
        checks += [
            (F.col("user_id").between(1, MAX_INT32), "user outside 1..2147483647"),
            (F.col("movie_id").between(1, MAX_INT32), "movie outside 1..2147483647"),
        ]
    return parsed.select(*keep, "line", "user_id", "movie_id", "rating", "rated_at",
                         _first_reason(*checks).alias("reason"))


def read_ratings(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``user_id, movie_id bigint, rating double, rated_at bigint``; ids are not range-checked."""
    return valid_rows(ratings_parsed(lines, line_col, check_id_range=False),
                      ["user_id", "movie_id", "rating", "rated_at"])


def read_ratings_int(lines: DataFrame, line_col: str = "line",
                     keep: tuple[str, ...] = ()) -> DataFrame:
    """Valid ratings with ids in 1..2147483647 as ``int`` (the id type matrix factorisation needs)."""
    return valid_rows(ratings_parsed(lines, line_col, check_id_range=True, keep=keep),
                      [*keep, F.col("user_id").try_cast("int").alias("user_id"),
                       F.col("movie_id").try_cast("int").alias("movie_id"), "rating", "rated_at"])
