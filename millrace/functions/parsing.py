"""Strict, null-returning parsers for raw text fields.

Numbers are recognised by pattern before casting, so that texts such as ``NaN``, ``Infinity``,
``1d`` or ``0x10`` never count as numbers and every parser gives the same answer in any engine.
Everything stays a built-in expression, so parsing runs inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal number with optional sign, fraction and exponent; no spaces, no special words.
# ``\z`` anchors at the very end (``$`` would also match before a final line break).
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Whole number with optional sign and no decimal point.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

_INF = float("inf")


def strip_one_cr(text: Column) -> Column:
    """Remove exactly one trailing carriage return."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def finite_double(text: Column) -> Column:
    """The finite double written in ``text`` (spaces around it allowed), else null."""
    t = F.trim(text)
    value = F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))
    return F.when(F.abs(value) < F.lit(_INF), value)


def strict_long(text: Column) -> Column:
    """The 64-bit integer written in ``text`` without a decimal point (spaces allowed), else null."""
    t = F.trim(text)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def all_finite(values: Column) -> Column:
    """True when an array of parsed numbers holds no null."""
    return F.forall(values, lambda x: x.isNotNull())
