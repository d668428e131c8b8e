"""Tokenisers as built-in column expressions.

Three tokenisations are kept apart on purpose; they give different tokens for the same text:

- ``whitespace_tokens``: lower-case, split at each ASCII white-space character; a leading or
  doubled separator gives an empty token, trailing separators give none ('' gives [''],
  only-white-space text gives [], null gives []).
- ``nonword_tokens``: lower-case, split at every character outside ASCII ``[a-z0-9_]`` and drop
  empty tokens; accented letters split words.
- ``word_runs``: lower-case and take the maximal runs of ASCII ``[a-z0-9_]``; equal to
  ``nonword_tokens`` on every text.
- ``space_words``: split at each single space, case kept, empty words kept; null gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, newline, vertical tab, form feed, carriage return.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
NON_WORD_CLASS = "[^a-z0-9_]"
WORD_RUN = "[a-z0-9_]+"


def _empty() -> Column:
    return F.array().cast("array<string>")


def whitespace_tokens(text: Column) -> Column:
    lowered = F.lower(text)
    without_tail = F.regexp_replace(lowered, WHITESPACE_CLASS + r"+\z", "")
    return (
        F.when(text.isNull(), _empty())
        .when(lowered == F.lit(""), F.array(F.lit("")))
        .when(without_tail == F.lit(""), _empty())
        .otherwise(F.split(without_tail, WHITESPACE_CLASS, -1))
    )


def nonword_tokens(text: Column) -> Column:
    parts = F.split(F.lower(F.coalesce(text, F.lit(""))), NON_WORD_CLASS, -1)
    return F.filter(parts, lambda t: t != F.lit(""))


def word_runs(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD_RUN), 0)


def space_words(text: Column) -> Column:
    return F.split(text, " ", -1)
