"""Tokenisers, strict parsers and hashed term features on small hand-made rows."""

import math

import pytest
from pyspark.ml.feature import RegexTokenizer, Tokenizer
from pyspark.sql import functions as F

from millrace.functions.parsing import finite_double, strict_long, strip_one_cr
from millrace.functions.text import nonword_tokens, space_words, whitespace_tokens, word_runs


def _one(spark, col, values, schema="s string"):
    df = spark.createDataFrame([(v,) for v in values], schema)
    return [r[0] for r in df.select(col(F.col("s"))).collect()]


TOKEN_CASES = [
    # text, white-space tokens, non-word tokens, single-space words
    (" A  b ", ["", "a", "", "b"], ["a", "b"], ["", "A", "", "b", ""]),
    ("", [""], [], [""]),
    ("Été x_y,z\nQ", ["été", "x_y,z", "q"], ["t", "x_y", "z", "q"], ["Été", "x_y,z\nQ"]),
    ("   ", [], [], ["", "", "", ""]),
    ("a\tb\x0bc\fd\re", ["a", "b", "c", "d", "e"], ["a", "b", "c", "d", "e"], ["a\tb\x0bc\fd\re"]),
    (None, [], [], None),
]


@pytest.mark.parametrize("text,ws,nw,sp", TOKEN_CASES)
def test_three_tokenisations_differ_as_specified(spark, text, ws, nw, sp):
    assert _one(spark, whitespace_tokens, [text]) == [ws]
    assert _one(spark, nonword_tokens, [text]) == [nw]
    assert _one(spark, word_runs, [text]) == [nw]
    assert _one(spark, space_words, [text]) == [sp]


def test_whitespace_tokens_equal_mllib_tokenizer(spark):
    # Made-up sentences with odd spacing, accents and decomposed accents.
    texts = ["Hi I heard about Spark", "I wish Java could use case classes",
             "Logistic,regression,models,are,neat", "  lead and  double  ", "tab\there\nnew",
             "Café CAFÉ", "x", "trailing\t\t", "ÅNGSTRÖM Ünïcödé"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, s string")
    ours = df.select("id", whitespace_tokens(F.col("s")).alias("w")).orderBy("id").collect()
    theirs = Tokenizer(inputCol="s", outputCol="w").transform(df).orderBy("id").collect()
    assert [r["w"] for r in ours] == [r["w"] for r in theirs]
    regex = RegexTokenizer(inputCol="s", outputCol="w", pattern="\\W").transform(df).orderBy("id").collect()
    ours_nw = df.select("id", nonword_tokens(F.col("s")).alias("w")).orderBy("id").collect()
    assert [r["w"] for r in ours_nw] == [r["w"] for r in regex]


def test_strict_number_parsing(spark):
    values = ["1.5", " 2 ", "-3e2", "+.5", "1.", "NaN", "Infinity", "1e400", "1d", "0x10", "", "?",
              "1.5\n", None, "four"]
    got = _one(spark, finite_double, values)
    assert got[:5] == [1.5, 2.0, -300.0, 0.5, 1.0]
    assert got[5:] == [None] * 10
    ints = _one(spark, strict_long, ["12", " 7 ", "1.0", "-1", "99999999999999999999", "x"])
    assert ints == [12, 7, None, -1, None, None]
    assert _one(spark, strip_one_cr, ["a\r", "a\r\r", "a", ""]) == ["a", "a\r", "a", ""]
