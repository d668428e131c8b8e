"""License wording against hand-made texts and a plain search."""

import os
import re

from millrace.llm import queries
from millrace.llm.license_text import WordAutomaton, find_licenses, read_templates

TEMPLATES = [("a", "free to use <<optional>>and <<optional>>to<<end>> copy<<end>> here"),
             ("b", "by <<any 1-3>> only"), ("a", "use"), ("c", "use <<any 0-2>> here")]


def found(spark, texts, templates=TEMPLATES):
    df = spark.createDataFrame(list(enumerate(texts)), "id long, text string")
    return {row.id: row for row in find_licenses(df, templates).collect()}


def places(row):
    return [(m.label, m.template, m.start, m.end) for m in row.license_matches]


def test_optional_and_replaceable_regions(spark):
    rows = found(spark, [
        "Free to USE here", "free, to use\nand copy -- here", "free to use and to copy here", "free to use and to here",
        "by x only by x y z only by w x y z only", "by only", "use here here here", None, "", "?!"])
    assert places(rows[0]) == [("a", 0, 0, 4), ("a", 2, 2, 3), ("c", 3, 2, 4)]
    assert ("a", 0, 0, 6) in places(rows[1]) and ("a", 0, 0, 7) in places(rows[2])
    assert not any(m[1] == 0 for m in places(rows[3]))
    assert places(rows[4]) == [("b", 1, 0, 3), ("b", 1, 3, 8)]
    assert places(rows[5]) == []
    assert places(rows[6]) == [("a", 2, 0, 1), ("c", 3, 0, 4)]
    assert [(rows[i].n_words, rows[i].n_license_words, places(rows[i])) for i in (7, 8, 9)] == [(0, 0, [])] * 3


def test_matches_do_not_cross_texts(spark):
    assert all(places(row) == [] for row in found(spark, ["by", "x only", "by x", "only"]).values())


def test_long_texts_many_states_and_clashing_columns(spark, monkeypatch):
    monkeypatch.setattr(WordAutomaton, "KEPT", 3)
    df = spark.createDataFrame([("by a only " * 200_000, "old", 7)], "text string, license_matches string, n_words int")
    row = find_licenses(df, TEMPLATES).first()
    assert (row.n_words, row.n_license_words, len(row.license_matches)) == (600_000, 600_000, 200_000)
    assert find_licenses(df.limit(0), TEMPLATES).count() == 0


def test_known_licenses_match_in_whole(spark):
    mit = next(markup for label, markup in read_templates() if label == "mit")
    filled = re.sub(r"<<any .*?>>", "authors or copyright holders", re.sub(r"<<(optional|end)>>", "", mit))
    missing_word = filled.replace("sublicense", "")
    rows = found(spark, ["Copyright someone\n" + filled, missing_word, "Licensed under CC BY-NC 4.0."], read_templates())
    assert [m.label for m in rows[0].license_matches] == ["mit"] and rows[0].n_license_words == rows[0].n_words - 2
    assert places(rows[1]) == []
    assert [m.label for m in rows[2].license_matches] == ["cc-by-nc-4.0"]


def test_query_equals_a_plain_search(spark, sf001):
    rows = queries.scan_licenses(spark, sf001).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(os.path.join(sf001, "documents.parquet")).collect()}
    assert len(rows) == len(texts)
    assert any(row.n_base for row in rows)
    for row in rows:
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in texts[row.doc_id] or "")
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        hits = [(i, label) for name, label in queries.LICENSE_NAMES.items() for i in range(len(words))
                if words[i:i + len(name.split())] == name.split()]
        starts = [i for i, _ in hits]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (
            len(words), len(hits), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in hits}))
        assert set(filter(None, row.base_labels.split(","))) <= set(row.labels.split(",")) and 0 <= row.score <= 1
