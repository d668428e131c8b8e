"""Periodic runs against a plain search."""

import random

from millrace.llm.word_runs import collapse_runs, find_runs


def plain_runs(words, least, repeats):
    """Every run, by trying all periods at all places."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            run = words[start:end + period]
            if end > start and len(run) >= max(least, repeats * period) and not any(run[:-p] == run[p:] for p in range(1, period)):
                found.append((start, len(run), period))
            start = end + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


def plain_text(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(word for i, word in enumerate(words) if i not in gone)


def test_random_texts_of_few_words():
    rng = random.Random(5)
    for least, repeats in ((6, 4), (3, 3), (9, 4), (5, 3)):
        texts = []
        for _ in range(400):
            words = [rng.choice("abcde"[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 50))]
            if words and rng.random() < 0.5:
                start, period = rng.randrange(len(words)), rng.randint(1, 6)
                words = words[:start] + [words[start + (i - start) % period] if start + (i - start) % period < len(words) else "z"
                                         for i in range(start, len(words))]
            texts.append(words)
        counts, runs, collapsed = find_runs([" ".join(words).encode() for words in texts], least, repeats)
        assert counts == [len(words) for words in texts]
        assert any(runs)
        for words, own, text in zip(texts, runs, collapsed):
            assert own == plain_runs(words, least, repeats)
            assert text.decode() == plain_text(words, own)


def test_tables_with_odd_rows(spark):
    loop = "to be or not " * 25_000
    rows = [(1, None, "x"), (2, "", "x"), (3, " \t\n", "x"), (4, "ho  ho\tho ho ho\nho", "x"), (5, loop, "x"), (5, loop, "x"),
            (6, "a b c d", None), (None, "ha ha ha ha ha ha ha!", "x")]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    found = sorted(collapse_runs(df).collect(), key=lambda row: row.doc_id or 0)
    assert [(row.doc_id, row.n_words, [tuple(run) for run in row.runs], row.collapsed) for row in found] == [
        (None, 7, [(0, 6, 1)], "ha ha!"), (1, 0, [], ""), (2, 0, [], ""), (3, 0, [], ""), (4, 6, [(0, 6, 1)], "ho"),
        (5, 100_000, [(0, 100_000, 4)], "to be or not"), (5, 100_000, [(0, 100_000, 4)], "to be or not"), (6, 3, [], "a b c d")]
    assert collapse_runs(df.limit(0)).count() == 0
