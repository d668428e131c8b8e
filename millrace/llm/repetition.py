"""Quality rules on repetition: how much of a text sits inside repeated n-grams and lines.

Words are runs of characters other than ASCII white space. Each task hashes words, word windows and
lines with rolling hashes over a whole block of texts at once; a window counts as repeated when its
hash occurs twice or more within the same text.

A null text counts as empty. A text without words has zero in every measure and fails the base rule.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.batches import text_chunks, texts_of

#: Largest share of a text's word characters that may lie in repeated windows of so many words.
NGRAM_LIMITS: Mapping[int, float] = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of a text's characters that may lie in lines equal to an earlier one.
LINE_LIMIT = 0.30
#: Most symbols for each word.
SYMBOL_LIMIT = 0.1
BASE_WINDOW = 3
MIN_WORDS = 50
SYMBOL_CHARACTERS = b"#*$%&|<>"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

_random = np.random.default_rng(20)
_BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
_BASE = int(_random.integers(1, 1 << 62)) * 2 + 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * _MIX
    return values ^ (values >> np.uint64(29))


class Rolling:
    """Hashes of spans of a sequence, each from two prefix sums."""

    def __init__(self, values: np.ndarray, forward: np.ndarray, back: np.ndarray):
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * forward[:len(values)], out=self.sums[1:])
        self.back = back

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return _mix((self.sums[ends] - self.sums[starts]) * self.back[starts])

    def windows(self, size: int) -> np.ndarray:
        n = max(0, len(self.sums) - size)
        return _mix((self.sums[size:] - self.sums[:n]) * self.back[:n])


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    return twice[np.minimum(np.searchsorted(twice, keys), len(twice) - 1)] == keys


def _later(keys: np.ndarray) -> np.ndarray:
    """Which keys are equal to an earlier one."""
    order = np.argsort(keys, kind="stable")
    later = np.zeros(len(keys), bool)
    later[order[1:]] = keys[order[1:]] == keys[order[:-1]]
    return later


def measure(texts: list[str], lengths: list[int]) -> dict[str, np.ndarray]:
    """Counts of each text, and characters inside repeated n-grams and lines."""
    count = len(texts)
    data = [text.encode() for text in texts]
    block = np.frombuffer(b"\n".join(data) + b"\n", np.uint8)
    stops = np.cumsum(np.fromiter(map(len, data), np.int64, count) + 1)
    begins = np.concatenate([[0], stops[:-1]])

    def by_text(flags: np.ndarray) -> np.ndarray:
        return np.add.reduceat(flags, begins, dtype=np.int64)

    in_word = (block != 32) & ((block < 9) | (block > 13))
    characters = np.concatenate([[0], np.cumsum((block & 0xC0) != 0x80)])
    edges = np.flatnonzero(np.diff(in_word, prepend=False, append=False))
    starts, ends = edges[::2], edges[1::2]
    forward, back = _powers(_BASE, len(block) + 1), _powers(_INVERSE, len(block) + 1)
    symbols = np.zeros(256, bool)
    symbols[list(SYMBOL_CHARACTERS)] = True

    bytes_hash = Rolling(_BYTE_VALUES[block], forward, back)
    owner = np.searchsorted(stops, starts, "right")
    salt = _mix(owner.astype(np.uint64) + _MIX)
    words = Rolling(bytes_hash.spans(starts, ends), forward, back)
    sizes = characters[ends] - characters[starts]
    n_words = np.bincount(owner, minlength=count)
    found = {"n_words": n_words, "word_chars": np.bincount(owner, sizes, count).astype(np.int64),
             "n_symbols": by_text(symbols[block])}

    def covered(size: int) -> np.ndarray:
        """Words inside windows of ``size`` words that their text holds twice or more."""
        keys = words.windows(size)
        inside = owner[:len(keys)] == owner[size - 1:] if len(keys) else np.zeros(0, bool)
        at = np.flatnonzero(inside)
        at = at[_repeated(keys[at] ^ salt[at])]
        change = np.zeros(len(starts) + 1, np.int32)
        np.add.at(change, at, 1)
        np.add.at(change, at + size, -1)
        return np.cumsum(change[:-1]) > 0

    found["n_repeat_words"] = np.bincount(owner[covered(BASE_WINDOW)], minlength=count)
    for size in lengths:
        hit = covered(size)
        found[f"chars_in_{size}grams"] = np.bincount(owner[hit], sizes[hit], count).astype(np.int64)

    line_ends = np.flatnonzero(block == 10)
    line_starts = np.concatenate([[0], line_ends[:-1] + 1])
    words_before = np.searchsorted(starts, line_ends)
    filled = np.diff(words_before, prepend=0) > 0
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    text_of = np.searchsorted(stops, line_starts, "right")
    again = _later(bytes_hash.spans(line_starts, line_ends) ^ _mix(text_of.astype(np.uint64) + _MIX))
    found["n_dup_lines"] = np.bincount(text_of[again], minlength=count)
    length = (characters[line_ends] - characters[line_starts])[again]
    found["chars_in_dup_lines"] = np.bincount(text_of[again], length, count).astype(np.int64)
    found["n_characters"] = characters[stops - 1] - characters[begins]
    return found


def repetition_measures(df: DataFrame, text: str = "text", lengths: list[int] | None = None) -> DataFrame:
    """``df`` with one long column for each measure; columns of the same names are replaced."""
    lengths = sorted(lengths or NGRAM_LIMITS)
    names = [*COUNTS, "n_characters", "chars_in_dup_lines", *(f"chars_in_{n}grams" for n in lengths)]
    kept = df.drop(*names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, text):
                found = measure(texts_of(part, text), lengths)
                yield pa.RecordBatch.from_arrays([*part.columns, *(pa.array(found[n], pa.int64()) for n in names)],
                                                 [*part.schema.names, *names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *(T.StructField(n, T.LongType()) for n in names)]))


def base_failed() -> Column:
    """Too few words, or more than half of them inside repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def over_limits() -> Column:
    """Whether repeated n-grams, repeated lines or symbols exceed a limit."""
    over = ((F.col("chars_in_dup_lines") > F.col("n_characters") * LINE_LIMIT)
            | (F.col("n_symbols") > F.col("n_words") * SYMBOL_LIMIT))
    for size, limit in NGRAM_LIMITS.items():
        over = over | (F.col(f"chars_in_{size}grams") > F.col("word_chars") * limit)
    return over


def judge_repetition(df: DataFrame, text: str = "text") -> DataFrame:
    """``df`` with its measures, ``base_failed`` and ``kept``."""
    return (repetition_measures(df, text).withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & ~over_limits()))
