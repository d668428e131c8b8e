"""Periodic runs of words: stretches that repeat the same few words over and over.

A run is a stretch whose words are equal ``period`` words apart, with ``period`` as small as possible,
and that no neighbouring word extends. Words are runs of characters other than ASCII white space.

The search appends one word after the other to a suffix automaton. Every state keeps the last place where
its words ended; these places lie along paths towards the root, which a link-cut forest holds in pieces of
one colour. Appending a word recolours the path of its prefix. Each piece passed tells the previous place
``e`` where the last ``length`` words ended before; if that lies no further back than ``length`` words, the
text between repeats, and the run that ends here has its period and its first word.

Only words inside groups of words that their surroundings hold twice can lie in a run, so the others are
left out of the search. A null text counts as empty and has no runs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.llm.batches import text_chunks

RUNS = T.ArrayType(T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")]))


def suffix_links(words: list[int]) -> tuple[list[int], list[int], list[int]]:
    """Parent and length of every state of the suffix automaton, and the state of every prefix."""
    steps: list[dict[int, int]] = [{}]
    parent, length, prefixes = [-1], [0], []
    last = 0
    for count, word in enumerate(words, 1):
        new = len(parent)
        parent.append(0)
        length.append(count)
        steps.append({})
        at = last
        while at >= 0 and word not in steps[at]:
            steps[at][word] = new
            at = parent[at]
        if at >= 0:
            to = steps[at][word]
            if length[to] != length[at] + 1:
                copy = len(parent)
                parent.append(parent[to])
                length.append(length[at] + 1)
                steps.append(steps[to].copy())
                parent[to] = copy
                while at >= 0 and steps[at].get(word) == to:
                    steps[at][word] = copy
                    at = parent[at]
                to = copy
            parent[new] = to
        last = new
        prefixes.append(new)
    return parent, length, prefixes


class LastPlaces:
    """The last end of every state, as a link-cut forest over the tree of suffix links.

    States of one colour form a path, held in a splay tree by depth whose root has the colour.
    """

    def __init__(self, parent: list[int]):
        self.up = list(parent)
        self.above = [-1] * len(parent)
        self.below = [-1] * len(parent)
        self.colour = [-1] * len(parent)

    def _to_root(self, node: int) -> None:
        """Splay ``node`` to the root of its path's tree, with the path's colour."""
        up, above, below = self.up, self.above, self.below
        while True:
            mid = up[node]
            if mid < 0 or (above[mid] != node and below[mid] != node):
                return
            top = up[mid]
            inner = top >= 0 and (above[top] == mid or below[top] == mid)
            self.colour[node] = self.colour[top if inner else mid]
            if inner:
                self._rotate(mid if (above[top] == mid) == (above[mid] == node) else node)
            self._rotate(node)

    def _rotate(self, node: int) -> None:
        up, above, below = self.up, self.above, self.below
        old = up[node]
        top = up[old]
        if top >= 0:
            if above[top] == old:
                above[top] = node
            elif below[top] == old:
                below[top] = node
        if above[old] == node:
            moved = above[old] = below[node]
            below[node] = old
        else:
            moved = below[old] = above[node]
            above[node] = old
        if moved >= 0:
            up[moved] = old
        up[old] = node
        up[node] = top

    def recolour(self, node: int, place: int) -> Iterator[tuple[int, int]]:
        """Give the path from ``node`` to the root the colour ``place``.

        Yields, for each piece of another colour passed, its deepest state on the path and its colour.
        """
        under, at = -1, node
        while at >= 0:
            self._to_root(at)
            if self.colour[at] >= 0:
                yield at, self.colour[at]
            if self.below[at] >= 0:
                self.colour[self.below[at]] = self.colour[at]
            self.below[at] = under
            under, at = at, self.up[at]
        self.colour[under] = place


def runs_within(words: list[int], least: int, repeats: int) -> Iterator[tuple[int, int, int]]:
    """``start, length, period`` of every run with ``least`` words and ``repeats`` periods or more."""
    parent, length, prefixes = suffix_links(words)
    places = LastPlaces(parent)
    for end, state in enumerate(prefixes):
        for shared, before in places.recolour(state, end):
            period, same = end - before, length[shared]
            if same < (repeats - 1) * period or same + period < least:
                continue
            if end + 1 == len(words) or words[end + 1] != words[end + 1 - period]:
                yield before - same + 1, same + period, period


_random = np.random.default_rng(12)
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def possible_stretches(words: np.ndarray, begins: np.ndarray, least: int, repeats: int) -> list[tuple[int, int]]:
    """Stretches ``start, end`` of ``words`` that may hold runs; every run lies in one of them as a whole.

    ``begins`` has the first word of every text. Every group of ``size`` words inside a run occurs in that
    run again, one period before or after, and so does the next group.
    """
    size = min(max(least, repeats * period) - 2 * period + 1 for period in range(1, least + 1))
    if len(words) < size:
        return []
    whole = np.ones(len(words) - size + 1, bool)
    for i in range(1, size):
        crossing = begins - i
        whole[crossing[(crossing >= 0) & (crossing < len(whole))]] = False
    places = np.flatnonzero(whole)
    values = _random.integers(1, 1 << 63, int(words.max()) + 1, np.uint64)[words]
    keys = np.zeros(len(places), np.uint64)
    for i in range(size):
        keys = (keys ^ (keys >> np.uint64(31))) * _FACTOR + values[places + i]
    while len(places):
        stretch = np.cumsum(np.diff(places, prepend=places[0]) > 1).astype(np.uint64)
        # equal keys of different groups only cost time
        own = (keys ^ (stretch * _FACTOR)) * _FACTOR
        ordered = np.sort(own)
        twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        again = np.isin(own, twice)
        if again.mean() > 0.9:  # little is left to gain
            cuts = np.flatnonzero(np.diff(stretch))
            starts, lasts = places[np.concatenate([[0], cuts + 1])], places[np.concatenate([cuts, [len(places) - 1]])]
            return list(zip(starts.tolist(), (lasts + size).tolist()))
        places, keys = places[again], keys[again]
    return []


def find_runs(texts: list[bytes], least: int, repeats: int) -> tuple[list[int], list[list[tuple[int, int, int]]], list[bytes]]:
    """Number of words, runs by start, and the text without repeats, of every text."""
    split = [text.split() for text in texts]
    counts = np.fromiter(map(len, split), np.int64, len(split))
    begins = np.cumsum(counts) - counts
    known: dict[bytes, int] = {}
    words = np.fromiter((known.setdefault(word, len(known)) for own in split for word in own), np.int64, int(counts.sum()))
    runs: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    dropped = np.zeros(len(words) + 1, np.int64)
    for start, end in possible_stretches(words, begins, least, repeats):
        text = int(np.searchsorted(begins, start, "right")) - 1
        for first, length, period in runs_within(words[start:end].tolist(), least, repeats):
            runs[text].append((int(start + first - begins[text]), length, period))
            dropped[start + first + period] += 1
            dropped[start + first + length] -= 1
    kept = np.cumsum(dropped) == 0
    collapsed = [b" ".join([word for word, keep in zip(own, kept[begin:].tolist()) if keep] if found else own)
                 for own, begin, found in zip(split, begins.tolist(), runs)]
    return counts.tolist(), [sorted(found, key=lambda run: (run[0], run[2])) for found in runs], collapsed


def collapse_runs(df: DataFrame, text: str = "text", least: int = 6, repeats: int = 4) -> DataFrame:
    """``df`` without ``text`` and with ``n_words``, ``runs`` and ``collapsed``.

    ``runs`` lists ``start, length, period`` of every run of at least ``least`` words and ``repeats``
    periods, by start, then period. ``collapsed`` is the text's words joined by one space, without the words
    that lie in a run after its first period. Columns of these names are replaced, other columns stay.
    """
    if repeats < 3 or least < 3:
        raise ValueError("repeats and least must be 3 or more")
    added = {"n_words": T.LongType(), "runs": RUNS, "collapsed": T.StringType()}
    kept = df.drop(*(name for name in added if name != text))
    names = [name for name in kept.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))
        for batch in batches:
            for part in text_chunks(batch, text):
                texts = [t or b"" for t in part.column(text).cast(pa.large_binary()).to_pylist()]
                counts, runs, collapsed = find_runs(texts, least, repeats)
                found = [[dict(zip(("start", "length", "period"), one)) for one in own] for own in runs]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names), pa.array(counts, pa.int64()), pa.array(found, parts),
                     pa.array(collapsed, pa.binary()).cast(pa.string())], [*names, *added])

    fields = [field for field in kept.schema.fields if field.name != text]
    return kept.mapInArrow(run, T.StructType([*fields, *(T.StructField(name, kind) for name, kind in added.items())]))
