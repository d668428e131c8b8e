"""License wording in texts, found by templates that are compiled into one automaton over words.

A template is license wording with regions that may be left out and regions that may hold any words
(see ``license_templates.txt`` for the markup). A text matches where all other words follow each other
exactly as written. Words are runs of ASCII letters, digits and characters beyond ASCII, with A-Z in
lower case, so punctuation and line breaks do not matter.

A null text counts as empty: no words and no matches. Matches of different templates may overlap; of one
template that starts at a word, only the longest match is given.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.llm.batches import text_chunks

#: Lower-cases A-Z and turns every ASCII character that is no letter or digit into a space.
_NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
#: Stands between two texts; no normalised word holds a capital letter.
_BETWEEN = b"A"
_UNKNOWN, _END_OF_TEXT = 0, 1
_ANY = -1

MATCHES = T.ArrayType(T.StructType([T.StructField("label", T.StringType()), T.StructField("template", T.IntegerType()),
                                    T.StructField("start", T.LongType()), T.StructField("end", T.LongType())]))


def words_of(text: str) -> list[bytes]:
    """The words that templates and texts are compared by."""
    return text.encode().translate(_NORMAL).split()


def read_templates(path: Path | None = None) -> list[tuple[str, str]]:
    """``(label, markup)`` of every template in a file; by default those that come with the library."""
    parts = re.split(r"^@(.+)\n", (path or Path(__file__).with_name("license_templates.txt")).read_text(), flags=re.M)
    return list(zip(parts[1::2], parts[2::2]))


class WordAutomaton:
    """All templates as one automaton. Its states are sets of places within templates, built when first reached."""

    #: States built before the automaton starts afresh; texts that need more only take longer.
    KEPT = 100_000

    def __init__(self, templates: list[tuple[str, str]]):
        self.labels = [label for label, _ in templates]
        self.ids: dict[bytes, int] = {_BETWEEN: _END_OF_TEXT}
        self.moves: list[dict[int, int]] = []   # place -> word -> next place
        self.skips: list[list[int]] = []        # place -> places reached without a word
        self.final: dict[int, int] = {}         # last place -> template
        starts = [self._compile(number, markup) for number, (_, markup) in enumerate(templates)]
        self.start = self._closed(starts)
        self._restart()

    def _place(self) -> int:
        self.moves.append({})
        self.skips.append([])
        return len(self.moves) - 1

    def _step(self, place: int, word: int) -> int:
        after = self._place()
        self.moves[place][word] = after
        return after

    def _compile(self, number: int, markup: str) -> int:
        start = at = self._place()
        opened: list[int] = []
        for i, part in enumerate(re.split(r"<<(.*?)>>", markup)):
            if not i % 2:
                for word in words_of(part):
                    at = self._step(at, self.ids.setdefault(word, len(self.ids) + 1))
            elif part == "optional":
                opened.append(at)
            elif part == "end":
                after = self._place()  # a place of its own, so that no later region starts where this one ends
                self.skips[at].append(after)
                self.skips[opened.pop()].append(after)
                at = after
            else:
                fewest, most = map(int, part.removeprefix("any ").split("-"))
                after = self._place()
                for count in range(most):
                    if count >= fewest:
                        self.skips[at].append(after)
                    at = self._step(at, _ANY)
                self.skips[at].append(after)
                at = after
        if opened or at == start:
            raise ValueError(f"template {number} is empty or leaves a region open")
        self.final[at] = number
        return start

    def _closed(self, places: list[int]) -> frozenset[int]:
        found, todo = set(places), list(places)
        while todo:
            new = [p for p in self.skips[todo.pop()] if p not in found]
            found.update(new)
            todo += new
        return frozenset(found)

    def _restart(self) -> None:
        self.states = [frozenset(), self.start]
        self.numbers = {state: number for number, state in enumerate(self.states)}
        self.accepted: list[list[int]] = [[], self._templates(self.start)]
        self.table: dict[tuple[int, int], int] = {}

    def _templates(self, state: frozenset[int]) -> list[int]:
        return sorted(self.final[p] for p in state if p in self.final)

    def _after(self, state: int, word: int) -> int:
        places = [] if word == _END_OF_TEXT else [
            step[key] for step in map(self.moves.__getitem__, self.states[state]) for key in (word, _ANY) if key in step]
        reached = self._closed(places)
        number = self.numbers.setdefault(reached, len(self.states))
        if number == len(self.states):
            self.states.append(reached)
            self.accepted.append(self._templates(reached))
        self.table[state, word] = number
        return number

    def first_pairs(self) -> np.ndarray:
        """Which words may start a template, by the word after them: a table of flags."""
        size = len(self.ids) + 1
        flags = np.zeros((size, size), bool)
        for first in range(size):
            state = self._after(1, first)
            if self.accepted[state]:
                flags[first] = True
            elif self.states[state]:
                flags[first] = [bool(self.states[self._after(state, second)]) for second in range(size)]
        return flags

    def matches_from(self, words: np.ndarray, start: int) -> dict[int, int]:
        """Template -> end of its longest match that starts at word ``start``."""
        if len(self.states) > self.KEPT:
            self._restart()
        found: dict[int, int] = {}
        state, table, at = 1, self.table, start
        while state and at < len(words):
            word = int(words[at])
            after = table.get((state, word))
            state = self._after(state, word) if after is None else after
            at += 1
            for template in self.accepted[state]:
                found[template] = at
        return found


def find_licenses(df: DataFrame, templates: list[tuple[str, str]] | None = None, text: str = "text") -> DataFrame:
    """``df`` without ``text`` and with ``n_words``, ``n_license_words`` and ``license_matches``.

    ``license_matches`` lists ``label, template, start, end`` by start, then template: the number of the
    template and the words that it covers, from ``start`` to before ``end``. ``n_license_words`` counts the
    words inside any match. Columns of these names are replaced, other columns stay.
    """
    templates = read_templates() if templates is None else templates
    automaton = WordAutomaton(templates)
    first_pairs = automaton.first_pairs()
    added = {"n_words": T.LongType(), "n_license_words": T.LongType(), "license_matches": MATCHES}
    kept = df.drop(*(name for name in added if name != text))
    names = [name for name in kept.columns if name != text]

    def scan(texts: list[bytes]) -> tuple[list[int], list[int], list[list[Mapping]]]:
        found = (b" " + _BETWEEN + b" ").join([t.translate(_NORMAL) for t in texts] + [b""]).split()
        words = np.fromiter(map(automaton.ids.get, found, repeat(_UNKNOWN)), np.int32, len(found))
        ends = np.flatnonzero(words == _END_OF_TEXT)
        begins = np.concatenate([[0], ends[:-1] + 1])
        matches: list[list[Mapping]] = [[] for _ in texts]
        covered = np.zeros(len(words) + 1, np.int64)
        for start in np.flatnonzero(first_pairs[words[:-1], words[1:]]).tolist():
            for template, end in sorted(automaton.matches_from(words, start).items()):
                owner = int(np.searchsorted(ends, start))
                matches[owner].append({"label": automaton.labels[template], "template": template,
                                       "start": start - int(begins[owner]), "end": end - int(begins[owner])})
                covered[start] += 1
                covered[end] -= 1
        inside = np.concatenate([[0], np.cumsum(np.cumsum(covered) > 0)])
        return (ends - begins).tolist(), (inside[ends] - inside[begins]).tolist(), matches

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = None
        for batch in batches:
            for part in text_chunks(batch, text):
                counts, licensed, matches = scan([t or b"" for t in part.column(text).cast(pa.large_binary()).to_pylist()])
                schema = schema or pa.struct([("label", pa.string()), ("template", pa.int32()),
                                              ("start", pa.int64()), ("end", pa.int64())])
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(name) for name in names), pa.array(counts, pa.int64()), pa.array(licensed, pa.int64()),
                     pa.array(matches, pa.list_(schema))], [*names, *added])

    fields = [field for field in kept.schema.fields if field.name != text]
    return kept.mapInArrow(run, T.StructType([*fields, *(T.StructField(name, kind) for name, kind in added.items())]))
