"""Pre-tokenisation for byte-level BPE without a regex engine.

The split rule (contractions; an optional space with a run of letters, numbers or other signs;
white-space runs that leave their last character to the next word) is a finite automaton over
character classes. Each character acts on the automaton's states as a function, and functions
compose associatively, so the state before every character comes from a blocked prefix scan:
equal segments are composed side by side, the segment totals are scanned, and a second pass marks
the characters that begin a piece.
"""

from __future__ import annotations

from functools import cache
from itertools import product

import numpy as np

# What a character looks like to the automaton. White space and apostrophes are told apart by
# what follows them, which is known before the scan.
BOUNDARY, LETTER, NUMBER, OTHER, JOINED_SPACE, LONE_SPACE, SPACE_RUN, SHORT_MARK, LONG_MARK = range(9)
SYMBOLS = 9
# States: what the text so far ends with.
FRESH, AFTER_SPACE, IN_LETTERS, IN_NUMBER, IN_OTHER, ONE_LEFT, TWO_LEFT, IN_SPACE = range(8)
STATES = 8
CONTRACTED = {"s": 1, "t": 1, "m": 1, "d": 1, "re": 2, "ve": 2, "ll": 2}
SEGMENT = 256


def _step(state: int, symbol: int) -> tuple[int, bool]:
    """The next state, and whether the character begins a piece."""
    if symbol == BOUNDARY:
        return FRESH, True
    if symbol in (JOINED_SPACE, LONE_SPACE):
        return (AFTER_SPACE if symbol == JOINED_SPACE else FRESH), True
    if symbol == SPACE_RUN:
        return IN_SPACE, state != IN_SPACE
    if symbol == LETTER and state in (ONE_LEFT, TWO_LEFT):
        return (FRESH if state == ONE_LEFT else ONE_LEFT), False
    if symbol in (SHORT_MARK, LONG_MARK) and state not in (AFTER_SPACE, IN_OTHER):
        return (ONE_LEFT if symbol == SHORT_MARK else TWO_LEFT), True
    run = {LETTER: IN_LETTERS, NUMBER: IN_NUMBER}.get(symbol, IN_OTHER)
    return run, state not in (run, AFTER_SPACE)


@cache
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(next state, begins) by state and symbol; function of each symbol, composition, application."""
    moves = np.array([[_step(s, x) for x in range(SYMBOLS)] for s in range(STATES)])
    functions = [tuple(range(STATES))]  # 0 is the identity
    known = {functions[0]: 0}
    for f in functions:  # grows until the set is closed under composition
        for x in range(SYMBOLS):
            g = tuple(int(moves[s, x, 0]) for s in f)
            if g not in known:
                known[g] = len(functions)
                functions.append(g)
    size = len(functions)
    of_symbol = np.array([known[tuple(int(v) for v in moves[:, x, 0])] for x in range(SYMBOLS)])
    compose = np.zeros((size, size), np.int32)
    for a, b in product(range(size), repeat=2):
        compose[a, b] = known[tuple(functions[b][s] for s in functions[a])]
    return moves[:, :, 0].astype(np.uint8), moves[:, :, 1].astype(bool), of_symbol, compose, np.array(functions)


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space (as ``SPACE_RUN``) or other.

    The tokenizer library's own engine is asked which code points match, because Unicode versions
    differ on some of them.
    """
    import tiktoken

    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    table = np.full(0x110000, OTHER, np.uint8)
    for pattern, kind in ((r"\p{L}", LETTER), (r"\p{N}", NUMBER), (r"\s", SPACE_RUN)):
        probe = tiktoken.Encoding("probe", pat_str=pattern, special_tokens={},
                                  mergeable_ranks={bytes([i]): i for i in range(256)})
        matching = bytes(probe.encode_ordinary(every)).decode()
        table[np.frombuffer(matching.encode("utf-32-le"), "<u4")] = kind
    return table


def _symbols(text: str, codes: np.ndarray, ends: np.ndarray) -> np.ndarray:
    symbols = character_classes()[codes]
    space = symbols == SPACE_RUN
    last = np.zeros(len(codes), bool)
    last[ends] = True
    symbols[ends] = BOUNDARY
    before_word = np.zeros(len(codes), bool)
    before_word[:-1] = ~(space | last)[1:]
    symbols[space & before_word & ~last] = LONE_SPACE
    symbols[space & before_word & ~last & (codes == 32)] = JOINED_SPACE
    for at in np.flatnonzero((codes == 39) & before_word).tolist():
        left = CONTRACTED.get(text[at + 1]) or CONTRACTED.get(text[at + 1:at + 3])
        if left:
            symbols[at] = SHORT_MARK if left == 1 else LONG_MARK
    return symbols


def piece_starts(texts: list[str]) -> tuple[str, np.ndarray, np.ndarray]:
    """Cut texts into pieces: ``(joined, starts, first)``.

    ``joined`` holds the texts with one separator character after each. Piece ``i`` is
    ``joined[starts[i]:starts[i + 1]]``; the separators are pieces too, and the pieces of text
    ``k`` are ``first[k]`` up to ``first[k + 1] - 1``, the latter being its separator.
    """
    joined = "\0".join(texts) + "\0"
    codes = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    ends = np.cumsum(np.fromiter(map(len, texts), np.int64, len(texts)) + 1) - 1
    moves, begins, of_symbol, compose, functions = _tables()

    lanes = -(-len(codes) // SEGMENT)
    symbols = np.zeros(lanes * SEGMENT, np.uint8)
    symbols[:len(codes)] = _symbols(joined, codes, ends)
    columns = np.ascontiguousarray(symbols.reshape(lanes, SEGMENT).T)

    by_symbol = compose[:, of_symbol].ravel()  # composition with one more character
    total = np.zeros(lanes, np.int32)
    for column in columns:
        total = by_symbol[total * SYMBOLS + column]
    step = 1
    while step < lanes:  # prefix scan over the segments
        total[step:] = compose[total[:-step], total[step:]]
        step *= 2
    state = np.zeros(lanes, np.uint8)
    state[1:] = functions[total[:-1], FRESH]

    starts = np.empty((SEGMENT, lanes), bool)
    follow, begin = moves.ravel(), begins.ravel()
    for i, column in enumerate(columns):
        at = state * np.uint8(SYMBOLS) + column
        starts[i] = begin[at]
        state = follow[at]
    found = np.flatnonzero(np.ascontiguousarray(starts.T).ravel()[:len(codes)])
    first = np.concatenate([[0], np.searchsorted(found, ends) + 1])
    return joined, np.append(found, len(codes)), first
