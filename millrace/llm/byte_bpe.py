"""Byte-level BPE encoding and decoding of whole texts.

Texts are cut into pieces by a scan over character classes (``pretokenize``); a piece's ids come
from a cache or, for a new piece, from merging its byte pairs by rank. Every id keeps the byte
position at which it ends, so any byte span of a text can be decoded from its ids alone.

Null texts count as empty; empty texts have no ids and decode to no bytes. Ids are equal to those
of the ``tiktoken`` library without special tokens.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from millrace.llm.batches import text_chunks, texts_of
from millrace.llm.pretokenize import piece_starts

CACHED_PIECES = 400_000
SCANNED_BYTES = 256
NO_TOKEN = 1 << 40
ENCODED = T.StructType([T.StructField("token_ids", T.ArrayType(T.IntegerType(), False), False),
                        T.StructField("byte_ends", T.ArrayType(T.IntegerType(), False), False)])


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ranks from a ``.tiktoken`` file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class PieceEncoder:
    """Encodes texts piece by piece and keeps the ids of pieces it has seen."""

    #: Pieces kept; beyond that the older half goes.
    kept = CACHED_PIECES

    def __init__(self) -> None:
        self.seen: dict[str, bytes] = {}

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as the bytes of an int32 array."""
        raise NotImplementedError

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Ids of each text."""
        joined, starts, first = piece_starts(texts)
        cuts = starts.tolist()
        pieces = [joined[i:j] for i, j in zip(cuts, cuts[1:])]
        seen = self.seen
        if len(seen) > self.kept:
            for piece in list(islice(seen, self.kept // 2)):
                del seen[piece]
        if new := list(set(pieces).difference(seen)):
            seen.update(zip(new, self.merge(new)))
        found = []
        for a, b in zip(first[:-1].tolist(), (first[1:] - 1).tolist()):
            found.append(np.frombuffer(b"".join([seen[piece] for piece in pieces[a:b]]), np.int32))
        return found


class ByteBpe(PieceEncoder):
    """Encoder and decoder over one vocabulary of token bytes and ranks."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.sizes = np.zeros(max(self.tokens) + 1, np.int32)
        for rank, token in self.tokens.items():
            self.sizes[rank] = len(token)
        self.of_byte = np.array([ranks[bytes([i])] for i in range(256)])
        pairs = sorted((ranks[token[:i]] << 32 | ranks[token[i:]], rank) for token, rank in ranks.items()
                       for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks)
        self.pairs, self.merged = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank (and id) of the token that each pair of ids makes, or ``NO_TOKEN``."""
        if not len(self.pairs):
            return np.full(len(left), NO_TOKEN)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.merged[at], NO_TOKEN)

    def merge(self, texts: list[str]) -> list[bytes]:
        """Ids of each piece, as the bytes of an int32 array.

        The adjacent pair of lowest rank is merged first, the leftmost in a tie. All pieces take one
        merge a round, side by side; a piece leaves when none of its pairs makes a token.
        """
        pieces = [text.encode() for text in texts]
        found: list[bytes] = [b""] * len(pieces)
        short = []
        for k, piece in enumerate(pieces):
            if (rank := self.ranks.get(piece)) is not None:
                found[k] = rank.to_bytes(4, "little")
            elif len(piece) > SCANNED_BYTES:
                found[k] = np.array(self._merge_long(piece), np.int32).tobytes()
            else:
                short.append(k)
        if not short:
            return found
        sizes = np.array([len(pieces[k]) for k in short])
        names, heads = np.array(short), np.cumsum(sizes) - sizes
        ids = self.of_byte[np.frombuffer(b"".join([pieces[k] for k in short]), np.uint8)]
        ranks = np.append(self.pair_ranks(ids[:-1], ids[1:]), NO_TOKEN)
        ranks[heads[1:] - 1] = NO_TOKEN
        while len(names):
            low = np.minimum.reduceat(ranks, heads)
            done = low == NO_TOKEN
            if done.any():
                values, ends = ids.astype(np.int32).tobytes(), heads + sizes
                for k, a, b in zip(names[done].tolist(), (heads[done] * 4).tolist(), (ends[done] * 4).tolist()):
                    found[k] = values[a:b]
                stay = np.repeat(~done, sizes)
                ids, ranks, sizes, names, low = ids[stay], ranks[stay], sizes[~done], names[~done], low[~done]
                heads = np.cumsum(sizes) - sizes
                if not len(names):
                    break
            lowest = np.flatnonzero(ranks == np.repeat(low, sizes))
            at = lowest[np.searchsorted(lowest, heads)]
            ids[at] = low
            ranks[at] = ranks[at + 1]
            stay = np.ones(len(ids), bool)
            stay[at + 1] = False
            ids, ranks = ids[stay], ranks[stay]
            at -= np.arange(len(at))
            sizes = sizes - 1
            heads = np.cumsum(sizes) - sizes
            right = at[at + 1 < heads + sizes]
            ranks[right] = self.pair_ranks(ids[right], ids[right + 1])
            left = at[at > heads]
            ranks[left - 1] = self.pair_ranks(ids[left - 1], ids[left])
        return found

    def _merge_long(self, piece: bytes) -> list[int]:
        """The same merges with a heap of pairs, for pieces too long to be scanned at each merge."""
        ranks, n = self.ranks, len(piece)
        ends, before = list(range(1, n + 1)), list(range(-1, n))
        alive = [True] * n
        heap = [(ranks[piece[i:i + 2]], i, i + 1, i + 2) for i in range(n - 1) if piece[i:i + 2] in ranks]
        heapq.heapify(heap)
        while heap:
            _, left, middle, end = heapq.heappop(heap)
            if not alive[left] or ends[left] != middle or middle >= n or ends[middle] != end:
                continue  # one of the two parts has been merged since
            ends[left], alive[middle] = end, False
            if end < n:
                before[end] = left
                if (rank := ranks.get(piece[left:ends[end]])) is not None:
                    heapq.heappush(heap, (rank, left, end, ends[end]))
            if (prior := before[left]) >= 0 and (rank := ranks.get(piece[prior:end])) is not None:
                heapq.heappush(heap, (rank, prior, left, end))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:ends[at]]])
            at = ends[at]
        return ids

    def byte_ends(self, ids: np.ndarray) -> np.ndarray:
        """Byte position at which each id ends in the encoded text."""
        return np.cumsum(self.sizes[ids], dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))

    def decode_span(self, ids: np.ndarray, byte_ends: np.ndarray, start: int, stop: int) -> bytes:
        """Bytes ``start`` up to ``stop`` of a text, decoding only the ids that hold them."""
        if start >= stop or not len(ids):
            return b""
        a, b = np.searchsorted(byte_ends, start, "right"), np.searchsorted(byte_ends, stop, "left")
        offset = int(byte_ends[a - 1]) if a else 0
        return self.decode(ids[a:b + 1])[start - offset:stop - offset]


def list_column(rows: list[np.ndarray]) -> pa.Array:
    """A list column from one integer array per row."""
    offsets = np.concatenate([[0], np.cumsum([len(x) for x in rows])]).astype(np.int32)
    values = np.concatenate(rows) if rows else np.array([], np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.astype(np.int32)))


def encode_texts(df: DataFrame, ranks_path: str, text: str = "text") -> DataFrame:
    """``df`` with ``token_ids`` and ``byte_ends`` (both arrays of int) for the column ``text``.

    Columns of ``df`` that already have one of these names are replaced. The rank file is read by
    the driver and shipped to the tasks, so only the driver needs it.
    """
    kept = df.drop(*ENCODED.names)
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            for part in text_chunks(batch, text):
                ids = bpe.encode(texts_of(part, text))
                columns = [*part.columns, list_column(ids), list_column([bpe.byte_ends(x) for x in ids])]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, *ENCODED.names])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, *ENCODED.fields]))


def decode_ids(df: DataFrame, ranks_path: str, ids: str = "token_ids", to: str = "decoded") -> DataFrame:
    """``df`` with the bytes of the ids in the column ``ids`` as a binary column ``to``."""
    kept = df.drop(to)
    ranks = df.sparkSession.sparkContext.broadcast(read_ranks(ranks_path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(ranks.value)
        for batch in batches:
            lists = batch.column(ids)
            texts = [bpe.decode(np.asarray(x.values)) if x.is_valid else b"" for x in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.binary())], [*batch.schema.names, to])

    return kept.mapInArrow(run, T.StructType([*kept.schema.fields, T.StructField(to, T.BinaryType(), False)]))


def default_ranks() -> str:
    """The many-language rank file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
