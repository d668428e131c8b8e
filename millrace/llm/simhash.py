"""Near-duplicate groups by SimHash fingerprints that differ in a few bits.

A fingerprint has 64 bits, each the majority vote of its text's word shingles. Fingerprints within
``max_bits`` are found without comparing all of them: the bits are cut into so few segments that in
one segment two such fingerprints differ by one bit at most. Each segment is indexed once for each
bit with that bit left out, equal entries meet, and every candidate is verified on all 64 bits.

Words are runs of characters other than ASCII white space, with A-Z in lower case. A text with fewer
words than a shingle has its words as the only shingle; a null, empty or blank text has fingerprint
zero, which links like any other. Copies meet as one fingerprint before the search, so a group of
any size costs one entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from millrace.llm.batches import text_chunks, texts_of
from millrace.llm.components import connected_components
from millrace.storage import materialize

SEED = 42
#: Entries of equal key are compared pair by pair up to this number, and looked up by changed bits beyond.
COMPARED = 100_000


def fingerprints(texts: list[str], words: int) -> np.ndarray:
    """One unsigned 64-bit fingerprint for each text."""
    digest, hashes, counts = xxhash.xxh64_intdigest, [], []
    for text in texts:
        found = text.encode().lower().split()
        joined, ends, at = b" ".join(found), [], -1
        for word in found:
            at += len(word) + 1
            ends.append(at)
        if len(found) <= words:
            own = [digest(joined, SEED)] if found else []
        else:
            starts = [0, *[end + 1 for end in ends]]
            own = [digest(joined[a:b], SEED) for a, b in zip(starts, ends[words - 1:])]
        hashes += own
        counts.append(len(own))
    sizes = np.array(counts, np.int64)
    values = np.zeros(len(texts), np.uint64)
    filled = np.flatnonzero(sizes)
    if len(filled):
        bits = np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes = np.add.reduceat(bits, (np.cumsum(sizes) - sizes)[filled], axis=0, dtype=np.int32)
        winners = np.packbits(votes * 2 > sizes[filled, None], axis=1, bitorder="little")
        values[filled] = np.ascontiguousarray(winners).view("<u8").ravel()
    return values


def add_fingerprints(df: DataFrame, text: str = "text", words: int = 3, to: str = "simhash") -> DataFrame:
    """``df`` without the column ``text`` and with the fingerprint's 64 bits as a signed long ``to``."""
    kept = df.drop(to)
    names = [name for name in kept.columns if name != text]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_chunks(batch, text):
                values = pa.array(fingerprints(texts_of(part, text), words).view(np.int64))
                yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), values], [*names, to])

    fields = [field for field in kept.schema.fields if field.name != text]
    return kept.mapInArrow(run, T.StructType([*fields, T.StructField(to, T.LongType(), False)]))


def segments(max_bits: int) -> list[tuple[int, int]]:
    """First bit and width of each segment; in one of them a linked pair differs by one bit at most."""
    count = max_bits // 2 + 1
    cuts = [64 * i // count for i in range(count + 1)]
    return list(zip(cuts, np.diff(cuts).tolist()))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >= 1 << 63 else value


def _verified(a: np.ndarray, b: np.ndarray, left_out: np.ndarray, max_bits: int) -> np.ndarray:
    """Which pairs are within ``max_bits`` and belong to this entry, the first at which they meet."""
    differ = a ^ b
    good = (np.bitwise_count(differ) <= max_bits) & (differ != 0)
    met = np.full(len(a), -1)
    for first, width in segments(max_bits)[::-1]:
        part = (differ >> np.uint64(first)) & np.uint64((1 << width) - 1)
        bit = np.bitwise_count(part - (part > 0)).astype(np.int64)  # of the only differing bit
        met = np.where(np.bitwise_count(part) <= 1, first + np.where(part > 0, bit, 0), met)
    return good & (met == left_out)


def close_pairs(keys: np.ndarray, left_out: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of values within ``max_bits`` among entries of equal key; ``keys`` are sorted."""
    bounds = np.flatnonzero(np.diff(keys)) + 1
    starts, ends = np.concatenate([[0], bounds]), np.concatenate([bounds, [len(keys)]])
    last = np.repeat(ends, ends - starts)
    pairs = []
    for a, b in zip(starts[ends - starts > COMPARED], ends[ends - starts > COMPARED]):
        own, out = np.sort(values[a:b]), left_out[a:b]
        last[a:b] = 0
        for count in range(1, max_bits + 1):
            for bits in combinations(range(64), count):
                other = own ^ np.uint64(sum(1 << bit for bit in bits))
                at = np.minimum(np.searchsorted(own, other), len(own) - 1)
                hit = (own[at] == other) & (own < other)
                hit[hit] = _verified(own[hit], other[hit], out[:hit.sum()], max_bits)
                pairs.append((own[hit], other[hit]))
    at, step = np.arange(len(keys)), 1
    while len(at := at[at + step < last[at]]):
        good = np.bitwise_count(values[at] ^ values[at + step]) <= max_bits
        a, b = at[good], at[good] + step
        first = _verified(values[a], values[b], left_out[a], max_bits)
        pairs.append((values[a[first]], values[b[first]]))
        step += 1
    return tuple(np.concatenate(side) for side in zip(*pairs)) if pairs else (values[:0], values[:0])


def linked_fingerprints(distinct: DataFrame, max_bits: int, column: str = "simhash") -> DataFrame:
    """Pairs ``a, b`` of distinct fingerprints that differ in 1 to ``max_bits`` bits, each pair once."""
    masks = []
    for first, width in segments(max_bits):
        whole = ((1 << width) - 1) << first
        masks += [(bit, _signed(whole & ~(1 << bit))) for bit in range(first, first + width)]
    choices = F.array(*(F.struct(F.lit(bit).alias("left_out"), F.lit(mask).alias("mask")) for bit, mask in masks))
    value = F.col(column)
    index = (distinct.select(value, F.explode(choices).alias("x"))
             .select(F.col("x.left_out"), value.bitwiseAND(F.col("x.mask")).alias("rest"), value))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []  # entries of the last key, which the next batch may go on with
        empty = np.zeros((3, 0), np.int64)

        def pairs(rows: np.ndarray) -> pa.RecordBatch:
            change = np.concatenate([[True], (np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)])[:rows.shape[1]]
            a, b = close_pairs(np.cumsum(change), rows[0], rows[2].view(np.uint64), max_bits)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            rows = np.stack([column.to_numpy().astype(np.int64) for column in batch.columns])
            if not rows.shape[1]:
                continue
            other = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
            cut = other[-1] + 1 if len(other) else 0
            if held and (cut or (held[-1][:2, -1] != rows[:2, 0]).any()):
                yield pairs(np.concatenate([*held, rows[:, :cut]], axis=1))
                held = []
            elif cut:
                yield pairs(rows[:, :cut])
            held.append(rows[:, cut:])
        yield pairs(np.concatenate(held or [empty], axis=1))

    return (index.repartition("left_out", "rest").sortWithinPartitions("left_out", "rest")
            .mapInArrow(run, "a long, b long"))


def near_duplicates(df: DataFrame, key: str = "doc_id", text: str = "text", words: int = 3,
                    max_bits: int = 2) -> DataFrame:
    """``key, simhash, component_id`` for every row of ``df``.

    ``component_id`` is the smallest key that links reach, the row's own included; links go between
    fingerprints that differ in ``max_bits`` bits or fewer. Rows with a null key are grouped like
    others and never give their group its name.
    """
    spark = df.sparkSession
    rows = materialize(add_fingerprints(df.select(key, text), text, words), spark, "fingerprints")
    distinct = rows.groupBy("simhash").agg(F.min(key).alias("first_key"))
    groups = connected_components(linked_fingerprints(distinct.select("simhash"), max_bits))
    named = (distinct.join(groups, distinct["simhash"] == groups["node"], "left")
             .select("simhash", "first_key", F.coalesce("component", "simhash").alias("component")))
    names = named.groupBy("component").agg(F.min("first_key").alias("component_id"))
    return (rows.join(named.join(names, "component").select("simhash", "component_id"), "simhash")
            .select(key, "simhash", "component_id"))
