"""Token ids in binary shards with a minimal perfect hash index.

Texts are encoded with a tokenizer file of the ``tokenizers`` library and written in key order. A
shard is a pair of files: ``.ids`` holds nothing but the ids of its texts one after the other
(little-endian, 16 bits where the vocabulary allows), ``.idx`` maps a key to its place in constant
time. The index stores no keys: a minimal perfect hash numbers them without gaps, and for each number
there are a fingerprint, which tells strange keys, and the key's texts, whose offsets the index holds. A
lookup reads the ids asked for and little else.

Files get a fresh name for every attempt, and only names that a finished task returned enter the
``shards`` table of the store, so repeated or lost tasks leave nothing that a reader would see.

A null text counts as empty and has the end id alone. Rows that share a key are stored one after the
other and found together. A null key is stored under the lowest long and read back as null.
"""

from __future__ import annotations

import io
import os
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from millrace.llm.batches import text_chunks, texts_of
from millrace.llm.byte_bpe import PieceEncoder
from millrace.llm.files import open_folder

NO_KEY = -(1 << 63)
#: New pieces that are given to the tokenizers library as one text.
JOINED_PIECES = 500
#: Ids that are read at once, and those read for nothing between two texts that were asked for.
READ_IDS, GAP_IDS = 4_000_000, 10_000
_STEP = 0x9E3779B97F4A7C15


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * _STEP % (1 << 64))
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Numbers ``n`` distinct keys from 0 to ``n - 1`` with about three bits for each key.

    Keys that are alone in their slot of a level are placed there; the others try the next level.
    """

    def __init__(self, sizes: np.ndarray, bits: np.ndarray):
        self.sizes, self.bits = sizes, bits
        self.flags = np.unpackbits(bits)[:int(sizes.sum())].astype(bool)
        self.numbers = np.cumsum(self.flags) - 1

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(keys):
            size = 2 * len(keys) + 1
            slots = (_mix(keys, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(slots, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            keys = keys[~alone[slots]]
        return cls(np.array(sizes, np.int64), np.packbits(np.concatenate(levels or [np.zeros(0, bool)])))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The number of each key; an unknown key gets -1 or the number of another key."""
        found, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.sizes.tolist()):
            slots = base + (_mix(keys, level) % np.uint64(size)).astype(np.int64)
            hit = (found < 0) & self.flags[slots]
            found[hit] = self.numbers[slots[hit]]
            base += size
        return found


def fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


class ShardIndex:
    """Where each key's texts begin in a shard and how many ids each has."""

    def __init__(self, parts: dict[str, np.ndarray]):
        self.parts = parts
        self.hash = PerfectHash(parts["sizes"], parts["bits"])

    @classmethod
    def build(cls, keys: np.ndarray, counts: np.ndarray) -> ShardIndex:
        """``keys`` in order, ``counts`` the number of ids of each text."""
        distinct, first, rows = np.unique(keys, return_index=True, return_counts=True)
        numbering = PerfectHash.build(distinct)
        place = numbering(distinct)
        marks, firsts, lengths = np.zeros(len(distinct), np.uint32), np.zeros(len(distinct), np.int64), np.zeros(len(distinct), np.int32)
        marks[place], firsts[place], lengths[place] = fingerprint(distinct), first, rows
        return cls({"sizes": numbering.sizes, "bits": numbering.bits, "marks": marks, "first": firsts, "rows": lengths,
                    "offsets": np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])})

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(which, text)``: for every text of every known key, the key's position and the text's number."""
        if not len(self.parts["marks"]):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        number = self.hash(keys)
        known = np.flatnonzero((number >= 0) & (self.parts["marks"][number] == fingerprint(keys)))
        first, rows = self.parts["first"][number[known]], self.parts["rows"][number[known]]
        which = np.repeat(known, rows)
        return which, np.repeat(first - np.cumsum(rows) + rows, rows) + np.arange(len(which))


def read_slices(file: pa.NativeFile, starts: np.ndarray, ends: np.ndarray, kind: str) -> list[np.ndarray]:
    """The ids from each start to its end, from as few reads as keep near what is asked for."""
    order, size = np.argsort(starts, kind="stable").tolist(), np.dtype(kind).itemsize
    first, last = starts.tolist(), ends.tolist()
    found: list[np.ndarray] = [np.zeros(0, kind)] * len(order)
    at = 0
    while at < len(order):
        low, high, stop = first[order[at]], last[order[at]], at + 1
        while stop < len(order) and first[order[stop]] - high <= GAP_IDS and last[order[stop]] - low <= READ_IDS:
            high = max(high, last[order[stop]])
            stop += 1
        block = np.frombuffer(file.read_at((high - low) * size, low * size), kind)
        for k in order[at:stop]:
            found[k] = block[first[k] - low:last[k] - low]
        at = stop
    return found


class LibraryEncoder(PieceEncoder):
    """Encodes new pieces with the ``tokenizers`` library; special tokens in a text are plain text."""

    kept = 1_000_000  # about 200 MB; a piece that is met again costs far less than a new one

    def __init__(self, description: str):
        super().__init__()
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.encode_special_tokens = True
        vocabulary = self.tokenizer.get_vocab()
        self.sizes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, number in vocabulary.items():
            self.sizes[number] = len(token)  # a character for each byte

    def merge(self, pieces: list[str]) -> list[bytes]:
        """Ids of each piece, as the bytes of an int32 array.

        A space before another character always begins a piece. Pieces that begin so are encoded many
        at a time as one text, and told apart again by the number of bytes that each id stands for.
        """
        found = [b""] * len(pieces)
        joined, alone = [], []
        for k, piece in enumerate(pieces):
            (joined if piece[0] == " " and piece[1:2].strip() else alone).append(k)
        groups = [joined[i:i + JOINED_PIECES] for i in range(0, len(joined), JOINED_PIECES)]
        texts = ["".join([pieces[k] for k in group]) for group in groups] + [pieces[k] for k in alone]
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        for group, one in zip(groups, encoded):
            ids = np.array(one.ids, np.int32)
            ends = np.cumsum([len(pieces[k].encode()) for k in group])
            cuts = (4 * np.searchsorted(np.cumsum(self.sizes[ids]), ends) + 4).tolist()
            values = ids.tobytes()
            for k, a, b in zip(group, [0, *cuts], cuts):
                found[k] = values[a:b]
        for k, one in zip(alone, encoded[len(groups):]):
            found[k] = np.array(one.ids, np.int32).tobytes()
        return found


@lru_cache(1)
def _worker_encoder(description: str) -> LibraryEncoder:
    """The encoder of this Python worker, which keeps its pieces from task to task."""
    return LibraryEncoder(description)


def write_token_store(df: DataFrame, tokenizer_json: str, folder: str, end_id: int, key: str = "doc_id", text: str = "text") -> None:
    """Encode ``text`` of every row, append ``end_id`` and write the store to the new folder ``folder``."""
    spark = df.sparkSession
    with open(tokenizer_json, encoding="utf-8") as file:
        description = file.read()
    from tokenizers import Tokenizer

    kind = "<u2" if max(Tokenizer.from_str(description).get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
    shared = spark.sparkContext.broadcast(description)
    place = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    ordered = df.select(place.alias("key"), F.col(text).alias("text")).repartitionByRange("key").sortWithinPartitions("key")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, keys, counts = _worker_encoder(shared.value), [], []
        files, root = open_folder(folder)
        name = f"shard-{uuid.uuid4().hex}"
        end = np.array([end_id], kind).tobytes()
        files.create_dir(root, recursive=True)
        with files.open_output_stream(f"{root}/{name}.ids", compression=None) as out:
            for batch in batches:
                for part in text_chunks(batch, "text"):
                    ids = encoder.encode(texts_of(part, "text"))
                    out.write(b"".join([own.astype(kind).tobytes() + end for own in ids]))
                    keys.append(part.column("key").to_numpy())
                    counts.append(np.array([len(own) + 1 for own in ids]))
        all_keys, all_counts = np.concatenate(keys or [np.zeros(0, np.int64)]), np.concatenate(counts or [np.zeros(0, np.int64)])
        if not len(all_keys):
            files.delete_file(f"{root}/{name}.ids")
            return
        buffer = io.BytesIO()
        np.savez(buffer, **ShardIndex.build(all_keys, all_counts).parts)
        with files.open_output_stream(f"{root}/{name}.idx", compression=None) as out:
            out.write(buffer.getvalue())
        row = {"name": name, "kind": kind, "first_key": int(all_keys[0]), "last_key": int(all_keys[-1]),
               "n_texts": len(all_keys), "n_ids": int(all_counts.sum())}
        yield pa.RecordBatch.from_pylist([row])

    (ordered.mapInArrow(write, "name string, kind string, first_key long, last_key long, n_texts long, n_ids long")
     .write.parquet(f"{folder}/shards"))


def store_shards(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each shard, with ``start``: the number of ids in all shards before it."""
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return spark.read.parquet(f"{folder}/shards").withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


def read_tokens(keys: DataFrame, folder: str, key: str = "doc_id", payload: bool = True) -> DataFrame:
    """``key, start, n_tokens, ids_crc32`` and the ids as ``token_ids`` for the keys of a table.

    ``start`` counts the ids of all texts before this one in the store. The checksum covers the ids as
    unsigned 32-bit little-endian integers. Every distinct key is looked up once, in the shard whose
    key range holds it; unknown keys give no row. Without ``payload`` the ids stay in the tasks.
    """
    spark = keys.sparkSession
    shards = [row.asDict() for row in store_shards(spark, folder).orderBy("first_key").collect()]  # a row for each pair of files
    firsts = np.array([shard["first_key"] for shard in shards], np.int64)
    shared = spark.sparkContext.broadcast((shards, firsts))

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            where = np.searchsorted(shared.value[1], batch.column(0).to_numpy(), "right") - 1
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(where.astype(np.int32))], ["key", "shard"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_folder(folder)
        current, index = -1, None
        for batch in batches:
            wanted, places = batch.column("key").to_numpy(), batch.column("shard").to_numpy()
            for number in np.unique(places[places >= 0]).tolist():
                shard = shared.value[0][number]
                if number != current:
                    with files.open_input_file(f"{root}/{shard['name']}.idx") as file:
                        index = ShardIndex(dict(np.load(io.BytesIO(file.read()))))
                    current = number
                asked = wanted[places == number]
                which, text = index.find(asked)
                starts, ends = index.parts["offsets"][text], index.parts["offsets"][text + 1]
                with files.open_input_file(f"{root}/{shard['name']}.ids") as file:
                    own = [ids.astype("<u4") for ids in read_slices(file, starts, ends, shard["kind"])]
                columns = {"key": pa.array(asked[which]), "start": pa.array(starts + shard["start"]),
                           "n_tokens": pa.array(ends - starts), "ids_crc32": pa.array([zlib.crc32(x) for x in own], pa.int64())}
                if payload:
                    columns["token_ids"] = pa.array([x.astype(np.int32) for x in own], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    schema = "key long, start long, n_tokens long, ids_crc32 long" + ", token_ids array<int>" * payload
    place: Column = F.coalesce(F.col(key).cast("long"), F.lit(NO_KEY))
    found = (keys.select(place.alias("key")).distinct().mapInArrow(locate, "key long, shard int")
             .repartition(max(1, len(shards)), "shard").sortWithinPartitions("shard", "key").mapInArrow(read, schema))
    return found.withColumn("key", F.nullif("key", F.lit(NO_KEY))).withColumnRenamed("key", key)
