"""Helpers for operators that work on Arrow record batches inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa

CHUNK_BYTES = 1_000_000


def text_chunks(batch: pa.RecordBatch, column: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts together stay near ``limit`` bytes.

    Numpy scratch arrays are several times as large as the text they describe, so their size is
    bounded by ``limit`` or by the longest single text, whatever the number of rows in the batch.
    """
    sizes = batch.column(column).cast(pa.large_string())
    offsets = memoryview(sizes.buffers()[1]).cast("q")[sizes.offset:sizes.offset + len(batch) + 1] if len(batch) else [0]
    start = 0
    for row in range(1, len(batch) + 1):
        if row == len(batch) or offsets[row + 1] - offsets[start] > limit:
            yield batch.slice(start, row - start)
            start = row


def texts_of(batch: pa.RecordBatch, column: str) -> list[str]:
    """The texts of a batch, a null as the empty text."""
    return [x or "" for x in batch.column(column).to_pylist()]
