"""Texts of a batch as one flat array of bytes, so that numpy can work on all of them at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
BYTES_AT_ONCE = 4_000_000


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in order, and the edges between texts; a null text is an empty one."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, edges, data = column.buffers()
    edges = np.frombuffer(edges, np.int64)[column.offset : column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[edges[0] : edges[-1]] if data else np.zeros(0, np.uint8)
    return data, edges - edges[0]


def texts_from(data: np.ndarray, edges: np.ndarray) -> pa.Array:
    """The texts that lie between ``edges`` in ``data``, which must be valid UTF-8."""
    buffers = [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(pa.large_string(), len(edges) - 1, buffers).cast(pa.string())


def byte_slices(batch: pa.RecordBatch, column: str) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces whose texts have about BYTES_AT_ONCE bytes; a longer text is a piece of its own."""
    _, edges = flat(batch.column(column))
    starts = np.unique(np.searchsorted(edges[:-1], np.arange(0, edges[-1] + 1, BYTES_AT_ONCE)))
    starts = starts[starts < batch.num_rows].tolist()
    for start, end in zip(starts, [*starts[1:], batch.num_rows]):
        yield batch.slice(start, end - start)
