"""Words, word codes and shingles of whole texts, vectorized inside tasks.

A word is a run of bytes other than space and the controls 0x09 to 0x0D.  Texts
are handled as UTF-8 bytes, so ``lower()`` changes A-Z alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

_ODD = np.uint64(0x9E3779B97F4A7C15)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_SHIFT = np.uint64(32)


def texts_of(column: pa.Array) -> list[bytes]:
    """The column's texts as UTF-8 bytes; a null text is an empty one."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, rows: int) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of at most ``rows`` rows, to bound what a task holds at once."""
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def word_codes(words: list[bytes]) -> np.ndarray:
    """A 64-bit code for each word, the same in every process."""
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(codes: np.ndarray) -> np.ndarray:
    """Scramble 64-bit codes so that every bit of a code depends on all its bits."""
    codes = (codes ^ (codes >> _SHIFT)) * _MIX
    codes = (codes ^ (codes >> _SHIFT)) * _MIX
    return codes ^ (codes >> _SHIFT)


def shingle_codes(codes: np.ndarray, size: int) -> np.ndarray:
    """Codes of all runs of ``size`` words in order; of the whole text if it is shorter."""
    size = min(size, len(codes))
    if not size:
        return codes[:0]
    count = len(codes) - size + 1
    out = np.full(count, size, np.uint64)
    for i in range(size):
        out = (out + codes[i : i + count]) * _ODD
        out ^= out >> _SHIFT
    return mixed(out)


def distinct(codes: np.ndarray) -> np.ndarray:
    """The distinct codes, sorted."""
    codes = np.sort(codes)
    return codes[np.concatenate([[True], codes[1:] != codes[:-1]])[: len(codes)]]


def listed(codes: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which codes are in ``known``, a sorted list that may be far longer than ``codes``."""
    if not len(known):
        return np.zeros(len(codes), bool)
    return known[np.minimum(np.searchsorted(known, codes), len(known) - 1)] == codes


def split_by(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Each distinct key and the places where it stands, in order."""
    if not len(keys):
        return
    order = np.argsort(keys, kind="stable")
    found, starts = np.unique(keys[order], return_index=True)
    yield from zip(found.tolist(), np.split(order, starts[1:]))
