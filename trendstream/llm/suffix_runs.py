"""Sorted runs of equally long byte strings: front coding, and merging that never compares known prefixes again."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import numpy as np


def shared_prefixes(rows: np.ndarray) -> np.ndarray:
    """For each row of a sorted byte matrix, how many bytes it shares with the row before (0 for the first)."""
    other = rows[1:] != rows[:-1]
    return np.concatenate([[0], np.where(other.any(1), other.argmax(1), rows.shape[1])]).astype(np.uint8)[: len(rows)]


def front_code(rows: np.ndarray) -> tuple[bytes, bytes]:
    """The shared prefix lengths of sorted rows, and the bytes that follow them."""
    known = shared_prefixes(rows)
    return known.tobytes(), rows[np.arange(rows.shape[1]) >= known[:, None]].tobytes()


def read_run(prefixes: bytes, rest: bytes, width: int, values: Iterable[Any]) -> Iterator[tuple[int, bytes, Any]]:
    """(prefix shared with the string before, string, value) of each entry of a front-coded run."""
    text, at = b"", 0
    for known, value in zip(prefixes, values):
        text = text[:known] + rest[at : at + width - known]
        at += width - known
        yield known, text, value


def prefix_from(a: bytes, b: bytes, known: int) -> int:
    """How long the common prefix of two equally long strings is, given that ``known`` bytes agree."""
    left, right = a[known:], b[known:]
    if left == right:
        return len(a)
    return len(a) - ((int.from_bytes(left) ^ int.from_bytes(right)).bit_length() + 7) // 8


def merge_runs(runs: list[Iterator[tuple[int, bytes, Any]]]) -> Iterator[tuple[int, bytes, Any]]:
    """Merge sorted runs with a loser tree that remembers common prefixes.

    Every waiting entry knows how many bytes it shares with the last string
    given out.  Of two entries the one that shares more comes first, unread;
    only if both share equally many are bytes compared, from there on.
    """
    end = (-1, b"", None)
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    entries = [next(run, end) for run in runs] + [end] * (leaves - len(runs))
    losers = [0] * leaves
    known = [entry[0] for entry in entries]

    def play(one: int, two: int) -> tuple[int, int]:
        """Winner and loser; the loser's known prefix becomes the one it shares with the winner."""
        if known[one] != known[two]:
            return (one, two) if known[one] > known[two] else (two, one)
        if known[one] < 0:
            return one, two
        a, b = entries[one][1], entries[two][1]
        shared = prefix_from(a, b, known[one])
        if shared == len(a) or a[shared] < b[shared]:
            known[two] = shared
            return one, two
        known[one] = shared
        return two, one

    winners = list(range(leaves))
    size = leaves
    while size > 1:
        size //= 2
        next_winners = []
        for i in range(size):
            winner, losers[size + i] = play(winners[2 * i], winners[2 * i + 1])
            next_winners.append(winner)
        winners = next_winners
    best = winners[0]
    while known[best] >= 0:
        yield known[best], entries[best][1], entries[best][2]
        entries[best] = next(runs[best], end)
        known[best] = entries[best][0]
        node = (best + leaves) // 2
        while node:
            best, losers[node] = play(best, losers[node])
            node //= 2
