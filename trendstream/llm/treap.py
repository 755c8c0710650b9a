"""A compressed quadtree over a grid of impacts, searched for the columns with the largest sums.

The grid's filled cells are halved in both directions again and again.  A node
stands for a square with at least one filled cell.  It keeps which of its four
quarters are filled, where their nodes begin, and the largest impact inside.
Empty squares take no room.
"""

from __future__ import annotations

import numpy as np

# So many ranges of columns are opened at once, the most promising first.
RANGES_PER_STEP = 256
_QUARTERS = np.arange(16)[:, None] >> np.arange(4) & 1
# How many filled quarters come before each quarter, for each set of filled quarters.
_BEFORE = np.cumsum(_QUARTERS, axis=1) - _QUARTERS


def spread(numbers: np.ndarray) -> np.ndarray:
    """The bits of 32-bit numbers, with a zero bit above each."""
    x = numbers.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << np.uint64(shift)) & np.uint64(mask)
    return x


class Treap:
    """Impacts (positive whole numbers) at distinct cells of a grid."""

    def __init__(self, rows: np.ndarray, columns: np.ndarray, impacts: np.ndarray) -> None:
        self.height = int(max(rows.max(initial=0), columns.max(initial=0))).bit_length()
        codes = spread(rows) << np.uint64(1) | spread(columns)
        order = np.argsort(codes)
        codes, top = codes[order], impacts[order]
        filled, first = np.zeros(len(codes), np.uint8), np.zeros(len(codes), np.int64)
        levels = [(filled, first, top)]
        for _ in range(self.height):
            quarter = np.left_shift(1, (codes & np.uint64(3)).astype(np.uint8), dtype=np.uint8)
            codes = codes >> np.uint64(2)
            first = np.flatnonzero(np.append(True, codes[1:] != codes[:-1])[: len(codes)])
            filled = np.bitwise_or.reduceat(quarter, first) if len(first) else quarter
            top = np.maximum.reduceat(top, first) if len(first) else top
            codes = codes[first]
            levels.append((filled, first, top))
        levels.reverse()
        # All levels in one row of nodes, the root first.
        starts = np.cumsum([len(level[0]) for level in levels])
        self.filled = np.concatenate([level[0] for level in levels])
        self.first = np.concatenate([level[1] + start for level, start in zip(levels, starts)])
        self.top = np.concatenate([level[2] for level in levels])

    def best_columns(self, rows: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The columns with the ``count`` largest sums over ``rows``, and these sums.

        Sums below ``least`` are left out.  Columns that tie with the last one
        are all there.  A range of columns holds one node for each row whose
        path is still filled; their largest impacts add up to a bound on every
        sum in the range.  A range whose bound is too low is never opened.
        """
        columns, sums = np.zeros(0, np.int64), np.zeros(0, np.int64)
        rows = rows[rows < 1 << self.height]
        if not len(self.top) or not len(rows):
            return columns, sums
        level, column, bound = np.zeros(1, np.int64), np.zeros(1, np.int64), self.top[:1] * len(rows)
        owner, node, row = np.zeros(len(rows), np.int64), np.zeros(len(rows), np.int64), rows
        while True:
            done = (level == self.height) & (bound >= least)
            if done.any():
                columns, sums = np.append(columns, column[done]), np.append(sums, bound[done])
                if len(sums) > count:
                    least = max(least, int(np.partition(sums, -count)[-count]))
                    columns, sums = columns[sums >= least], sums[sums >= least]
            open_ranges = (level < self.height) & (bound >= least)
            if not open_ranges.any():
                return columns, sums
            now = open_ranges
            if open_ranges.sum() > RANGES_PER_STEP:
                now = np.zeros(len(bound), bool)
                now[np.argpartition(np.where(open_ranges, -bound, 0), RANGES_PER_STEP)[:RANGES_PER_STEP]] = True
            later = open_ranges & ~now

            # Both halves of each range opened now: rows follow their own half, if it is filled.
            mine = now[owner]
            o, n, r = owner[mine], node[mine], row[mine]
            quarter = (r >> (self.height - 1 - level[o]) & 1) * 2
            filled, first = self.filled[n], self.first[n]
            halves = []
            for half in (0, 1):
                there = filled >> (quarter + half) & 1 == 1
                halves.append((2 * o[there] + half, first[there] + _BEFORE[filled[there], quarter[there] + half], r[there]))
            new_owner, new_node, new_row = (np.concatenate(parts) for parts in zip(*halves))
            new_bound = np.zeros(2 * len(bound), np.int64)
            np.add.at(new_bound, new_owner, self.top[new_node])
            kept = new_bound >= least
            stay = later[owner]
            number = np.append(np.cumsum(later) - 1, later.sum() + np.cumsum(kept) - 1)
            mine = kept[new_owner]
            owner = np.append(number[owner[stay]], number[len(bound) + new_owner[mine]])
            node, row = np.append(node[stay], new_node[mine]), np.append(row[stay], new_row[mine])
            opened = np.flatnonzero(kept)
            level = np.append(level[later], level[opened // 2] + 1)
            column = np.append(column[later], 2 * column[opened // 2] + opened % 2)
            bound = np.append(bound[later], new_bound[kept])
