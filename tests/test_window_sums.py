"""Window sums follow each key from change to change, across blocks of time."""

from __future__ import annotations

from collections import Counter

import pytest

from trendstream.operators.windows import BLOCK_WINDOWS, window_sums

N = 3
EDGE = BLOCK_WINDOWS * N
PANES = [(word, slot, 1 + slot % 4) for word, step in (("a", 1), ("b", 5), (None, 7)) for slot in range(-20, 2 * EDGE + 9, step)]
PANES += [("edge", EDGE - back, 2) for back in (1, 2, 3, 9)]


@pytest.mark.parametrize("with_expiry", [True, False])
def test_sums_match_adding_each_pane_to_its_windows(spark, with_expiry):
    expected = Counter()
    for word, slot, count in PANES:
        for offset in range(N + with_expiry):
            expected[slot + offset, word] += count if offset < N else 0
    panes = spark.createDataFrame(PANES, "word string, slot long, count long")
    rows = window_sums(panes, "word", N, with_expiry).collect()
    assert len(rows) == len(expected)
    assert {(r.tick, r.word): r["count"] for r in rows} == dict(expected)


def test_windows_are_not_collected_in_a_hash_table(spark, capsys):
    """A table of all windows would hold ``n`` entries for each pane in every task."""
    window_sums(spark.createDataFrame(PANES, "word string, slot long, count long"), "word", N, True).explain()
    assert "Aggregate" not in capsys.readouterr().out
