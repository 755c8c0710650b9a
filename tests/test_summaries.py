"""The summaries that one task keeps of its rows: few counters, small errors, no costly step per batch."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from trendstream.operators import sketches


@pytest.mark.parametrize("groups", [[None, "a", "b"], ["a"]])
def test_counters_are_merged_every_few_batches(monkeypatch, groups):
    monkeypatch.setattr(sketches, "ROWS_WAITING", 500)
    merges, shrink = [], sketches._shrink
    monkeypatch.setattr(sketches, "_shrink", lambda *args: merges.append(1) or shrink(*args))
    dice, k, batches = np.random.default_rng(2), 20, 60
    rows = [(group, f"w{w}") for group in groups for w in dice.zipf(1.3, 3000) % 1000]
    schema = pa.schema([("source", pa.string()), ("word", pa.string()), ("count", pa.int64())])
    size = len(rows) // batches
    parts = [rows[i : i + size] for i in range(0, len(rows), size)]
    arrow = (pa.RecordBatch.from_arrays([pa.array(c, pa.string()) for c in zip(*part)], ["source", "word"]) for part in parts)
    found = pa.Table.from_batches(sketches._summaries(["source", "word"], k, schema)(arrow), schema).to_pylist()
    exact, per_group = Counter(rows), Counter(r["source"] for r in found)
    assert set(per_group) == set(groups) and max(per_group.values()) <= k
    estimates = {(r["source"], r["word"]): r["count"] for r in found}
    assert len(estimates) == len(found)
    assert all(0 <= exact[key] - estimates.get(key, 0) <= 3000 / k for key in exact)
    assert len(merges) < batches
