"""Approximate heavy hitters with bounded memory: mergeable Misra-Gries summaries.

Each task keeps at most ``k = ceil(1 / eps)`` counters.  Rows are counted one
Arrow batch at a time; every few batches their counts are added to the counters.
When more than ``k`` remain, the ``k`` largest stay, less the ``(k+1)``-th
largest value.  A counter may so fall to zero, but keys that tie don't vanish.  Estimates never exceed the
exact count and fall short by at most ``eps`` times the task's row count.

The summaries of all tasks are summed with an ordinary aggregation.  Errors
add up to at most ``eps * T``, so a word whose count beats the ``N``-th largest
by more than ``2 * eps * T`` is always ranked in the top ``N``.  The shuffle
carries at most ``k`` rows per task, whatever the key space.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from trendstream.operators.ranking import top_n, top_n_per_group

# Counts of batches are added to the counters once there are so many.
ROWS_WAITING = 100_000


def counters_for(eps: float) -> int:
    if not 0 < eps < 1:
        raise ValueError(f"error bound must lie in (0, 1), got {eps}")
    return math.ceil(1 / eps)


def _added(parts: list[pa.Table], names: list[str]) -> pa.Table:
    """The counts of all ``parts``, summed by the columns ``names``."""
    return pa.concat_tables(parts).group_by(names).aggregate([("count", "sum")]).rename_columns([*names, "count"])


def _shrink(counts: pa.Table, names: list[str], k: int) -> pa.Table:
    """At most ``k`` counters for each group (all of ``names`` but the last), less the ``(k+1)``-th largest."""
    if len(counts) <= k:
        return counts
    group = np.zeros(len(counts), np.int64)
    for name in names[:-1]:
        group = counts.column(name).combine_chunks().dictionary_encode("encode").indices.to_numpy(zero_copy_only=False).astype(np.int64)
    count = counts.column("count").to_numpy()
    order = np.lexsort((-count, group))
    starts = np.flatnonzero(np.diff(group[order], prepend=-1))
    sizes = np.diff([*starts, len(order)])
    cuts = np.zeros(len(starts), np.int64)
    cuts[sizes > k] = count[order[starts[sizes > k] + k]]
    kept = np.arange(len(order)) - np.repeat(starts, sizes) < k
    left = (count[order] - np.repeat(cuts, sizes))[kept]
    return counts.take(pa.array(order[kept])).set_column(len(names), "count", pa.array(left, pa.int64()))


def _summaries(names: list[str], k: int, schema: pa.Schema) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    grouped = len(names) > 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, waiting, rows = schema.empty_table(), [], 0

        def merged() -> pa.Table:
            return _shrink(_added([current, *waiting], names), names, k)

        for batch in batches:
            if not batch.num_rows:
                continue
            ones = pa.array(np.ones(batch.num_rows, np.int64))
            counted = _added([pa.table([*batch.columns, ones], schema=schema)], names)
            waiting.append(counted)
            rows += len(counted)
            if rows < max(ROWS_WAITING, 4 * k):
                continue
            current, waiting, rows = merged(), [], 0
            if grouped:
                # Rows arrive sorted by group, so every group but the last is complete.
                groups, last = current.column(names[0]), batch.column(0)[-1]
                open_group = pc.fill_null(pc.equal(groups, last), False) if last.is_valid else pc.is_null(groups)
                yield from current.filter(pc.invert(open_group)).to_batches()
                current = current.filter(open_group)
        yield from merged().to_batches()

    return run


def misra_gries(df: DataFrame, key: str, eps: float, group: str | None = None) -> DataFrame:
    """Per-task summaries ``[group,] key, count`` with at most ``ceil(1/eps)`` rows per task and group.

    With ``group`` the rows are first sorted by it inside each task (no
    shuffle), so one group's counters are finished before the next begins.
    """
    k = counters_for(eps)
    fields = [T.StructField(key, df.schema[key].dataType), T.StructField("count", T.LongType())]
    cols = [key]
    if group is not None:
        fields.insert(0, T.StructField(group, df.schema[group].dataType))
        cols = [group, key]
        df = df.select(*cols).sortWithinPartitions(group)
    else:
        df = df.select(*cols)
    kept = T.StructType(fields)
    return df.mapInArrow(_summaries(cols, k, to_arrow_schema(kept)), kept)


def heavy_hitters(df: DataFrame, key: str, n: int, eps: float) -> DataFrame:
    """Approximate top ``n`` of ``key``: ``rank, key, est_count`` (non-null keys only)."""
    summaries = misra_gries(df.where(F.col(key).isNotNull()), key, eps)
    est = summaries.groupBy(key).agg(F.sum("count").cast("long").alias("est_count"))
    return top_n(est, key, "est_count", n).select("rank", key, "est_count")


def heavy_hitters_per_window(
    df: DataFrame, key: str, slot: str, n_slots: int, n: int, eps: float
) -> DataFrame:
    """Approximate top ``n`` per sliding window of ``n_slots`` slots: ``tick, rank, key, est_count``.

    Summaries are kept per slot and summed over the slots of each window, so
    a window's error is at most ``eps`` times its row count.  Rows of a slot
    are brought together first: spread over many tasks, each would have too few
    to shrink.  Adaptive execution splits a slot that is too large for one task.
    """
    together = df.where(F.col(key).isNotNull()).select(slot, key).hint("rebalance", slot)
    summaries = misra_gries(together, key, eps, group=slot)
    spread = summaries.select(
        key, "count", slot, F.explode(F.sequence(F.lit(0), F.lit(n_slots - 1))).alias("_o")
    ).select(key, "count", (F.col(slot) + F.col("_o")).alias("tick"))
    est = spread.groupBy("tick", key).agg(F.sum("count").cast("long").alias("est_count"))
    return top_n_per_group(est, ["tick"], key, "est_count", n).select("tick", "rank", key, "est_count")


def heavy_hitters_per_group(df: DataFrame, group: str, key: str, n: int, eps: float) -> DataFrame:
    """Approximate top ``n`` of each group and of all groups together: ``group, rank, key, est_count``.

    The overall ranking (``group`` null) merges the groups' stored summaries,
    so the rows are read once.  Errors add up to at most ``eps`` times the rows
    of a group, and overall to ``eps`` times all rows.  Groups aren't null.
    """
    summaries = misra_gries(df.where(F.col(key).isNotNull()), key, eps, group=group)
    merged = summaries.groupBy(group, key).agg(F.sum("count").alias("est_count")).checkpoint()
    overall = merged.groupBy(key).agg(F.sum("est_count").alias("est_count"))
    per_group = top_n_per_group(merged, [group], key, "est_count", n).select(group, "rank", key, "est_count")
    nobody = F.lit(None).cast(df.schema[group].dataType).alias(group)
    return per_group.unionByName(top_n(overall, key, "est_count", n).select(nobody, "rank", key, "est_count"))
