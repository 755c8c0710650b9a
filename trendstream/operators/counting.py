"""Running and slotted counts, and the replay filter in front of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trendstream.functions.timeops import slot_of, slot_start


def drop_replays(df: DataFrame, id_col: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep one row per ``id_col``.

    Sources that replay deliver whole-row copies under the same id, so a row
    is a replay exactly when all its columns repeat.  Pruning to ``columns``
    and taking distinct rows makes this a hash aggregate on the kept columns
    (``dropDuplicates`` on the id alone would need a sort-based ``first`` per
    string column) and the shuffle carries only what later steps read.
    """
    if columns is not None:
        keep = [id_col] + [c for c in columns if c != id_col]
        df = df.select(*keep)
    return df.distinct()


def running_count(df: DataFrame, key: str, name: str = "count") -> DataFrame:
    """Rows per key since the start; nothing expires.  A null key counts as a key.

    Spark aggregates partially in every task before the shuffle, so a hot key
    ships one row per task.
    """
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def slot_counts(df: DataFrame, key: str, ts: str | Column, slide_seconds: int) -> DataFrame:
    """Tumbling counts: rows per (key, slot) as ``key, slot_start TIMESTAMP, count``.

    Rows with a null time are skipped.
    """
    t = F.col(ts) if isinstance(ts, str) else ts
    slot = slot_of(t, slide_seconds)
    return (
        df.where(t.isNotNull())
        .groupBy(F.col(key), slot.alias("slot"))
        .agg(F.count(F.lit(1)).alias("count"))
        .select(key, slot_start(F.col("slot"), slide_seconds).alias("slot_start"), "count")
    )


def slot_totals(slots: DataFrame, key: str, count: str = "count", name: str = "total") -> DataFrame:
    """Sum each key's slot counts over all slots (zero totals are kept)."""
    return slots.groupBy(key).agg(F.sum(count).cast("long").alias(name))


def slot_count_lookup(
    probes: DataFrame,
    slots: DataFrame,
    key: str,
    at: str,
    slide_seconds: int,
) -> DataFrame:
    """For each probe (key, time), the count of its key in the slot holding the time, else 0.

    ``slots`` holds ``key, slot_start, count``.  The probe side keeps every row
    (left join); keys match null-safely so a null probe key finds the null-key
    counts.
    """
    p = probes.withColumn("slot_start", slot_start(slot_of(F.col(at), slide_seconds), slide_seconds))
    s = slots.select(F.col(key).alias("_k"), F.col("slot_start").alias("_s"), F.col("count").alias("_c"))
    cond = p[key].eqNullSafe(s["_k"]) & (p["slot_start"] == s["_s"])
    joined = p.join(s, cond, "left")
    return joined.select(*p.columns, F.coalesce(F.col("_c"), F.lit(0)).cast("long").alias("count"))


def retire_slots(
    slots: DataFrame, key: str, cut: Column, drop_zero_totals: bool = True, count: str = "count"
) -> DataFrame:
    """Zero every slot starting before ``cut`` for all keys, then total per key.

    With ``drop_zero_totals`` keys whose total became 0 are dropped, as the slot
    counter does after retiring slots.  Returns ``key, total``.
    """
    zeroed = slots.withColumn(
        count, F.when(F.col("slot_start") < cut, F.lit(0)).otherwise(F.col(count))
    )
    totals = slot_totals(zeroed, key, count)
    return totals.where(F.col("total") > 0) if drop_zero_totals else totals
