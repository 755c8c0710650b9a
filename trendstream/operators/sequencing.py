"""Ordered per-key operations that stay parallel when one key holds much of the data.

A window ``partitionBy(key).orderBy(time)`` sends every row of a key to one
task.  When one key may hold a third of all rows, that task holds a third of
the data.  The operators here split each key's rows over many tasks and
stitch the pieces together through small per-piece summaries:

* :func:`in_pieces` - cut each key's ordered rows into pieces, one per task.
* :func:`number_rows` - row numbers: number rows within each piece, then add
  the key's row counts of earlier pieces.
* :func:`running_max` - the largest value up to each row: within the piece, or
  the largest of the key's earlier pieces.  A struct that begins with the
  order columns makes it the latest value instead.
* :func:`nth_previous` - the value ``k`` rows back: look back within the
  piece, and for its first ``k`` rows take the tail of the previous pieces
  (each holds a row, so the last ``k`` pieces hold enough).
* :func:`unbroken_runs` - rows that follow each other without a gap on a grid.

The summaries have one row per key and piece, so their windows are never as
long as a key's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    renamed = right
    for k in keys:
        renamed = renamed.withColumnRenamed(k, f"_r_{k}")
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(renamed[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, how).drop(*[f"_r_{k}" for k in keys])


def in_pieces(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[Column], partitions: int | None = None
) -> DataFrame:
    """``df`` with ``_piece`` and ``_pos``: which run of rows each one lies in, and its place there.

    Rows are range-partitioned on ``(partition_by, order_by)`` and sorted
    within each task, so a key holding a third of the rows, even within one
    second, spreads over a third of the tasks.  Neither number decreases along
    the order.  Partition keys sort nulls first.
    """
    keys = [F.col(c).asc_nulls_first() for c in partition_by]
    # Without an explicit width adaptive execution may coalesce small ranges.
    spread = df.repartitionByRange(partitions, *keys, *order_by) if partitions else df.repartitionByRange(*keys, *order_by)
    return (
        spread.sortWithinPartitions(*keys, *order_by)
        .withColumn("_piece", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
        # Stored: a second range partitioning would draw other bounds, and its
        # pieces would not fit their summaries.
        .checkpoint()
    )


def number_rows(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column],
    name: str = "row_number",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: 1, 2, ... within each partition in ``order_by`` order.

    ``order_by`` should make rows unique (rows that tie are numbered in an
    arbitrary order).  Partition keys match null-safely; nulls sort first.
    """
    ranged = in_pieces(df, partition_by, order_by, partitions)
    per_piece = ranged.groupBy("_piece", *partition_by).agg(
        F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    earlier = Window.partitionBy(*partition_by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_piece.select(
        "_piece", *partition_by, "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset")
    )
    joined = _null_safe_join(ranged, offsets, ["_piece", *partition_by])
    number = F.col("_offset") + (F.col("_pos") - F.col("_first")) + F.lit(1)
    return joined.withColumn(name, number.cast("long")).drop("_piece", "_pos", "_first", "_offset")


def running_max(
    pieces: DataFrame, partition_by: Sequence[str], value: Column, name: str, with_current: bool = True
) -> DataFrame:
    """Add ``name``: the largest ``value`` of the partition's rows up to each one, nulls left out.

    ``pieces`` comes from :func:`in_pieces` with the same ``partition_by``.
    ``with_current=False`` looks only at the rows before each one.
    """
    df = pieces.withColumn("_value", value)
    order = Window.partitionBy("_piece", *partition_by).orderBy("_pos")
    local = F.max("_value").over(order.rowsBetween(Window.unboundedPreceding, 0 if with_current else -1))
    earlier = Window.partitionBy(*partition_by).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    summaries = (
        df.groupBy("_piece", *partition_by)
        .agg(F.max("_value").alias("_top"))
        .select("_piece", *partition_by, F.max("_top").over(earlier).alias("_carry"))
    )
    joined = _null_safe_join(df.withColumn("_local", local), summaries, ["_piece", *partition_by])
    return joined.withColumn(name, F.greatest("_local", "_carry")).drop("_value", "_local", "_carry")


def unbroken_runs(df: DataFrame, partition_by: Sequence[str], tick: str, name: str = "run") -> DataFrame:
    """Add ``name``, equal for rows of a partition whose ``tick`` goes up by 1 from one to the next.

    ``tick`` is a whole number, distinct within the partition.  Along an
    unbroken run it grows as fast as the row number, so their difference stays.
    """
    numbered = number_rows(df, partition_by, [F.col(tick)], "_number")
    return numbered.withColumn(name, F.col(tick) - F.col("_number")).drop("_number")


def nth_previous(
    df: DataFrame, partition_by: Sequence[str], order_by: Sequence[str], value: str, k: int, name: str
) -> DataFrame:
    """Add ``name``: ``value`` of the row ``k`` rows earlier in the partition, else null.

    ``k = 0`` is the row itself.
    """
    if k < 0:
        raise ValueError("k must be at least 0")
    if k == 0:
        return df.withColumn(name, F.col(value))
    order_cols = [F.col(c) for c in order_by]
    b = in_pieces(df, partition_by, order_cols).drop("_pos")
    local_w = Window.partitionBy(*partition_by, "_piece").orderBy(*order_cols)
    b = (
        b.withColumn("_i", F.row_number().over(local_w))
        .withColumn("_local", F.lag(F.col(value), k).over(local_w))
        .withColumn("_size", F.count(F.lit(1)).over(Window.partitionBy(*partition_by, "_piece")))
    )
    # The last k rows of each piece, as an array ordered like the partition.
    entry = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order_by)], F.col(value).alias("_v"))
    tails = (
        b.where(F.col("_i") > F.col("_size") - k)
        .groupBy(*partition_by, "_piece")
        .agg(F.sort_array(F.collect_list(entry)).alias("_tail"))
    )
    prev_w = Window.partitionBy(*partition_by).orderBy(F.col("_piece").asc_nulls_first()).rowsBetween(-k, -1)
    carried = tails.select(
        *partition_by,
        "_piece",
        F.sort_array(F.flatten(F.collect_list("_tail").over(prev_w))).alias("_before"),
    ).select(
        *partition_by,
        "_piece",
        F.transform(
            F.slice("_before", F.greatest(F.size("_before") - F.lit(k) + 1, F.lit(1)), k),
            lambda e: e["_v"],
        ).alias("_carry"),
    )
    joined = _null_safe_join(b, carried, [*partition_by, "_piece"], "left")
    # Row i (1-based, i <= k) needs the (k - i + 1)-th value from the end of _carry.
    carry_size = F.coalesce(F.size("_carry"), F.lit(0))
    idx = carry_size - (F.lit(k) - F.col("_i")) - F.lit(1)
    from_carry = F.when(idx >= 0, F.get(F.col("_carry"), idx.cast("int")))
    result = F.when(F.col("_i") > k, F.col("_local")).otherwise(from_carry)
    return joined.withColumn(name, result).drop("_piece", "_i", "_local", "_size", "_carry")
