"""Rankings: bounded, ordered lists of keys by count.

Ordering is always ``count DESC, key ASC`` (binary, i.e. code-point order), so
ties have one answer whatever the partitioning.  Per-group top-N uses
``row_number`` over a window partitioned by the group; Catalyst plans it with
a partial ``WindowGroupLimit`` before the shuffle, so each task ships at most
``N`` rows per group however hot the group is.  A global top-N uses
``orderBy().limit()``, which Spark runs as a distributed partial top-N.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def check_top_n(n: int) -> int:
    """Ranking sizes must be at least 1."""
    if not isinstance(n, int) or n < 1:
        raise ValueError(f"ranking size must be a positive integer, got {n!r}")
    return n


def rank_order(count: str, key: str) -> list[Column]:
    """The ranking order: count descending, then key ascending."""
    return [F.col(count).desc(), F.col(key).asc()]


def top_n_per_group(
    df: DataFrame, groups: Sequence[str], key: str, count: str = "count", n: int = 5
) -> DataFrame:
    """Keep ranks 1..n of each group, adding ``rank BIGINT``.  Zero counts are kept."""
    check_top_n(n)
    if not groups:
        return top_n(df, key, count, n)
    w = Window.partitionBy(*groups).orderBy(*rank_order(count, key))
    return (
        df.withColumn("rank", F.row_number().over(w).cast("long"))
        .where(F.col("rank") <= n)
    )


def top_n(df: DataFrame, key: str, count: str = "count", n: int = 10) -> DataFrame:
    """Global ranks 1..n, adding ``rank BIGINT``.

    The limit runs as a partial top-n in every task; numbering the at most
    ``n`` survivors afterwards is cheap.
    """
    check_top_n(n)
    order = rank_order(count, key)
    best = df.orderBy(*order).limit(n)
    return best.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("long"))


def rejection_reason(key: str = "obj", count: str = "count") -> Column:
    """Why a row cannot be ranked: 'null key' (checked first) or 'negative count'."""
    return (
        F.when(F.col(key).isNull(), F.lit("null key"))
        .when(F.col(count) < 0, F.lit("negative count"))
        .otherwise(F.lit(None).cast("string"))
    )


def split_rankable(
    df: DataFrame, key: str = "obj", count: str = "count"
) -> tuple[DataFrame, DataFrame]:
    """Split rows into (valid, rejected with ``reason``); together they are the input."""
    reason = rejection_reason(key, count)
    tagged = df.withColumn("reason", reason)
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    rejected = tagged.where(F.col("reason").isNotNull())
    return valid, rejected


def require_rankable(df: DataFrame, key: str = "obj", count: str = "count") -> DataFrame:
    """Fail the job on a null key or negative count, keeping the check on the used columns."""
    checked_key = F.when(
        F.col(key).isNull(), F.raise_error(F.lit("ranked row has a null key"))
    ).otherwise(F.col(key))
    checked_count = F.when(
        F.col(count) < 0,
        F.raise_error(F.concat(F.lit("ranked row has a negative count: "), F.col(count).cast("string"))),
    ).otherwise(F.col(count))
    return df.withColumn(key, checked_key).withColumn(count, checked_count)


def prune_zero_counts(rankings: Column) -> Column:
    """Drop entries with count 0 from an array of (obj, count, ...) structs, keeping order."""
    return F.filter(rankings, lambda e: (e["count"] != 0) | e["count"].isNull())


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: str | Sequence[str], payload: Sequence[str]
) -> DataFrame:
    """One row per key: the payload of the row with the largest ``order`` (replace, never sum).

    ``max_by`` is partially aggregated in every task before the shuffle, so a
    hot key costs one row per task, not one per update.
    """
    order_cols = [order] if isinstance(order, str) else list(order)
    order_expr = F.struct(*[F.col(c) for c in order_cols]) if len(order_cols) > 1 else F.col(order_cols[0])
    carried = F.struct(*[F.col(c) for c in list(payload) + order_cols])
    return (
        df.groupBy(*keys)
        .agg(F.max_by(carried, order_expr).alias("_latest"))
        .select(*keys, *[F.col(f"_latest.{c}").alias(c) for c in list(payload) + order_cols])
    )


def pack_ranking(
    ranked: DataFrame, groups: Sequence[str], fields: Sequence[str], name: str = "rankings"
) -> DataFrame:
    """Collect each group's ranked rows into one ordered array with its ``size``.

    Groups hold at most N rows after ranking, so the collected lists are small.
    """
    entry = F.struct(F.col("rank"), *[F.col(f) for f in fields])
    packed = ranked.groupBy(*groups).agg(F.sort_array(F.collect_list(entry)).alias("_sorted"))
    return packed.select(
        *groups,
        F.transform("_sorted", lambda e: F.struct(*[e[f].alias(f) for f in fields])).alias(name),
        F.size("_sorted").alias("size"),
    )
