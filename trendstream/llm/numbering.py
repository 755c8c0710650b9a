"""Gapless numbering of rows within groups without gathering a group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 100_000


def number_rows(df: DataFrame, groups: list[str], bucket_of: Column, order: list[Column], name: str, rows: int) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each group of ``groups``.

    ``bucket_of`` gives each row a non-negative whole number that decides its
    place first and ``order`` second.  Rows are numbered inside buckets; the
    buckets' offsets come from one small table of counts.  ``rows`` is the
    row count of ``df`` (it sets the number of buckets).  ``df`` is read
    twice, so it should be stored or cheap.  Full ties are numbered in any order.
    """
    buckets = max(1, -(-rows // ROWS_PER_BUCKET))
    placed = df.withColumn("_bucket", F.pmod(bucket_of, F.lit(buckets)).cast("int"))
    counts = placed.groupBy(*groups, "_bucket").agg(F.count(F.lit(1)).alias("_count"))
    before = Window.partitionBy(*groups).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*groups, "_bucket", F.coalesce(F.sum("_count").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    numbered = placed.withColumn("_row", F.row_number().over(within) - 1)
    return (
        numbered.join(offsets, [*groups, "_bucket"])
        .withColumn(name, F.col("_offset") + F.col("_row"))
        .drop("_bucket", "_offset", "_row")
    )
