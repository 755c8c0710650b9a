"""Ordered work of one hot key spreads over tasks, and joins up again without a seam."""

from __future__ import annotations

import datetime as dt

from compare import normalize_rows
from pyspark.sql import Window
from pyspark.sql import functions as F
from trendstream.operators.sequencing import in_pieces, nth_previous, running_max, unbroken_runs


def hot_rows(spark):
    """30,000 rows within one second; every third one has the same key."""
    at = F.timestamp_micros(F.lit(1_700_000_000_000_000) + F.col("id") * 7 % 1_000_000)
    key = F.when(F.col("id") % 3 == 0, "hot").when(F.col("id") % 97 > 0, (F.col("id") % 500).cast("string"))
    return spark.range(30_000).select("id", key.alias("key"), at.alias("ts"), (F.col("id") * 31 % 1009).alias("n")).checkpoint()


def test_a_hot_key_in_one_second_spreads(spark):
    pieces = in_pieces(hot_rows(spark), ["key"], [F.col("ts"), F.col("id")], 12)
    sizes = [r["count"] for r in pieces.where("key = 'hot'").groupBy("_piece").count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= 5000


def test_pieces_join_without_a_seam(spark):
    rows = hot_rows(spark)
    order = Window.partitionBy("key").orderBy("ts", "id")
    want = rows.withColumn("third", F.lag("n", 2).over(order)).withColumn("top", F.max("n").over(order.rowsBetween(Window.unboundedPreceding, -1)))
    got = nth_previous(rows, ["key"], ["ts", "id"], "n", 2, "third")
    got = running_max(in_pieces(got, ["key"], [F.col("ts"), F.col("id")]), ["key"], F.col("n"), "top", with_current=False)
    assert normalize_rows(got.select(*want.columns).collect()) == normalize_rows(want.collect())


def test_runs_end_at_gaps(spark):
    ticks = [("a", t) for t in (1, 2, 3, 7, 8, 20)] + [("b", t) for t in (3, 4)] + [(None, 5)]
    runs = unbroken_runs(spark.createDataFrame(ticks, "word string, tick long"), ["word"], "tick")
    spans = runs.groupBy("word", "run").agg(F.min("tick"), F.max("tick")).drop("run")
    assert sorted(map(tuple, spans.collect()), key=repr) == sorted([("a", 1, 3), ("a", 7, 8), ("a", 20, 20), ("b", 3, 4), (None, 5, 5)], key=repr)
