"""Rows that arrive late, tie or carry extra columns are neither lost nor counted twice."""

from __future__ import annotations

import uuid
from pyspark.sql import Window
from pyspark.sql import functions as F

from trendstream.functions.timeops import floor_div
from trendstream.operators.sequencing import number_rows
from trendstream.operators.sketches import heavy_hitters
from trendstream.plans.feeds import quarantined
from trendstream.plans.word_counts import word_count_query
from trendstream.sources.feed import status_text


def test_row_numbers_keep_all_rows_without_exchange_reuse(spark):
    rows = spark.range(40_000).select("id", (F.col("id") % 3).alias("key"), F.expr("uuid()").alias("payload"))
    rows = rows.checkpoint()
    want = rows.withColumn("n", F.row_number().over(Window.partitionBy("key").orderBy("id")).cast("long"))
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        for partitions in (None, 1, 13):
            got = number_rows(rows, ["key"], [F.col("id")], "n", partitions)
            assert got.select(*want.columns).exceptAll(want).isEmpty() and got.count() == 40_000
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")


def test_tied_keys_stay_in_the_sketch(spark):
    words = spark.range(20_000).select(F.concat(F.lit("w"), F.col("id")).alias("word"))
    assert heavy_hitters(words, "word", 10, 0.001).count() == 10


def test_a_feed_line_with_more_than_one_document_is_broken(spark):
    # Made-up feed lines: one good status, and statuses with something after them.
    status = '{"text":"a","id":2}'
    after = ["", " \n", " trailing", status, f",{status}", "]", ",0] x", "}"]
    lines = spark.createDataFrame([(i, None, status + x) for i, x in enumerate(after)], "line_id long, received_at timestamp, value string")
    assert sorted(r.line_id for r in status_text(lines).collect()) == [0, 1]
    assert sorted(r.line_id for r in quarantined(lines).collect()) == [2, 3, 4, 5, 6, 7]


def test_slots_are_exact_far_from_the_epoch(spark):
    far = 2**62 + 1
    row = spark.range(1).select(floor_div(F.lit(far), 3).alias("late"), floor_div(F.lit(-far), 3).alias("early")).first()
    assert (row.late, row.early) == (far // 3, -far // 3)
