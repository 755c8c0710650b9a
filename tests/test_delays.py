"""Rows exactly at the allowed delay count on every stream; changes within a millisecond keep their order."""

from __future__ import annotations

import datetime as dt

from trendstream.session import run_folder
from trendstream.sources.feed import deletion_audit, status_text
from trendstream.sources.tables import  read_stream_folder
from trendstream.streaming.runner import run_to_end

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def play(spark, table, schema, batches, start):
    """Run ``start(source, output, checkpoint)`` over one file per batch and return the output folder."""
    source, out, checkpoint = (run_folder(spark, name) for name in ("source", "out", "checkpoint"))
    for rows in batches:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(source)
        started = start(read_stream_folder(spark, source, table, 1), out, checkpoint)
        for query in started if isinstance(started, list) else [started]:
            run_to_end(query)
    return out


def test_repeated_names_and_long_ids_in_the_feed(spark):
    big = 2**53 + 1
    # Made-up feed lines: ids that only differ in their last digit, and objects that repeat a name.
    values = [
        f'{{"delete":{{"status":{{"id":{big}}}}}}}',
        f'{{"delete":{{"status":{{"id":{big + 1}}}}}}}',
        f'{{"text":"a","id":{big + 2},"id":{big}}}',
        '{"text":"b","id":3,"user":{"id":1,"id":2}}',
        '{"delete":{"status":{"id":3}},"text":"a status after all","id":4}',
    ]
    rows = [(i, NOON + dt.timedelta(seconds=i), value) for i, value in enumerate(values)]
    lines = spark.createDataFrame(rows, "line_id long, received_at timestamp, value string")
    assert sorted(r.line_id for r in status_text(lines).collect()) == [2, 3, 4]
    assert {r.status_id: r.relayed for r in deletion_audit(lines).collect()} == {big: True, big + 1: False}
