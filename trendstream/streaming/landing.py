"""Landing streams: the word stream and the status feed written to clean tables.

Replays are dropped within a watermark on arrival time.  Each job keeps a
checkpoint, so a stopped job resumes without loss or duplicates: the file
sink commits through its own log, and ``foreachBatch`` writers through the
batch commit log of :mod:`trendstream.streaming.runner`.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trendstream.functions.text import append_suffix
from trendstream.plans.feed_landing import land_lines, status_table
from trendstream.plans.ingest import COLUMNS, quarantine_reason
from trendstream.sources.feed import BROKEN, STATUS, classify_lines
from trendstream.streaming.runner import Trigger, read_batches, start_append, start_batches, with_watermark, write_batch


def stream_word_events_ingest(
    events: DataFrame, output: str, checkpoint: str, trigger: Trigger | None = None, delay: str = "30 minutes"
) -> list[StreamingQuery]:
    """Valid word events appended once per event_id, partitioned by event hour; the rest quarantined.

    Two queries over the same source, each with its own checkpoint: the
    landed table (file sink, partitioned by ``event_hour``) and the quarantine.
    """
    rows = with_watermark(events.select(*COLUMNS), "ingest_ts", delay).dropDuplicatesWithinWatermark(["event_id"])
    tagged = rows.withColumn("reason", quarantine_reason())
    landed = tagged.where(F.col("reason").isNull()).drop("reason").withColumn(
        "event_hour", F.date_format("event_ts", "yyyy-MM-dd-HH")
    )
    quarantined = tagged.where(F.col("reason").isNotNull())
    return [
        start_append(landed, f"{output}/word_events", f"{checkpoint}/word_events", trigger, ("event_hour",), "ingest"),
        start_append(quarantined, f"{output}/quarantine", f"{checkpoint}/quarantine", trigger, name="quarantine"),
    ]


def _relay_batches(output: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        c = classify_lines(batch).persist()
        try:
            texts = c.where(F.col("kind") == STATUS).select(
                "line_id", "received_at", F.try_variant_get("doc", "$.text", "string").alias("text")
            )
            write_batch(texts, f"{output}/statuses", batch_id)
            write_batch(texts.select("text"), f"{output}/printed", batch_id, fmt="text")
            broken = c.where(F.col("kind") == BROKEN).count()
            counted = batch.sparkSession.createDataFrame([(broken,)], "broken_lines long")
            write_batch(counted, f"{output}/metrics", batch_id)
        finally:
            c.unpersist()

    return handle


def stream_feed_relay(
    lines: DataFrame, output: str, checkpoint: str, trigger: Trigger | None = None, delay: str = "10 minutes"
) -> StreamingQuery:
    """Keep, print and forward each status text; broken lines counted per batch.

    Writes ``statuses`` (the forwarded rows), ``printed`` (one text per line)
    and ``metrics`` (broken lines per batch) under ``output``.
    """
    rows = with_watermark(lines, "received_at", delay).dropDuplicatesWithinWatermark(["line_id"])
    return start_batches(rows, _relay_batches(output), checkpoint, "append", trigger, "feed_relay")


def relayed_statuses(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/statuses").drop("batch_id")


def stream_status_ingest(lines: DataFrame, output: str, checkpoint: str, trigger: Trigger | None = None) -> StreamingQuery:
    """Typed statuses upserted by id with each batch, notices and broken lines set aside.

    The tables hold a line once however often and late it comes, so the stream
    keeps no state of its own.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        land_lines(batch, output, batch_id)

    return start_batches(lines, handle, checkpoint, "append", trigger, "status_ingest")


def current_statuses(spark: SparkSession, output: str) -> DataFrame:
    """One row per status id: the record from the smallest line_id carrying it."""
    return status_table(spark, output).read()


def stream_multi_source_suffix(
    sources: list[DataFrame], output: str, checkpoint: str, trigger: Trigger | None = None, every: int = 100_000
) -> StreamingQuery:
    """Merge several word streams, suffix each word once and count what the sink consumes.

    Each batch writes its rows and its row count; a progress line is printed
    whenever the running total passes a multiple of ``every``.
    """
    merged = reduce(DataFrame.unionByName, [s.select("event_id", "source", "word", "ingest_ts") for s in sources])
    out = merged.withColumn("word", append_suffix("word"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        write_batch(batch.select("event_id", "source", "word"), f"{output}/rows", batch_id)
        n = batch.count()
        batch.unpersist()
        spark = batch.sparkSession
        write_batch(spark.createDataFrame([(n,)], "rows long"), f"{output}/consumed", batch_id)
        consumed = read_batches(spark, f"{output}/consumed")
        before = consumed.where(F.col("batch_id") < batch_id).agg(F.sum("rows")).first()[0] or 0
        for mark in range(((before // every) + 1) * every, before + n + 1, every):
            print(f"sink consumed {mark} rows")

    return start_batches(out, handle, checkpoint, "append", trigger, "multi_source_suffix")


def consumed_total(spark: SparkSession, output: str) -> int:
    """Rows the counting sink has consumed over all batches."""
    return read_batches(spark, f"{output}/consumed").agg(F.sum("rows")).first()[0] or 0
