"""Declared schemas of the input tables and readers that apply them.

Tables are Parquet files named ``<table>.parquet`` in one folder.  Reading
with a declared schema means no inference pass over the data and a stable
contract with upstream writers; Catalyst still prunes columns and pushes
filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

WORD_EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("source", T.StringType()),
        T.StructField("source_task", T.IntegerType()),
        T.StructField("source_seq", T.LongType()),
        T.StructField("event_ts", T.TimestampType()),
        T.StructField("ingest_ts", T.TimestampType()),
        T.StructField("word", T.StringType()),
    ]
)

FEED_LINES = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("value", T.StringType()),
    ]
)

COUNT_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("counter_task", T.IntegerType()),
        T.StructField("window_end", T.TimestampType()),
        T.StructField("obj", T.StringType()),
        T.StructField("count", T.LongType()),
        T.StructField("actual_window_seconds", T.IntegerType()),
        T.StructField("seq", T.LongType()),
    ]
)

RANKING_ENTRY = T.StructType(
    [T.StructField("obj", T.StringType()), T.StructField("count", T.LongType())]
)

PARTIAL_RANKINGS = T.StructType(
    [
        T.StructField("ranking_id", T.LongType()),
        T.StructField("ranker_task", T.IntegerType()),
        T.StructField("emitted_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
        T.StructField("rankings", T.ArrayType(RANKING_ENTRY)),
    ]
)

KV_CHANGES = T.StructType(
    [
        T.StructField("change_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("op", T.StringType()),
        T.StructField("value", T.StringType()),
        T.StructField("ts", T.TimestampType()),
    ]
)

STATE_PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("at_ts", T.TimestampType()),
    ]
)

COUNT_PROBES = T.StructType(
    [
        T.StructField("probe_id", T.LongType()),
        T.StructField("word", T.StringType()),
        T.StructField("at_ts", T.TimestampType()),
    ]
)

TICKS = T.StructType(
    [
        T.StructField("tick_id", T.LongType()),
        T.StructField("component", T.StringType()),
        T.StructField("tick_ts", T.TimestampType()),
    ]
)

# The shared events table stores wall-clock UTC times without a zone.
EVENTS = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("ts", T.TimestampNTZType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("props", T.StringType()),
    ]
)

DOCUMENTS = T.StructType(
    [
        T.StructField("doc_id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("source", T.StringType()),
        T.StructField("n_chars", T.LongType()),
    ]
)

SCHEMAS: dict[str, T.StructType] = {
    "word_events": WORD_EVENTS,
    "feed_lines": FEED_LINES,
    "count_updates": COUNT_UPDATES,
    "partial_rankings": PARTIAL_RANKINGS,
    "kv_changes": KV_CHANGES,
    "state_probes": STATE_PROBES,
    "count_probes": COUNT_PROBES,
    "ticks": TICKS,
    "events": EVENTS,
    "documents": DOCUMENTS,
}


def table_path(folder: str, table: str) -> str:
    """Path of ``table`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{table}.parquet"


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` from ``folder`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))


def read_stream_table(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``table`` from ``folder`` as a stream of its Parquet files, in file order.

    The table may be one file or a folder of part files.  New files landed in that
    folder, or beside it under the same name pattern, are picked up as the stream
    advances.
    """
    reader = spark.readStream.format("parquet").schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(f"{folder.rstrip('/')}/{table}*.parquet")


def read_stream_folder(
    spark: SparkSession, folder: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read every Parquet file landed in ``folder`` as a stream with ``table``'s schema."""
    reader = spark.readStream.format("parquet").schema(SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(folder)
