"""Landing the raw word stream as a clean, replay-free table.

Valid rows (non-null word and event time) are written once per event_id to a
table partitioned by event hour; invalid rows go to a quarantine table with a
reason.  Each run appends only the event_ids the tables do not hold yet, so a
rerun or a resumed run after a stop adds nothing twice and loses nothing.

Run it as a job::

    python -m trendstream.plans.ingest NAME local --input DIR --output OUT
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.plans.common import run_job
from trendstream.sources.tables import WORD_EVENTS, read_table

COLUMNS = [f.name for f in WORD_EVENTS.fields]


def quarantine_reason() -> F.Column:
    """Why a word event cannot be landed, naming the null column(s)."""
    return (
        F.when(F.col("word").isNull() & F.col("event_ts").isNull(), F.lit("null word and event_ts"))
        .when(F.col("word").isNull(), F.lit("null word"))
        .when(F.col("event_ts").isNull(), F.lit("null event_ts"))
    )


def split_word_events(events: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(landed, quarantined): distinct rows by event_id, quarantined ones with ``reason``."""
    distinct = events.select(*COLUMNS).distinct().withColumn("reason", quarantine_reason())
    landed = distinct.where(F.col("reason").isNull()).drop("reason")
    quarantined = distinct.where(F.col("reason").isNotNull())
    return landed, quarantined


def word_events_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    return split_word_events(read_table(spark, folder, "word_events"))[0]


def word_events_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    return split_word_events(read_table(spark, folder, "word_events"))[1]


def _append_new(spark: SparkSession, rows: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> None:
    """Append the rows whose event_id the table at ``path`` does not hold yet (all rows if it is new)."""
    try:
        landed_ids = spark.read.parquet(path).select("event_id")
    except AnalysisException:
        landed_ids = None
    fresh = rows if landed_ids is None else rows.join(landed_ids, "event_id", "left_anti")
    w = fresh.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def land(spark: SparkSession, events: DataFrame, output: str) -> None:
    """Append landed rows by event hour and quarantined rows, each event_id at most once.

    A rerun, or a run resumed after a stop, appends only the event_ids not yet
    landed, so it neither loses nor duplicates rows and removes nothing.
    """
    landed, quarantined = split_word_events(events)
    hour = F.date_format(F.col("event_ts"), "yyyy-MM-dd-HH")
    _append_new(spark, landed.withColumn("event_hour", hour), f"{output}/word_events", ("event_hour",))
    _append_new(spark, quarantined, f"{output}/quarantine")


# Reference SQL (DuckDB) over the word_events view.
WORD_EVENTS_INGEST_SQL = """
SELECT DISTINCT event_id, source, source_task, source_seq, event_ts, ingest_ts, word
FROM word_events WHERE word IS NOT NULL AND event_ts IS NOT NULL
"""


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        land(spark, read_table(spark, args.input, "word_events"), args.output)

    run_job(argv, "Land the word stream as a clean table partitioned by event hour", body)


if __name__ == "__main__":
    main(sys.argv[1:])

WORD_EVENTS_QUARANTINE_SQL = """
SELECT DISTINCT event_id, source, source_task, source_seq, event_ts, ingest_ts, word,
       CASE WHEN word IS NULL AND event_ts IS NULL THEN 'null word and event_ts'
            WHEN word IS NULL THEN 'null word' ELSE 'null event_ts' END AS reason
FROM word_events WHERE word IS NULL OR event_ts IS NULL
"""
