"""Landing the status feed: a table of typed statuses, with notices and broken lines set aside.

Run it as a job::

    python -m trendstream.plans.feed_landing NAME local --input DIR --output OUT

``OUT/statuses`` holds one row per status id, ``OUT/notices`` the control
notices with their kind, ``OUT/quarantine`` the lines that are neither.  The
tables may hold the rows of earlier runs: a run over the same lines changes
nothing, and a run over new ones adds to them.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.plans.common import run_job
from trendstream.sources.feed import classify_lines, record_fields
from trendstream.sources.keyed_tables import KeyedTable
from trendstream.sources.tables import read_table

STATUSES = "status_id long, created_at timestamp, user_id long, screen_name string, lang string, text string, line_id long"


def status_table(spark: SparkSession, output: str) -> KeyedTable:
    return KeyedTable(spark, f"{output}/statuses", STATUSES, ["status_id"])


def land_lines(lines: DataFrame, output: str, version: int | None = None) -> None:
    """Merge a run's or a batch's lines into the three tables under ``output``.

    A status id keeps the row of its smallest line_id.  Each line is parsed once.
    """
    spark = lines.sparkSession
    parsed = classify_lines(lines.select("line_id", "received_at", "value")).persist()
    try:
        set_aside = F.col("notice_kind").isNotNull()
        first = parsed.where("typed").select(*record_fields())
        status_table(spark, output).merge(first, [-F.col("line_id")], version=version)
        notices = parsed.where(set_aside).select("line_id", "received_at", F.col("notice_kind").alias("kind"))
        KeyedTable(spark, f"{output}/notices", "line_id long, received_at timestamp, kind string", ["line_id"]).merge(notices, version=version)
        broken = parsed.where(~F.col("typed") & ~set_aside)
        KeyedTable(spark, f"{output}/quarantine", "line_id long, received_at timestamp, value string", ["line_id"]).merge(broken, version=version)
    finally:
        parsed.unpersist()


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        land_lines(read_table(spark, args.input, "feed_lines"), args.output)

    run_job(argv, "Land the status feed as typed tables", body)


if __name__ == "__main__":
    main(sys.argv[1:])
