"""String-map jobs: suffix stages, labelled lines and a merged multi-source stream.

Consecutive maps fuse into one projection, so two suffix stages cost what
one does and nothing is shuffled.  A null word stays null (``concat`` is
null-strict); nothing else about the word changes.

Run a job::

    python -m trendstream.plans.exclamation NAME local --input DIR --output OUT [--job suffix_chain]

``suffix_chain`` writes the suffixed words and each stage's log line
(``stage: message``); ``multi_source_suffix`` merges the three sources,
suffixes once, counts what its sink consumes and reports a milestone at
every 100,000th row.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import append_suffix, tag_line
from trendstream.plans.common import run_job, write_lines, write_table
from trendstream.plans.meters import throughput_milestones
from trendstream.sources.sinks import counting_sink
from trendstream.sources.tables import read_table

SUFFIX = "!!!"
SOURCES = ("north", "south", "west")


def union_streams(frames: Sequence[DataFrame]) -> DataFrame:
    """All rows of same-schema inputs, duplicates kept, in no order."""
    if not frames:
        raise ValueError("need at least one input")
    return reduce(DataFrame.unionByName, frames)


def suffix_chain(words: DataFrame, stages: int = 2, suffix: str = SUFFIX) -> DataFrame:
    """Apply ``stages`` suffix stages to ``word``; other columns pass through."""
    out = words
    for _ in range(stages):
        out = out.withColumn("word", append_suffix("word", suffix))
    return out


def suffix_chain_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every word event with ``!!!`` appended twice: ``event_id, word``."""
    return suffix_chain(read_table(spark, folder, "word_events").select("event_id", "word"))


def stage_log(words: DataFrame, stages: int = 2, suffix: str = SUFFIX) -> DataFrame:
    """Each stage's output line ``exclaim<i>: <word>``, one per row and stage."""
    logs = []
    for i in range(1, stages + 1):
        staged = suffix_chain(words, i, suffix)
        logs.append(staged.select(tag_line(F.lit(f"exclaim{i}"), F.col("word")).alias("value")))
    return union_streams(logs)


def tag_lines_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each word event labelled by its source: ``event_id, line`` = ``source: word!!!``."""
    events = read_table(spark, folder, "word_events")
    return events.select("event_id", tag_line(F.col("source"), append_suffix("word")).alias("line"))


def multi_source_suffix(events: DataFrame, sources: Sequence[str] = SOURCES) -> DataFrame:
    """Each source read on its own, merged, then suffixed once: ``event_id, source, word``."""
    parts = [events.where(F.col("source") == s).select("event_id", "source", "word") for s in sources]
    return suffix_chain(union_streams(parts), stages=1)


def multi_source_suffix_query(spark: SparkSession, folder: str) -> DataFrame:
    return multi_source_suffix(read_table(spark, folder, "word_events"))


# Reference SQL (DuckDB) over the word_events view.
SUFFIX_CHAIN_SQL = "SELECT event_id, word || '!!!!!!' AS word FROM word_events"
TAG_LINES_SQL = "SELECT event_id, source || ': ' || word || '!!!' AS line FROM word_events"
MULTI_SOURCE_SUFFIX_SQL = """
SELECT event_id, source, word || '!!!' AS word FROM word_events WHERE source IN ('north', 'south', 'west')
"""


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        events = read_table(spark, args.input, "word_events")
        if args.job == "suffix_chain":
            words = events.select("event_id", "word")
            write_table(suffix_chain(words), f"{args.output}/words")
            write_lines(stage_log(words), f"{args.output}/log")
            return
        write_table(multi_source_suffix(events), f"{args.output}/words")
        consumed = counting_sink(spark.read.parquet(f"{args.output}/words"))
        print(f"sink consumed {consumed} rows")
        consumed_rows = events.where(F.col("source").isin(*SOURCES)).withColumn("sink", F.lit("sink"))
        milestones = throughput_milestones(consumed_rows, "sink", "ingest_ts", "event_id")
        write_table(milestones, f"{args.output}/milestones")

    def extra(p: argparse.ArgumentParser) -> None:
        p.add_argument("--job", choices=("suffix_chain", "multi_source_suffix"), default="suffix_chain")

    run_job(argv, "Suffix stages over the word stream", body, extra)


if __name__ == "__main__":
    main(sys.argv[1:])
