"""Pieces shared by the job modules: word-stream cleaning and the job CLI."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.operators.counting import drop_replays
from trendstream.session import MODES, build_session


def counted_words(
    events: DataFrame,
    time_col: str | None = "event_ts",
    skip_null_words: bool = False,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Word events as counted by the counting jobs.

    Replays (copies under one ``event_id``) are dropped; with ``time_col`` rows
    without a time are skipped; with ``skip_null_words`` so are null words.
    Filters run before the de-duplicating shuffle so they reach the scan.
    """
    cols = ["event_id", "word"] + ([time_col] if time_col else []) + list(extra)
    df = events
    if time_col:
        df = df.where(F.col(time_col).isNotNull())
    if skip_null_words:
        df = df.where(F.col("word").isNotNull())
    return drop_replays(df, "event_id", cols)


def job_parser(description: str) -> argparse.ArgumentParser:
    """Arguments every job takes: a job name, a mode, input and output folders."""
    p = argparse.ArgumentParser(description=description)
    p.add_argument("name", help="job name shown by the cluster")
    p.add_argument("mode", choices=MODES, help="'local' runs on local[*]; 'cluster' takes the master from spark-submit")
    p.add_argument("--input", required=True, help="folder holding the input tables as <table>.parquet")
    p.add_argument("--output", required=True, help="folder for the job's output tables")
    return p


def run_job(
    argv: Sequence[str] | None,
    description: str,
    body: Callable[[SparkSession, argparse.Namespace], None],
    extra_args: Callable[[argparse.ArgumentParser], None] | None = None,
) -> None:
    """Parse the job arguments, build the session and run ``body``."""
    parser = job_parser(description)
    if extra_args:
        extra_args(parser)
    args = parser.parse_args(argv)
    spark = build_session(args.name, args.mode)
    body(spark, args)


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``df`` as a new Parquet table at ``path``; an existing table is an error, never replaced."""
    w = df.write
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a one-column string DataFrame as new text files, one line per row."""
    lines.write.text(path)


def spread_for_cpu(df: DataFrame) -> DataFrame:
    """Spread rows over the cluster's cores before CPU-heavy per-row work, when the input is too narrow.

    A large input already arrives in many splits and is returned unchanged; a
    table stored as one or two row groups would otherwise be tokenized or
    hashed by one task.  The check reads only the planned partition count.
    """
    spark = df.sparkSession
    try:
        cores = spark.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:  # Spark Connect sessions expose neither
        return df
    return df.repartition(cores) if have < cores else df
