"""Run a stream job continuously (or once over what is available) from the command line.

    python -m trendstream.streaming.run JOB NAME MODE --input DIR --output OUT --checkpoint CK \\
        [--trigger 3s | --once] [--max-files-per-trigger N]

JOB is one of the names in :data:`JOBS`.  The input folder is watched for
new Parquet files of the job's table (``<table>*.parquet``), read with the
table's declared schema.  Restarting with the same ``--checkpoint`` resumes
where the job stopped.  ``--once`` processes everything available and stops.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trendstream.session import MODES, build_session
from trendstream.sources.tables import read_stream_table
from trendstream.streaming import expiry, landing, state, windows
from trendstream.streaming.runner import run_to_end

# When the rolling counter starts counting, unless --start is given.
DEFAULT_START = "2025-03-03T14:00:00+00:00"

Starter = Callable[..., object]

# Job name -> (input table, starter taking (source, output, checkpoint, trigger, args)).
JOBS: dict[str, tuple[str, Starter]] = {
    "word_count": ("word_events", lambda s, o, c, t, a: state.stream_word_count(s, o, c, t)),
    "rolling_top_words": ("word_events", lambda s, o, c, t, a: windows.stream_rolling_top_words(s, o, c, t)),
    "sliding_count": ("word_events", lambda s, o, c, t, a: windows.stream_sliding_count(s, o, c, t)),
    "slot_counts": ("word_events", lambda s, o, c, t, a: windows.stream_slot_counts(s, o, c, t)),
    "rolling_count": (
        "word_events",
        lambda s, o, c, t, a: windows.stream_rolling_count(s, o, c, dt.datetime.fromisoformat(a.start), t),
    ),
    "tick_top_words": (
        "word_events",
        lambda s, o, c, t, a: state.stream_tick_top_words(s, o, c, t, with_heartbeat=a.heartbeat),
    ),
    "word_events_ingest": ("word_events", lambda s, o, c, t, a: landing.stream_word_events_ingest(s, o, c, t)),
    "latest_counts": ("count_updates", lambda s, o, c, t, a: state.stream_latest_counts(s, o, c, t)),
    "top_n": ("count_updates", lambda s, o, c, t, a: state.stream_top_n(s, o, c, t)),
    "total_rankings": ("count_updates", lambda s, o, c, t, a: windows.stream_total_rankings(s, o, c, t)),
    "ranking_snapshots": (
        "count_updates",
        lambda s, o, c, t, a: state.stream_ranking_snapshots(s, o, c, t, with_heartbeat=a.heartbeat),
    ),
    "merge_rankings": ("partial_rankings", lambda s, o, c, t, a: state.stream_merge_rankings(s, o, c, t)),
    "feed_relay": ("feed_lines", lambda s, o, c, t, a: landing.stream_feed_relay(s, o, c, t)),
    "status_ingest": ("feed_lines", lambda s, o, c, t, a: landing.stream_status_ingest(s, o, c, t)),
    "feed_trending_words": ("feed_lines", lambda s, o, c, t, a: windows.stream_feed_trending_words(s, o, c, t)),
    "ttl_expirations": ("kv_changes", lambda s, o, c, t, a: expiry.stream_ttl_expirations(s, o, c, trigger=t)),
    "ttl_current_state": ("kv_changes", lambda s, o, c, t, a: expiry.stream_ttl_current_state(s, o, c, t)),
    "ttl_size": ("kv_changes", lambda s, o, c, t, a: expiry.stream_ttl_size(s, o, c, trigger=t)),
}


def multi_source(spark, folder: str, output: str, checkpoint: str, trigger, max_files: int | None):
    """The three-source suffix job: each source is its own stream of the word table."""
    sources: list[DataFrame] = [
        read_stream_table(spark, folder, "word_events", max_files).where(F.col("source") == s)
        for s in ("north", "south", "west")
    ]
    return landing.stream_multi_source_suffix(sources, output, checkpoint, trigger)


def main(argv: Sequence[str] | None = None) -> None:
    p = argparse.ArgumentParser(description="Run a trendstream stream job")
    p.add_argument("job", choices=sorted([*JOBS, "multi_source_suffix"]))
    p.add_argument("name", help="job name shown by the cluster")
    p.add_argument("mode", choices=MODES)
    p.add_argument("--input", required=True, help="folder watched for the job's table files")
    p.add_argument("--output", required=True)
    p.add_argument("--checkpoint", required=True, help="shared folder for offsets and state")
    p.add_argument("--trigger", default="3 seconds", help="processing-time trigger interval")
    p.add_argument("--once", action="store_true", help="process what is available now, then stop")
    p.add_argument("--max-files-per-trigger", type=int, default=None)
    p.add_argument("--start", default=DEFAULT_START, help="rolling counter start (ISO-8601)")
    p.add_argument("--heartbeat", action="store_true", help="let processing-time rankers emit on idle triggers")
    args = p.parse_args(argv)
    spark = build_session(args.name, args.mode)
    trigger = {"availableNow": True} if args.once else {"processingTime": args.trigger}
    if args.job == "multi_source_suffix":
        started = multi_source(spark, args.input, args.output, args.checkpoint, trigger, args.max_files_per_trigger)
    else:
        table, start = JOBS[args.job]
        source = read_stream_table(spark, args.input, table, args.max_files_per_trigger)
        started = start(source, args.output, args.checkpoint, trigger, args)
    for q in started if isinstance(started, list) else [started]:
        run_to_end(q)


if __name__ == "__main__":
    main(sys.argv[1:])
