"""Counting jobs over the word stream: running, tumbling, sliding and rolling counts.

Every job drops replays first (copies under one ``event_id``) and compares
words exactly - case, white space and Unicode form matter, ``''`` is a word
and a null word is a key of its own.  Windowed jobs skip rows without an
event time and use the epoch-aligned slot grid.

Run the word count as a job::

    python -m trendstream.plans.word_counts NAME local --input DIR --output OUT
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.operators.counting import (
    retire_slots,
    running_count,
    slot_count_lookup,
    slot_counts,
    slot_totals,
)
from trendstream.operators.windows import nth_last_age, rolling_count, sliding_count
from trendstream.plans.common import counted_words, run_job, write_table
from trendstream.sources.tables import read_table

SLIDE_SECONDS = 3
WINDOW_SECONDS = 9
# When the slot counter retires old slots in the retire_slots job.
RETIRE_CUT = dt.datetime(2025, 3, 3, 14, 30, tzinfo=dt.timezone.utc)


def word_count(events: DataFrame) -> DataFrame:
    """Running count per word over the whole stream: ``word, count``."""
    return running_count(counted_words(events, time_col=None), "word")


def word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    return word_count(read_table(spark, folder, "word_events"))


def sliding_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per word over 9 s windows every 3 s: ``window_end, word, count``."""
    words = counted_words(read_table(spark, folder, "word_events"))
    return sliding_count(words, "word", "event_ts", WINDOW_SECONDS, SLIDE_SECONDS)


def sliding_count_with_expiry_query(spark: SparkSession, folder: str) -> DataFrame:
    """Sliding counts plus exactly one zero row when a word leaves the window."""
    words = counted_words(read_table(spark, folder, "word_events"))
    return sliding_count(words, "word", "event_ts", WINDOW_SECONDS, SLIDE_SECONDS, with_expiry=True)


def rolling_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """The rolling counter with its defaults: 300 s windows sliding by 60 s."""
    words = counted_words(read_table(spark, folder, "word_events"))
    return rolling_count(words, "word", "event_ts", 300, 60)


def slot_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per word and 3 s slot: ``word, slot_start, count``."""
    words = counted_words(read_table(spark, folder, "word_events"))
    return slot_counts(words, "word", "event_ts", SLIDE_SECONDS)


def slot_count_lookup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each probe's word count in the 3 s slot holding its time, or 0."""
    slots = slot_counts_query(spark, folder)
    probes = read_table(spark, folder, "count_probes")
    found = slot_count_lookup(probes, slots, "word", "at_ts", SLIDE_SECONDS)
    return found.select("probe_id", "word", "slot_start", "count")


def slot_totals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each word's slot counts summed over all slots: ``word, total``."""
    return slot_totals(slot_counts_query(spark, folder), "word")


def retire_slots_query(spark: SparkSession, folder: str) -> DataFrame:
    """Slots before 14:30 zeroed, words with a zero total dropped: ``word, total``."""
    return retire_slots(slot_counts_query(spark, folder), "word", F.lit(RETIRE_CUT))


def nth_last_age_query(spark: SparkSession, folder: str) -> DataFrame:
    """At each word occurrence, seconds since the oldest of that word's last 3."""
    words = counted_words(read_table(spark, folder, "word_events"))
    aged = nth_last_age(words, "word", "event_ts", "event_id", n=3)
    return aged.select("event_id", "word", "age_seconds")


_EV = """ev AS (
  SELECT DISTINCT event_id, word, event_ts FROM word_events WHERE event_ts IS NOT NULL
)"""

# Reference SQL (DuckDB) for each job, over the word_events and count_probes views.
WORD_COUNT_SQL = """
WITH ev AS (SELECT DISTINCT event_id, word FROM word_events)
SELECT word, count(*) AS count FROM ev GROUP BY word
"""

SLIDING_COUNT_SQL = f"""
WITH {_EV}, panes AS (
  SELECT word, epoch_us(event_ts) // 3000000 AS slot, count(*) AS c FROM ev GROUP BY ALL
)
SELECT make_timestamp((slot + o + 1) * 3000000) AS window_end, word, CAST(sum(c) AS BIGINT) AS count
FROM panes, range(3) r(o) GROUP BY slot + o, word
"""

SLIDING_COUNT_WITH_EXPIRY_SQL = f"""
WITH {_EV}, panes AS (
  SELECT word, epoch_us(event_ts) // 3000000 AS slot, count(*) AS c FROM ev GROUP BY ALL
)
SELECT make_timestamp((slot + o + 1) * 3000000) AS window_end, word,
       CAST(sum(CASE WHEN o < 3 THEN c ELSE 0 END) AS BIGINT) AS count
FROM panes, range(4) r(o) GROUP BY slot + o, word
"""

ROLLING_COUNT_SQL = f"""
WITH {_EV}, panes AS (
  SELECT word, epoch_us(event_ts) // 60000000 AS slot, count(*) AS c FROM ev GROUP BY ALL
), st AS (SELECT min(slot) AS s0 FROM panes)
SELECT make_timestamp((slot + o + 1) * 60000000) AS window_end, word,
       CAST(sum(CASE WHEN o < 5 THEN c ELSE 0 END) AS BIGINT) AS count,
       CAST(least((slot + o + 1 - any_value(s0)) * 60, 300) AS INTEGER) AS actual_window_seconds
FROM panes, range(6) r(o), st GROUP BY slot + o, word
"""

SLOT_COUNTS_SQL = f"""
WITH {_EV}
SELECT word, make_timestamp((epoch_us(event_ts) // 3000000) * 3000000) AS slot_start, count(*) AS count
FROM ev GROUP BY ALL
"""

SLOT_COUNT_LOOKUP_SQL = f"""
WITH {_EV}, slots AS (
  SELECT word, epoch_us(event_ts) // 3000000 AS slot, count(*) AS c FROM ev GROUP BY ALL
)
SELECT p.probe_id, p.word, make_timestamp((epoch_us(p.at_ts) // 3000000) * 3000000) AS slot_start,
       CAST(coalesce(s.c, 0) AS BIGINT) AS count
FROM count_probes p LEFT JOIN slots s
  ON p.word IS NOT DISTINCT FROM s.word AND epoch_us(p.at_ts) // 3000000 = s.slot
"""

SLOT_TOTALS_SQL = f"""
WITH {_EV}
SELECT word, count(*) AS total FROM ev GROUP BY word
"""

RETIRE_SLOTS_SQL = f"""
WITH {_EV}
SELECT word, count(*) AS total FROM ev
WHERE event_ts >= TIMESTAMPTZ '2025-03-03 14:30:00+00' GROUP BY word
"""

NTH_LAST_AGE_SQL = f"""
WITH {_EV}, st AS (SELECT min(event_ts) AS s FROM ev)
SELECT event_id, word,
  CAST(floor((epoch_us(event_ts) // 1000 - epoch_us(coalesce(
    lag(event_ts, 2) OVER (PARTITION BY word ORDER BY event_ts, event_id), (SELECT s FROM st))) // 1000) / 1000)
    AS INTEGER)
  AS age_seconds
FROM ev
"""


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        write_table(word_count(read_table(spark, args.input, "word_events")), f"{args.output}/counts")

    run_job(argv, "Running count of each word over the whole word stream", body)


if __name__ == "__main__":
    main(sys.argv[1:])
