"""Status-feed jobs: relay, print, typed ingest, word counts and trending words.

The feed arrives as raw lines, one JSON document each (see
:mod:`trendstream.sources.feed`).  Replayed lines (copies under one line_id)
count once; notices and broken lines are set aside, never fatal; a deletion
notice retracts nothing.

Run the relay as a job::

    python -m trendstream.plans.feeds NAME local --input DIR --output OUT

It prints every status text to ``OUT/printed`` (text files), forwards the
statuses to ``OUT/statuses`` and reports the number of broken lines.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import tokens
from trendstream.operators.counting import running_count
from trendstream.operators.ranking import top_n_per_group
from trendstream.operators.windows import sliding_count
from trendstream.sources.feed import (
    BROKEN,
    classify_lines,
    deletion_audit,
    distinct_lines,
    status_records,
    status_text,
    status_texts_with_time,
)
from trendstream.plans.common import run_job
from trendstream.sources.sinks import tee
from trendstream.sources.tables import read_table


def feed_relay_query(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses of the feed as the relay forwards them: ``line_id, received_at, text``."""
    return status_text(read_table(spark, folder, "feed_lines"))


def feed_print_query(spark: SparkSession, folder: str) -> DataFrame:
    """The printed texts, one row per status (a multiset: equal texts repeat)."""
    return feed_relay_query(spark, folder).select("text")


def statuses(lines: DataFrame) -> DataFrame:
    """One typed row per status id, taken from the smallest line_id carrying it."""
    records = status_records(distinct_lines(lines))
    fields = ["created_at", "user_id", "screen_name", "lang", "text", "line_id"]
    first = records.groupBy("status_id").agg(
        F.min_by(F.struct(*[F.col(f) for f in fields]), F.col("line_id")).alias("_r")
    )
    return first.select("status_id", *[F.col(f"_r.{f}").alias(f) for f in fields])


def notices(lines: DataFrame) -> DataFrame:
    """Control notices: ``line_id, received_at, kind``."""
    c = classify_lines(distinct_lines(lines))
    return c.where(F.col("notice_kind").isNotNull()).select(
        "line_id", "received_at", F.col("notice_kind").alias("kind")
    )


def quarantined(lines: DataFrame) -> DataFrame:
    """Lines that are neither typed statuses nor notices: ``line_id, received_at, value``."""
    c = classify_lines(distinct_lines(lines))
    return c.where(~F.col("typed") & F.col("notice_kind").isNull()).select("line_id", "received_at", "value")


def status_ingest_query(spark: SparkSession, folder: str) -> DataFrame:
    return statuses(read_table(spark, folder, "feed_lines"))


def feed_notices_query(spark: SparkSession, folder: str) -> DataFrame:
    """Control notices of the feed with their kind: ``line_id, received_at, kind``."""
    return notices(read_table(spark, folder, "feed_lines"))


def feed_quarantine_query(spark: SparkSession, folder: str) -> DataFrame:
    """Lines that are neither typed statuses nor notices: ``line_id, received_at, value``."""
    return quarantined(read_table(spark, folder, "feed_lines"))


def deletion_audit_query(spark: SparkSession, folder: str) -> DataFrame:
    """Statuses the feed asked to delete, and whether they had been relayed."""
    return deletion_audit(read_table(spark, folder, "feed_lines"))


def status_words(lines: DataFrame) -> DataFrame:
    """Every token occurrence of every status text: ``line_id, word``."""
    s = status_text(lines)
    return s.select("line_id", F.explode(tokens(F.col("text"))).alias("word"))


def feed_word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all status texts: ``word, count``."""
    return running_count(status_words(read_table(spark, folder, "feed_lines")), "word")


def feed_trending_words(lines: DataFrame, n: int = 5) -> DataFrame:
    """Top ``n`` tokens per 9 s window sliding by 3 s of status time (``created_at``)."""
    timed = status_texts_with_time(lines)
    occurrences = timed.select("created_at", F.explode(tokens(F.col("text"))).alias("word"))
    counts = sliding_count(occurrences, "word", "created_at", 9, 3)
    return top_n_per_group(counts, ["window_end"], "word", "count", n).select(
        "window_end", "rank", "word", "count"
    )


def feed_trending_words_query(spark: SparkSession, folder: str) -> DataFrame:
    return feed_trending_words(read_table(spark, folder, "feed_lines"))


_LINES = "d AS (SELECT DISTINCT line_id, received_at, value FROM feed_lines)"
_IS_STATUS = "json_valid(value) AND json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'"
_SEP = "'[ \t\r\n]+'"

# Reference SQL (DuckDB) for each job, over the feed_lines view.
FEED_RELAY_SQL = f"""
WITH {_LINES}
SELECT line_id, received_at, value->>'$.text' AS text FROM d WHERE {_IS_STATUS}
"""

FEED_PRINT_SQL = f"""
WITH {_LINES}
SELECT value->>'$.text' AS text FROM d WHERE {_IS_STATUS}
"""

STATUS_INGEST_SQL = f"""
WITH {_LINES}, s AS (
  SELECT line_id, value FROM d
  WHERE {_IS_STATUS} AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT')
)
SELECT CAST(value->>'$.id' AS BIGINT) AS status_id,
       TRY_CAST(value->>'$.created_at' AS TIMESTAMPTZ) AS created_at,
       TRY_CAST(value->>'$.user.id' AS BIGINT) AS user_id,
       value->>'$.user.screen_name' AS screen_name,
       value->>'$.lang' AS lang,
       value->>'$.text' AS text,
       line_id
FROM s QUALIFY row_number() OVER (PARTITION BY CAST(value->>'$.id' AS BIGINT) ORDER BY line_id) = 1
"""

_TYPED = f"({_IS_STATUS} AND json_type(value, '$.id') IN ('BIGINT', 'UBIGINT'))"
_KIND = """CASE WHEN json_extract(value, '$.delete') IS NOT NULL THEN 'delete'
            WHEN json_extract(value, '$.limit') IS NOT NULL THEN 'limit'
            WHEN json_extract(value, '$.scrub_geo') IS NOT NULL THEN 'scrub_geo'
            WHEN json_extract(value, '$.warning') IS NOT NULL THEN 'warning' END"""
_NOTICE = f"""(json_valid(value) AND json_type(value) = 'OBJECT'
  AND NOT coalesce({_TYPED}, false) AND {_KIND} IS NOT NULL)"""

FEED_NOTICES_SQL = f"""
WITH {_LINES}
SELECT line_id, received_at, {_KIND} AS kind FROM d WHERE {_NOTICE}
"""

FEED_QUARANTINE_SQL = f"""
WITH {_LINES}
SELECT line_id, received_at, value FROM d
WHERE NOT coalesce(CASE WHEN json_valid(value) THEN {_TYPED} OR {_NOTICE} END, false)
"""

DELETION_AUDIT_SQL = f"""
WITH {_LINES}, v AS (SELECT received_at, CASE WHEN json_valid(value) THEN value END AS value FROM d), asked AS (
  SELECT CAST(value->>'$.delete.status.id' AS BIGINT) AS status_id, min(received_at) AS requested_at
  FROM v WHERE json_type(value, '$.delete.status.id') IN ('BIGINT', 'UBIGINT') AND NOT coalesce({_TYPED}, false) GROUP BY 1
), relayed AS (
  SELECT CAST(value->>'$.id' AS BIGINT) AS status_id, min(received_at) AS relayed_at FROM v WHERE {_TYPED} GROUP BY 1
)
SELECT status_id, requested_at, relayed_at IS NOT NULL AS relayed, relayed_at FROM asked LEFT JOIN relayed USING (status_id)
"""

_TOKENS = f"""t AS (
  SELECT line_id, value->>'$.created_at' AS created_at,
         unnest(list_filter(regexp_split_to_array(value->>'$.text', {_SEP}), lambda x: x <> '')) AS word
  FROM d WHERE {_IS_STATUS}
)"""

FEED_WORD_COUNT_SQL = f"""
WITH {_LINES}, {_TOKENS}
SELECT word, count(*) AS count FROM t GROUP BY word
"""

FEED_TRENDING_WORDS_SQL = f"""
WITH {_LINES}, {_TOKENS}, p AS (
  SELECT word, epoch_us(TRY_CAST(created_at AS TIMESTAMPTZ)) // 3000000 AS slot, count(*) AS c
  FROM t WHERE TRY_CAST(created_at AS TIMESTAMPTZ) IS NOT NULL GROUP BY ALL
), w AS (SELECT word, slot + o AS tick, sum(c) AS cnt FROM p, range(3) r(o) GROUP BY ALL)
SELECT make_timestamp((tick + 1) * 3000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY tick ORDER BY cnt DESC, word) AS BIGINT) AS rank,
       word, CAST(cnt AS BIGINT) AS count
FROM w QUALIFY rank <= 5
"""


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        lines = read_table(spark, args.input, "feed_lines")
        broken = Observation("feed_lines")
        classified = classify_lines(distinct_lines(lines)).observe(
            broken, F.count(F.when(F.col("kind") == BROKEN, 1)).alias("broken_lines")
        )
        classified.write.format("noop").mode("overwrite").save()
        print(f"broken lines skipped: {broken.get['broken_lines']}")
        relayed = status_text(lines).select("text", "line_id", "received_at")
        tee(relayed, f"{args.output}/printed", f"{args.output}/statuses")

    run_job(argv, "Relay the text of every status in the feed", body)


if __name__ == "__main__":
    main(sys.argv[1:])
