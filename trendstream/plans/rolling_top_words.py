"""Rolling top words: the trending-now job.

Every 3 s of event time, the 5 most frequent words of the word stream over the
last 9 s.  Plan: drop replays (one shuffle on ``event_id``), count words per
3 s pane, add each pane to the 3 windows holding it, then keep the top 5 per
window with a partial ``WindowGroupLimit`` ahead of the final shuffle.

Run it as a job::

    python -m trendstream.plans.rolling_top_words NAME local --input DIR --output OUT

It writes the rankings table to ``OUT/rankings`` and one printable line per
window to the ``OUT/lines`` table (words are printed exactly as stored, so a
line may hold a newline; a table keeps one row per window).
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import ranking_line
from trendstream.operators.ranking import pack_ranking, top_n_per_group
from trendstream.operators.windows import sliding_count
from trendstream.plans.common import counted_words, run_job, write_table
from trendstream.sources.tables import read_table

WINDOW_SECONDS = 9
SLIDE_SECONDS = 3
TOP_N = 5


def rolling_top_words(
    events: DataFrame,
    time_col: str = "event_ts",
    length_seconds: int = WINDOW_SECONDS,
    slide_seconds: int = SLIDE_SECONDS,
    n: int = TOP_N,
) -> DataFrame:
    """Top ``n`` words per sliding window of ``time_col``.

    Replays count once; rows with a null word or time are skipped; words
    compare exactly.  Returns ``window_end, rank, word, count``.
    """
    words = counted_words(events, time_col=time_col, skip_null_words=True)
    counts = sliding_count(words, "word", time_col, length_seconds, slide_seconds)
    ranked = top_n_per_group(counts, ["window_end"], "word", "count", n)
    return ranked.select("window_end", "rank", "word", "count")


def ranking_lines(rankings: DataFrame) -> DataFrame:
    """One printable line per window: ``<window_end> [[word|count], ...]``."""
    packed = pack_ranking(rankings, ["window_end"], ["word", "count"])
    line = F.concat(
        F.date_format("window_end", "yyyy-MM-dd HH:mm:ss"), F.lit(" "), ranking_line(F.col("rankings"), ["word", "count"])
    )
    return packed.select(line.alias("value"))


def rolling_top_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship over ``folder``'s word_events, on event time."""
    return rolling_top_words(read_table(spark, folder, "word_events"))


def rolling_top_words_arrival_time_query(spark: SparkSession, folder: str) -> DataFrame:
    """The same ranking on arrival time (``ingest_ts``); event_ts is ignored."""
    return rolling_top_words(read_table(spark, folder, "word_events"), time_col="ingest_ts")


# Reference SQL (DuckDB) for the event-time ranking over the word_events view.
ROLLING_TOP_WORDS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, word, event_ts FROM word_events
  WHERE word IS NOT NULL AND event_ts IS NOT NULL
), panes AS (
  SELECT word, epoch_us(event_ts) // 3000000 AS slot, count(*) AS c FROM ev GROUP BY 1, 2
), wins AS (
  SELECT word, slot + o AS tick, sum(c) AS cnt FROM panes, range(3) r(o) GROUP BY 1, 2
)
SELECT make_timestamp((tick + 1) * 3000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY tick ORDER BY cnt DESC, word) AS BIGINT) AS rank,
       word, CAST(cnt AS BIGINT) AS count
FROM wins QUALIFY rank <= 5
"""

# Reference SQL (DuckDB) for the arrival-time ranking.
ROLLING_TOP_WORDS_ARRIVAL_TIME_SQL = ROLLING_TOP_WORDS_SQL.replace("event_ts", "ingest_ts")


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        rankings = rolling_top_words(read_table(spark, args.input, "word_events"), time_col=args.time_column)
        write_table(rankings, f"{args.output}/rankings")
        write_table(ranking_lines(spark.read.parquet(f"{args.output}/rankings")), f"{args.output}/lines")

    def extra(p: argparse.ArgumentParser) -> None:
        p.add_argument("--time-column", default="event_ts", choices=("event_ts", "ingest_ts"))

    run_job(argv, "Rolling top 5 words per 9 s window sliding by 3 s", body, extra)


if __name__ == "__main__":
    main(sys.argv[1:])
