"""What became of the trending words: how long they trended, and which words are on the rise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.timeops import slot_end, slot_of
from trendstream.operators.ranking import top_n_per_group
from trendstream.operators.sequencing import unbroken_runs
from trendstream.operators.windows import pane_counts, slots_for
from trendstream.plans.common import counted_words
from trendstream.plans.rolling_top_words import SLIDE_SECONDS, rolling_top_words
from trendstream.sources.tables import read_table


def trending_spells(rankings: DataFrame, slide_seconds: int = SLIDE_SECONDS) -> DataFrame:
    """The unbroken spells of each word in a ranking per window (``window_end, rank, word, count``).

    A spell goes on while each window ends one slide after the one before and
    still ranks the word.  Returns ``word, first_window_end, last_window_end,
    windows, best_rank, peak_count``.
    """
    ticks = rankings.withColumn("tick", slot_of(F.col("window_end"), slide_seconds))
    return (
        unbroken_runs(ticks, ["word"], "tick", "spell")
        .groupBy("word", "spell")
        .agg(
            F.min("window_end").alias("first_window_end"),
            F.max("window_end").alias("last_window_end"),
            F.count(F.lit(1)).alias("windows"),
            F.min("rank").alias("best_rank"),
            F.max("count").alias("peak_count"),
        )
        .drop("spell")
    )


def trending_spells_query(spark: SparkSession, folder: str) -> DataFrame:
    """When each word was among the 5 most frequent of the last 9 s, spell by spell."""
    return trending_spells(rolling_top_words(read_table(spark, folder, "word_events")))


def rising_words(events: DataFrame, length_seconds: int = 300, slide_seconds: int = 60, n: int = 5) -> DataFrame:
    """The ``n`` words of each window whose count grew most against the window before it.

    Words are counted once per slide.  Each of these counts then adds to the
    windows that hold it, and to the later ones that compare with them.
    Returns ``window_end, rank, word, count, previous_count``.
    """
    slots = slots_for(length_seconds, slide_seconds)
    panes = pane_counts(counted_words(events, skip_null_words=True), "word", "event_ts", slide_seconds)
    spread = panes.select("word", "slot", "count", F.explode(F.sequence(F.lit(0), F.lit(2 * slots - 1))).alias("age"))
    sums = spread.groupBy((F.col("slot") + F.col("age")).alias("tick"), "word").agg(
        F.sum(F.when(F.col("age") < slots, F.col("count")).otherwise(0)).alias("count"),
        F.sum(F.when(F.col("age") >= slots, F.col("count")).otherwise(0)).alias("previous_count"),
    )
    rising = sums.withColumn("growth", F.col("count") - F.col("previous_count")).where(F.col("growth") > 0)
    ranked = top_n_per_group(rising, ["tick"], "word", "growth", n)
    return ranked.select(slot_end(F.col("tick"), slide_seconds).alias("window_end"), "rank", "word", "count", "previous_count")


def rising_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every minute, the 5 words that grew most over the last five minutes."""
    return rising_words(read_table(spark, folder, "word_events"))


_PANES = """
WITH ev AS (
  SELECT DISTINCT event_id, word, event_ts FROM word_events WHERE word IS NOT NULL AND event_ts IS NOT NULL
), panes AS (
  SELECT word, epoch_us(event_ts) // {slide} AS slot, count(*) AS c FROM ev GROUP BY 1, 2
)"""

# Reference SQL (DuckDB) over the word_events view.
TRENDING_SPELLS_SQL = f"""{_PANES.format(slide=3000000)}, wins AS (
  SELECT word, slot + o AS tick, sum(c) AS cnt FROM panes, range(3) r(o) GROUP BY 1, 2
), top5 AS (
  SELECT *, row_number() OVER (PARTITION BY tick ORDER BY cnt DESC, word) AS rank FROM wins QUALIFY rank <= 5
), runs AS (
  SELECT *, tick - row_number() OVER (PARTITION BY word ORDER BY tick) AS spell FROM top5
)
SELECT word, make_timestamp((min(tick) + 1) * 3000000) AS first_window_end,
       make_timestamp((max(tick) + 1) * 3000000) AS last_window_end, count(*) AS windows,
       min(rank) AS best_rank, CAST(max(cnt) AS BIGINT) AS peak_count
FROM runs GROUP BY word, spell
"""

RISING_WORDS_SQL = f"""{_PANES.format(slide=60000000)}, sums AS (
  SELECT word, slot + o AS tick, CAST(sum(CASE WHEN o < 5 THEN c ELSE 0 END) AS BIGINT) AS count,
         CAST(sum(CASE WHEN o >= 5 THEN c ELSE 0 END) AS BIGINT) AS previous_count
  FROM panes, range(10) r(o) GROUP BY 1, 2
)
SELECT make_timestamp((tick + 1) * 60000000) AS window_end,
       row_number() OVER (PARTITION BY tick ORDER BY count - previous_count DESC, word) AS rank, word, count, previous_count
FROM sums WHERE count > previous_count QUALIFY rank <= 5
"""
