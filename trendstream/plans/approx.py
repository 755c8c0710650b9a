"""Approximate trending words for key spaces too large for exact counting.

Both jobs count the same rows as their exact forms (replays once, null words
skipped, words compared exactly) but keep bounded per-task summaries, so
memory and shuffle size do not grow with the number of distinct words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.timeops import slot_end, slot_of
from trendstream.operators.sketches import heavy_hitters, heavy_hitters_per_group, heavy_hitters_per_window
from trendstream.operators.windows import slots_for
from trendstream.plans.common import counted_words
from trendstream.sources.tables import read_table


def approx_top_words(events: DataFrame, n: int = 10, eps: float = 0.001) -> DataFrame:
    """The ``n`` most frequent words of the whole stream, each within ``eps * T``: ``rank, word, est_count``."""
    words = counted_words(events, time_col=None, skip_null_words=True)
    return heavy_hitters(words, "word", n, eps)


def approx_top_words_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_words(read_table(spark, folder, "word_events"))


def approx_top_words_per_source(events: DataFrame, n: int = 10, eps: float = 0.001) -> DataFrame:
    """The ``n`` most frequent words of each source and, with a null source, of all: ``source, rank, word, est_count``."""
    words = counted_words(events, time_col=None, skip_null_words=True, extra=["source"])
    return heavy_hitters_per_group(words, "source", "word", n, eps)


def approx_top_words_per_source_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_top_words_per_source(read_table(spark, folder, "word_events"))


def approx_rolling_top_words(
    events: DataFrame, length_seconds: int = 9, slide_seconds: int = 3, n: int = 5, eps: float = 0.01
) -> DataFrame:
    """Approximate top ``n`` per sliding window: ``window_end, rank, word, est_count``."""
    slots = slots_for(length_seconds, slide_seconds)
    words = counted_words(events, time_col="event_ts", skip_null_words=True)
    slotted = words.select("word", slot_of(F.col("event_ts"), slide_seconds).alias("slot"))
    ranked = heavy_hitters_per_window(slotted, "word", "slot", slots, n, eps)
    return ranked.select(slot_end(F.col("tick"), slide_seconds).alias("window_end"), "rank", "word", "est_count")


def approx_rolling_top_words_query(spark: SparkSession, folder: str) -> DataFrame:
    return approx_rolling_top_words(read_table(spark, folder, "word_events"))
