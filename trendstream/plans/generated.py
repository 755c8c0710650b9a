"""Load sources bound to the tables whose ids they stand in for.

Each source replaces the content of an existing table's rows with seeded
values (a stand-in word per word event, a sentence per feed line), so a load
test has exactly the table's size and key set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.sources.generators import (
    DEFAULT_SEED,
    FIXED_WORDS,
    SENTENCES,
    VOCABULARY_SIZE,
    WORD_LENGTH,
    fixed_words,
    random_sentences,
    random_vocabulary,
    random_words,
)
from trendstream.sources.tables import read_table


def _vocabulary_size(events: DataFrame, size: int) -> F.Column:
    """``min(size, distinct event ids)`` as a scalar subquery."""
    return F.least(F.lit(size), events.select(F.count_distinct("event_id")).scalar())


def fixed_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """A word of the four-word list per distinct word event id."""
    return fixed_words(read_table(spark, folder, "word_events"), "event_id")


def random_vocabulary_query(spark: SparkSession, folder: str) -> DataFrame:
    """The seeded vocabulary sized for the word stream: ``word_id, word``."""
    events = read_table(spark, folder, "word_events")
    n = _vocabulary_size(events, VOCABULARY_SIZE)
    return random_vocabulary(spark, n, VOCABULARY_SIZE, WORD_LENGTH, DEFAULT_SEED)


def random_words_query(spark: SparkSession, folder: str) -> DataFrame:
    """A vocabulary word per distinct word event id: ``id, word_id, word``."""
    events = read_table(spark, folder, "word_events")
    n = _vocabulary_size(events, VOCABULARY_SIZE)
    return random_words(events, "event_id", n, WORD_LENGTH, DEFAULT_SEED)


def random_sentences_query(spark: SparkSession, folder: str) -> DataFrame:
    """A sentence per distinct feed line id: ``id, sentence``."""
    return random_sentences(read_table(spark, folder, "feed_lines"), "line_id")


_PICK = "CAST(('0x' || substr(md5('31:' || CAST({key} AS VARCHAR)), 1, 8)) AS BIGINT) % {m}"

# Reference SQL (DuckDB) reproducing the seeded draws over the word_events and feed_lines views.
FIXED_WORDS_SQL = f"""
SELECT id, {list(FIXED_WORDS)}[{_PICK.format(key='id', m=4)} + 1] AS word
FROM (SELECT DISTINCT event_id AS id FROM word_events)
"""

RANDOM_SENTENCES_SQL = f"""
SELECT id, {list(SENTENCES)}[{_PICK.format(key='id', m=5)} + 1] AS sentence
FROM (SELECT DISTINCT line_id AS id FROM feed_lines)
"""

_WORD = (
    "list_aggregate(list_transform(range(0, 20), lambda p: "
    "substr('0123456789abcdefghijklmnopqrstuvwxyz', "
    "CAST(('0x' || substr(sha256('31:w' || CAST({wid} AS VARCHAR) || ':0') "
    "|| sha256('31:w' || CAST({wid} AS VARCHAR) || ':1'), p * 4 + 1, 4)) AS INTEGER) % 36 + 1, 1)), "
    "'string_agg', '')"
)

RANDOM_VOCABULARY_SQL = f"""
WITH n AS (SELECT least(131072, count(DISTINCT event_id)) AS n FROM word_events)
SELECT word_id, {_WORD.format(wid='word_id')} AS word
FROM (SELECT unnest(range(0, (SELECT n FROM n))) AS word_id)
"""

RANDOM_WORDS_SQL = f"""
WITH n AS (SELECT least(131072, count(DISTINCT event_id)) AS n FROM word_events),
d AS (SELECT id, {_PICK.format(key='id', m='(SELECT n FROM n)')} AS word_id
      FROM (SELECT DISTINCT event_id AS id FROM word_events))
SELECT id, word_id, {_WORD.format(wid='word_id')} AS word FROM d
"""
