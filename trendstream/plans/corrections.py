"""Restating published trending words after late rows have arrived.

A window's ranking is published when the window ends, from the rows that had
arrived by then.  Later runs rank all rows again and replace only what changed.

Run both steps as a job::

    python -m trendstream.plans.corrections NAME local --input DIR --output OUT

The first run publishes ``OUT/rankings`` and corrects it; each later run on a
fuller input corrects it again.  ``OUT/corrections`` keeps the latest change of
each row.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.timeops import slot_end, slot_of
from trendstream.operators.ranking import top_n_per_group
from trendstream.plans.common import counted_words, run_job
from trendstream.plans.rolling_top_words import SLIDE_SECONDS, TOP_N, WINDOW_SECONDS, rolling_top_words
from trendstream.session import run_folder
from trendstream.sources.keyed_tables import KeyedTable
from trendstream.sources.tables import read_table

RANKING = "window_end timestamp, rank long, word string, count long"
KEYS = ["window_end", "rank"]


def published_rankings(events: DataFrame, n: int = TOP_N) -> DataFrame:
    """Top ``n`` words of each window from the rows that arrived before it ended: ``window_end, rank, word, count``.

    Words are counted per slot and by how many slots late they arrived, and a
    count is left out of the windows that ended before its rows came.
    """
    slots = WINDOW_SECONDS // SLIDE_SECONDS
    words = counted_words(events, skip_null_words=True, extra=["ingest_ts"])
    slot = slot_of(F.col("event_ts"), SLIDE_SECONDS)
    late = F.greatest(slot_of(F.col("ingest_ts"), SLIDE_SECONDS) - slot, F.lit(0))
    panes = words.select("word", slot.alias("slot"), late.alias("late")).where(F.col("late") < slots)
    counts = panes.groupBy("word", "slot", "late").agg(F.count(F.lit(1)).alias("n"))
    ticks = counts.select("word", "n", F.explode(F.sequence(F.col("slot") + F.col("late"), F.col("slot") + slots - 1)).alias("tick"))
    sums = ticks.groupBy("tick", "word").agg(F.sum("n").alias("count"))
    ranked = top_n_per_group(sums, ["tick"], "word", "count", n)
    return ranked.select(slot_end(F.col("tick"), SLIDE_SECONDS).alias("window_end"), "rank", "word", "count")


def ranking_table(spark: SparkSession, path: str) -> KeyedTable:
    """The published rankings at ``path``."""
    return KeyedTable(spark, path, RANKING, KEYS)


def corrections(published: DataFrame, corrected: DataFrame) -> DataFrame:
    """The rows of ``corrected`` that differ from ``published``, with the published word and count.

    More rows never shorten a ranking, so each published row has a corrected one.
    """
    before = published.select(*KEYS, F.col("word").alias("published_word"), F.col("count").alias("published_count"))
    same = F.col("word").eqNullSafe(F.col("published_word")) & F.col("count").eqNullSafe(F.col("published_count"))
    return corrected.join(before, KEYS, "left").where(~same)


def correct_rankings(events: DataFrame, table: KeyedTable) -> DataFrame:
    """Publish the rankings if ``table`` is new, bring it up to date, and return what changed."""
    if table.version() < 0:
        table.merge(published_rankings(events))
    changed = corrections(table.read(), rolling_top_words(events)).checkpoint()
    table.merge(changed)
    return changed


def ranking_corrections_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every ranking row that late arrivals changed, with its new and its published content."""
    table = ranking_table(spark, run_folder(spark, "ranking_corrections"))
    return correct_rankings(read_table(spark, folder, "word_events"), table)


# Reference SQL (DuckDB) over the word_events view.
RANKING_CORRECTIONS_SQL = """
WITH ev AS (
  SELECT DISTINCT event_id, word, event_ts, ingest_ts FROM word_events WHERE word IS NOT NULL AND event_ts IS NOT NULL
), w AS (
  SELECT word, make_timestamp((epoch_us(event_ts) // 3000000 + o + 1) * 3000000)::TIMESTAMPTZ AS window_end, ingest_ts
  FROM ev, range(3) r(o)
), c AS (
  SELECT window_end, word, count(*) AS count, count(*) FILTER (ingest_ts < window_end) AS then_count FROM w GROUP BY ALL
), corrected AS (
  SELECT *, row_number() OVER (PARTITION BY window_end ORDER BY count DESC, word) AS rank FROM c QUALIFY rank <= 5
), published AS (
  SELECT window_end, word AS published_word, then_count AS published_count,
         row_number() OVER (PARTITION BY window_end ORDER BY then_count DESC, word) AS rank
  FROM c WHERE then_count > 0 QUALIFY rank <= 5
)
SELECT window_end, rank, word, count, published_word, published_count
FROM corrected LEFT JOIN published USING (window_end, rank)
WHERE word IS DISTINCT FROM published_word OR count IS DISTINCT FROM published_count
"""


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        changed = correct_rankings(read_table(spark, args.input, "word_events"), ranking_table(spark, f"{args.output}/rankings"))
        fields = f"{RANKING}, published_word string, published_count long"
        KeyedTable(spark, f"{args.output}/corrections", fields, KEYS).merge(changed)

    run_job(argv, "Publish the rolling top words and correct them after late rows", body)


if __name__ == "__main__":
    main(sys.argv[1:])
