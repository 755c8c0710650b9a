"""How late rows arrive, to choose a stream's watermark delay before it goes live."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.timeops import MICROS, micros
from trendstream.operators.sequencing import in_pieces, running_max
from trendstream.plans.common import counted_words
from trendstream.sources.tables import read_table

DELAYS = (0, 60, 300, 600, 1200, 1800)


def watermark_loss(events: DataFrame, delays: Sequence[int] = DELAYS) -> DataFrame:
    """How many word events are late at each delay (seconds): ``delay_seconds, late_rows, total_rows``.

    In order of arrival, a row is late when its time lies more than the delay
    before the largest time ahead of it.  How far behind a row is doesn't
    depend on the delay, so one pass serves them all.  Replays count once and
    rows without a time are left out.
    """
    rows = counted_words(events, extra=["ingest_ts"]).select("event_id", "ingest_ts", micros(F.col("event_ts")).alias("at"))
    pieces = in_pieces(rows, [], [F.col("ingest_ts"), F.col("event_id")])
    behind = running_max(pieces, [], F.col("at"), "newest", with_current=False).select((F.col("newest") - F.col("at")).alias("behind"))
    late = [F.struct(F.lit(d).alias("delay_seconds"), F.count_if(F.col("behind") > d * MICROS).alias("late_rows")) for d in delays]
    counts = behind.agg(F.array(*late).alias("late"), F.count(F.lit(1)).alias("total_rows"))
    return counts.select(F.explode("late").alias("late"), "total_rows").select("late.*", "total_rows")


def watermark_loss_query(spark: SparkSession, folder: str) -> DataFrame:
    """Late word events at delays from none to 30 minutes."""
    return watermark_loss(read_table(spark, folder, "word_events"))


# Reference SQL (DuckDB) over the word_events view.
WATERMARK_LOSS_SQL = f"""
WITH ev AS (
  SELECT DISTINCT event_id, event_ts, ingest_ts FROM word_events WHERE event_ts IS NOT NULL
), b AS (
  SELECT max(epoch_us(event_ts)) OVER (ORDER BY ingest_ts, event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         - epoch_us(event_ts) AS behind FROM ev
)
SELECT CAST(d AS INTEGER) AS delay_seconds, count(*) FILTER (behind > d * 1000000) AS late_rows, count(*) AS total_rows
FROM b, (SELECT unnest({list(DELAYS)}) AS d) GROUP BY d
"""
