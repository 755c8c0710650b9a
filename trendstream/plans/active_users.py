"""Most active users of the shared events table, per sliding window.

The same plan as the rolling top words - pane counts, window sums, partial
top-N - on user ids, 3 h windows sliding hourly.  The table stores UTC wall
clock times without a zone; they are read as UTC instants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.timeops import ntz_as_utc
from trendstream.operators.ranking import top_n_per_group
from trendstream.operators.windows import sliding_count
from trendstream.sources.tables import read_table


def top_active_users(
    events: DataFrame, length_seconds: int = 3 * 3600, slide_seconds: int = 3600, n: int = 5
) -> DataFrame:
    """Top ``n`` users per window; every row with a time and a user counts, repeats too.

    Returns ``window_end, rank, user_id, count``.
    """
    rows = events.where(F.col("ts").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", ntz_as_utc(F.col("ts")).alias("t")
    )
    counts = sliding_count(rows, "user_id", "t", length_seconds, slide_seconds)
    return top_n_per_group(counts, ["window_end"], "user_id", "count", n).select(
        "window_end", "rank", "user_id", "count"
    )


def top_active_users_query(spark: SparkSession, folder: str) -> DataFrame:
    return top_active_users(read_table(spark, folder, "events"))


# Reference SQL (DuckDB): events.ts is a zone-less UTC wall clock.
TOP_ACTIVE_USERS_SQL = """
WITH panes AS (
  SELECT user_id, epoch_us(ts) // 3600000000 AS slot, count(*) AS c
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2
), wins AS (
  SELECT user_id, slot + o AS tick, sum(c) AS cnt FROM panes, range(3) r(o) GROUP BY 1, 2
)
SELECT make_timestamp((tick + 1) * 3600000000) AS window_end,
       CAST(row_number() OVER (PARTITION BY tick ORDER BY cnt DESC, user_id) AS BIGINT) AS rank,
       user_id, CAST(cnt AS BIGINT) AS count
FROM wins QUALIFY rank <= 5
"""
