"""Ranking jobs over the counters' output and the rankers' partial rankings.

Counter rows are ``(obj, count, extra fields)`` with an emission order ``seq``.
Ranking never sums: a key's newer row replaces its older one, even when
smaller.  Rows with a null key or negative count cannot be ranked; they are
set aside with a reason.  Order is always count descending, then key ascending
by code point.

Run the final ranker as a job::

    python -m trendstream.plans.rankings NAME local --input DIR --output OUT
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import counts_line, ranking_line
from trendstream.operators.ranking import (
    latest_per_key,
    pack_ranking,
    prune_zero_counts,
    split_rankable,
    top_n,
    top_n_per_group,
)
from trendstream.operators.snapshots import (
    first_tick_at_or_after,
    number_ticks,
    rankings_at_ticks,
    versions,
)
from trendstream.plans.common import run_job, write_table
from trendstream.sources.tables import read_table

TOP_N = 5
GLOBAL_TOP_N = 10
COUNTER_COLUMNS = ["update_id", "window_end", "obj", "count", "actual_window_seconds", "seq"]


# ---------------------------------------------------------------- validation


def rankable_rows(updates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split counter rows into (passed, rejected); rejected rows carry ``reason``.

    Row-wise and order-preserving; repeated rows are kept on both sides.
    """
    valid, rejected = split_rankable(updates.select(*COUNTER_COLUMNS))
    return valid, rejected


def rankable_validation_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counter rows that pass the check, unchanged."""
    return rankable_rows(read_table(spark, folder, "count_updates"))[0]


def rankable_rejects_query(spark: SparkSession, folder: str) -> DataFrame:
    """Counter rows that fail the check, with ``reason``."""
    return rankable_rows(read_table(spark, folder, "count_updates"))[1]


def valid_updates(updates: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Rankable counter rows.  Replays are whole copies, so taking the newest row of a key ignores them."""
    return split_rankable(updates.select(*COUNTER_COLUMNS, *extra))[0]


# ------------------------------------------------------------ latest and top


def latest_counts(updates: DataFrame) -> DataFrame:
    """Each key's newest row: ``obj, count, actual_window_seconds, window_end, seq``."""
    return latest_per_key(
        valid_updates(updates), ["obj"], "seq", ["count", "actual_window_seconds", "window_end"]
    )


def latest_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    return latest_counts(read_table(spark, folder, "count_updates"))


def top_n_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 keys with the highest latest count; zero counts are kept."""
    latest = latest_counts(read_table(spark, folder, "count_updates"))
    return top_n(latest, "obj", "count", GLOBAL_TOP_N).select("rank", "obj", "count", "actual_window_seconds")


def _per_task_window(updates: DataFrame) -> DataFrame:
    """Per (counter_task, window_end, obj) the newest valid row."""
    return latest_per_key(
        valid_updates(updates, ["counter_task"]),
        ["counter_task", "window_end", "obj"],
        "seq",
        ["count", "actual_window_seconds"],
    )


def top_n_per_group_query(spark: SparkSession, folder: str) -> DataFrame:
    """Intermediate rankings: top 5 of each counter task in each window, zeros kept."""
    rows = _per_task_window(read_table(spark, folder, "count_updates"))
    ranked = top_n_per_group(rows, ["counter_task", "window_end"], "obj", "count", TOP_N)
    return ranked.select("counter_task", "window_end", "rank", "obj", "count", "actual_window_seconds")


def pack_rankings_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each task's per-window top 5 as one ordered array with its size."""
    ranked = top_n_per_group_query(spark, folder)
    return pack_ranking(ranked, ["counter_task", "window_end"], ["obj", "count", "actual_window_seconds"])


def total_rankings(updates: DataFrame, n: int = TOP_N) -> DataFrame:
    """Global top ``n`` per window across counter tasks: newest row per key wins, zeros dropped.

    Returns ``window_end, rank, obj, count, actual_window_seconds``.
    """
    latest = latest_per_key(
        valid_updates(updates), ["window_end", "obj"], "seq", ["count", "actual_window_seconds"]
    )
    return top_n_per_group(latest.where(F.col("count") != 0), ["window_end"], "obj", "count", n)


def total_rankings_query(spark: SparkSession, folder: str) -> DataFrame:
    ranked = total_rankings(read_table(spark, folder, "count_updates"))
    return ranked.select("window_end", "rank", "obj", "count")


def format_rankings_query(spark: SparkSession, folder: str) -> DataFrame:
    """One printable line per window: ``[[obj|count|actual_window_seconds], ...]``."""
    ranked = total_rankings(read_table(spark, folder, "count_updates"))
    fields = ["obj", "count", "actual_window_seconds"]
    packed = pack_ranking(ranked, ["window_end"], fields)
    return packed.select("window_end", ranking_line(F.col("rankings"), fields).alias("line"))


def format_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """One report line per counter task and window: ``counter_<task>:[k=v, k=v]``.

    A line lists every key of its group, so groups are collected whole; a
    group is one counter task's window, as large as that task's key set.
    """
    rows = _per_task_window(read_table(spark, folder, "count_updates"))
    grouped = rows.groupBy("counter_task", "window_end").agg(
        F.sort_array(F.collect_list(F.struct(F.col("obj").alias("key"), F.col("count")))).alias("_entries")
    )
    label = F.concat(F.lit("counter_"), F.col("counter_task").cast("string"))
    return grouped.select("counter_task", "window_end", counts_line(label, F.col("_entries")).alias("line"))


# ------------------------------------------------------------ partial rankings


def distinct_rankings(partials: DataFrame) -> DataFrame:
    """One row per ranking_id (replays are whole-row copies)."""
    return partials.select("ranking_id", "ranker_task", "emitted_at", "seq", "rankings").distinct()


def ranking_entries(partials: DataFrame) -> DataFrame:
    """Entries of every distinct ranking with their position: ``seq, pos, obj, count, emitted_at``.

    Null and empty arrays add nothing; entries with a null key are skipped.
    """
    exploded = distinct_rankings(partials).select(
        "seq", "emitted_at", F.posexplode("rankings").alias("pos", "e")
    )
    return exploded.select(
        "seq", "pos", F.col("e.obj").alias("obj"), F.col("e.count").alias("count"), "emitted_at"
    ).where(F.col("obj").isNotNull())


def prune_zero_counts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct partial ranking without its zero-count entries, order kept."""
    r = distinct_rankings(read_table(spark, folder, "partial_rankings"))
    return r.select(
        "ranking_id", "ranker_task", "emitted_at", "seq", prune_zero_counts(F.col("rankings")).alias("rankings")
    )


def merge_rankings(partials: DataFrame, n: int = TOP_N) -> DataFrame:
    """The final ranker: last entry per key by (seq, position) wins, zeros dropped, top ``n``."""
    latest = latest_per_key(ranking_entries(partials), ["obj"], ["seq", "pos"], ["count"])
    return top_n(latest.where(F.col("count") != 0), "obj", "count", n).select("rank", "obj", "count")


def merge_rankings_query(spark: SparkSession, folder: str) -> DataFrame:
    return merge_rankings(read_table(spark, folder, "partial_rankings"))


# ------------------------------------------------------------ tick snapshots


def ranking_snapshots(updates: DataFrame, ticks: DataFrame, n: int = TOP_N) -> DataFrame:
    """The intermediate ranker at each tick: top ``n`` of the newest seen row per key.

    A row is seen at ticks at or after its ``window_end``.  Zero counts are
    kept; a tick with nothing seen gives ``[]``.
    """
    numbered = number_ticks(ticks, materialize=True)
    seen = first_tick_at_or_after(valid_updates(updates).distinct(), "window_end", numbered)
    vers = versions(seen, "obj", F.col("seq"), ["count"])
    return rankings_at_ticks(vers, "obj", "count", numbered, n, ["obj", "count"])


def ranking_snapshots_query(spark: SparkSession, folder: str) -> DataFrame:
    ticks = read_table(spark, folder, "ticks").where(F.col("component") == "intermediate_ranker")
    return ranking_snapshots(read_table(spark, folder, "count_updates"), ticks)


def total_ranking_snapshots(partials: DataFrame, ticks: DataFrame, n: int = TOP_N) -> DataFrame:
    """The final ranker at each tick: merge of the partial rankings emitted so far.

    The last entry per key by (seq, position) among rankings emitted at or
    before the tick wins; keys whose winning count is 0 are left out.
    """
    numbered = number_ticks(ticks, materialize=True)
    seen = first_tick_at_or_after(ranking_entries(partials), "emitted_at", numbered)
    vers = versions(seen, "obj", F.struct("seq", "pos"), ["count"]).where(F.col("count") != 0)
    return rankings_at_ticks(vers, "obj", "count", numbered, n, ["obj", "count"])


def total_ranking_snapshots_query(spark: SparkSession, folder: str) -> DataFrame:
    ticks = read_table(spark, folder, "ticks").where(F.col("component") == "total_ranker")
    return total_ranking_snapshots(read_table(spark, folder, "partial_rankings"), ticks)


# ------------------------------------------------------------ reference SQL

_VALID = """v AS (
  SELECT DISTINCT update_id, counter_task, window_end, obj, count, actual_window_seconds, seq
  FROM count_updates WHERE obj IS NOT NULL AND count >= 0
)"""

# Reference SQL (DuckDB) for each job, over the count_updates, partial_rankings and ticks views.
RANKABLE_VALIDATION_SQL = """
SELECT update_id, window_end, obj, count, actual_window_seconds, seq
FROM count_updates WHERE obj IS NOT NULL AND count >= 0
"""

LATEST_COUNTS_SQL = f"""
WITH {_VALID}
SELECT obj, arg_max(count, seq) AS count, arg_max(actual_window_seconds, seq) AS actual_window_seconds,
       arg_max(window_end, seq) AS window_end, max(seq) AS seq
FROM v GROUP BY obj
"""

TOP_N_SQL = f"""
WITH latest AS ({LATEST_COUNTS_SQL})
SELECT CAST(row_number() OVER (ORDER BY count DESC, obj) AS BIGINT) AS rank, obj, count, actual_window_seconds
FROM latest QUALIFY rank <= 10
"""

_PER_TASK = f"""WITH {_VALID}, g AS (
  SELECT counter_task, window_end, obj, arg_max(count, seq) AS count,
         arg_max(actual_window_seconds, seq) AS actual_window_seconds
  FROM v GROUP BY counter_task, window_end, obj
)"""

TOP_N_PER_GROUP_SQL = f"""
{_PER_TASK}
SELECT counter_task, window_end,
       CAST(row_number() OVER (PARTITION BY counter_task, window_end ORDER BY count DESC, obj) AS BIGINT) AS rank,
       obj, count, actual_window_seconds
FROM g QUALIFY rank <= 5
"""

PACK_RANKINGS_SQL = f"""
WITH r AS ({TOP_N_PER_GROUP_SQL})
SELECT counter_task, window_end,
       list({{'obj': obj, 'count': count, 'actual_window_seconds': actual_window_seconds}} ORDER BY rank) AS rankings,
       CAST(count(*) AS INTEGER) AS size
FROM r GROUP BY counter_task, window_end
"""

_TOTAL = f"""WITH {_VALID}, w AS (
  SELECT window_end, obj, arg_max(count, seq) AS count, arg_max(actual_window_seconds, seq) AS aws
  FROM v GROUP BY window_end, obj
), r AS (
  SELECT window_end, CAST(row_number() OVER (PARTITION BY window_end ORDER BY count DESC, obj) AS BIGINT) AS rank,
         obj, count, aws
  FROM w WHERE count <> 0 QUALIFY rank <= 5
)"""

TOTAL_RANKINGS_SQL = f"""
{_TOTAL}
SELECT window_end, rank, obj, count FROM r
"""

FORMAT_RANKINGS_SQL = f"""
{_TOTAL}
SELECT window_end, '[' || string_agg('[' || obj || '|' || count || '|' || aws || ']', ', ' ORDER BY rank) || ']' AS line
FROM r GROUP BY window_end
"""

FORMAT_COUNTS_SQL = f"""
{_PER_TASK}
SELECT counter_task, window_end,
       'counter_' || counter_task || ':[' || string_agg(obj || '=' || count, ', ' ORDER BY obj) || ']' AS line
FROM g GROUP BY counter_task, window_end
"""

PRUNE_ZERO_COUNTS_SQL = """
SELECT DISTINCT ranking_id, ranker_task, emitted_at, seq,
       CASE WHEN rankings IS NULL THEN NULL
            ELSE list_filter(rankings, lambda e: e.count IS NULL OR e.count <> 0) END AS rankings
FROM partial_rankings
"""

_ENTRIES = """WITH d AS (SELECT DISTINCT ranking_id, emitted_at, seq, rankings FROM partial_rankings),
e AS (
  SELECT seq, emitted_at, u.pos, u.e.obj AS obj, u.e.count AS count
  FROM d, LATERAL (SELECT unnest(rankings) AS e, generate_subscripts(rankings, 1) AS pos) u
  WHERE u.e.obj IS NOT NULL
)"""

MERGE_RANKINGS_SQL = f"""
{_ENTRIES}, w AS (SELECT obj, arg_max(count, (seq, pos)) AS count FROM e GROUP BY obj)
SELECT CAST(row_number() OVER (ORDER BY count DESC, obj) AS BIGINT) AS rank, obj, count
FROM w WHERE count <> 0 QUALIFY rank <= 5
"""

RANKING_SNAPSHOTS_SQL = f"""
WITH {_VALID}, t AS (SELECT tick_id, tick_ts FROM ticks WHERE component = 'intermediate_ranker'),
s AS (
  SELECT t.tick_id, v.obj, arg_max(v.count, v.seq) AS count
  FROM t JOIN v ON v.window_end <= t.tick_ts GROUP BY t.tick_id, v.obj
), r AS (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY count DESC, obj) AS rank FROM s QUALIFY rank <= 5
)
SELECT t.tick_id, t.tick_ts,
       coalesce(list({{'obj': r.obj, 'count': r.count}} ORDER BY r.rank) FILTER (WHERE r.obj IS NOT NULL), []) AS rankings
FROM t LEFT JOIN r ON t.tick_id = r.tick_id GROUP BY t.tick_id, t.tick_ts
"""

TOTAL_RANKING_SNAPSHOTS_SQL = f"""
{_ENTRIES}, t AS (SELECT tick_id, tick_ts FROM ticks WHERE component = 'total_ranker'),
s AS (
  SELECT t.tick_id, e.obj, arg_max(e.count, (e.seq, e.pos)) AS count
  FROM t JOIN e ON e.emitted_at <= t.tick_ts GROUP BY t.tick_id, e.obj
), r AS (
  SELECT *, row_number() OVER (PARTITION BY tick_id ORDER BY count DESC, obj) AS rank
  FROM s WHERE count <> 0 QUALIFY rank <= 5
)
SELECT t.tick_id, t.tick_ts,
       coalesce(list({{'obj': r.obj, 'count': r.count}} ORDER BY r.rank) FILTER (WHERE r.obj IS NOT NULL), []) AS rankings
FROM t LEFT JOIN r ON t.tick_id = r.tick_id GROUP BY t.tick_id, t.tick_ts
"""


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        updates = read_table(spark, args.input, "count_updates")
        valid, rejected = rankable_rows(updates)
        write_table(rejected, f"{args.output}/rejects")
        write_table(total_rankings(updates).drop("actual_window_seconds"), f"{args.output}/rankings")
        write_table(format_rankings_query(spark, args.input), f"{args.output}/lines")

    run_job(argv, "Global top 5 per window from the counters' output", body)


if __name__ == "__main__":
    main(sys.argv[1:])

RANKABLE_REJECTS_SQL = """
SELECT update_id, window_end, obj, count, actual_window_seconds, seq,
       CASE WHEN obj IS NULL THEN 'null key' ELSE 'negative count' END AS reason
FROM count_updates WHERE obj IS NULL OR count < 0
"""
