"""Jobs over the expiring map's change log: versions, reads, removes, expiries, size, state.

The map holds each put for ttl 30 s with 3 generations, so it rotates every
P = 15 s and a put made at ``ts`` expires at ``(floor(ts / P) + 3) * P``.

Run the state merge as a job::

    python -m trendstream.plans.expiry NAME local --input DIR --output OUT

It sets invalid changes aside and merges the rest into the state table under
``OUT/state``, which may hold the entries of earlier runs.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.operators import expiry
from trendstream.functions.timeops import floor_div, micros
from trendstream.plans.common import run_job
from trendstream.sources.keyed_tables import KeyedTable
from trendstream.sources.tables import read_table

TTL_SECONDS = 30
BUCKETS = 3
PERIOD_MS = expiry.rotation_period_ms(TTL_SECONDS, BUCKETS)


def _changes(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "kv_changes")


def ttl_versions_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid put's value and live interval: ``change_id, key, value, valid_from, valid_to, ended_by``."""
    v = expiry.versions(_changes(spark, folder), PERIOD_MS, BUCKETS)
    return v.drop("expires_at")


def ttl_lookup_query(spark: SparkSession, folder: str) -> DataFrame:
    """Value and presence at every probe: ``probe_id, key, present, value``."""
    probes = read_table(spark, folder, "state_probes")
    found = expiry.lookup(probes, "probe_id", "key", "at_ts", _changes(spark, folder), PERIOD_MS, BUCKETS)
    return found.select("probe_id", "key", "present", "value")


def ttl_removals_query(spark: SparkSession, folder: str) -> DataFrame:
    """Each valid remove with the live value it deleted: ``change_id, key, ts, removed, value``."""
    return expiry.removals(_changes(spark, folder), PERIOD_MS, BUCKETS)


def ttl_expirations_query(spark: SparkSession, folder: str) -> DataFrame:
    """Puts that aged out: ``change_id, key, value, expired_at``."""
    return expiry.expirations(_changes(spark, folder), PERIOD_MS, BUCKETS)


def ttl_sessions_query(spark: SparkSession, folder: str) -> DataFrame:
    """How long each key stayed alive without a break, and what ended it."""
    return expiry.sessions(_changes(spark, folder), PERIOD_MS, BUCKETS)


def ttl_size_query(spark: SparkSession, folder: str) -> DataFrame:
    """Live keys every 15 s: ``at_ts, live_keys``."""
    return expiry.live_counts(_changes(spark, folder), PERIOD_MS, BUCKETS)


def ttl_set_aside_query(spark: SparkSession, folder: str) -> DataFrame:
    """Changes that are not applied, with ``reason``: a null key or an unknown op."""
    return expiry.split_changes(_changes(spark, folder))[1]


def ttl_current_state_query(spark: SparkSession, folder: str) -> DataFrame:
    """Live entries as of the last valid change: ``key, value, valid_from, expires_at``."""
    return expiry.current_state(_changes(spark, folder), PERIOD_MS, BUCKETS)


def state_table(spark: SparkSession, path: str) -> KeyedTable:
    """The map's state at ``path``: the last change of each key, removes too, until nothing older can be live."""
    fields = "key string, value string, valid_from timestamp, expires_at timestamp, change_id long, removed boolean"
    return KeyedTable(spark, path, fields, ["key"])


def set_aside_table(spark: SparkSession, path: str) -> KeyedTable:
    """Changes that were not applied, once each."""
    return KeyedTable(spark, path, "change_id long, key string, op string, value string, ts timestamp, reason string", ["change_id"])


def merge_changes(table: KeyedTable, changes: DataFrame, version: int | None = None) -> None:
    """Bring the state up to date with ``changes``, in whatever order they arrive.

    A remove stays in the table as long as a put at its time would live: an
    older put that arrives late is then out of date or expired anyway.  After
    that, removes and expired entries are deleted.
    """
    valid, _ = expiry.split_changes(changes)
    period = PERIOD_MS * 1000
    expires_at = F.timestamp_micros((floor_div(micros(F.col("ts")), period) + BUCKETS) * F.lit(period))
    entries = valid.select(
        "key", "value", F.col("ts").alias("valid_from"), expires_at.alias("expires_at"), "change_id", (F.col("op") == "remove").alias("removed")
    )
    latest = entries.groupBy("key").agg(F.max(F.struct("valid_from", "change_id", "value", "expires_at", "removed")).alias("e"))
    newest = valid.agg(F.max("ts")).first()[0]
    table.merge(latest.select("key", "e.*"), ["valid_from", "change_id"], F.col("expires_at") > F.lit(newest), version)


def live_entries(table: KeyedTable) -> DataFrame:
    """The live entries of a state table as of its newest change: ``key, value, valid_from, expires_at``."""
    rows = table.read()
    now = rows.select(F.max("valid_from")).scalar()
    return rows.where(~F.col("removed") & (F.col("expires_at") > now)).select("key", "value", "valid_from", "expires_at")


_C = """c AS (
  SELECT DISTINCT change_id, key, op, value, ts FROM kv_changes WHERE key IS NOT NULL AND op IN ('put', 'remove')
), x AS (
  SELECT *, CASE WHEN op = 'put' THEN to_timestamp(((epoch_us(ts) // 15000000) + 3) * 15) END AS expires_at,
         lead(ts) OVER (PARTITION BY key ORDER BY ts, change_id) AS next_ts,
         lead(op) OVER (PARTITION BY key ORDER BY ts, change_id) AS next_op,
         lag(op) OVER (PARTITION BY key ORDER BY ts, change_id) AS prev_op,
         lag(value) OVER (PARTITION BY key ORDER BY ts, change_id) AS prev_value,
         lag(ts) OVER (PARTITION BY key ORDER BY ts, change_id) AS prev_ts
  FROM c
), v AS (
  SELECT change_id, key, value, ts AS valid_from,
         CASE WHEN next_ts IS NULL OR expires_at <= next_ts THEN expires_at ELSE next_ts END AS valid_to,
         CASE WHEN next_ts IS NULL OR expires_at <= next_ts THEN 'expiry' ELSE next_op END AS ended_by,
         expires_at
  FROM x WHERE op = 'put'
)"""

# Reference SQL (DuckDB) over the kv_changes and state_probes views.
TTL_VERSIONS_SQL = f"""
WITH {_C}
SELECT change_id, key, value, valid_from, valid_to, ended_by FROM v
"""

TTL_EXPIRATIONS_SQL = f"""
WITH {_C}
SELECT change_id, key, value, expires_at AS expired_at FROM v WHERE ended_by = 'expiry'
"""

TTL_REMOVALS_SQL = f"""
WITH {_C}
SELECT change_id, key, ts,
       coalesce(prev_op = 'put' AND to_timestamp(((epoch_us(prev_ts) // 15000000) + 3) * 15) > ts, false) AS removed,
       CASE WHEN prev_op = 'put' AND to_timestamp(((epoch_us(prev_ts) // 15000000) + 3) * 15) > ts THEN prev_value END AS value
FROM x WHERE op = 'remove'
"""

TTL_LOOKUP_SQL = f"""
WITH {_C}
SELECT p.probe_id, p.key, v.change_id IS NOT NULL AS present, v.value
FROM state_probes p LEFT JOIN v ON p.key = v.key AND v.valid_from <= p.at_ts AND p.at_ts < v.valid_to
"""

TTL_SESSIONS_SQL = f"""
WITH {_C}, y AS (
  SELECT *, prev_op IS NOT DISTINCT FROM 'put' AND to_timestamp(((epoch_us(prev_ts) // 15000000) + 3) * 15) > ts AS live FROM x
), z AS (
  SELECT *, sum(CASE WHEN op = 'put' AND NOT live THEN 1 ELSE 0 END) OVER (PARTITION BY key ORDER BY ts, change_id) AS session
  FROM y
)
SELECT arg_min(change_id, (ts, change_id)) AS change_id, key, min(ts) AS started_at,
       coalesce(max(ts) FILTER (op = 'remove'), max(expires_at)) AS ended_at,
       CASE WHEN bool_or(op = 'remove') THEN 'remove' ELSE 'expiry' END AS ended_by,
       count(*) FILTER (op = 'put') AS puts,
       arg_max(struct_pack(v := value), (ts, change_id)) FILTER (op = 'put').v AS value
FROM z WHERE op = 'put' OR live GROUP BY key, session
"""

TTL_SIZE_SQL = f"""
WITH {_C}, g AS (
  SELECT unnest(range((min(epoch_us(ts)) // 15000000), (max(epoch_us(ts)) // 15000000) + 4)) AS i FROM c
)
SELECT make_timestamp(g.i * 15000000) AS at_ts, count(v.change_id) AS live_keys
FROM g LEFT JOIN v ON v.valid_from <= make_timestamp(g.i * 15000000)::TIMESTAMPTZ
                   AND make_timestamp(g.i * 15000000)::TIMESTAMPTZ < v.valid_to
GROUP BY g.i
"""

TTL_CURRENT_STATE_SQL = f"""
WITH {_C}
SELECT key, value, valid_from, expires_at FROM v
WHERE valid_from <= (SELECT max(ts) FROM c) AND (SELECT max(ts) FROM c) < valid_to
"""

TTL_SET_ASIDE_SQL = """
SELECT DISTINCT change_id, key, op, value, ts, CASE WHEN key IS NULL THEN 'null key' ELSE 'unknown op' END AS reason
FROM kv_changes WHERE key IS NULL OR op IS NULL OR op NOT IN ('put', 'remove')
"""


def main(argv: Sequence[str] | None = None) -> None:
    def body(spark: SparkSession, args: argparse.Namespace) -> None:
        changes = read_table(spark, args.input, "kv_changes")
        set_aside_table(spark, f"{args.output}/set_aside").merge(expiry.split_changes(changes)[1])
        merge_changes(state_table(spark, f"{args.output}/state"), changes)

    run_job(argv, "Merge the change log of the expiring map into its live entries", body)


if __name__ == "__main__":
    main(sys.argv[1:])
