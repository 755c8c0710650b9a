"""Starting stream jobs and writing their micro-batches idempotently.

Every job takes a streaming DataFrame, an output folder and a checkpoint
folder.  The checkpoint holds the offsets and operator state, so a stopped
job restarted with the same folders resumes where it stopped.  Sinks are
either Spark's file sink (exactly-once through its own log) or
``foreachBatch`` writers that are exactly-once by their own commit log: each
attempt at a batch writes a new folder ``batch_id=N/attempt=<id>``, then
writes its name to ``commits/batch_id=N``, so no batch reads the commits of others.  A batch replayed after a
failure is skipped when it already committed; an attempt that failed before
committing stays where it is and readers ignore it.  Nothing is deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

Trigger = dict[str, object]

# Bounded replay: process everything available now, in as many batches as needed, then stop.
AVAILABLE_NOW: Trigger = {"availableNow": True}


def with_trigger(writer: DataStreamWriter, trigger: Trigger | None) -> DataStreamWriter:
    return writer.trigger(**(trigger or AVAILABLE_NOW))


def with_watermark(df: DataFrame, column: str, delay: str) -> DataFrame:
    """``df`` under a watermark that keeps rows up to ``delay`` late, those at exactly ``delay`` too.

    Spark drops rows that lie on the watermark, and cuts it to milliseconds.
    """
    return df.withWatermark(column, f"{delay} 1 millisecond")


@contextmanager
def state_width(spark: SparkSession):
    """Start streams with at most one state partition per core of the cluster.

    A stream fixes its number of state partitions from
    ``spark.sql.shuffle.partitions`` at its first run and keeps it in the
    checkpoint.  A value far above the core count (Spark's default is 200)
    only adds per-batch work for every partition, so streams started inside
    this block use ``min(setting, cores)``.  Each stream copies the session
    settings when it starts, so the session's own value is restored at once.
    """
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    try:
        cores = spark.sparkContext.defaultParallelism
    except Exception:  # Spark Connect sessions have no SparkContext
        cores = int(before)
    spark.conf.set(key, str(max(1, min(int(before), cores))))
    try:
        yield
    finally:
        spark.conf.set(key, before)


def _commits(output: str) -> str:
    return f"{output}/commits"


COMMITS = "batch_id long, attempt string"


def batch_committed(spark: SparkSession, output: str, batch_id: int) -> bool:
    """Whether some attempt at ``batch_id`` already committed its rows to ``output``."""
    try:
        return not spark.read.schema("attempt string").parquet(f"{_commits(output)}/batch_id={batch_id}").isEmpty()
    except AnalysisException:  # no such folder
        return False


def write_batch(df: DataFrame, output: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows exactly once (see the module docstring)."""
    spark = df.sparkSession
    if batch_committed(spark, output, batch_id):
        return
    attempt = f"a{uuid.uuid4().hex}"
    df.write.format(fmt).save(f"{output}/batch_id={batch_id}/attempt={attempt}")
    spark.createDataFrame([(attempt,)], "attempt string").write.mode("append").parquet(f"{_commits(output)}/batch_id={batch_id}")


def start_append(
    df: DataFrame,
    output: str,
    checkpoint: str,
    trigger: Trigger | None = None,
    partition_by: tuple[str, ...] = (),
    name: str | None = None,
) -> StreamingQuery:
    """Append finished rows to a Parquet table with the exactly-once file sink."""
    w = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if partition_by:
        w = w.partitionBy(*partition_by)
    if name:
        w = w.queryName(name)
    return with_trigger(w, trigger).start(output)


def start_batches(
    df: DataFrame,
    handle: Callable[[DataFrame, int], None],
    checkpoint: str,
    mode: str = "append",
    trigger: Trigger | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Hand each micro-batch to ``handle(batch, batch_id)``."""
    w = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    if name:
        w = w.queryName(name)
    return with_trigger(w, trigger).start()


def run_to_end(query: StreamingQuery) -> None:
    """Wait for a bounded run to finish; raise the query's error if it failed."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")


def read_batches(spark: SparkSession, output: str) -> DataFrame:
    """All committed rows written by a ``foreachBatch`` job, with their ``batch_id``."""
    data = spark.read.option("basePath", output).parquet(f"{output}/batch_id=*/attempt=*")
    committed = spark.read.schema(COMMITS).parquet(_commits(output)).select(
        F.col("batch_id").cast("long").alias("_b"), F.col("attempt").alias("_a")
    )
    cond = (data["batch_id"].cast("long") == committed["_b"]) & (data["attempt"] == committed["_a"])
    return data.join(committed, cond, "left_semi").withColumn("batch_id", F.col("batch_id").cast("long")).drop(
        "attempt"
    )


def read_last_batch(spark: SparkSession, output: str) -> DataFrame:
    """The rows of the last committed batch, for jobs that replace their whole output per batch."""
    rows = read_batches(spark, output)
    return rows.where(F.col("batch_id") == rows.select(F.max("batch_id")).scalar())
