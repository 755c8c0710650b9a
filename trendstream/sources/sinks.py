"""Terminal operators: print, tee and a counting sink.

* :func:`print_sink` writes the first column of each row as text, one line per
  row - the batch form of printing every row (``format('console')`` is only
  for previews, as it gathers rows on the driver).
* :func:`tee` writes that printed side output and returns the rows for the
  next stage, computing them once.
* :func:`counting_sink` consumes rows, writing nothing, and reports how many
  it consumed through a Spark ``Observation`` (counted in the tasks, never by
  collecting rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def printable(df: DataFrame) -> DataFrame:
    """The first column of each row as a string ``value``."""
    first = df.columns[0]
    return df.select(F.col(first).cast("string").alias("value"))


def print_sink(df: DataFrame, path: str) -> None:
    """Write the first column of every row as text files under ``path``."""
    printable(df).write.text(path)


def tee(df: DataFrame, path: str, forward_path: str) -> DataFrame:
    """Print the first column to ``path`` and forward the rows, written once to ``forward_path``.

    The forwarded rows are materialized as a table first, so the printed side
    output and the returned rows come from one computation.
    """
    df.write.parquet(forward_path)
    forwarded = df.sparkSession.read.parquet(forward_path)
    print_sink(forwarded, path)
    return forwarded


def counting_sink(df: DataFrame, name: str = "sink") -> int:
    """Consume every row without writing it; return the number of rows consumed."""
    seen = Observation(name)
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.format("noop").mode("overwrite").save()
    return int(seen.get["rows"])
