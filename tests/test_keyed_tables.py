"""Tables that are updated by key: merges, deletes, repeated and failed steps."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from trendstream.session import run_folder
from trendstream.sources.keyed_tables import KeyedTable

FIELDS = "k string, n long, v string"


def rows(table: KeyedTable) -> dict:
    found = [tuple(r) for r in table.read().collect()]
    assert len({k for k, *_ in found}) == len(found)
    return {k: (n, v) for k, n, v in found}


def test_merges_equal_a_dictionary(spark):
    table = KeyedTable(spark, run_folder(spark, "keyed"), FIELDS, ["k"], buckets=3)
    assert rows(table) == {} and table.version() == -1
    dice, want = random.Random(1), {}
    for step in range(5):
        changes = {dice.choice([None, "", "a", "b", "A", " a", *map(str, range(30))]): (dice.randrange(9), f"{step}") for _ in range(12)}
        table.merge(spark.createDataFrame([(k, *v) for k, v in changes.items()], FIELDS), ["n"])
        want |= {k: v for k, v in changes.items() if k not in want or v[0] >= want[k][0]}
        assert rows(table) == want and table.version() == step
    everything = spark.createDataFrame([(k, 99, "gone") for k in want], FIELDS)
    table.merge(everything, keep=F.col("n") < 99)
    assert rows(table) == {}


def test_a_repeated_or_unfinished_step_changes_nothing(spark):
    path = run_folder(spark, "keyed")
    table = KeyedTable(spark, path, FIELDS, ["k"])
    assert table.merge(spark.createDataFrame([("a", 1, "first")], FIELDS), version=4)
    assert not table.merge(spark.createDataFrame([("a", 2, "again")], FIELDS), version=4)
    assert not table.merge(spark.createDataFrame([], FIELDS), version=5)
    # Made up: a list of files whose writing broke off, so it has no mark of success.
    broken = spark.createDataFrame([(0, "data/nowhere")], "bucket int, folder string").write
    broken.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}/versions/version=9")
    assert table.version() == 4 and rows(table) == {"a": (1, "first")}


def test_only_touched_buckets_are_written_again(spark):
    path = run_folder(spark, "keyed")
    table = KeyedTable(spark, path, FIELDS, ["k"], buckets=8)
    table.merge(spark.range(100).select(F.col("id").cast("string").alias("k"), F.col("id").alias("n"), F.lit("x").alias("v")))
    for step in range(3):
        table.merge(spark.createDataFrame([("7", step, "y")], FIELDS))
    folders = table._folders(table.version())
    assert len(folders) == 8 and len(set(folders.values())) == 2
    assert rows(table)["7"] == (2, "y") and len(rows(table)) == 100
