"""Approximate heavy hitters against exact counts: stated error bounds and required members."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from compare import sf_dir
from trendstream.operators import sketches
from trendstream.operators.sketches import counters_for, heavy_hitters, misra_gries
from trendstream.plans import approx, rolling_top_words
from trendstream.plans.common import counted_words
from trendstream.sources.tables import read_table


def _check(est_rows, exact: dict, n: int, eps: float):
    total = sum(exact.values())
    ranked = sorted(exact.values(), reverse=True)
    nth = ranked[n - 1] if len(ranked) >= n else 0
    words = [w for _, w, _ in est_rows]
    assert len(words) == len(set(words))
    counts = [c for _, _, c in sorted(est_rows)]
    assert counts == sorted(counts, reverse=True)
    for _, w, c in est_rows:
        assert abs(c - exact[w]) <= eps * total
    for w, c in exact.items():
        if c > nth + 2 * eps * total:
            assert w in words


@pytest.mark.parametrize("folder", ["sf0.001", "odd", "sf0.01"])
def test_approx_top_words_bounds(spark, folder):
    events = read_table(spark, sf_dir(folder), "word_events")
    est = [tuple(r) for r in approx.approx_top_words(events).collect()]
    exact_df = counted_words(events, time_col=None, skip_null_words=True).groupBy("word").count()
    exact = {r["word"]: r["count"] for r in exact_df.collect()}
    assert len(est) == 10
    _check(est, exact, 10, 0.001)


@pytest.mark.parametrize("eps", [0.001, 0.01])
def test_approx_top_words_per_source_bounds(spark, eps):
    events = read_table(spark, sf_dir("sf0.01"), "word_events")
    found: dict = {}
    for source, *row in approx.approx_top_words_per_source(events, eps=eps).collect():
        found.setdefault(source, []).append(tuple(row))
    exact: dict = {None: {}}
    words = counted_words(events, time_col=None, skip_null_words=True, extra=["source"])
    for source, word, n in words.groupBy("source", "word").count().collect():
        exact.setdefault(source, {})[word] = n
        exact[None][word] = exact[None].get(word, 0) + n
    assert set(found) == {None, "north", "south", "west"} == set(exact)
    for source, rows in found.items():
        assert [rank for rank, *_ in sorted(rows)] == list(range(1, 11))
        _check(rows, exact[source], 10, eps)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_approx_rolling_top_words_bounds(spark, folder):
    events = read_table(spark, sf_dir(folder), "word_events")
    est = approx.approx_rolling_top_words(events).collect()
    words = counted_words(events, skip_null_words=True)
    from trendstream.operators.windows import sliding_count

    exact_rows = sliding_count(words, "word", "event_ts", 9, 3).collect()
    by_window: dict = {}
    for r in exact_rows:
        by_window.setdefault(r["window_end"], {})[r["word"]] = r["count"]
    est_by_window: dict = {}
    for r in est:
        est_by_window.setdefault(r["window_end"], []).append((r["rank"], r["word"], r["est_count"]))
    assert set(est_by_window) == set(by_window)
    for w, rows in est_by_window.items():
        _check(rows, by_window[w], 5, 0.01)


def test_small_summary_with_heavy_skew(spark):
    # made-up rows: one key holds a third of the stream, the rest is a long tail
    rows = [("hot",)] * 3000 + [(f"w{i % 3000}",) for i in range(6000)]
    df = spark.createDataFrame(rows, "word string").repartition(7)
    eps = 0.01
    est = {r["word"]: r["est_count"] for r in heavy_hitters(df, "word", 3, eps).collect()}
    assert "hot" in est and 3000 - eps * 9000 <= est["hot"] <= 3000
    assert counters_for(eps) == 100


def test_exact_when_keys_fit(spark):
    df = spark.createDataFrame([("a",), ("b",), ("a",), ("c",), ("a",), ("b",)], "word string")
    got = [tuple(r) for r in heavy_hitters(df, "word", 2, 0.1).collect()]
    assert got == [(1, "a", 3), (2, "b", 2)]


def test_matches_exact_ranking_order(spark):
    events = read_table(spark, sf_dir("sf0.001"), "word_events")
    exact = rolling_top_words.rolling_top_words(events).where(F.col("rank") == 1).count()
    est = approx.approx_rolling_top_words(events).where(F.col("rank") == 1).count()
    assert exact == est


def test_rows_of_a_slot_are_summarized_together(spark, monkeypatch):
    given = []

    def remembered(df, *args, **kwargs):
        given.append(df)
        return misra_gries(df, *args, **kwargs)

    monkeypatch.setattr(sketches, "misra_gries", remembered)
    rows = spark.range(0, 4000, 1, 8).select(F.concat(F.lit("w"), F.col("id") % 7).alias("word"), (F.col("id") % 5).alias("slot"))
    top = sketches.heavy_hitters_per_window(rows, "word", "slot", 3, 5, 0.1)
    assert top.where("tick = 2").agg(F.count("word")).first()[0] == 5
    tasks = given[0].groupBy("slot", F.spark_partition_id().alias("task")).count()
    assert tasks.count() == 5
