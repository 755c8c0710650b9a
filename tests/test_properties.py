"""Properties: seeded sources are uniform and partition-independent; windows obey their laws."""

from __future__ import annotations

import datetime as dt
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from trendstream.operators.windows import sliding_count
from trendstream.sources.generators import (
    ALPHABET,
    FIXED_WORDS,
    SENTENCES,
    fixed_words,
    random_sentences,
    random_vocabulary,
    random_words,
)


def test_fixed_words_uniform_at_a_million_rows(spark):
    ids = spark.range(1_000_000).withColumnRenamed("id", "event_id")
    shares = {r["word"]: r["count"] for r in fixed_words(ids, "event_id").groupBy("word").count().collect()}
    assert set(shares) == set(FIXED_WORDS)
    for n in shares.values():
        assert abs(n / 1_000_000 - 0.25) <= 0.01 * 0.25


def test_sentences_uniform_at_a_million_rows(spark):
    ids = spark.range(1_000_000).withColumnRenamed("id", "line_id")
    shares = {r["sentence"]: r["count"] for r in random_sentences(ids, "line_id").groupBy("sentence").count().collect()}
    assert set(shares) == set(SENTENCES)
    for n in shares.values():
        assert abs(n / 1_000_000 - 0.2) <= 0.01 * 0.2


def test_vocabulary_characters_uniform_at_default_size(spark):
    vocab = random_vocabulary(spark, F.lit(131_072))
    chars = vocab.select(F.explode(F.split("word", "")).alias("c")).groupBy("c").count().collect()
    counts = {r["c"]: r["count"] for r in chars}
    total = 131_072 * 20
    assert set(counts) == set(ALPHABET)
    for n in counts.values():
        assert abs(n / total - 1 / 36) <= 0.01 / 36
    lengths = vocab.select(F.length("word").alias("n")).distinct().collect()
    assert [r["n"] for r in lengths] == [20]


def test_sources_do_not_depend_on_partitioning(spark):
    ids = spark.range(5_000).withColumnRenamed("id", "event_id")
    one = sorted(tuple(r) for r in random_words(ids.coalesce(1), "event_id", F.lit(1000)).collect())
    many = sorted(tuple(r) for r in random_words(ids.repartition(13), "event_id", F.lit(1000)).collect())
    assert one == many
    assert all(0 <= w < 1000 for _, w, _ in one)
    vocab = {r["word_id"]: r["word"] for r in random_vocabulary(spark, F.lit(1000)).collect()}
    assert all(vocab[w] == word for _, w, word in one)


BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "", None]), st.integers(0, 60)), min_size=1, max_size=40))
def test_window_laws(spark, rows):
    # made-up events: (word, second) pairs on a one-minute stretch
    df = spark.createDataFrame(
        [(w, BASE + dt.timedelta(seconds=s + 0.25)) for w, s in rows], "word string, ts timestamp"
    )
    plain = sliding_count(df, "word", "ts", 9, 3).collect()
    assert sum(r["count"] for r in plain) == 3 * len(rows)
    expiring = sliding_count(df, "word", "ts", 9, 3, with_expiry=True).collect()
    by_word: dict = {}
    for r in expiring:
        by_word.setdefault(r["word"], []).append((r["window_end"], r["count"]))
    for series in by_word.values():
        series.sort()
        zeros = [t for t, c in series if c == 0]
        for a, b in zip(zeros, zeros[1:]):
            assert (b - a).total_seconds() > 3
        assert series[-1][1] == 0
    assert Counter((r["window_end"], r["word"]) for r in plain) == Counter(
        (r["window_end"], r["word"]) for r in expiring if r["count"] > 0
    )
