"""Small hand-built cases with known answers for each operator.

All inputs are made up for the tests.  Times are seconds after
2024-01-01 00:00:00 UTC, which lies on the 3 s, 15 s and 60 s grids.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from trendstream.functions.text import append_suffix
from trendstream.operators.counting import retire_slots, slot_count_lookup, slot_counts, slot_totals
from trendstream.operators.ranking import (
    latest_per_key,
    prune_zero_counts,
    require_rankable,
    split_rankable,
    top_n,
    top_n_per_group,
)
from trendstream.operators.windows import nth_last_age, rolling_count, sliding_count, slots_for
from trendstream.plans.exclamation import suffix_chain
from trendstream.plans.feeds import notices, quarantined, statuses
from trendstream.sources.feed import status_text

BASE = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    return BASE + dt.timedelta(seconds=seconds)


def naive(seconds: float) -> dt.datetime:
    return at(seconds).replace(tzinfo=None)


def timed_keys(spark, per_slot, key="k", slide=3):
    rows = [(key, at(slide * i + 0.5)) for i, n in enumerate(per_slot) for _ in range(n)]
    return spark.createDataFrame(rows, "obj string, ts timestamp")


SLIDING = [
    (2, [4, 1, 0, 0, 0, 2, 5], [4, 5, 1, 0, None, 2, 7]),
    (3, [4, 1, 0, 0, 0, 2, 5], [4, 5, 5, 1, 0, 2, 7]),
    (4, [4, 1, 0, 0, 0, 2, 5], [4, 5, 5, 5, 1, 2, 7]),
    (6, [9, 0, 20, 0, 1, 300, 0, 6], [9, 9, 29, 29, 30, 330, 321, 327]),
]


@pytest.mark.parametrize("slots,per_slot,expected", SLIDING)
def test_sliding_counts_golden(spark, slots, per_slot, expected):
    df = timed_keys(spark, per_slot)
    got = {r["window_end"]: r["count"] for r in sliding_count(df, "obj", "ts", 3 * slots, 3, with_expiry=True).collect()}
    plain = {r["window_end"]: r["count"] for r in sliding_count(df, "obj", "ts", 3 * slots, 3).collect()}
    for i, want in enumerate(expected):
        end = naive(3 * (i + 1))
        assert got.get(end) == want
        assert plain.get(end) == (want if want else None)
    zeros = sorted(k for k, v in got.items() if v == 0)
    for a, b in zip(zeros, zeros[1:]):
        assert (b - a).total_seconds() > 3


def test_sliding_count_empty_and_each_row_in_n_windows(spark):
    empty = spark.createDataFrame([], "obj string, ts timestamp")
    assert sliding_count(empty, "obj", "ts", 9, 3).count() == 0
    df = timed_keys(spark, [2, 0, 1, 4], key="x")
    total = sliding_count(df, "obj", "ts", 9, 3).agg(F.sum("count")).first()[0]
    assert total == 3 * 7


@pytest.mark.parametrize("bad", [1, 0, -7])
def test_sliding_slots_rejected(bad):
    with pytest.raises(ValueError):
        slots_for(3 * bad, 3) if bad > 0 else slots_for(bad, 3)


@pytest.mark.parametrize("good", [2, 5, 144])
def test_sliding_slots_accepted(good):
    assert slots_for(3 * good, 3) == good


def test_uneven_division_uses_whole_slots():
    assert slots_for(10, 3) == 3


NTH = [
    (1, [3, 1, 4, 2, 6], [0, 0, 0, 0, 0]),
    (2, [3, 1, 4, 2, 6], [3, 1, 4, 2, 6]),
    (3, [3, 1, 4, 2, 6], [3, 4, 5, 6, 8]),
    (4, [3, 1, 4, 2, 6], [3, 4, 8, 7, 12]),
    (6, [3, 1, 4, 2, 6], [3, 4, 8, 10, 16]),
    (2, [0, 0, 9], [0, 0, 9]),
]


@pytest.mark.parametrize("n,gaps,ages", NTH)
def test_nth_last_age_golden(spark, n, gaps, ages):
    t, rows = 0.0, []
    for i, g in enumerate(gaps):
        t += g
        rows.append(("k", at(t), i))
    df = spark.createDataFrame(rows, "word string, ts timestamp, seq long")
    # buckets of 2 s force the look-back across bucket edges
    got = nth_last_age(df, "word", "ts", "seq", n=n, start=F.lit(at(0)))
    assert [r["age_seconds"] for r in got.orderBy("seq").collect()] == ages


def test_nth_last_age_hot_key_matches_plain_lag(spark):
    rows = [("hot" if i % 3 else f"k{i % 7}", at(i * 0.37), i) for i in range(600)]
    df = spark.createDataFrame(rows, "word string, ts timestamp, seq long").repartition(5)
    got = nth_last_age(df, "word", "ts", "seq", n=3, start=F.lit(at(0)))
    by_word: dict = {}
    for w, ts, seq in rows:
        by_word.setdefault(w, []).append((ts, seq))
    want = {}
    for w, marks in by_word.items():
        marks.sort()
        for i, (ts, seq) in enumerate(marks):
            ref = marks[i - 2][0] if i >= 2 else at(0)
            want[seq] = int((ts - ref).total_seconds() * 1000) // 1000
    assert {r["seq"]: r["age_seconds"] for r in got.collect()} == want


def test_slot_counts_and_lookup(spark):
    rows = [("foo", at(0.1))] * 3 + [("bar", at(0.2))] * 2 + [("10", at(3.5))]
    df = spark.createDataFrame(rows, "obj string, ts timestamp")
    slots = slot_counts(df, "obj", "ts", 3)
    probes = spark.createDataFrame(
        [(1, "foo", at(1)), (2, "bar", at(2)), (3, "baz", at(1)), (4, "10", at(0)), (5, "10", at(4)), (6, "10", at(7))],
        "probe_id long, obj string, at_ts timestamp",
    )
    got = {r["probe_id"]: r["count"] for r in slot_count_lookup(probes, slots, "obj", "at_ts", 3).collect()}
    assert got == {1: 3, 2: 2, 3: 0, 4: 0, 5: 1, 6: 0}
    totals = {r["obj"]: r["total"] for r in slot_totals(slots, "obj").collect()}
    assert totals == {"foo": 3, "bar": 2, "10": 1}


def test_retire_slots(spark):
    rows = [("a", at(0.5)), ("b", at(0.5)), ("b", at(1.0)), ("b", at(3.5))]
    slots = slot_counts(spark.createDataFrame(rows, "obj string, ts timestamp"), "obj", "ts", 3)
    kept = retire_slots(slots, "obj", F.lit(at(3)))
    assert {r["obj"]: r["total"] for r in kept.collect()} == {"b": 1}
    all_zero = retire_slots(slots, "obj", F.lit(at(3)), drop_zero_totals=False)
    assert {r["obj"]: r["total"] for r in all_zero.collect()} == {"a": 0, "b": 1}


RANKABLE = "obj string, count long, extra string, seq long"


def entries(spark, pairs):
    return spark.createDataFrame([(k, c, None, i) for i, (k, c) in enumerate(pairs)], RANKABLE)


def test_ranking_sort_and_bound(spark):
    df = entries(spark, [("elm", 3), ("ash", 40), ("oak", 12), ("fir", 7)])
    assert [r["obj"] for r in top_n(df, "obj", "count", 10).orderBy("rank").collect()] == ["ash", "oak", "fir", "elm"]
    assert [r["obj"] for r in top_n(df, "obj", "count", 2).orderBy("rank").collect()] == ["ash", "oak"]


def test_merge_replaces_and_does_not_add(spark):
    first = [("elm", 3), ("oak", 12)]
    second = [("fir", 7), ("oak", 5)]
    df = entries(spark, first + second)
    latest = latest_per_key(df, ["obj"], "seq", ["count"])
    got = [(r["obj"], r["count"]) for r in top_n(latest, "obj", "count", 10).orderBy("rank").collect()]
    assert got == [("fir", 7), ("oak", 5), ("elm", 3)]


def test_repeated_key_keeps_latest_even_when_smaller(spark):
    df = entries(spark, [("A", 1), ("A", 3), ("A", 2)])
    assert [(r["obj"], r["count"]) for r in latest_per_key(df, ["obj"], "seq", ["count"]).collect()] == [("A", 2)]


def test_prune_zero_counts(spark):
    arr = spark.createDataFrame(
        [([("fig", 0), ("kiwi", 7), ("pear", 0), ("plum", 1)],), ([],), (None,)],
        "rankings array<struct<obj:string,count:bigint>>",
    )
    got = [r[0] for r in arr.select(prune_zero_counts(F.col("rankings"))).collect()]
    assert [[e["obj"] for e in got[0]], got[1], got[2]] == [["kiwi", "plum"], [], None]


def test_ties_and_forgotten_keys(spark):
    tie = entries(spark, [("b", 5), ("a", 5)])
    assert top_n(tie, "obj", "count", 1).first()["obj"] == "a"
    df = entries(spark, [("a", 10), ("b", 9), ("c", 8), ("a", 1)])
    latest = latest_per_key(df, ["obj"], "seq", ["count"])
    assert [(r["obj"], r["count"]) for r in top_n(latest, "obj", "count", 2).orderBy("rank").collect()] == [
        ("b", 9),
        ("c", 8),
    ]


def test_top_n_per_group_keeps_zero_and_extras(spark):
    rows = [("g1", "a", 0, "x"), ("g1", "b", 2, "y"), ("g2", "a", 1, "z")]
    df = spark.createDataFrame(rows, "grp string, obj string, count long, extra string")
    got = sorted((r["grp"], r["rank"], r["obj"], r["extra"]) for r in top_n_per_group(df, ["grp"], "obj", "count", 5).collect())
    assert got == [("g1", 1, "b", "y"), ("g1", 2, "a", "x"), ("g2", 1, "a", "z")]


@pytest.mark.parametrize("bad", [0, -1, -50])
def test_ranking_size_rejected(spark, bad):
    with pytest.raises(ValueError):
        top_n(entries(spark, [("a", 1)]), "obj", "count", bad)


def test_rankable_rows(spark):
    df = spark.createDataFrame([(None, 1), ("x", -1), (None, -1), ("", 0)], "obj string, count long")
    valid, rejected = split_rankable(df)
    assert [tuple(r) for r in valid.collect()] == [("", 0)]
    assert sorted(r["reason"] for r in rejected.collect()) == ["negative count", "null key", "null key"]
    with pytest.raises(Exception):
        require_rankable(df).collect()
    assert require_rankable(valid).count() == 1


def test_warm_up_and_uneven_division(spark):
    df = timed_keys(spark, [1, 1, 1, 1])
    got = rolling_count(df, "obj", "ts", 9, 3, start=F.lit(at(0)))
    lengths = [r["actual_window_seconds"] for r in got.orderBy("window_end").collect()]
    assert lengths[:4] == [3, 6, 9, 9]
    ten = rolling_count(df, "obj", "ts", 10, 3, start=F.lit(at(0)))
    assert [r["count"] for r in ten.orderBy("window_end").collect()] == [
        r["count"] for r in got.orderBy("window_end").collect()
    ]


def test_suffixes_and_null_word(spark):
    df = spark.createDataFrame([("hi",), (None,), ("",)], "word string")
    assert [r[0] for r in suffix_chain(df).collect()] == ["hi!!!!!!", None, "!!!!!!"]
    assert [r[0] for r in df.select(append_suffix("word")).collect()] == ["hi!!!", None, "!!!"]


def test_feed_keeps_statuses_only(spark):
    values = ['{"text":"hi"}', '{"delete":{}}', '{"limit":{}}', '{"scrub_geo":{}}', '{"warning":{}}', '{"text":', None, '{"text":5}']
    lines = spark.createDataFrame([(i, at(i), v) for i, v in enumerate(values)], "line_id long, received_at timestamp, value string")
    assert [r["text"] for r in status_text(lines).collect()] == ["hi"]


def test_a_notice_with_a_text_but_no_id_is_a_notice(spark):
    # Made-up feed lines: a typed status, a status that only looks like a notice, a notice with a text, others.
    values = ['{"text":"a","id":1}', '{"text":"b","id":2,"limit":{}}', '{"text":"c","limit":{}}', '{"delete":{}}', '{"text":"d"}', None]
    lines = spark.createDataFrame([(i, at(i), v) for i, v in enumerate(values)], "line_id long, received_at timestamp, value string")
    assert {(r["line_id"], r["kind"]) for r in notices(lines).collect()} == {(2, "limit"), (3, "delete")}
    assert {r["line_id"] for r in quarantined(lines).collect()} == {4, 5}
    assert {r["status_id"] for r in statuses(lines).collect()} == {1, 2}


def changes_df(spark):
    log = [
        ("a", "put", "x", 0), ("b", "put", "x", 14), ("c", "put", "x", 15),
        ("d", "put", "x", 0), ("d", "put", "y", 40),
        ("e", "put", "x", 0), ("e", "remove", None, 20),
        ("f", "put", "x", 0), ("f", "put", "y", 45),
        ("g", "put", None, 0),
    ]
    rows = [(i, k, op, v, at(s)) for i, (k, op, v, s) in enumerate(log)]
    return spark.createDataFrame(rows, "change_id long, key string, op string, value string, ts timestamp")


def test_schemas_are_declared():
    from trendstream.sources.tables import SCHEMAS

    assert all(isinstance(s, T.StructType) for s in SCHEMAS.values())


def test_sinks_print_tee_and_count(spark, tmp_path):
    from trendstream.sources.sinks import counting_sink, print_sink, tee

    df = spark.createDataFrame([("a", 1), (None, 2), ("c\nd", 3)], "word string, n long")
    print_sink(df, str(tmp_path / "printed"))
    assert spark.read.text(str(tmp_path / "printed")).count() == 4
    forwarded = tee(df, str(tmp_path / "tee"), str(tmp_path / "forward"))
    assert sorted(r["n"] for r in forwarded.collect()) == [1, 2, 3]
    assert counting_sink(df) == 3


def test_number_rows_with_a_hot_group(spark):
    from trendstream.operators.sequencing import number_rows

    # made-up rows: group "hot" holds most of them, None is a group of its own
    rows = [("hot" if i % 4 else (None if i % 8 == 0 else "cold"), (i * 7919) % 5000, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g string, t long, id long")
    got = number_rows(df, ["g"], [F.col("t"), F.col("id")], "rn", partitions=7).collect()
    want = {}
    for g in {r[0] for r in rows}:
        ordered = sorted((t, i) for gg, t, i in rows if gg == g)
        want.update({i: n + 1 for n, (_, i) in enumerate(ordered)})
    assert {r["id"]: r["rn"] for r in got} == want
