"""The job command lines: name and mode arguments, output tables, printable lines, reruns."""

from __future__ import annotations

import tempfile

import pytest

from compare import normalize_rows, sf_dir
from trendstream.plans import corrections, exclamation, expiry, feed_landing, feeds, ingest, rankings, rolling_top_words, word_counts
from trendstream.session import build_session, checkpoint_root
from trendstream.sources.tables import read_table


def _out() -> str:
    return tempfile.mkdtemp(prefix="job-")


def test_mode_is_checked():
    with pytest.raises(ValueError):
        build_session("x", "Cluster")


def test_checkpoint_root_is_read_from_the_session(spark):
    assert checkpoint_root(spark)


def test_rolling_top_words_job(spark):
    out = _out()
    rolling_top_words.main(["trending", "local", "--input", sf_dir("sf0.001"), "--output", out])
    rankings_table = spark.read.parquet(f"{out}/rankings")
    assert normalize_rows(rankings_table.collect()) == normalize_rows(
        rolling_top_words.rolling_top_words_query(spark, sf_dir("sf0.001")).collect()
    )
    lines = spark.read.parquet(f"{out}/lines")
    assert lines.count() == rankings_table.select("window_end").distinct().count()
    assert lines.first()["value"].endswith("]")


def test_word_count_job(spark):
    out = _out()
    word_counts.main(["counts", "local", "--input", sf_dir("sf0.001"), "--output", out])
    assert spark.read.parquet(f"{out}/counts").count() == word_counts.word_count_query(spark, sf_dir("sf0.001")).count()


def test_ranker_job_writes_rejects(spark):
    out = _out()
    rankings.main(["ranker", "local", "--input", sf_dir("odd"), "--output", out])
    rejects = spark.read.parquet(f"{out}/rejects")
    assert rejects.count() > 0
    assert set(r["reason"] for r in rejects.select("reason").distinct().collect()) <= {"null key", "negative count"}
    assert spark.read.parquet(f"{out}/lines").count() > 0


def test_feed_relay_job_prints_and_forwards(spark, capsys):
    out = _out()
    feeds.main(["relay", "local", "--input", sf_dir("odd"), "--output", out])
    forwarded = spark.read.parquet(f"{out}/statuses")
    printed = spark.read.text(f"{out}/printed")
    assert forwarded.count() == feeds.feed_relay_query(spark, sf_dir("odd")).count()
    assert printed.count() >= forwarded.count()
    assert "broken lines skipped" in capsys.readouterr().out


def test_suffix_chain_job_logs_stages(spark):
    out = _out()
    exclamation.main(["exclaim", "local", "--input", sf_dir("sf0.001"), "--output", out])
    log = [r["value"] for r in spark.read.text(f"{out}/log").collect()]
    assert any(line.startswith("exclaim1: ") and line.endswith("!!!") for line in log)
    assert any(line.startswith("exclaim2: ") and line.endswith("!!!!!!") for line in log)


def test_multi_source_job_counts_consumed_rows(spark, capsys):
    out = _out()
    exclamation.main(["multi", "local", "--input", sf_dir("sf0.001"), "--output", out, "--job", "multi_source_suffix"])
    n = spark.read.parquet(f"{out}/words").count()
    assert f"sink consumed {n} rows" in capsys.readouterr().out


def test_ingest_rerun_changes_nothing(spark):
    out = _out()
    args = ["land", "local", "--input", sf_dir("odd"), "--output", out]
    ingest.main(args)
    first = normalize_rows(spark.read.parquet(f"{out}/word_events").collect())
    ingest.main(args)
    again = spark.read.parquet(f"{out}/word_events")
    assert normalize_rows(again.collect()) == first
    assert again.select("event_id").distinct().count() == again.count()
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.count() + again.count() == spark.read.parquet(f"{sf_dir('odd')}/word_events.parquet").select(
        "event_id"
    ).distinct().count()


def test_state_merge_job_can_run_again(spark):
    out = _out()
    args = ["state", "local", "--input", sf_dir("odd"), "--output", out]
    want = normalize_rows(expiry.ttl_current_state_query(spark, sf_dir("odd")).collect())
    for _ in range(2):
        expiry.main(args)
        assert normalize_rows(expiry.live_entries(expiry.state_table(spark, f"{out}/state")).collect()) == want
    aside = expiry.set_aside_table(spark, f"{out}/set_aside").read()
    assert normalize_rows(aside.collect()) == normalize_rows(expiry.ttl_set_aside_query(spark, sf_dir("odd")).collect())


def test_feed_landing_job_can_run_again(spark):
    out = _out()
    args = ["land", "local", "--input", sf_dir("odd"), "--output", out]
    for _ in range(2):
        feed_landing.main(args)
        landed = feed_landing.status_table(spark, out).read()
        assert normalize_rows(landed.collect()) == normalize_rows(feeds.status_ingest_query(spark, sf_dir("odd")).collect())


def test_corrected_rankings_equal_those_of_all_rows(spark):
    out = _out()
    args = ["correct", "local", "--input", sf_dir("sf0.001"), "--output", out]
    table = corrections.ranking_table(spark, f"{out}/rankings")
    table.merge(corrections.published_rankings(read_table(spark, sf_dir("sf0.001"), "word_events")))
    published = table.read()
    for _ in range(2):  # the second run has nothing left to correct
        corrections.main(args)
        want = rolling_top_words.rolling_top_words_query(spark, sf_dir("sf0.001"))
        assert normalize_rows(table.read().collect()) == normalize_rows(want.collect())
        assert table.version() == 1
    # Readers of the version before keep what they had.
    assert published.exceptAll(table.read()).count() > 0


@pytest.mark.parametrize("job", ["word_count", "top_n", "status_ingest", "ttl_current_state", "ttl_expirations", "multi_source_suffix"])
def test_stream_command_line_runs_once_and_resumes(spark, job):
    from trendstream.streaming import run

    out, ck = _out(), _out()
    args = [job, "stream", "local", "--input", sf_dir("sf0.001"), "--output", f"{out}/o", "--checkpoint", f"{ck}/c", "--once"]
    run.main(args)
    run.main(args)
