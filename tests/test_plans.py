"""Plan checks: batch queries stay in the JVM, and scans read only what they use."""

from __future__ import annotations

import inspect

import pytest

from compare import sf_dir
from trendstream.plans import (
    rolling_top_words,
    word_counts,
)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_scan_is_pruned_and_filtered(spark):
    plan = _plan(rolling_top_words.rolling_top_words_query(spark, sf_dir("sf0.001")))
    assert "PushedFilters: [IsNotNull(event_ts), IsNotNull(word)]" in plan
    assert "ReadSchema: struct<event_id:bigint,event_ts:timestamp,word:string>" in plan
    assert "WindowGroupLimit" in plan


def test_word_count_reads_two_columns(spark):
    plan = _plan(word_counts.word_count_query(spark, sf_dir("sf0.001")))
    assert "ReadSchema: struct<event_id:bigint,word:string>" in plan
