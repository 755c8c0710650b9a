"""Influence of the feed's users against the equations it solves."""

from __future__ import annotations

import datetime as dt
import json

import numpy as np
import pytest

from compare import sf_dir
from trendstream.plans.influence import mention_rank, mention_rank_query

NOON = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)


def solved(links: set[tuple[str, str]], users: set[str]) -> dict[str, float]:
    """The scores from one linear system over all users."""
    order = sorted(users)
    at, n = {user: i for i, user in enumerate(order)}, len(users)
    passed = np.full((n, n), 1 / n)
    for user in order:
        if targets := [b for a, b in links if a == user]:
            passed[:, at[user]] = 0
            passed[[at[b] for b in targets], at[user]] = 1 / len(targets)
    scores = np.linalg.solve(np.eye(n) - 0.85 * passed, np.full(n, 0.15 / n))
    return dict(zip(order, scores.tolist()))


def test_scores_solve_the_equations(spark):
    # Made-up statuses: repeated and self mentions, addresses, names beyond ASCII, a name that isn't a string.
    said = [
        ("Ann", "hi @bob and @BOB, @cy_1!"), ("ann", "@ann me@home.org @"), ("bob", "@@cy_1"), ("Élan", "@ann@bob"),
        ("cy_1", "no one"), ("dora", "@éa @x-y"), (7, "@nobody"), ("dora", "@ann"), ("dora", "@ann"),
    ]
    values = [json.dumps({"text": text, "user": {"screen_name": name}}) for name, text in said] + [None, "", "[]", '{"text":"@lost"}']
    lines = spark.createDataFrame([(i, NOON, value) for i, value in enumerate(values)], "line_id long, received_at timestamp, value string")
    links = {("ann", "bob"), ("ann", "cy_1"), ("bob", "cy_1"), ("Élan", "ann"), ("dora", "x"), ("dora", "ann")}
    want = solved(links, {"ann", "bob", "cy_1", "Élan", "dora", "x"})
    got = {r.screen_name: r for r in mention_rank(lines).collect()}
    assert {name: r.score for name, r in got.items()} == pytest.approx(want, rel=1e-8)
    assert {name: r.mentioned_by for name, r in got.items()} == {name: sum(b == name for _, b in links) for name in want}
    assert mention_rank(lines.limit(0)).count() == 0


def test_scores_of_the_feed_sum_to_one(spark):
    rows = mention_rank_query(spark, sf_dir("odd")).collect()
    assert sum(r.score for r in rows) == pytest.approx(1) and len({r.screen_name for r in rows}) == len(rows) > 100
