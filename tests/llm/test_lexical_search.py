"""Ranked search against scores worked out one by one, and against reference SQL."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from compare import assert_same_rows, sf_dir

from trendstream.llm import lexical_search, treap
from trendstream.llm.tables import SCHEMAS

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_ranking(docs: list[tuple], items: dict, count: int) -> list[tuple]:
    """Each item's best documents, by the scoring rule applied to every pair."""
    counted = [(doc, Counter(terms(text))) for doc, text, *_ in docs]
    having = [c for _, c in counted if c]
    total = sum(map(Counter.total, having))
    df = Counter(t for c in having for t in c)
    out = []
    for item, asked in items.items():
        scores = []
        for doc, counts in counted:
            m = 50 + 50 * counts.total() * len(having) // total
            score = sum(math.floor(1000 * math.log((2 * len(having) + 2) / (2 * df[t] + 1))) * (10**9 * counts[t] // (1000 * counts[t] + 20 * m)) for t in asked if counts[t])
            if score > 0:
                scores.append((-score, doc is not None, doc))
        out += [(item, rank, doc, -score) for rank, (score, _, doc) in enumerate(sorted(scores)[:count], 1)]
    return out


def test_rankings_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "DOCS_PER_BLOCK", 16)
    monkeypatch.setattr(lexical_search, "QUERIES_PER_PASS", 4)
    dice = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Über", "É", "naïve", "x_y", "ALL", "all"]
    text = lambda n: " ".join(dice.choice(words) + dice.choice(["", ",", "_", "\x7f"]) for _ in range(n))
    docs = [(i, text(dice.randint(1, 60)), "en", "s", 1) for i in range(150)]
    # Made up: a large group of copies, repeated rows, and rows without text, terms or id.
    docs += [(200 + i, docs[0][1], "en", "s", 1) for i in range(70)] + [docs[3], docs[3]]
    docs += [(400, None, None, None, None), (401, "", "", "", 0), (402, "!? _", "", "", 0), (None, docs[0][1], "", "", 0), (403, text(30_000), "", "", 0)]
    items = [(i, text(dice.randint(1, 25))) for i in range(9)] + [(9, docs[0][1]), (10, None), (11, ""), (12, "unheard of"), (1, "w1 w2 w1"), (1, "w1 w2 w1")]
    asked: dict[int, set[str]] = {}
    for item, query in items:
        asked.setdefault(item, set()).update(terms(query))
    frame = spark.createDataFrame(docs, SCHEMAS["documents"].replace("lang", "rank").replace("source", "score")).repartition(5)
    got = lexical_search.rank_documents(frame, spark.createDataFrame(items, SCHEMAS["benchmark"]), 20)
    assert sorted(map(tuple, got.collect())) == sorted(plain_ranking(docs, asked, 20))
    assert lexical_search.rank_documents(frame.limit(0), spark.createDataFrame(items, SCHEMAS["benchmark"])).count() == 0
    assert lexical_search.rank_documents(frame, spark.createDataFrame([], SCHEMAS["benchmark"])).count() == 0


@pytest.mark.parametrize(("rows", "columns", "share"), [(1, 1, 1.0), (5, 3, 0.5), (300, 700, 0.1), (3, 2000, 0.9)])
def test_treap_finds_the_largest_sums(rows, columns, share):
    dice = np.random.default_rng(rows)
    grid = (dice.random((rows, columns)) < share) * dice.integers(1, 9, (rows, columns))
    at = np.nonzero(grid)
    built = treap.Treap(*at, grid[at])
    for _ in range(20):
        asked = np.unique(dice.integers(0, rows + 2, 12))
        sums = grid[asked[asked < rows]].sum(axis=0)
        least = max(1, int(np.sort(sums)[-10:][0]))
        found, got = built.best_columns(asked, 10, 1)
        assert sorted(found.tolist()) == np.flatnonzero(sums >= least).tolist()
        assert (sums[found] == got).all()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rankings_equal_reference_sql(spark, folder):
    query = lexical_search.ranked_documents_query(spark, sf_dir(folder))
    assert assert_same_rows(query, sf_dir(folder), lexical_search.RANKED_DOCUMENTS_SQL)
