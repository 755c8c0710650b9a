"""Fill-in-the-middle texts against a plain Python version, reference SQL and their originals."""

from __future__ import annotations

import hashlib
import re

import pytest
from compare import assert_same_rows, sf_dir

from trendstream.llm import fill_in_middle as fim
from trendstream.llm.tables import SCHEMAS

UNIT = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc: int | None, text: str) -> tuple:
    units = UNIT.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc is None else doc}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in (0, 8, 16, 24))
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")) or h3 % 100 >= 50:
        return len(units), "plain", None, None, text
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h4 % 100 < 80:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_outputs_equal_the_plain_version_and_restore(spark, monkeypatch):
    monkeypatch.setattr("trendstream.llm.buffers.BYTES_AT_ONCE", 100)
    texts = [None, "", " ", "\n\t ", "one", " one ", "é ü ß 🎈", "a <P> b", "<", "<S", "x <M", "> y", "<S>", "ends with <", "word " * 3000, "x" * 5000]
    rows = [(i, text, "made up", "s", 1) for i, text in enumerate(texts * 12)] + [(None, "no id at all", None, None, None), (3, "twice", "", "", 0), (3, "twice", "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"].replace("lang", "output").replace("source", "restored"))
    outputs = fim.fill_in_middle(docs)
    got = [tuple(r) for r in fim.restore_texts(outputs).collect()]
    want = [(doc, *plain_version(doc, text or ""), text or "") for doc, text, *_ in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert {r[2] for r in got} == {"plain", "spm", "psm"}
    assert fim.restore_texts(fim.fill_in_middle(docs.limit(0))).count() == 0


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_digests_equal_reference_sql(spark, folder):
    assert assert_same_rows(fim.fill_in_middle_query(spark, sf_dir(folder)), sf_dir(folder), fim.FILL_IN_MIDDLE_SQL)
