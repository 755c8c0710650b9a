"""Language prediction: code lengths against a plain Python version, and held-out accuracy."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from compare import sf_dir

from trendstream.llm import languages
from trendstream.llm.buffers import flat
from trendstream.llm.tables import SCHEMAS, read_corpus


def plain_code_length(sample: list[bytes], text: bytes) -> float:
    counts: Counter[tuple[bytes, int]] = Counter()
    for learned in sample:
        padded = bytes(languages.ORDER) + learned
        for i in range(languages.ORDER, len(padded)):
            for order in range(languages.ORDER + 1):
                counts[padded[i - order : i], padded[i]] += 1

    def chance(context: bytes, byte: int) -> float:
        shorter = chance(context[1:], byte) if context else 1 / 256
        seen = [n for (c, _), n in counts.items() if c == context]
        return (counts[context, byte] + len(seen) * shorter) / (sum(seen) + len(seen)) if seen else shorter

    padded = bytes(languages.ORDER) + text
    return -sum(math.log2(chance(padded[i - languages.ORDER : i], padded[i])) for i in range(languages.ORDER, len(padded)))


def test_code_lengths_equal_the_plain_version():
    samples = {"a": [b"abra cadabra", b"", b"abab"], "b": ["übel ü".encode(), b"zzz"]}
    model = languages.learn(samples, {"a": 0.75, "b": 0.25})
    texts = ["abra", "", "x", "zz übel", "cadüb", "\0\0a"]
    got = languages.code_lengths(*flat(pa.array(texts)), model)
    want = [[plain_code_length(samples[name], text.encode()) for name in "ab"] for text in texts]
    assert np.allclose(got, want, atol=1e-4)
    # All bytes that may come next share one probability of 1.
    nexts = languages.code_lengths(*flat(pa.array([b"abr" + bytes([b]) for b in range(256)], pa.binary())), model)
    before = languages.code_lengths(*flat(pa.array([b"abr"], pa.binary())), model)
    assert np.allclose(np.exp2(before - nexts).sum(axis=0), 1, atol=1e-4)


def made_up_docs() -> list[tuple]:
    """Random words over two sets of letters, with odd rows among them."""
    dice = random.Random(2)
    rows = []
    for doc in range(300):
        lang, letters = dice.choice([("xx", "aeiouklm"), ("yy", "bcdfghéü")])
        text = " ".join("".join(dice.choice(letters) for _ in range(dice.randint(2, 6))) for _ in range(dice.randint(3, 40)))
        rows.append((doc, text, None if doc % 50 == 0 else lang, "s", 1))
    return rows


def test_odd_texts_and_held_out_accuracy(spark):
    rows = made_up_docs()
    odd = [(300, None), (301, ""), (302, " 123 !? "), (303, "🎈"), (304, "kale " * 200_000), (304, "kale " * 200_000), (None, "milk")]
    docs = spark.createDataFrame([*rows, *[(doc, text, "xx", "s", 1) for doc, text in odd]], SCHEMAS["documents"].replace("n_chars", "score"))
    model = languages.learn(*languages.training_sample(docs))
    got = languages.predict_languages(docs, model).collect()
    assert len(got) == len(rows) + len(odd)
    by_id = {r.doc_id: r for r in got}
    assert [by_id[i].lang_pred for i in (300, 301, 302, 303, 304, None)] == ["und"] * 4 + ["xx"] * 2
    assert all(0 <= r.score <= 1 for r in got)
    wrong = [doc for doc, _, lang, *_ in rows if lang and by_id[doc].lang_pred != lang]
    assert not wrong
    assert all(r.held_out == (r.doc_id is not None and zlib.crc32(str(r.doc_id).encode()) % 5 == 0) for r in got)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "a text", None, "s", 1)], SCHEMAS["documents"])
    for part, want in ((docs, [(1, False, "und", 0.0)]), (docs.limit(0), [])):
        got = languages.predict_languages(part, languages.learn(*languages.training_sample(part)))
        assert [tuple(r) for r in got.collect()] == want


@pytest.mark.parametrize("folder", ["sf0.01"])
def test_held_out_documents_get_their_language(spark, folder):
    docs = read_corpus(spark, sf_dir(folder), "documents")
    got = languages.document_languages_query(spark, sf_dir(folder)).where("held_out").join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert len(got) > 100
    assert sum(r.lang_pred == r.lang for r in got) >= 0.98 * len(got)
