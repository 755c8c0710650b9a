"""Line labels: every count against a plain version, and labels on texts made of good and poor parts."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from compare import sf_dir

from trendstream.llm import line_labels
from trendstream.llm.shapes import in_fold
from trendstream.llm.tables import SCHEMAS, read_corpus

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text: str) -> tuple[int, ...]:
    """Words, their characters, symbols, repeated lines and words in repeated runs, counted one by one."""
    words = WORD.findall(text)
    lines = text.split("\n")
    again = [bool(WORD.search(line)) and line in lines[:at] for at, line in enumerate(lines)]
    runs = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
    repeated = {at + i for at, run in enumerate(runs) if runs.count(run) > 1 for i in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), sum(again), len(repeated)


def test_counts_equal_plain_version(spark):
    dice = random.Random(3)
    # Made up: few different words, so that lines and runs repeat; odd blanks and symbols among them.
    line = lambda: " ".join(dice.choice(["a", "é", "#x", "<b>", "\x1c", "語|", "\xa0"]) for _ in range(dice.randint(0, 9)))
    texts = ["\n".join(dice.choices([line() for _ in range(4)], k=dice.randint(0, 12))) for _ in range(60)]
    texts += [None, "", " \n\t\n \n", "a b c d e f g h " * 3, "a\r\na\r\na", "one " * 8, "one " * 9]
    docs = spark.createDataFrame([(i, text, None, None, None) for i, text in enumerate(texts)], SCHEMAS["documents"])
    field = line_labels.fit_lines([], [])
    got = {r.doc_id: r for r in line_labels.judge_documents(docs, field).collect()}
    for i, text in enumerate(texts):
        r, want = got[i], plain_counts(text or "")
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])
        # A field that saw no poor text takes every line for content.
        assert r.kept == (not r.base_failed) and r.content_words == want[0]


def test_viterbi_finds_the_best_labels():
    dice = np.random.default_rng(2)
    for lines in range(1, 8):
        field = line_labels.LineField(dice.normal(size=3), dice.normal(size=(2, 2)))
        features = dice.normal(size=(lines, 3))
        lean = features @ field.weights

        def worth(labels: list[int]) -> float:
            return sum(x for x, label in zip(lean, labels) if label) + sum(field.moves[a, b] for a, b in zip(labels, labels[1:]))

        best = max(([n >> i & 1 for i in range(lines)] for n in range(1 << lines)), key=worth)
        assert field.content(features) == [bool(label) for label in best]


@pytest.fixture(scope="module")
def held_out(spark):
    """Good and poor texts from which the field did not learn."""
    docs, labels = (read_corpus(spark, sf_dir("sf0.1"), name) for name in ("documents", "labels"))
    rows = docs.where(in_fold(docs.doc_id, *line_labels.HELD_OUT)).join(labels, "doc_id").select("doc_id", "text", "quality").distinct().orderBy("doc_id").collect()
    texts = {quality: [r.text.encode() for r in rows if r.quality == quality and r.text and r.text.split()] for quality in (0, 1)}
    return line_labels.line_field(docs, labels), texts


def test_labels_change_within_a_text(held_out):
    field, texts = held_out
    dice = random.Random(1)
    right, changed = [], 0
    for _ in range(200):
        parts = [(dice.choice(texts[quality]), quality) for quality in dice.sample((0, 1), 2)]
        want = [bool(quality) for text, quality in parts for line in text.split(b"\n") if line.split()]
        got = field.content(line_labels.text_lines(b"\n".join(text for text, _ in parts))[0])
        right.append(np.mean(np.array(got) == np.array(want)))
        changed += len(set(got)) == 2
    assert np.mean(right) > 0.9 and changed > 130
