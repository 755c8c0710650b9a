"""Line labelling: a linear-chain conditional random field marks each line as content or boilerplate."""

from __future__ import annotations

import random
from collections.abc import Iterator
from itertools import islice
from operator import eq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trendstream.llm.shapes import N_SHAPE, SYMBOLS, labelled_sample, shape
from trendstream.llm.tables import read_corpus
from trendstream.llm.words import shingle_codes, texts_of, word_codes

SAMPLE_PER_CLASS = 1500
HELD_OUT = (5, 0)
N_FEATURES = N_SHAPE + 3
# Training texts are cut into passages of so many lines; so many passages are joined to a text to learn from.
PASSAGE_LINES = 16
PASSAGES = 4
MIN_CONTENT = 0.5
MIN_WORDS = 20
REPEAT_WINDOW = 8
MAX_REPEAT_PERCENT = 30
WHITE = b" \t\n\r\x0b\x0c"
JUDGED = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, content_words long"
)


class LineField(NamedTuple):
    """Weights of a two-label chain: label 1 is content, 0 boilerplate."""

    weights: np.ndarray  # how far each feature speaks for content
    moves: np.ndarray  # [from, to]

    def content(self, features: np.ndarray) -> list[bool]:
        """The most probable labels of a text's lines, by Viterbi decoding."""
        (a, b), (c, d) = self.moves.tolist()
        leans = (features @ self.weights).tolist()
        poor, good = 0.0, sum(leans[:1])
        back = []
        for lean in leans[1:]:
            back.append((poor + b >= good + d, poor + a >= good + c))
            poor, good = max(poor + a, good + c), max(poor + b, good + d) + lean
        out = [good >= poor][: len(leans)]
        for good_from_poor, poor_from_poor in reversed(back):
            out.append(not (good_from_poor if out[-1] else poor_from_poor))
        return out[::-1]


def line_features(line: bytes, words: list[bytes], repeated: bool) -> list[float]:
    """A line's shape, how many of its words repeat the one before, whether it repeats an earlier line, and a constant."""
    again = sum(map(eq, words, islice(words, 1, None))) / len(words)
    return [*shape(line, words), again, float(repeated), 1.0]


def text_lines(text: bytes) -> tuple[np.ndarray, list[int], int]:
    """Features and word counts of the lines that have words, and how many repeat an earlier line."""
    seen: set[bytes] = set()
    features, counts, repeats = [], [], 0
    for line in text.split(b"\n"):
        if words := line.split():
            repeated = line in seen
            repeats += repeated
            seen.add(line)
            features.append(line_features(line, words, repeated))
            counts.append(len(words))
    return np.array(features).reshape(-1, N_FEATURES), counts, repeats


def fit_lines(chains: list[np.ndarray], labels: list[list[int]], rounds: int = 150, step: float = 0.2, ridge: float = 1e-3) -> LineField:
    """Fit the field by its likelihood: line ``t`` of ``chains[i]`` carries the label ``labels[i][t]``.

    Without both labels every line is content.
    """
    if len({label for chain in labels for label in chain}) < 2:
        return LineField(np.array([0.0] * (N_FEATURES - 1) + [1.0]), np.zeros((2, 2)))
    longest = max(map(len, chains))
    x = np.zeros((len(chains), longest, N_FEATURES))
    there, y = np.zeros((2, len(chains), longest))
    for i, (chain, marks) in enumerate(zip(chains, labels)):
        x[i, : len(chain)] = chain
        y[i, : len(chain)] = marks
        there[i, : len(chain)] = 1
    n = there.sum()
    kept = there[:, 1:].astype(bool)
    seen_moves = np.array([[((y[:, :-1] == a) & (y[:, 1:] == b) & kept).sum() for b in (0, 1)] for a in (0, 1)])
    params = np.zeros(N_FEATURES + 4)
    first, second = np.zeros_like(params), np.zeros_like(params)
    for turn in range(1, rounds + 1):
        weights, moves = params[:-4], params[-4:].reshape(2, 2)
        lean = np.stack([np.zeros(there.shape), x @ weights], -1)
        ahead, behind = lean.copy(), np.zeros_like(lean)
        for t in range(1, longest):
            ahead[:, t] = np.logaddexp(ahead[:, t - 1, 0, None] + moves[0], ahead[:, t - 1, 1, None] + moves[1]) + lean[:, t]
        for t in range(longest - 2, -1, -1):
            onward = behind[:, t + 1] + lean[:, t + 1]
            seen = np.logaddexp(onward[:, 0, None] + moves[:, 0], onward[:, 1, None] + moves[:, 1])
            behind[:, t] = np.where(kept[:, t, None], seen, 0)
        both = ahead + behind
        chance = np.exp(both[..., 1] - np.logaddexp(both[..., 0], both[..., 1]))
        slope_w = np.einsum("it,itf->f", (y - chance) * there, x) / n
        pair = ahead[:, :-1, :, None] + moves + (lean + behind)[:, 1:, None, :]
        pair = np.exp(pair - np.logaddexp.reduce(pair.reshape(*pair.shape[:2], 4), -1)[..., None, None])
        slope_m = (seen_moves - (pair * kept[..., None, None]).sum((0, 1))) / n
        slope = np.concatenate([slope_w, slope_m.ravel()]) - ridge * params
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        params = params + step * first / (1 - 0.9**turn) / (np.sqrt(second / (1 - 0.99**turn)) + 1e-8)
    return LineField(params[:-4], params[-4:].reshape(2, 2))


def mixed_texts(sample: list[tuple[bytes, int]]) -> list[tuple[bytes, list[int]]]:
    """Texts joined from passages of good and poor ones, with the quality of each line that has words.

    A labelled document has one quality throughout.  Only texts in which it
    changes can teach the field where content ends and boilerplate begins.
    """
    passages = []
    for text, quality in sample:
        lines = [line for line in text.split(b"\n") if line.split()]
        passages += [(lines[at : at + PASSAGE_LINES], quality) for at in range(0, len(lines), PASSAGE_LINES)]
    random.Random(0).shuffle(passages)
    joined = (passages[at : at + PASSAGES] for at in range(0, len(passages), PASSAGES))
    return [(b"\n".join(line for lines, _ in parts for line in lines), [quality for lines, quality in parts for _ in lines]) for parts in joined]


def line_field(docs: DataFrame, labels: DataFrame) -> LineField:
    """A field fitted on lines of labelled documents: lines of poor documents stand for boilerplate."""
    texts = mixed_texts(labelled_sample(docs, labels, HELD_OUT, SAMPLE_PER_CLASS))
    return fit_lines([text_lines(text)[0] for text, _ in texts], [marks for _, marks in texts])


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    """How many words lie in runs of ``window`` words that occur twice or more, the first included."""
    if len(words) <= window:
        return 0
    codes = shingle_codes(word_codes(words), window)
    order = np.argsort(codes, kind="stable")
    same = codes[order][1:] == codes[order][:-1]
    if not same.any():
        return 0
    twice = np.zeros(len(codes), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(twice)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges[:-1]) > 0).sum())


def judge_documents(docs: DataFrame, field: LineField) -> DataFrame:
    """One row per document: counts of its text, the base rules' verdict, and whether it is kept.

    A document is kept if it passes the base rules (enough words, few repeats)
    and at least half of its words stand in content lines.  A null text has no
    words.  Repeated rows stay; other columns are ignored.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "content_words"]
        kinds = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.int64()]
        for batch in batches:
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text"))):
                words = text.split()
                features, counts, repeats = text_lines(text)
                content = sum(n for n, good in zip(counts, field.content(features)) if good)
                again = repeated_words(words)
                failed = len(words) < MIN_WORDS or 100 * again > MAX_REPEAT_PERCENT * len(words)
                chars = len(text.translate(None, WHITE).decode())
                symbols = len(text) - len(text.translate(None, SYMBOLS))
                rows.append((doc, len(words), chars, symbols, repeats, again, failed, not failed and content >= MIN_CONTENT * len(words), content))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return docs.select("doc_id", "text").mapInArrow(judged, JUDGED)


def content_rules_query(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its words, repeats and content lines."""
    docs = read_corpus(spark, folder, "documents")
    return judge_documents(docs, line_field(docs, read_corpus(spark, folder, "labels")))
