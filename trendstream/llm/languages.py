"""Language of a text by prediction by partial matching, a compression model.

For each language, a tree of contexts (the last 0 to ORDER bytes) counts which
byte came next in that language's sample.  A context that saw q different bytes
in n places gives byte b, seen c times, the probability

    c / (n + q) + q / (n + q) * (probability of b in the context one byte shorter)

so q / (n + q) escapes to the shorter context, and the shortest one escapes to
equal chances.  These are true probabilities: their logs add up to the exact
length of the text's code in each language, and the shortest code wins.  The
counts stay as they were learned while texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.llm.buffers import byte_slices, flat
from trendstream.llm.shapes import in_fold
from trendstream.llm.tables import read_corpus

HELD_OUT = (5, 0)
ORDER = 4
# The samples of all languages: at most so many texts of each, and so many bytes together.
TEXTS_PER_LANGUAGE = 1000  # Spark drops higher ranks before the shuffle only up to this number
SAMPLE_BYTES = 4_000_000
TABLE_BITS = 21
UNKNOWN = "und"
PREDICTIONS = "doc_id long, held_out boolean, lang_pred string, score double"


class Index:
    """Places of numbers in a sorted list.  A table by hash finds most of them at once."""

    def __init__(self, known: np.ndarray) -> None:
        self.known = known
        self.table = np.zeros(1 << TABLE_BITS, np.int32)
        self.table[self.slots(known)] = np.arange(len(known))

    def slots(self, codes: np.ndarray) -> np.ndarray:
        return codes * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - TABLE_BITS)

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each code stands in the list, and whether it does."""
        at = self.table[self.slots(codes)]
        there = self.known[at] == codes
        rest = np.flatnonzero(~there)
        place = np.minimum(np.searchsorted(self.known, codes[rest]), len(self.known) - 1)
        at[rest] = place
        there[rest] = self.known[place] == codes[rest]
        return at, there


class Level(NamedTuple):
    """What contexts of one length say, for all languages: a column for each."""

    runs: Index  # each known context with a byte after it, as one number
    logs: np.ndarray  # log2 of that byte's probability there
    contexts: Index  # the known contexts
    escapes: np.ndarray  # log2 of the chance to escape; 0 where a language lacks the context


class Model(NamedTuple):
    languages: list[str]
    priors: np.ndarray  # log2 of each language's share of the training documents
    levels: list[Level]  # by context length


def contexts_of(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Each byte with the ORDER bytes before it in its text, as one number; zeros stand before a text."""
    codes = data.astype(np.uint64)
    place = np.arange(len(data)) - np.repeat(edges[:-1], np.diff(edges))
    for back in range(1, ORDER + 1):
        before = np.zeros(len(data), np.uint64)
        before[back:] = data[:-back] if back < len(data) else 0
        before[place < back] = 0
        codes |= before << np.uint64(8 * back)
    return codes


def shortened(codes: np.ndarray, order: int) -> np.ndarray:
    """The codes with only the last ``order`` bytes before each byte."""
    return codes & np.uint64((1 << 8 * (order + 1)) - 1)


def sums_by_text(values: np.ndarray, owner: np.ndarray, texts: int) -> np.ndarray:
    """The sum of the rows of ``values`` for each text; ``owner`` (ascending) says which text a row is of."""
    out = np.zeros((texts, values.shape[1]))
    if len(owner):
        starts = np.flatnonzero(np.append(True, owner[1:] != owner[:-1]))
        out[owner[starts]] = np.add.reduceat(values, starts, axis=0, dtype=np.float64)
    return out


def learn(samples: dict[str, list[bytes]], shares: dict[str, float]) -> Model:
    """The model of these texts by language; ``shares`` says how common each language is."""
    languages = sorted(samples)
    if not languages:
        return Model([], np.zeros(0), [])
    codes = [contexts_of(*flat(pa.array(samples[language], pa.binary()))) for language in languages]
    levels: list[Level] = []
    for order in range(ORDER + 1):
        counted = [np.unique(shortened(c, order), return_counts=True) for c in codes]
        runs = np.unique(np.concatenate([known for known, _ in counted])) if order else np.arange(256, dtype=np.uint64)
        contexts = np.unique(runs >> np.uint64(8))
        columns = []
        for column, (known, n) in enumerate(counted):
            place = np.searchsorted(contexts, known >> np.uint64(8))
            total = np.bincount(place, weights=n, minlength=len(contexts))
            kinds = np.bincount(place, minlength=len(contexts))
            escape = np.where(total > 0, kinds / np.maximum(total + kinds, 1), 1.0)
            shorter = np.full(len(runs), 1 / 256)
            if order:
                at, _ = levels[-1].runs.find(shortened(runs, order - 1))
                shorter = np.exp2(levels[-1].logs[at, column])
            owner = np.searchsorted(contexts, runs >> np.uint64(8))
            chance = escape[owner] * shorter
            seen = np.searchsorted(runs, known)
            chance[seen] += n / (total + kinds)[place]
            columns.append((np.log2(chance), np.log2(escape)))
        logs, escapes = (np.stack(part, axis=1).astype(np.float32) for part in zip(*columns))
        levels.append(Level(Index(runs), logs, Index(contexts), escapes))
    return Model(languages, np.log2([shares[language] for language in languages]), levels)


def code_lengths(data: np.ndarray, edges: np.ndarray, model: Model) -> np.ndarray:
    """The bits that each text takes in each language."""
    texts = len(edges) - 1
    logs = np.zeros((texts, len(model.languages)))
    codes, owner = contexts_of(data, edges), np.repeat(np.arange(texts), np.diff(edges))
    for order in range(ORDER, -1, -1):
        level = model.levels[order]
        codes = shortened(codes, order)
        at, there = level.runs.find(codes)
        logs += sums_by_text(level.logs[at[there]], owner[there], texts)
        codes, owner = codes[~there], owner[~there]
        context, known = level.contexts.find(codes >> np.uint64(8))
        logs += sums_by_text(level.escapes[context[known]], owner[known], texts)
    return -logs


def training_sample(docs: DataFrame) -> tuple[dict[str, list[bytes]], dict[str, float]]:
    """Texts to learn each language from, and each language's share of the training documents.

    A language's texts come in the order of a hash, the same in every run.
    Its sample ends before the text that would take it past its part of SAMPLE_BYTES.
    """
    usable = docs.where("lang is not null and text is not null and doc_id is not null").where(~in_fold(F.col("doc_id"), *HELD_OUT))
    shares = {r.lang: r["count"] for r in usable.groupBy("lang").count().collect()}
    if not shares:
        return {}, {}
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id", "size")
    sizes = usable.select("lang", "doc_id", F.octet_length("text").alias("size")).where(F.col("size") <= SAMPLE_BYTES // len(shares))
    first = sizes.withColumn("number", F.row_number().over(drawn)).where(F.col("number") <= TEXTS_PER_LANGUAGE)
    picked = first.withColumn("bytes", F.sum("size").over(drawn)).where(F.col("bytes") <= SAMPLE_BYTES // len(shares))
    # At most TEXTS_PER_LANGUAGE ids of each language.
    ids = F.broadcast(picked.select("doc_id", "lang").distinct())
    samples: dict[str, list[bytes]] = {language: [] for language in shares}
    for language, text in usable.join(ids, ["doc_id", "lang"]).select("lang", "text").collect():
        samples[language].append(text.encode())
    total = sum(shares.values())
    return samples, {language: n / total for language, n in shares.items()}


def predict_languages(docs: DataFrame, model: Model) -> DataFrame:
    """One row per document: doc_id, held_out, lang_pred and score, the probability of that language.

    A null text, a text without a letter, and every text if nothing was learned
    is ``und`` with score 0.  Whole texts are scored.  Repeated rows each give a
    row; columns other than doc_id and text are ignored.
    """

    def predicted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN])
        for batch in batches:
            for part in byte_slices(batch, "text"):
                lengths = code_lengths(*flat(part.column("text")), model) - model.priors
                best = lengths.argmin(axis=1)
                score = 1 / np.exp2(lengths.min(axis=1, keepdims=True) - lengths).sum(axis=1)
                known = part.column("has_letter").to_numpy(zero_copy_only=False)
                arrays = [pa.array(names[np.where(known, best, -1)], pa.string()), pa.array(np.where(known, score, 0.0))]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), part.column("held_out"), *arrays], ["doc_id", "held_out", "lang_pred", "score"])

    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long"), in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"), "text", has_letter.alias("has_letter"))
    if not model.languages:
        return rows.select("doc_id", "held_out", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(predicted, PREDICTIONS)


def document_languages_query(spark: SparkSession, folder: str) -> DataFrame:
    """The predicted language of every document, learned from those outside the held-out fold."""
    docs = read_corpus(spark, folder, "documents")
    return predict_languages(docs, learn(*training_sample(docs)))
