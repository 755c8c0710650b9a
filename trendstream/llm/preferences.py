"""Bradley-Terry ranking of documents: a score learned from pairs of which one is preferred."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from trendstream.llm.shapes import in_fold, labelled, labelled_sample, shape
from trendstream.llm.tables import read_corpus
from trendstream.llm.words import texts_of

# Weights are learned from at most so many rows of each quality, outside one fold of five.
SAMPLE_PER_CLASS = 2000
HELD_OUT = (5, 0)
ACCEPT = 0.3
PAIRS = 40_000
# The limit's rank is off by at most one row in so many.
QUANTILE_ACCURACY = 100_000


class Ranker(NamedTuple):
    """Weights of the standardized features, and the raw score that the quantile sets as the limit."""

    weights: np.ndarray
    limit: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Scores from 0 to 1; ``ACCEPT`` lies at the limit."""
        raw = features @ self.weights - self.limit + np.log(ACCEPT / (1 - ACCEPT))
        return 1 / (1 + np.exp(-np.clip(raw, -50, 50)))


def fit_weights(features: np.ndarray, quality: np.ndarray, rounds: int = 30, ridge: float = 1e-3, seed: int = 7) -> np.ndarray | None:
    """Learn from pairs of a good and a poor document, by logistic loss on feature differences.

    Without both kinds there is no preference to learn.
    """
    good, poor = features[quality == 1], features[quality == 0]
    if not len(good) or not len(poor):
        return None
    scale = features.std(0) + 1e-6
    dice = np.random.default_rng(seed)
    pairs = (good[dice.integers(len(good), size=PAIRS)] - poor[dice.integers(len(poor), size=PAIRS)]) / scale
    weights = np.zeros(pairs.shape[1])
    for _ in range(rounds):  # Newton steps
        p = 1 / (1 + np.exp(-np.clip(pairs @ weights, -30, 30)))
        slope = pairs.T @ (1 - p) / PAIRS - ridge * weights
        bend = (pairs * (p * (1 - p))[:, None]).T @ pairs / PAIRS + ridge * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights / scale


def score_limit(docs: DataFrame, known: DataFrame, weights: np.ndarray) -> float:
    """The raw score that leaves as many of all ``known`` (doc_id, quality) rows below it as are poor."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [float(np.dot(shape(text, text.split()), weights)) for text in texts_of(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(raw, pa.float64())], ["doc_id", "raw"])

    # Scores meet the labels, so no text is shuffled.
    rows = docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, raw double").join(known, "doc_id").select("raw", "quality").checkpoint()
    count, poor = rows.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 0)).first()
    around = F.array(F.lit((poor - 0.5) / count), F.lit((poor + 0.5) / count))
    return sum(rows.agg(F.percentile_approx("raw", around, QUANTILE_ACCURACY)).first()[0]) / 2


def quality_ranker(docs: DataFrame, labels: DataFrame) -> Ranker:
    """A ranker fitted on the labelled documents outside the held-out fold; without both qualities it accepts every document."""
    rows = labelled_sample(docs, labels, HELD_OUT, SAMPLE_PER_CLASS)
    features = np.array([shape(text, text.split()) for text, _ in rows])
    weights = fit_weights(features, np.array([quality for _, quality in rows]))
    if weights is None:
        return Ranker(np.zeros(features.shape[1] if features.ndim == 2 else 0), -1.0)
    return Ranker(weights, score_limit(docs, labelled(labels, HELD_OUT), weights))


def score_quality(docs: DataFrame, ranker: Ranker, name: str = "score") -> DataFrame:
    """``docs`` with its score from 0 to 1 as column ``name``; a null text is scored as an empty one.

    A column that already has that name is replaced.
    """
    docs = docs.drop(name)
    names = docs.columns

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            features = np.array([shape(text, text.split()) for text in texts_of(batch.column("text"))])
            scores = ranker.scores(features) if len(ranker.weights) and len(features) else np.ones(batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], [*names, name])

    return docs.mapInArrow(scored, StructType([*docs.schema.fields, StructField(name, DoubleType())]))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that the ranker accepts, with their columns."""
    return score_quality(docs, quality_ranker(docs, labels), "_quality").where(F.col("_quality") >= ACCEPT).drop("_quality")


def document_quality_query(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, and whether it is good enough to keep."""
    docs = read_corpus(spark, folder, "documents").select("doc_id", "text")
    ranker = quality_ranker(docs, read_corpus(spark, folder, "labels"))
    return score_quality(docs, ranker).select(
        "doc_id", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"), "score", (F.col("score") >= ACCEPT).cast("int").alias("predicted")
    )
