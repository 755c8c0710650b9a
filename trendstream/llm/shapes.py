"""What a text looks like, whatever its language: the features of the quality models."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
LOWER = bytes(range(97, 123))
DIGITS = b"0123456789"
LOUD = b"!?"
N_SHAPE = 10


def share(text: bytes, chars: bytes) -> float:
    """The share of ``text`` that ``chars`` make up."""
    return 1 - len(text.translate(None, chars)) / len(text) if text else 0.0


def shape(text: bytes, words: list[bytes]) -> list[float]:
    """Ten numbers from 0 to about 1 that describe ``text``, whose words are ``words``."""
    count = len(words)
    upper, lower = share(text, UPPER), share(text, LOWER)
    distinct = len(set(words)) / count if count else 1.0
    return [
        min(1.0, 10 * share(text, SYMBOLS)),
        min(1.0, 10 * share(text, b"|")),
        upper / (upper + lower) if upper else 0.0,
        share(text, DIGITS),
        min(1.0, 10 * share(text, LOUD)),
        1 - distinct,
        1 / (1 + count),
        min(2.0, len(text) / (count or 1) / 20),
        float(np.log1p(count)) / 10,
        float(share(text, SYMBOLS) > 0.02),
    ]


def in_fold(key: Column, folds: int, fold: int) -> Column:
    """Whether the crc32 of ``key`` as text leaves ``fold`` when divided by ``folds``; a null key does not."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(False))


def labelled(labels: DataFrame, held_out: tuple[int, int]) -> DataFrame:
    """Each doc_id and its quality, 0 or 1, outside the held-out fold."""
    return labels.where("quality in (0, 1) and doc_id is not null").where(~in_fold(F.col("doc_id"), *held_out)).select("doc_id", "quality").distinct()


def labelled_sample(docs: DataFrame, labels: DataFrame, held_out: tuple[int, int], per_class: int) -> list[tuple[bytes, int]]:
    """At most ``per_class`` (text, quality) rows for each quality, from outside the held-out fold.

    The rows are those with the smallest hashes of doc_id, so the sample is the
    same in every run.
    """
    usable = labelled(labels, held_out)
    drawn = F.xxhash64("doc_id")
    parts = [usable.where(F.col("quality") == q).orderBy(drawn, "doc_id").limit(per_class) for q in (0, 1)]
    picked = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(parts[0].unionByName(parts[1])), "doc_id")
    rows = sorted((doc, quality, text) for doc, text, quality in picked.collect())
    return [(text.encode(), quality) for _, quality, text in rows]
