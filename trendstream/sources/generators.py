"""Seeded load sources: every generated value is a function of ``(seed, id)``.

``pick(seed, id, m)`` takes the first 32 bits of ``md5('<seed>:<id>')`` modulo
``m``.  It needs no shared random state, so the output does not depend on
partitioning, task retries or run, and a source of any size is one
projection over an id column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Word list of the word-count job's fixed source.
FIXED_WORDS = ("harbor", "Lantern", "willow", "Copperfield")

# Sentences of the sentence source.
SENTENCES = (
    "the ferry leaves at dawn and returns by night",
    "rain on the tin roof kept the baker awake",
    "nine red kites over the harbor",
    "a quiet road runs past the old mill",
    "she counts the trains from her window",
)

# Characters of the random vocabulary's words.
ALPHABET = "0123456789abcdefghijklmnopqrstuvwxyz"

DEFAULT_SEED = 31
VOCABULARY_SIZE = 131_072
WORD_LENGTH = 20


def pick(seed: int | str, key: Column, m: int | Column) -> Column:
    """A uniform draw in ``[0, m)`` determined by ``seed`` and ``key``."""
    digest = F.md5(F.concat(F.lit(str(seed)), F.lit(":"), key.cast("string")))
    bits = F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")
    return F.pmod(bits, m if isinstance(m, Column) else F.lit(m)).cast("long")


def choose(seed: int | str, key: Column, values: Sequence[str]) -> Column:
    """A uniform draw from ``values``."""
    if not values:
        raise ValueError("need at least one value to draw from")
    return F.element_at(F.array(*[F.lit(v) for v in values]), (pick(seed, key, len(values)) + 1).cast("int"))


def vocabulary_word(word_id: Column, length: int = WORD_LENGTH, seed: int = DEFAULT_SEED) -> Column:
    """The vocabulary word of ``word_id``: ``length`` characters of ``0-9a-z``.

    Character ``p`` is the ``p``-th 16-bit chunk of the SHA-256 digests of
    ``'<seed>:w<word_id>:<d>'`` (d = 0, 1, ...) modulo 36, so one word costs a
    hash per 16 characters and every character is uniform to within 0.1 %.
    """
    if length < 1:
        raise ValueError(f"word length must be at least 1, got {length}")
    digests = [
        F.sha2(F.concat(F.lit(f"{seed}:w"), word_id.cast("string"), F.lit(f":{d}")), 256)
        for d in range(-(-length // 16))
    ]
    # One expression per character: the digests are common subexpressions,
    # computed once per row (inside a lambda they would be recomputed per character).
    hexes = F.concat(*digests)
    alphabet = F.lit(ALPHABET)
    chars = [
        F.substr(
            alphabet,
            F.pmod(F.conv(F.substring(hexes, p * 4 + 1, 4), 16, 10).cast("int"), F.lit(36)) + 1,
            F.lit(1),
        )
        for p in range(length)
    ]
    return F.concat(*chars)


def fixed_words(ids: DataFrame, id_col: str, seed: int = DEFAULT_SEED, words: Sequence[str] = FIXED_WORDS) -> DataFrame:
    """One word of ``words`` per distinct id: ``id, word``."""
    return ids.select(F.col(id_col).alias("id")).distinct().select(
        "id", choose(seed, F.col("id"), words).alias("word")
    )


def fixed_words_stream(events: DataFrame, id_col: str, seed: int = DEFAULT_SEED, words: Sequence[str] = FIXED_WORDS) -> DataFrame:
    """One word of ``words`` per row of a stream: ``id, word``.  Repeated ids repeat their word."""
    return events.select(F.col(id_col).alias("id"), choose(seed, F.col(id_col), words).alias("word"))


def random_words_stream(
    events: DataFrame, id_col: str, size: int = VOCABULARY_SIZE, length: int = WORD_LENGTH, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A uniform draw from a vocabulary of ``size`` words per row of a stream: ``id, word_id, word``."""
    drawn = events.select(F.col(id_col).alias("id"), pick(seed, F.col(id_col), size).alias("word_id"))
    return drawn.select("id", "word_id", vocabulary_word(F.col("word_id"), length, seed).alias("word"))


def random_vocabulary(
    spark: SparkSession, n: Column, size: int = VOCABULARY_SIZE, length: int = WORD_LENGTH, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Words ``0 .. min(size, n) - 1`` of the seeded vocabulary: ``word_id, word``."""
    if length < 1:
        raise ValueError(f"word length must be at least 1, got {length}")
    ids = spark.range(size).where(F.col("id") < n)
    return ids.select(F.col("id").alias("word_id"), vocabulary_word(F.col("id"), length, seed).alias("word"))


def random_words(
    ids: DataFrame, id_col: str, n: Column, length: int = WORD_LENGTH, seed: int = DEFAULT_SEED
) -> DataFrame:
    """A uniform vocabulary draw per distinct id: ``id, word_id, word`` (no join with the vocabulary)."""
    # Ids are de-duplicated on an explicit hash partitioning, which adaptive
    # execution keeps at full width, so the per-row hashing that follows runs
    # on every task instead of the few partitions a small id shuffle would
    # otherwise be coalesced into.
    width = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    unique = ids.select(F.col(id_col).alias("id")).repartition(width, "id").distinct()
    drawn = unique.withColumn("word_id", pick(seed, F.col("id"), n))
    return drawn.select("id", "word_id", vocabulary_word(F.col("word_id"), length, seed).alias("word"))


def random_sentences(
    ids: DataFrame, id_col: str, seed: int = DEFAULT_SEED, sentences: Sequence[str] = SENTENCES
) -> DataFrame:
    """One whole sentence of ``sentences`` per distinct id: ``id, sentence``."""
    return ids.select(F.col(id_col).alias("id")).distinct().select(
        "id", choose(seed, F.col("id"), sentences).alias("sentence")
    )
