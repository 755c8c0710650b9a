"""Find test items inside training documents, edited copies included.

All word n-grams of the items are looked up in every document.  Where seeds
agree on a place, a Smith-Waterman alignment of words scores the copy.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.numbering import number_rows
from trendstream.llm.tables import read_corpus
from trendstream.llm.words import shingle_codes, texts_of, word_codes

SEED_WORDS = 3
# A copy's alignment scores at least this share of its item's words: one for a match, minus one for an edit.
MIN_SCORE = 0.4
# Items are looked up in blocks of so many, which bounds what every task holds.
ITEMS_PER_BLOCK = 5000
SEEDS_FOR_COPY = 2
BAND = 16
APART = 1 << 40
TABLE_BITS = 20
PUNCTUATION = b".,;:!?\"'()"
LEAKS = "doc_id long, item_id long, score double, first_word long"


class Items(NamedTuple):
    """A block of test items and its seeds, sorted by code."""

    ids: list[int]
    words: list[np.ndarray]
    seeds: np.ndarray
    item: np.ndarray  # of each seed
    place: np.ndarray  # of each seed in its item
    table: np.ndarray  # which hashes of codes occur, to skip most n-grams at once


def codes_of(text: bytes) -> np.ndarray:
    """Codes of a text's words without case and punctuation."""
    return word_codes(text.decode().lower().encode().translate(None, PUNCTUATION).split())


def with_seeds(ids: list[int], words: list[np.ndarray]) -> Items:
    """``Items`` with all their n-grams as seeds, however many documents hold them.

    A copy in many documents makes its own n-grams frequent, so frequent ones are needed too.
    """
    grams = [shingle_codes(codes, SEED_WORDS) for codes in words]
    codes = np.concatenate(grams)
    items = np.repeat(np.arange(len(grams)), [len(g) for g in grams])
    places = np.concatenate([np.arange(len(g)) for g in grams])
    order = np.argsort(codes, kind="stable")
    table = np.zeros(1 << TABLE_BITS, bool)
    table[codes >> np.uint64(64 - TABLE_BITS)] = True
    return Items(ids, words, codes[order], items[order], places[order], table)


def seed_hits(codes: np.ndarray, items: Items) -> tuple[np.ndarray, np.ndarray]:
    """Places of the document's n-grams that are seeds, and the first matching seed of each."""
    grams = shingle_codes(codes, SEED_WORDS)
    at = np.flatnonzero(items.table[grams >> np.uint64(64 - TABLE_BITS)])
    if not len(at):
        return at, at
    seed = np.searchsorted(items.seeds, grams[at])
    same = items.seeds[np.minimum(seed, len(items.seeds) - 1)] == grams[at]
    return at[same], seed[same]


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """The best local alignment score of each passage with its item, all pairs at once."""
    longest, width = max(map(len, passages)), max(map(len, items))
    left = np.zeros((len(passages), longest), np.uint64)
    right = np.ones((len(items), width), np.uint64)
    for i, (passage, item) in enumerate(zip(passages, items)):
        left[i, : len(passage)] = passage
        right[i, : len(item)] = item
    steps = np.arange(width + 1)
    row = np.zeros((len(items), width + 1), np.int64)
    best = np.zeros(len(items), np.int64)
    for at in range(longest):
        match = np.where(right == left[:, at, None], 1, -1)
        new = np.maximum(row - 1, 0)
        new[:, 1:] = np.maximum(new[:, 1:], row[:, :-1] + match)
        # Gaps along the item cost one a word.
        row = np.maximum.accumulate(new + steps, axis=1) - steps
        best = np.maximum(best, row.max(1))
    return best


def places_of_items(codes: np.ndarray, items: Items) -> Iterator[tuple[int, int, int]]:
    """(item, start, end) of every passage of the document where enough seeds of an item agree on a place.

    Seeds agree when the item would start within the same band of words.
    Neighbouring bands make one passage.
    """
    at, first = seed_hits(codes, items)
    if not len(at):
        return
    count = np.searchsorted(items.seeds, items.seeds[first], "right") - first
    seed = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    # Items' bands lie far apart in one row of numbers.
    band = items.item[seed] * APART + APART // 2 + (np.repeat(at, count) - items.place[seed]) // BAND
    bands, hits = np.unique(np.concatenate([band - 1, band]), return_counts=True)
    sizes = np.array([len(items.words[i]) for i in (bands // APART).tolist()])
    bands = bands[hits >= np.clip(sizes - SEED_WORDS + 1, 1, SEEDS_FOR_COPY)]
    for run in np.split(bands, np.flatnonzero(np.diff(bands) > 1) + 1) if len(bands) else []:
        item, low, high = int(run[0] // APART), int(run[0] % APART) - APART // 2, int(run[-1] % APART) - APART // 2
        yield item, max(0, (low - 1) * BAND), (high + 3) * BAND + len(items.words[item])


def copies_in(texts: list[bytes], items: Items) -> list[tuple[int, int, float, int]]:
    """(text, item, score, first word) of the best copy of each item in each text."""
    found: list[tuple[int, int, int]] = []
    passages = []
    for number, text in enumerate(texts):
        codes = codes_of(text)
        for item, start, end in places_of_items(codes, items):
            # No alignment scores more than the item's words that the passage has.
            if np.isin(items.words[item], codes[start:end]).sum() >= MIN_SCORE * len(items.words[item]):
                found.append((number, item, start))
                passages.append(codes[start:end])
    best: dict[tuple[int, int], tuple[float, int]] = {}
    by_length = sorted(range(len(found)), key=lambda i: len(passages[i]))
    for start in range(0, len(found), 256):
        part = by_length[start : start + 256]
        scores = align([passages[i] for i in part], [items.words[found[i][1]] for i in part])
        for (number, item, first), score in zip((found[i] for i in part), scores.tolist()):
            if score >= MIN_SCORE * len(items.words[item]):
                best[number, item] = max(best.get((number, item), (0.0, 0)), (score / len(items.words[item]), -first))
    return [(number, item, score, -first) for (number, item), (score, first) in best.items()]


def item_blocks(benchmark: DataFrame) -> Iterator[Items]:
    """The test items that have words, in blocks, with their seeds."""
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    count = items.count()
    blocks = -(-count // ITEMS_PER_BLOCK)
    numbered = number_rows(items, [], F.xxhash64("item_id", "text"), [F.col("item_id"), F.col("text")], "number", count) if blocks > 1 else items.withColumn("number", F.lit(0))
    for block in range(blocks):
        rows = numbered.where(F.floor(F.col("number") / ITEMS_PER_BLOCK) == block).select("item_id", "text").collect()
        coded = [(item, codes) for item, text in sorted(rows, key=lambda r: (r[0] is None, r)) if len(codes := codes_of(text.encode()))]
        if coded:
            yield with_seeds([i for i, _ in coded], [c for _, c in coded])


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and test item it holds a copy of: doc_id, item_id, score, first_word.

    ``score`` is the alignment's score as a share of the item's words, and
    ``first_word`` where the compared passage starts.  Null and empty texts
    hold nothing and are held by nothing; repeated documents each get rows.
    """
    names = ["doc_id", "item_id", "score", "first_word"]
    kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64()]
    found = docs.sparkSession.createDataFrame([], LEAKS)
    for items in item_blocks(benchmark):

        def leaks(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                ids = batch.column("doc_id").to_pylist()
                rows = [(ids[n], items.ids[i], score, first) for n, i, score, first in copies_in(texts_of(batch.column("text")), items)]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

        found = found.unionByName(docs.select("doc_id", "text").mapInArrow(leaks, LEAKS))
    return found


def drop_leaked_documents(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no copy of a test item."""
    for items in item_blocks(benchmark):

        def clean(batches: Iterator[pa.RecordBatch], items: Items = items) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(batch.num_rows, bool)
                keep[[number for number, *_ in copies_in(texts_of(batch.column("text")), items)]] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs


def benchmark_leaks_query(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that hold a benchmark item, with the item and the score of the copy."""
    return find_leaks(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
