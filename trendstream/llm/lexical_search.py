"""Exact ranked search: the documents that score highest for each query text.

A term is a run of characters other than ASCII white space, controls and
punctuation, with A-Z lower-cased.  A term that few documents have weighs
more.  A document's score adds up, for each term of the query, its weight times
a share that rises with the term's frequency and falls with the document's
length.  All of it is whole-number arithmetic, so scores are the same everywhere.

Documents are tokenized once and leave only the terms that some query asks
for, in blocks.  Each block becomes a treap over its terms and documents, and a
task carries the scores to beat from one block to the next.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trendstream.llm.scratch import stored
from trendstream.llm.tables import read_corpus
from trendstream.llm.treap import Treap
from trendstream.llm.words import slices, texts_of

TOP = 50
DOCS_PER_BLOCK = 4096
QUERIES_PER_PASS = 5000
# Bytes that end a term, and A-Z, become white space and a-z.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))
# A missing doc_id, which comes before all others.
NO_ID = -(1 << 63)
BLOCKS = "terms long, documents long, ids binary, lengths binary, columns binary, rows binary, frequencies binary"

RANKED_DOCUMENTS_SQL = r"""
with words as (
    select doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from documents
), asked as (
    select distinct item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) as term
    from benchmark
), lengths as (
    select doc_id, count(*)::bigint as n from words group by doc_id
), totals as (
    select count(*)::bigint as docs, sum(n)::bigint as terms from lengths
), tf as (
    select doc_id, term, count(*)::bigint as tf from words where term in (select term from asked) group by all
), weights as (
    select term, floor(1000 * ln((2 * docs + 2)::double / (2 * count(*) + 1)::double))::bigint as w from tf, totals group by term, docs
), scores as (
    select item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::bigint as score
    from asked join tf using (term) join weights using (term) join lengths using (doc_id), totals
    group by item_id, doc_id
)
select item_id, rank::int as rank, doc_id, score
from (select *, row_number() over (partition by item_id order by score desc, doc_id) as rank from scores where score > 0)
where rank <= 50
"""


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text, in order."""
    return text.translate(TERM_BYTES).split()


def posting_blocks(docs: DataFrame, rows: dict[bytes, int]) -> DataFrame:
    """What the documents hold of the terms in ``rows``, packed, one row per block of documents."""
    kinds = [pa.int64()] * 2 + [pa.binary()] * 5
    names = ["terms", "documents", "ids", "lengths", "columns", "rows", "frequencies"]

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, DOCS_PER_BLOCK):
                lengths, sizes, found, frequencies = [], [], [], []
                for text in texts_of(batch.column("text")):
                    terms = terms_of(text)
                    counts = Counter(map(rows.get, terms))
                    counts.pop(None, None)
                    lengths.append(len(terms))
                    sizes.append(len(counts))
                    found += counts
                    frequencies += counts.values()
                ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False)
                columns = np.repeat(np.arange(len(sizes), dtype=np.int32), sizes)
                arrays = [ids.astype(np.int64), np.array(lengths, np.int64), columns, np.array(found, np.int32), np.array(frequencies, np.int64)]
                block = [sum(lengths), int(np.count_nonzero(lengths)), *[a.tobytes() for a in arrays]]
                yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(block, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(packed, BLOCKS)


def unpacked(batches: Iterator[pa.RecordBatch], columns: dict[str, type]) -> Iterator[list[np.ndarray]]:
    """The named arrays of each block."""
    for batch in batches:
        for row in zip(*(batch.column(name).to_pylist() for name in columns)):
            yield [np.frombuffer(data, kind) for data, kind in zip(row, columns.values())]


def term_weights(blocks: DataFrame, terms: int, documents: int) -> np.ndarray:
    """The weight of each of ``terms`` terms, from the number of documents that have it."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        having = np.zeros(terms, np.int64)
        for (rows,) in unpacked(batches, {"rows": np.int32}):
            having += np.bincount(rows, minlength=terms)
        at = np.flatnonzero(having)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(having[at])], ["term", "n"])

    having = blocks.select("rows").mapInArrow(counted, "term long, n long").groupBy("term").agg(F.sum("n"))
    weights = np.zeros(terms, np.int64)
    for term, n in having.collect():
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1)))
    return weights


def best_of_blocks(blocks: DataFrame, queries: dict[int | None, np.ndarray], weights: np.ndarray, terms: int, documents: int, count: int) -> DataFrame:
    """Each task's best documents for each query: item_id, doc_id, score."""
    # Terms of similar weight are neighbours, so that the largest impact of a square says more.
    place = np.empty(len(weights), np.int64)
    place[np.argsort(weights, kind="stable")] = np.arange(len(weights))
    kinds = {"ids": np.int64, "lengths": np.int64, "columns": np.int32, "rows": np.int32, "frequencies": np.int64}

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {item: (np.zeros(0, np.int64), np.zeros(0, np.int64)) for item in queries}
        for ids, lengths, columns, rows, frequencies in unpacked(batches, kinds):
            length = np.array([50 + 50 * n * documents // terms for n in lengths.tolist()], np.int64)
            impacts = weights[rows] * (1_000_000_000 * frequencies // (1000 * frequencies + 20 * length[columns]))
            # Documents of similar length are neighbours, for the same reason.
            order = np.lexsort((ids, lengths))
            column = np.empty(len(ids), np.int64)
            column[order] = np.arange(len(ids))
            some = impacts > 0
            treap = Treap(place[rows[some]], column[columns[some]], impacts[some])
            for item, asked in queries.items():
                known, scores = best[item]
                at, sums = treap.best_columns(place[asked], count, int(scores[-1]) if len(scores) == count else 1)
                known, scores = np.append(known, ids[order[at]]), np.append(scores, sums)
                first = np.lexsort((known, -scores))[:count]
                best[item] = known[first], scores[first]
        for item, (known, scores) in best.items():
            arrays = [pa.array([item] * len(known), pa.int64()), pa.array(known, mask=known == NO_ID), pa.array(scores)]
            yield pa.RecordBatch.from_arrays(arrays, ["item_id", "doc_id", "score"])

    return blocks.drop("terms", "documents").mapInArrow(searched, "item_id long, doc_id long, score long")


def rank_documents(docs: DataFrame, benchmark: DataFrame, count: int = TOP) -> DataFrame:
    """Each item's ``count`` highest-scoring documents: item_id, rank, doc_id, score.

    Equal scores rank by doc_id, a null one first.  Only scores above 0 count,
    so an item without terms, or whose terms no document has, gets no rows.  A
    null text has no terms.  Rows of ``benchmark`` with one item_id are one item
    with all their terms.  Repeated documents each count and rank.  Other
    columns are ignored.  ``docs`` is read once per QUERIES_PER_PASS items.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null").distinct()
    passes = -(-items.select("item_id").distinct().count() // QUERIES_PER_PASS)
    found = [spark.createDataFrame([], "item_id long, doc_id long, score long")]
    for number in range(passes):
        rows: dict[bytes, int] = {}
        queries: dict[int | None, set[int]] = {}
        for item, text in items.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == number).collect():
            queries.setdefault(item, set()).update(rows.setdefault(term, len(rows)) for term in terms_of(text.encode()))
        blocks = stored(posting_blocks(docs, rows), "postings")
        terms, documents = blocks.agg(F.sum("terms"), F.sum("documents")).first()
        if terms and rows:
            weights = term_weights(blocks, len(rows), documents)
            asked = {item: np.array(sorted(places), np.int64) for item, places in queries.items()}
            found.append(best_of_blocks(blocks, asked, weights, terms, documents, count))
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("item_id", "rank", "doc_id", "score")


def ranked_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that score highest for each benchmark item."""
    return rank_documents(read_corpus(spark, folder, "documents"), read_corpus(spark, folder, "benchmark"))
