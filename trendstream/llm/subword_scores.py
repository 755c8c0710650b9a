"""Log probabilities of documents from a subword lattice, beside a word unigram baseline.

A word can be split into vocabulary pieces in many ways.  Forward recursion
adds the probabilities of all of them, so the score doesn't hang on one
segmentation.  A word of the training documents is also a piece of its own: its
count gives up a discount, and the lattice shares what all words gave up.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from itertools import compress, repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from trendstream.llm.shapes import in_fold
from trendstream.llm.tables import read_corpus
from trendstream.llm.words import slices, split_by, texts_of, word_codes

VOCABULARY = "piece_bpe_32k.model"
HELD_OUT = (7, 2)
START = "▁"
LOG_10 = math.log(10)
# Words with at least this share of all tokens are scored from a list; so it has at most 100,000.
FREQUENT_SHARE = 1e-5
# So many rarer tokens meet in one task.
TOKENS_PER_BUCKET = 4_000_000
CACHED_WORDS = 1_000_000
NO_ID = -(1 << 63)  # stands for a missing doc_id
SMOOTHING = 0.1
DISCOUNT = 0.75
DOCS_PER_SLICE = 2000
# In a list of words' owners, the bit that marks documents to learn from.
TRAINS = 1 << 15
PARTS = "slice long, doc_ids binary, numbers binary, sums binary"
SCORES = "doc_id long, held_out boolean, n_tokens long, n_known long, logs double, score double"


class Lattice:
    """Marginal log10 probabilities of words over all their segmentations."""

    def __init__(self, pieces: dict[str, float], other_byte: float) -> None:
        # Natural logs inside.  Starts of pieces that are no pieces themselves are there too, as impossible ones.
        self.pieces = {piece[:end]: -math.inf for piece in pieces for end in range(1, len(piece))}
        self.pieces |= {piece: log * LOG_10 for piece, log in pieces.items()}
        self.letters = {piece for piece in pieces if len(piece) == 1}
        self.other_byte = other_byte * LOG_10
        self.known: dict[bytes, float] = {}

    def word(self, word: bytes) -> float:
        """The word's log10 probability; characters without a piece cost their bytes."""
        found = self.known.get(word)
        if found is None:
            if len(self.known) > CACHED_WORDS:
                self.known.clear()
            found = self.known[word] = self.forward(START + word.decode())
        return found

    def forward(self, text: str) -> float:
        """Carry each place's probability to the ends of all pieces that start there, in logs."""
        piece, exp, log1p, never, size = self.pieces.get, math.exp, math.log1p, -math.inf, len(text)
        reach = [never] * (size + 1)
        reach[0] = 0.0
        for start, letter in enumerate(text):
            here = reach[start]
            if letter not in self.letters:
                # Only a character that is no piece itself is spelled in bytes.
                spelled = here + self.other_byte * len(letter.encode())
                reach[start + 1] = float(np.logaddexp(reach[start + 1], spelled))
            for end in range(start + 1, size + 1):
                log = piece(text[start:end])
                if log is None:
                    break
                if log != never:
                    way, others = here + log, reach[end]
                    reach[end] = way + log1p(exp(others - way)) if way > others else others + log1p(exp(way - others))
        return reach[size] / LOG_10


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word (UTF-8 bytes) occurs in the texts."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter[bytes] = Counter()
            for text in texts_of(batch.column("text")):
                counts.update(text.lower().split())
            yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "n"])

    return texts.select("text").mapInArrow(counted, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def corpus_statistics(counts: DataFrame, vocabulary: str) -> DataFrame:
    """From all word counts: totals, the frequent words, and how often each piece is used.

    Rows are (kind, word, piece, n).  A task lists the words that are frequent
    among its own, which holds all that are frequent overall.
    """

    def gathered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_file=vocabulary)
        used = np.zeros(processor.get_piece_size())
        words, tokens, distinct = Counter(), 0, 0
        for batch in batches:
            for part in slices(batch, 20_000):
                names, ns = part.column("word").to_pylist(), part.column("n").to_numpy()
                tokens += int(ns.sum())
                distinct += len(names)
                split = processor.encode([w.decode() for w in names], num_threads=1)
                # Each distinct word counts once: the lattice is for words that are rare or new.
                np.add.at(used, np.concatenate([np.array(s, np.int64) for s in split]), 1)
                for i in np.flatnonzero(ns >= FREQUENT_SHARE * tokens).tolist():
                    words[names[i]] = int(ns[i])
        frequent = [(w, n) for w, n in words.items() if n >= FREQUENT_SHARE * tokens]
        at = np.flatnonzero(used)
        rows = [("tokens", None, None, tokens), ("distinct", None, None, distinct)]
        rows += [("word", w, None, n) for w, n in frequent] + [("piece", None, i, int(used[i])) for i in at.tolist()]
        kinds = [pa.string(), pa.binary(), pa.int64(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["kind", "word", "piece", "n"])

    found = counts.mapInArrow(gathered, "kind string, word binary, piece long, n long")
    summed = found.groupBy("kind", "word", "piece").agg(F.sum("n").alias("n")).checkpoint()
    tokens = summed.where("kind = 'tokens'").select(F.sum("n")).scalar()
    return summed.where((F.col("kind") != "word") | (F.col("n") >= F.lit(FREQUENT_SHARE) * tokens))


class WordModel(NamedTuple):
    """Word probabilities: discounted counts, and the lattice for the rest."""

    tokens: int
    spare: float  # the probability that the discounts leave to the lattice

    def logs(self, counts: np.ndarray, lattice: np.ndarray) -> np.ndarray:
        """log10 probabilities of words with these counts and lattice log10 probabilities."""
        whole = np.maximum(counts - DISCOUNT, 0) / max(1, self.tokens)
        with np.errstate(divide="ignore"):
            return np.logaddexp(np.log(whole), (math.log10(self.spare) + lattice) * math.log(10)) / math.log(10)


def lattice_of(vocabulary: str, used: dict[int, int]) -> Lattice:
    """The lattice for these piece counts."""
    processor = SentencePieceProcessor(model_file=vocabulary)
    ids = [i for i in range(processor.get_piece_size()) if not (processor.is_control(i) or processor.is_unknown(i))]
    total = math.log10(sum(used.get(i, 0) + SMOOTHING for i in ids))
    logs = {i: math.log10(used.get(i, 0) + SMOOTHING) - total for i in ids}
    byte = min((logs[i] for i in ids if processor.is_byte(i)), default=-total)
    return Lattice({processor.id_to_piece(i): logs[i] for i in ids if not processor.is_byte(i)}, byte)


def score_documents(docs: DataFrame, vocabulary: str) -> DataFrame:
    """One row per document: doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score.

    Scores are log10 probabilities of the whole text and its end; a null text
    is an empty one.  Counts come from the documents outside the held-out fold.
    Repeated rows are documents of their own; other columns are ignored.
    """
    docs = docs.select("doc_id", "text", in_fold(F.col("doc_id"), *HELD_OUT).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    documents = training.count()
    totals, frequent, used = {"tokens": documents, "distinct": int(documents > 0)}, {}, {}
    for kind, word, piece, n in corpus_statistics(word_counts(training), vocabulary).collect():
        if kind == "word":
            frequent[bytes(word)] = n
        elif kind == "piece":
            used[piece] = n
        else:
            totals[kind] += n
    frequent = {w: n for w, n in frequent.items() if n >= FREQUENT_SHARE * totals["tokens"]}
    spare = DISCOUNT * totals["distinct"] / totals["tokens"] if totals["tokens"] else 1.0
    model, lattice = WordModel(totals["tokens"], spare), lattice_of(vocabulary, used)
    buckets = 1 + totals["tokens"] // TOKENS_PER_BUCKET
    base = math.log10(totals["tokens"] + totals["distinct"] + 1)
    dealt = word_parts(docs, frequent, lattice, model, documents, buckets)
    parts = dealt.groupBy("bucket").applyInArrow(lambda group: known_parts(group, model), PARTS)
    return parts.groupBy("slice").applyInArrow(scores_of_slice, SCORES).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(totals["tokens"]).cast("long").alias("train_tokens"), (F.col("logs") - F.col("n_tokens") * F.lit(base)).alias("base_score"), "score"
    )


def word_parts(docs: DataFrame, frequent: dict[bytes, int], lattice: Lattice, model: WordModel, documents: int, buckets: int) -> DataFrame:
    """What each slice of documents knows alone, and its rarer words, dealt to buckets by word.

    All arrays are packed.  ``owner`` says for each word which document of the
    slice has it.  A slice's first row number names it, so a repeated task deals
    the same rows.
    """
    places = {w: i for i, w in enumerate(frequent)}
    logs = np.log10(np.array([*frequent.values(), 0]) + 1)
    names = ["bucket", "slice", "owner", "words", "lattice", "doc_ids", "numbers", "sums"]
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 6]
    end = float(model.logs(np.array([documents]), np.array([-9.0]))[0])

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores = model.logs(np.array(list(frequent.values())), np.array(list(map(lattice.word, frequent)), float))
        for whole in batches:
            for batch in slices(whole, DOCS_PER_SLICE):
                name = batch.column("row")[0].as_py()
                held = batch.column("held_out").to_numpy(zero_copy_only=False)
                rare, owner, numbers, sums = [], [], [], []
                for i, text in enumerate(texts_of(batch.column("text"))):
                    words = text.lower().split()
                    at = np.fromiter(map(places.get, words, repeat(-1)), np.int64, len(words))
                    others = list(compress(words, (at < 0).tolist()))
                    known = at[at >= 0]
                    rare += others
                    owner.append(np.full(len(others), i if held[i] else i | TRAINS, np.uint16))
                    numbers.append((len(words) + 1, len(known) + (documents > 0)))
                    sums.append((logs[known].sum() + math.log10(documents + 1), scores[known].sum() + end))
                codes, owners, ways = word_codes(rare), np.concatenate(owner), np.array(list(map(lattice.word, rare)), np.float32)
                out = []
                for b, part in split_by((codes >> np.uint64(32)) % np.uint64(buckets)):
                    out.append((b, name, owners[part].tobytes(), codes[part].tobytes(), ways[part].tobytes(), None, None, None))
                ids = batch.column("doc_id").fill_null(NO_ID).to_numpy(zero_copy_only=False).astype(np.int64)
                counts = np.column_stack([np.array(numbers, np.int64), held])
                out.append((name % buckets, name, b"", b"", b"", ids.tobytes(), counts.tobytes(), np.array(sums, np.float64).tobytes()))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names)

    numbered = docs.withColumn("row", F.monotonically_increasing_id())
    return numbered.mapInArrow(dealt, "bucket long, slice long, owner binary, words binary, lattice binary, doc_ids binary, numbers binary, sums binary")


def known_parts(group: pa.Table, model: WordModel) -> pa.Table:
    """Count a bucket's words over the training documents: one row per slice, with sums for its documents."""
    names = ["slice", "doc_ids", "numbers", "sums"]
    alone = group.filter(pc.is_valid(group.column("doc_ids"))).select(names)
    group = group.filter(pc.is_null(group.column("doc_ids")))
    if not len(group):
        return alone
    owners = [np.frombuffer(o, np.uint16) for o in group.column("owner").to_pylist()]
    words = np.concatenate([np.frombuffer(w, np.uint64) for w in group.column("words").to_pylist()])
    ways = np.concatenate([np.frombuffer(w, np.float32) for w in group.column("lattice").to_pylist()])
    owner = np.concatenate(owners)
    _, word = np.unique(words, return_inverse=True)
    seen = np.bincount(word, weights=owner >= TRAINS)[word]
    logs, scores = np.log10(seen + 1), model.logs(seen, ways.astype(float))
    ends = np.cumsum([len(o) for o in owners])
    rows = []
    for name, start, end in zip(group.column("slice").to_pylist(), [0, *ends[:-1].tolist()], ends.tolist()):
        docs, place = np.unique(owner[start:end] & np.uint16(TRAINS - 1), return_inverse=True)
        sums = [np.bincount(place, weights=values[start:end]) for values in (seen > 0, logs, scores)]
        rows.append((name, None, docs.tobytes(), np.column_stack(sums).tobytes()))
    kinds = [pa.int64(), *[pa.binary()] * 3]
    return pa.concat_tables([alone, pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)])


def scores_of_slice(group: pa.Table) -> pa.Table:
    """Add up what a slice knew alone and what the buckets found: one row per document."""
    parts = []
    for _, ids, numbers, sums in zip(*(group.column(name).to_pylist() for name in ("slice", "doc_ids", "numbers", "sums"))):
        if ids is None:
            parts.append((np.frombuffer(numbers, np.uint16), np.frombuffer(sums, np.float64).reshape(-1, 3)))
        else:
            docs = np.frombuffer(ids, np.int64)
            tokens, known, held = np.frombuffer(numbers, np.int64).reshape(-1, 3).T
            totals = np.column_stack([known, np.frombuffer(sums, np.float64).reshape(-1, 2)])
    for at, found in parts:
        totals[at] += found
    known, logs, score = totals.T
    arrays = [pa.array(docs, mask=docs == NO_ID), pa.array(held == 1), pa.array(tokens), pa.array(known.astype(np.int64)), pa.array(logs), pa.array(score)]
    return pa.table(arrays, ["doc_id", "held_out", "n_tokens", "n_known", "logs", "score"])


def document_scores_query(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document, with the piece vocabulary in the folder TOKENIZER_DIR."""
    return score_documents(read_corpus(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
