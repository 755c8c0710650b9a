"""Harmonic packing of tokenized documents into training sequences of fixed length.

A piece longer than 1/(k+1) of a sequence and no longer than 1/k is of class k,
and k pieces of class k fill one sequence.  Workers fill the sequences of a
class independently; only their last, unfilled ones are packed together.
Documents may be cut, so each is cut to leave little of its classes' room empty.
"""

from __future__ import annotations

import os
import unicodedata
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trendstream.llm.numbering import number_rows
from trendstream.llm.tables import read_corpus
from trendstream.llm.words import slices, texts_of

VOCABULARY = "word_bpe_49k.json"
END_ID = 1
CAPACITY = 2048
# A last piece may leave this share of its class's room empty before it is cut once more.
SLACK = 1 / 64
CACHED_WORDS = 250_000
MARK = "<|startoftext|>"
# Every control string begins so, and must keep its case.
CONTROL = b"<|"
WORD_END = "</w>"
WORDS_AT_ONCE = 5000
DOCS_AT_ONCE = 200
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, class int, document long"


def word_ends() -> np.ndarray:
    """Whether two bytes, the earlier one times 256 plus the later, end in a letter or digit of at most two bytes.

    A letter that lower-casing splits, such as a dotted capital I, is left out.
    """
    ends = np.zeros((256, 256), bool)
    for char in map(chr, range(0x800)):
        if char in "0123456789" or unicodedata.normalize("NFC", char).lower().isalpha():
            code = char.encode()
            ends[code[0] if len(code) == 2 else slice(None), code[-1]] = True
    return ends.ravel()


WORD_ENDS = word_ends()
# An apostrophe may belong to the letters after it.
MARKS = np.zeros(256, bool)
MARKS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = True


def marks_apart(texts: list[bytes]) -> list[bytes]:
    """The texts in lower case (A-Z), with a space between a word and the marks that follow it, and for each new line."""
    data = np.frombuffer(b"".join(texts).lower(), np.uint8)
    marks = np.flatnonzero(MARKS[data])
    marks = marks[marks > 1]
    places = marks[WORD_ENDS[data[marks - 2].astype(np.int64) << 8 | data[marks - 1]]]
    edges = np.cumsum([0, *map(len, texts)])
    edges = (edges + np.searchsorted(places, edges)).tolist()
    spaced = np.insert(data, places, ord(" ")).tobytes().replace(b"\n", b" ")
    return [spaced[start:end] for start, end in zip(edges, edges[1:])]


def cuts(tokens: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """Cut a document of ``tokens`` into pieces: their lengths and classes, in order."""
    pieces = [(capacity, 1)] * (tokens // capacity)
    rest = tokens % capacity
    while rest:
        fits = capacity // rest
        room = capacity // fits
        if room - rest <= room * SLACK or rest * 64 <= capacity:
            pieces.append((rest, fits))
            break
        # The largest full share below what is left.
        pieces.append((capacity // (fits + 1), fits + 1))
        rest -= capacity // (fits + 1)
    return pieces


class CachedTokenizer:
    """Token ids of texts whose vocabulary drops white space and case: each word is encoded once.

    New words go to the tokenizer many at a time, as one text.  A word of letters
    ends at the first token that ends a word.  Between other words stands a
    control string, which always has an id of its own.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.mark_id = self.tokenizer.token_to_id(MARK)
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True
        self.known: dict[bytes, bytes] = {}

    def learn(self, words: list[str]) -> None:
        """Encode words that hold no control string."""
        letters = [word for word in words if word.isalpha()]
        others = [word for word in words if not word.isalpha()]
        for start in range(0, len(letters), WORDS_AT_ONCE):
            part = letters[start : start + WORDS_AT_ONCE]
            ids = self.ids_of(" ".join(part))
            ends = np.flatnonzero(self.ends_word[ids]) + 1
            if len(ends) == len(part):
                self.keep(part, ids, [0, *ends[:-1].tolist()], ends.tolist())
            else:
                # Lower-casing split a letter, as it does with a dotted capital I.
                others += part
        for start in range(0, len(others), WORDS_AT_ONCE):
            part = others[start : start + WORDS_AT_ONCE]
            ids = np.append(self.ids_of(MARK.join(part)), np.uint32(self.mark_id))
            ends = np.flatnonzero(ids == self.mark_id)
            self.keep(part, ids, [0, *(ends[:-1] + 1).tolist()], ends.tolist())

    def ids_of(self, text: str) -> np.ndarray:
        (found,) = self.tokenizer.encode_batch_fast([text], add_special_tokens=False)
        return np.array(found.ids, "<u4")

    def keep(self, words: list[str], ids: np.ndarray, starts: list[int], ends: list[int]) -> None:
        packed = ids.tobytes()
        for word, start, end in zip(words, starts, ends):
            self.known[word.encode()] = packed[4 * start : 4 * end]

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit numbers."""
        # The vocabulary lower-cases all letters and splits off marks; doing so for most of them first leaves fewer words.
        split = [text.split(b" ") for text in marks_apart([b"" if CONTROL in text else text for text in texts])]
        words = set().union(*split)
        if len(self.known) > CACHED_WORDS:
            # The common words are among those of any few texts.
            self.known = {word: self.known[word] for word in words & self.known.keys()}
        self.learn([word.decode() for word in words.difference(self.known)])
        known = self.known
        return [
            self.ids_of(text.decode()).tobytes()
            if CONTROL in text
            else b"".join(map(known.__getitem__, words))
            for text, words in zip(texts, split)
        ]


def tokenized_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """The pieces of every document: where each starts, its length, class and the checksum of its ids."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = CachedTokenizer(vocabulary)
        end = np.array([END_ID], "<u4").tobytes()
        names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "class", "document"]
        kinds = [pa.int64()] * 5 + [pa.int32(), pa.int64()]
        for whole in batches:
            for batch in slices(whole, DOCS_AT_ONCE):
                rows = []
                for doc, number, ids in zip(batch.column("doc_id").to_pylist(), batch.column("document").to_pylist(), tokenizer.encode(texts_of(batch.column("text")))):
                    ids += end
                    start = 0
                    for length, kind in cuts(len(ids) // 4, capacity):
                        rows.append((doc, start, length, zlib.crc32(ids[start * 4 : (start + length) * 4]), len(ids) // 4, kind, number))
                        start += length
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("document")).mapInArrow(pieces, PIECES)


def pack_documents(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY) -> DataFrame:
    """One row per piece: doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset, padding.

    Every document is its text's ids and an end id; a null text is an empty one.
    Each id lies in exactly one piece.  Pieces of a sequence lie side by side
    from offset 0, and ``padding`` is what fills the sequence up to
    ``capacity``, or nothing where the pieces add up to a power of two.
    Repeated rows are documents of their own; other columns are ignored.
    """
    pieces = tokenized_pieces(docs, vocabulary, capacity).checkpoint()
    counts = {kind: n for kind, n in pieces.groupBy("class").count().collect()}  # a few classes, whatever the input
    order = [F.col("document"), F.col("start"), F.col("doc_id")]
    numbered = number_rows(pieces, ["class"], F.shiftright("document", 20), order, "place", sum(counts.values())).checkpoint()
    first, sequences = {}, 0
    for kind, n in sorted(counts.items()):
        first[kind] = sequences
        sequences += n // kind
    starts = docs.sparkSession.createDataFrame([(k, at, counts[k] // k * k) for k, at in first.items()], "class int, first long, full long")
    placed = numbered.join(F.broadcast(starts), "class")
    full = placed.where("place < full").withColumn("sequence_id", F.col("first") + F.floor(F.col("place") / F.col("class")))
    rest = placed.where("place >= full").withColumn("sequence_id", F.lit(None).cast("long"))
    # Fewer pieces than a sequence holds from each class, so their number has a fixed bound.
    left = rest.select("class", "place", "length").collect()
    bins = docs.sparkSession.createDataFrame(first_fit(left, capacity, sequences), "class int, place long, sequence_id long")
    rest = rest.drop("sequence_id").join(F.broadcast(bins), ["class", "place"])
    names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id"]
    packed = full.select(*names, "place").unionByName(rest.select(*names, F.col("class") * F.lit(1 << 40) + F.col("place").alias("place")).toDF(*names, "place"))
    own = Window.partitionBy("sequence_id")
    before = own.orderBy("place").rowsBetween(Window.unboundedPreceding, -1)
    total = F.sum("length").over(own)
    padding = F.when(F.bit_count(total) == 1, F.lit(0)).otherwise(F.lit(capacity) - total)
    return packed.select(*names, F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"), padding.cast("long").alias("padding"))


def first_fit(pieces: list[tuple[int, int, int]], capacity: int, first: int) -> list[tuple[int, int, int]]:
    """Put (class, place, length) pieces, longest first, into the first sequence with room; ids count from ``first``."""
    room: list[int] = []
    out = []
    for kind, place, length in sorted(pieces, key=lambda p: (-p[2], p[0], p[1])):
        at = next((i for i, free in enumerate(room) if free >= length), len(room))
        if at == len(room):
            room.append(capacity)
        room[at] -= length
        out.append((kind, place, first + at))
    return out


def packed_documents_query(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 2048 tokens, with the vocabulary in the folder TOKENIZER_DIR."""
    return pack_documents(read_corpus(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
