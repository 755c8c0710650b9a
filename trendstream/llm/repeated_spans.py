"""Remove passages that an earlier document already has, by a distributed sort of suffixes.

Every string of 50 bytes picks the smallest hash among its 24-byte grams, so
equal strings pick equal places.  Only suffixes at picked places are sorted,
and only those whose gram other documents have too.  Tasks sort their suffixes,
settle what they can alone, and exchange the rest as front-coded runs, which
are merged without comparing known prefixes again.
"""

from __future__ import annotations

import hashlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.lookups import rows_with
from trendstream.llm.scratch import stored
from trendstream.llm.suffix_runs import front_code, merge_runs, read_run, shared_prefixes
from trendstream.llm.tables import read_corpus
from trendstream.llm.words import mixed, slices, split_by, texts_of

SPAN = 50
GRAM = 24
REACH = SPAN - GRAM  # how far left of a picked place its strings start at most
WIDTH = SPAN + REACH + 2
PIECE = 1 << 20
DOCS_PER_RUN = 2000
DOCS_PER_BUCKET = 4000
BASE = 0x9E3779B97F4A7C15
SPANS = "doc_id long, start long, stop long"
SPAN_NAMES = ["doc_id", "start", "stop"]


def power_table(base: int) -> np.ndarray:
    """Powers of an odd number in 64-bit arithmetic, as many as a piece needs."""
    powers = np.full(PIECE + SPAN + 1, base, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


def slide(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every run of ``width`` values."""
    size = 1
    while 2 * size <= width:
        values = pick(values[:-size], values[size:])
        size *= 2
    return values if size == width else pick(values[: len(values) - width + size], values[width - size :])


class Places:
    """Finds the picked places of a text."""

    def __init__(self) -> None:
        self.up, self.down = power_table(BASE), power_table(pow(BASE, -1, 1 << 64))

    def of(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Places, ascending, and their grams' codes; none in a text shorter than a span."""
        found = [self._of_piece(text[at : at + PIECE + SPAN - 1], at) for at in range(0, len(text) - SPAN + 1, PIECE)]
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        places, first = np.unique(np.concatenate([f[0] for f in found]), return_index=True)
        return places, np.concatenate([f[1] for f in found])[first]

    def _of_piece(self, text: bytes, start: int) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer(text, np.uint8).astype(np.uint64) + np.uint64(1)
        sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(codes * self.up[: len(text)], out=sums[1:])
        grams = mixed((sums[GRAM:] - sums[:-GRAM]) * self.down[: len(text) - GRAM + 1])
        least = slide(grams, REACH + 1, np.minimum)
        edge = np.zeros(REACH, np.uint64)
        at = np.flatnonzero(slide(np.concatenate([edge, least, edge]), REACH + 1, np.maximum) == grams)
        return at + start, grams[at]


def shared_grams(docs: DataFrame, buckets: int) -> DataFrame:
    """For each document the codes (upper halves) of picked grams that another document picked too."""

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = Places()
        for whole in batches:
            for batch in slices(whole, DOCS_PER_RUN):
                found = [np.unique(places.of(t)[1]) for t in texts_of(batch.column("text"))]
                codes = np.concatenate(found)
                owner = np.repeat(np.arange(len(found), dtype=np.uint16), [len(f) for f in found])
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
                bucket, short = codes.astype(np.uint32) % np.uint32(buckets), (codes >> np.uint64(32)).astype(np.uint32)
                rows = []
                for b, at in split_by(bucket):
                    used, mine = np.unique(owner[at], return_inverse=True)
                    rows.append((b, ids[used].tobytes(), mine.astype(np.uint16).tobytes(), short[at].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["bucket", "ids", "owner", "codes"])

    def shared(group: pa.Table) -> pa.Table:
        owners, codes = [], []
        for ids, owner, code in zip(*(group.column(c).to_pylist() for c in ("ids", "owner", "codes"))):
            owners.append(np.frombuffer(ids, np.int64)[np.frombuffer(owner, np.uint16)])
            codes.append(np.frombuffer(code, np.uint32))
        owner, code = np.concatenate(owners), np.concatenate(codes)
        _, place, count = np.unique(code, return_inverse=True, return_counts=True)
        again = count[place] > 1
        owner, code = owner[again], code[again]
        return pa.table([pa.array(owner), pa.array(code.view(np.int32))], ["doc_id", "gram"])

    parts = docs.mapInArrow(picked, "bucket long, ids binary, owner binary, codes binary").groupBy("bucket").applyInArrow(shared, "doc_id long, gram int")
    return parts.groupBy("doc_id").agg(F.collect_list("gram").alias("grams"))


def contexts(text: bytes, places: np.ndarray) -> np.ndarray:
    """A row of bytes for each place: the span from there, what precedes it backwards, and both lengths."""
    padded = np.zeros(len(text) + REACH + SPAN, np.uint8)
    padded[REACH : REACH + len(text)] = np.frombuffer(text, np.uint8)
    at = places[:, None] + REACH
    out = np.empty((len(places), WIDTH), np.uint8)
    out[:, :SPAN] = padded[at + np.arange(SPAN)]
    out[:, SPAN:-2] = padded[at - 1 - np.arange(REACH)]
    out[:, -2] = np.minimum(SPAN, len(text) - places)
    out[:, -1] = np.minimum(REACH, places)
    return out


def long_spans(docs: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """A row (document, start, stop) for each span that is at least ``SPAN`` long."""
    return np.stack([docs, starts, stops], axis=1).astype(np.int64)[stops - starts >= SPAN]


def suffix_runs(texts: DataFrame, buckets: int) -> DataFrame:
    """Front-coded runs of the suffixes at shared grams, and the spans that a task can settle alone.

    Of equal suffixes in a task only the smallest document's go on: all others are repeats.
    """

    def sorted_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = Places()
        names = ["bucket", "prefixes", "rest", "docs", "places", "spans"]
        kinds = [pa.int64(), *[pa.binary()] * 5]
        for whole in batches:
            for batch in slices(whole, DOCS_PER_RUN):
                keys, docs, places, codes = [], [], [], []
                lists = batch.column("grams")
                grams_of = np.split(lists.flatten().to_numpy().view(np.uint32), np.cumsum(lists.value_lengths().to_numpy())[:-1])
                for doc, text, grams in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), grams_of):
                    at, code = finder.of(text)
                    shared = np.isin((code >> np.uint64(32)).astype(np.uint32), grams)
                    keys.append(contexts(text, at[shared]))
                    docs.append(np.full(shared.sum(), doc))
                    places.append(at[shared])
                    codes.append(code[shared])
                key, doc, place, code = map(np.concatenate, (keys, docs, places, codes))
                if not len(key):
                    continue
                order = np.argsort(key.view(f"S{WIDTH}").ravel(), kind="stable")
                key, doc, place, code = key[order], doc[order], place[order], code[order]
                starts = np.flatnonzero(shared_prefixes(key) < WIDTH)
                least = np.repeat(np.minimum.reduceat(doc, starts), np.diff([*starts, len(doc)]))
                later = doc > least
                settled = long_spans(doc[later], place[later] - key[later, -1], place[later] + key[later, -2])
                # Any bucket does for them.  The first document picks it, so that runs with the same passages pick apart.
                anywhere = mixed(np.array([batch.column("doc_id")[0].as_py()]).view(np.uint64))[0]
                rows = [(int(anywhere % np.uint64(buckets)), b"", b"", b"", b"", settled.tobytes())]
                key, doc, place, code = key[~later], doc[~later], place[~later], code[~later]
                for b, at in split_by(code % np.uint64(buckets)):
                    rows.append((b, *front_code(key[at]), doc[at].tobytes(), place[at].tobytes(), None))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    return texts.select("doc_id", "text", "grams").mapInArrow(sorted_runs, f"bucket long, prefixes binary, rest binary, docs binary, places binary, spans binary")


def owners_of(docs: bytes, places: bytes) -> Iterator[tuple[int, int]]:
    """The packed documents and places of a run, a few at a time."""
    pairs = np.stack([np.frombuffer(docs, np.int64), np.frombuffer(places, np.int64)], axis=1)
    for start in range(0, len(pairs), 1000):
        yield from map(tuple, pairs[start : start + 1000].tolist())


def repeats_of(group: pa.Table) -> pa.Table:
    """Merge a bucket's runs and list the spans that a smaller document has as well."""
    runs, packed = [], []
    for row in zip(*(group.column(name) for name in ("prefixes", "rest", "docs", "places", "spans"))):
        prefixes, rest, docs, places, settled = (value.as_py() for value in row)
        if settled is None:
            runs.append(read_run(prefixes, rest, WIDTH, owners_of(docs, places)))
        else:
            packed.append(np.frombuffer(settled, np.int64))
    spans = array("q")  # document, start and stop in turn
    same: list[tuple[bytes, list[tuple[int, int]]]] = []  # suffixes that share a gram, with who has them
    for known, key, value in merge_runs(runs):
        if known == WIDTH:
            same[-1][1].append(value)
            continue
        if known < GRAM:
            for span in gram_repeats(same):
                spans.extend(span)
            same = []
        same.append((key, [value]))
    for span in gram_repeats(same):
        spans.extend(span)
    table = np.concatenate([*packed, np.array(spans, np.int64)]).reshape(-1, 3)
    return pa.table([pa.array(np.ascontiguousarray(column)) for column in table.T], SPAN_NAMES)


def gram_repeats(same: list[tuple[bytes, list[tuple[int, int]]]]) -> list[tuple[int, int, int]]:
    """Repeated spans around one gram: whole surroundings first, then string by string where they differ."""
    spans, firsts = [], []
    for key, owners in same:
        right, left = key[-2], key[-1]
        least = min(owners)[0] if len(owners) > 1 else owners[0][0]
        if left + right < SPAN:
            continue
        for doc, place in owners:
            if doc > least:
                spans.append((doc, place - left, place + right))
        firsts.append((least, key[SPAN : SPAN + left][::-1] + key[:right], left, [p for d, p in owners if d == least]))
    if len(firsts) < 2:
        return spans
    first: dict[bytes, int] = {}
    firsts.sort(key=lambda f: f[0])
    for doc, text, left, places in firsts:
        start = -1
        count = len(text) - SPAN + 1
        for at in range(count + 1):
            if at < count and first.setdefault(text[at : at + SPAN], doc) < doc:
                start = at if start < 0 else start
            elif start >= 0:
                spans += [(doc, place - left + start, place - left + at - 1 + SPAN) for place in places]
                start = -1
    return spans


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(doc_id, start, stop) of the bytes covered by strings of 50 bytes that a smaller doc_id also has; spans overlap."""
    docs = docs.where("doc_id is not null and text is not null").select("doc_id", "text")
    buckets = 1 + docs.count() // DOCS_PER_BUCKET
    grams = stored(shared_grams(docs, buckets), "shared_grams")
    texts = rows_with(docs, grams.select("doc_id"), "doc_id").join(grams, "doc_id")
    return suffix_runs(texts, buckets).groupBy("bucket").applyInArrow(repeats_of, SPANS)


def covered(length: int, spans: list[dict[str, int]] | None) -> np.ndarray:
    """Starts and ends of the maximal runs that the spans cover."""
    edges = np.zeros(length + 2, np.int32)
    for span in spans or ():
        edges[span["start"] + 1] += 1
        edges[span["stop"] + 1] -= 1
    return np.flatnonzero(np.diff(np.cumsum(edges) > 0)).reshape(-1, 2)


def kept_bytes(text: bytes, runs: np.ndarray) -> bytes:
    """``text`` without the runs."""
    edges = [0, *runs.ravel().tolist(), len(text)]
    return b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2]))


def with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` with the spans to remove from each row's text, as column ``_spans``."""
    spans = stored(repeated_spans(docs), "repeated_spans")
    lists = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("_spans"))
    touched = spans.select("doc_id").distinct().checkpoint()
    # Most texts stay whole, and needn't be shuffled to learn it.
    whole = rows_with(docs, touched, "doc_id", "left_anti").select(*docs.columns, F.lit(None).cast(lists.schema["_spans"].dataType).alias("_spans"))
    return whole.unionByName(rows_with(docs, touched, "doc_id").join(lists, "doc_id").select(*docs.columns, "_spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text``; documents with nothing left are dropped.

    A text with a null doc_id stays whole and takes nothing from others.  A
    character that a cut would split goes with the cut.  Texts that were null or
    empty before stay as they are.  ``n_chars``, if there, follows the text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.schema.get_field_index("text")
            texts = []
            for text, spans in zip(batch.column("text").cast(pa.binary()).to_pylist(), batch.column("_spans").to_pylist()):
                texts.append(kept_bytes(text, covered(len(text), spans)).decode(errors="ignore") if spans else text and text.decode())
            keep = pa.array([bool(text) or not spans for text, spans in zip(texts, batch.column("_spans").to_pylist())])
            batch = batch.set_column(column, "text", pa.array(texts, pa.string()))
            if (chars := batch.schema.get_field_index("n_chars")) >= 0:
                batch = batch.set_column(chars, "n_chars", pa.array([None if t is None else len(t) for t in texts], batch.schema.field(chars).type))
            yield batch.drop_columns(["_spans"]).filter(keep)

    return with_spans(docs).mapInArrow(cut, docs.schema)


def removal_digests(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_removed, n_spans and the SHA-256 of the bytes that stay.

    A null text is an empty one.  Repeated rows each give a row.
    """
    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"]

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(batch.column("doc_id").to_pylist(), texts_of(batch.column("text")), batch.column("_spans").to_pylist()):
                runs = covered(len(text), spans)
                kept = kept_bytes(text, runs)
                rows.append((doc, len(text), len(text) - len(kept), len(runs), hashlib.sha256(kept).hexdigest()))
            columns = zip(*rows) if rows else [[]] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, [*[pa.int64()] * 4, pa.string()])], names)

    return with_spans(docs.select("doc_id", "text")).mapInArrow(digests, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def repeated_passages_query(spark: SparkSession, folder: str) -> DataFrame:
    """What stays of every document once passages of earlier documents are removed."""
    return removal_digests(read_corpus(spark, folder, "documents"))
