"""Fill-in-the-middle training texts: cut a text in three and move its middle to the end.

All texts of a batch are rearranged together.  A text's parts keep their inner
order, so each byte moves by its part's shift.  The shifts are written as
differences where parts start; their running sum gives every byte's place, and
one scatter builds all outputs.  Restoring gathers the bytes back the same way.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trendstream.llm.buffers import SPACE, byte_slices, flat, texts_from
from trendstream.llm.tables import read_corpus

SEED = 42
# Of 100 texts so many are rearranged, and so many of those have the suffix first.
REARRANGED = 50
SUFFIX_FIRST = 80
PLAIN, PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM = "plain", "psm", "spm"
FORMS = np.array([PLAIN, PREFIX_FIRST_FORM, SUFFIX_FIRST_FORM])
MARK_BYTES = 3
PREFIX, SUFFIX, MIDDLE = (np.frombuffer(mark, np.uint8) for mark in (b"<P>", b"<S>", b"<M>"))
OUTPUTS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"

FILL_IN_MIDDLE_SQL = r"""
with units as (
    select doc_id, coalesce(text, '') as text, sha256('42:' || doc_id) as h,
        regexp_extract_all(coalesce(text, ''), '[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+') as units
    from documents
), draws as (
    select doc_id, text, units, len(units) as n,
        ('0x' || h[1:8])::ubigint as h1, ('0x' || h[9:16])::ubigint as h2, ('0x' || h[17:24])::ubigint as h3, ('0x' || h[25:32])::ubigint as h4
    from units
), cuts as (
    select *, least(h1 % (n + 1), h2 % (n + 1))::bigint as a, greatest(h1 % (n + 1), h2 % (n + 1))::bigint as b,
        case when text = '' or contains(text, '<P>') or contains(text, '<S>') or contains(text, '<M>') or h3 % 100 >= 50 then 'plain'
             when h4 % 100 < 80 then 'spm' else 'psm' end as form
    from draws
), parts as (
    select doc_id, text, n, form, coalesce(array_to_string(units[1:a], ''), '') as prefix,
        coalesce(array_to_string(units[a + 1:b], ''), '') as middle, coalesce(array_to_string(units[b + 1:], ''), '') as suffix
    from cuts
)
select doc_id, n, form,
    case when form <> 'plain' then length(prefix) end as prefix_chars,
    case when form <> 'plain' then length(middle) end as middle_chars,
    sha256(case form when 'plain' then text when 'psm' then '<P>' || prefix || '<S>' || suffix || '<M>' || middle
           else '<S>' || suffix || '<P>' || prefix || '<M>' || middle end) as output_sha256,
    sha256(text) as restored_sha256
from parts
"""


def unit_ends(data: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Where units end: a word with the white space before it, or the white space that ends a text."""
    white = SPACE[data]
    ends = ~white
    ends[:-1] &= white[1:]
    ends[edges[1:][edges[1:] > edges[:-1]] - 1] = True
    return np.flatnonzero(ends) + 1


def marks_in(data: np.ndarray, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where marks stand, and in which text each one is."""
    kind = (data[1:-1] == PREFIX[1]) | (data[1:-1] == SUFFIX[1]) | (data[1:-1] == MIDDLE[1])
    at = np.flatnonzero((data[:-2] == PREFIX[0]) & kind & (data[2:] == PREFIX[2]))
    text = np.searchsorted(edges, at, "right") - 1
    within = at + MARK_BYTES <= edges[text + 1]
    return at[within], text[within]


def places(size: int, starts: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """The new place of each of ``size`` bytes, when the part from each start (ascending) moves to its target."""
    differences = np.zeros(size + 1, np.int64)
    np.add.at(differences, starts.ravel(), np.diff((targets - starts).ravel(), prepend=0))
    return np.arange(size) + np.cumsum(differences[:-1])


def draws(ids: list[int | None], seed: int) -> np.ndarray:
    """Four random 32-bit numbers for each id; a null id counts as an empty one."""
    digests = [sha256(f"{seed}:{'' if i is None else i}".encode()).digest()[:16] for i in ids]
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def rearranged(batch: pa.RecordBatch, seed: int) -> pa.RecordBatch:
    """The OUTPUTS of a batch of doc_id and text."""
    data, edges = flat(batch.column("text"))
    start, end = edges[:-1], edges[1:]
    ends = unit_ends(data, edges)
    first = np.searchsorted(ends, start, "right")
    n = np.append(first[1:], len(ends)) - first
    h = draws(batch.column("doc_id").to_pylist(), seed)
    cuts = np.sort(h[:, :2] % (n[:, None] + 1), axis=1)
    # The end of unit k is the start of the rest; zero units end where the text starts.
    bounds = np.append(ends, 0)[first[:, None] + cuts - 1]
    a, b = np.where(cuts == 0, start[:, None], bounds).T
    moved = (end > start) & (h[:, 2] % 100 < REARRANGED)
    moved[marks_in(data, edges)[1]] = False
    suffix_first = h[:, 3] % 100 < SUFFIX_FIRST

    out_edges = np.append(0, np.cumsum(end - start + 3 * MARK_BYTES * moved))
    out = out_edges[:-1]
    prefix_at = out + MARK_BYTES + suffix_first * (end - b + MARK_BYTES)
    suffix_at = out + MARK_BYTES + ~suffix_first * (a - start + MARK_BYTES)
    middle_at = out_edges[1:] - (b - a)
    starts = np.stack([start, a, b], axis=1)
    targets = np.where(moved[:, None], np.stack([prefix_at, middle_at, suffix_at], axis=1), starts + (out - start)[:, None])
    output = np.empty(out_edges[-1], np.uint8)
    output[places(len(data), starts, targets)] = data
    for mark, at in ((PREFIX, prefix_at), (SUFFIX, suffix_at), (MIDDLE, middle_at)):
        output[at[moved, None] - MARK_BYTES + np.arange(MARK_BYTES)] = mark

    # A code point starts at each byte that doesn't continue one.
    chars = np.append(0, np.cumsum(data & 0xC0 != 0x80))
    form = FORMS[np.where(moved, 1 + suffix_first, 0)]
    counts = [pa.array(chars[to] - chars[since], mask=~moved) for since, to in ((start, a), (a, b))]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n), pa.array(form, pa.string()), *counts, texts_from(output, out_edges)], ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """One row per document: doc_id, n (units), form, prefix_chars, middle_chars and the output text.

    The doc_id and ``seed`` alone decide the form and the cuts.  A text stays
    plain if it is null (then it is empty), empty, or holds a mark already.
    Repeated rows each give a row; columns other than doc_id and text are ignored.
    """

    def outputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "text"):
                yield rearranged(part, seed)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(outputs, OUTPUTS)


def restored(form: pa.Array, output: pa.Array) -> pa.Array:
    """The texts that were rearranged into these outputs."""
    data, edges = flat(output)
    kinds = np.array(form.fill_null(PLAIN).to_pylist(), str)
    moved = kinds != PLAIN
    at, text = marks_in(data, edges)
    marks = at[moved[text]].reshape(-1, 3)
    lengths = np.diff(edges) - 3 * MARK_BYTES * moved
    text_edges = np.append(0, np.cumsum(lengths))
    sources = np.repeat(edges[:-1, None], 3, axis=1)
    starts = np.repeat(text_edges[:-1, None], 3, axis=1)
    one, two = marks[:, 1] - marks[:, 0] - MARK_BYTES, marks[:, 2] - marks[:, 1] - MARK_BYTES
    suffix_first = kinds[moved] == SUFFIX_FIRST_FORM
    prefix, suffix = np.where(suffix_first, (two, one), (one, two))
    prefix_mark, suffix_mark = np.where(suffix_first, (marks[:, 1], marks[:, 0]), (marks[:, 0], marks[:, 1]))
    sources[moved] = np.stack([prefix_mark, marks[:, 2], suffix_mark], axis=1) + MARK_BYTES
    starts[moved, 1] += prefix
    starts[moved, 2] = text_edges[1:][moved] - suffix
    return texts_from(data[places(int(text_edges[-1]), starts, sources)], text_edges)


def restore_texts(outputs: DataFrame) -> DataFrame:
    """``outputs`` with the original text of each row in a column ``restored``, from its form and output alone."""
    others = outputs.drop("restored")

    def texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in byte_slices(batch, "output"):
                columns = [*part.columns, restored(part.column("form"), part.column("output"))]
                yield pa.RecordBatch.from_arrays(columns, [*part.schema.names, "restored"])

    return others.mapInArrow(texts, StructType([*others.schema.fields, StructField("restored", StringType())]))


def fill_in_middle_query(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged and restored, with the digests of both texts."""
    outputs = restore_texts(fill_in_middle(read_corpus(spark, folder, "documents")))
    digests = [F.sha2(F.col(c).cast("binary"), 256).alias(f"{c}_sha256") for c in ("output", "restored")]
    return outputs.select("doc_id", "n", "form", "prefix_chars", "middle_chars", *digests)
