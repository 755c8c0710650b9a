"""Exact Jaccard join of documents by their word shingles, and the groups that links form.

Jaccard distance is a metric, but most texts share nothing and lie at distance 1
from each other, so a document tells little about where another lies.  The
space is therefore cut twice.  First by shingles: in one order for all
documents, rare shingles first, two similar documents share one among their
first few, so each document enters the regions of those.  Then by a pivot: the
document of a region that carries the fewest shingles ahead of the region's
own.  Everything near the pivot is linked through it; only documents in the
window where the triangle inequality allows another link meet again.

That gives the groups.  No link leaves a group, so all links are found by
comparing every two different sets of each group.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from trendstream.llm.components import component_labels
from trendstream.llm.lookups import rows_with
from trendstream.llm.scratch import stored
from trendstream.llm.tables import read_corpus
from trendstream.llm.words import distinct, listed, shingle_codes, slices, split_by, texts_of, word_codes

SHINGLE_WORDS = 5
PERCENT = 80
# Shingles in more documents than this come last in the order.  At most COMMON_LIST are listed.
COMMON = 64
COMMON_LIST = 1 << 20
DOCS_PER_SLICE = 2000
DOCS_PER_BUCKET = 10_000
# Larger groups are compared in blocks of about so many sets, two blocks to a task.
SETS_PER_BLOCK = 500
REGIONS = "shingle long, doc_id long, size long, place long, pivot_place long, pivot_size long, pivot_id long"


def shingle_set(text: bytes) -> np.ndarray:
    """The distinct shingle codes of a text, sorted; the whole text is one shingle if it is shorter."""
    return distinct(shingle_codes(word_codes(text.lower().split()), SHINGLE_WORDS))


def first_places(size: int, percent: int) -> int:
    """How many of a set's first shingles must hold one that a similar set shares."""
    return size - -(-percent * size // 100) + 1 if size else 0


def common_shingles(docs: DataFrame, percent: int, buckets: int) -> np.ndarray:
    """Upper halves of the codes of shingles found in many documents, sorted.

    First only shingles that may come early in the order are counted.  Texts
    made up mostly of common ones reach further into their sets, so all of
    theirs are counted next.  The order, and so the result, is right for any list.
    """

    def early(shingles: np.ndarray) -> np.ndarray:
        return shingles[: 2 * first_places(len(shingles), percent)]

    common = frequent_shingles(docs, early, buckets)

    def reaching_further(shingles: np.ndarray) -> np.ndarray:
        seen = listed((early(shingles) >> np.uint64(32)).astype(np.uint32), common).sum()
        return shingles if seen >= first_places(len(shingles), percent) // 2 else shingles[:0]

    return np.union1d(common, frequent_shingles(docs, reaching_further, buckets))


def frequent_shingles(docs: DataFrame, chosen: Callable[[np.ndarray], np.ndarray], buckets: int) -> np.ndarray:
    """Upper halves of the codes that are ``chosen`` from many documents' sets.

    Codes travel as packed arrays.  The list has a fixed bound, because the
    limit rises with the number of codes.
    """

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 4000):
                # Each set is let go of once its codes are taken.
                halves = [(chosen(shingle_set(t)) >> np.uint64(32)).astype(np.uint32) for t in texts_of(batch.column("text"))]
                codes = np.sort(np.concatenate(halves))
                bucket = codes % np.uint32(buckets)
                order = np.argsort(bucket, kind="stable")
                found, starts = np.unique(bucket[order], return_index=True)
                parts = [part.tobytes() for part in np.split(codes[order], starts[1:])] if len(found) else []
                yield pa.RecordBatch.from_arrays([pa.array(found.astype(np.int64)), pa.array(parts, pa.binary())], ["bucket", "codes"])

    def frequent(group: pa.Table) -> pa.Table:
        codes, counts = np.unique(np.concatenate([np.frombuffer(c, np.uint32) for c in group.column("codes").to_pylist()]), return_counts=True)
        limit = max(COMMON, int(counts.sum()) * buckets // COMMON_LIST)
        return pa.table({"code": pa.array(codes[counts > limit].astype(np.int64))})

    found = docs.select("text").mapInArrow(packed, "bucket long, codes binary").groupBy("bucket").applyInArrow(frequent, "code long")
    return np.sort(np.array([row.code for row in found.collect()], np.uint32))


class ShingleOrder:
    """The order of shingles that all documents follow: by code, those in many documents last."""

    def __init__(self, common: np.ndarray, percent: int) -> None:
        self.common, self.percent = common, percent

    def first(self, shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The first shingles of a set, one of which any similar set shares, and which of them are common."""
        last = listed((shingles >> np.uint64(32)).astype(np.uint32), self.common)
        order = np.argsort(last, kind="stable")[: first_places(len(shingles), self.percent)]
        return shingles[order], last[order]


def signatures(docs: DataFrame, shingles_in: ShingleOrder) -> DataFrame:
    """Each document's set size, a digest of its set, and the common shingles among its first."""

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("shingle", pa.int64()), ("place", pa.int64())]))
        for whole in batches:
            for batch in slices(whole, 1000):
                sizes, digests, regions = [], [], []
                for text in texts_of(batch.column("text")):
                    shingles = shingle_set(text)
                    first, common = shingles_in.first(shingles)
                    at = np.flatnonzero(common)
                    sizes.append(len(shingles))
                    digests.append(xxh3_128_digest(shingles.tobytes()))
                    regions.append([{"shingle": c, "place": p} for c, p in zip(first[at].view(np.int64).tolist(), at.tolist())])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(regions, kind)], ["doc_id", "size", "digest", "regions"])

    return docs.select("doc_id", "text").mapInArrow(signed, "doc_id long, size long, digest binary, regions array<struct<shingle:long,place:long>>")


def repeated(parts: list[np.ndarray]) -> np.ndarray:
    """The codes that stand more than once in all ``parts`` together, sorted."""
    codes = np.concatenate(parts)
    codes.sort()
    return distinct(codes[1:][codes[1:] == codes[:-1]])


def rare_regions(docs: DataFrame, shingles_in: ShingleOrder, buckets: int) -> DataFrame:
    """Documents that share one of their first, rare shingles, with the region's pivot.

    Such a region has a bounded size.  Most shingles have one document only, so
    they travel as packed arrays and end in the task that finds them alone.
    """
    names = ["bucket", "ids", "sizes", "owner", "places", "codes"]

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, DOCS_PER_SLICE):
                ids = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
                sizes, codes, places, owner = [], [], [], []
                for i, text in enumerate(texts_of(batch.column("text"))):
                    shingles = shingle_set(text)
                    first, common = shingles_in.first(shingles)
                    sizes.append(len(shingles))
                    places.append(np.flatnonzero(~common).astype(np.uint32))
                    codes.append(first[places[-1]])
                    owner.append(np.full(len(places[-1]), i, np.uint16))
                size, code, place, own = np.array(sizes, np.int64), np.concatenate(codes), np.concatenate(places), np.concatenate(owner)
                rows = []
                for b, at in split_by(code.astype(np.uint32) % np.uint32(buckets)):
                    used, mine = np.unique(own[at], return_inverse=True)
                    rows.append((b, ids[used].tobytes(), size[used].tobytes(), mine.astype(np.uint16).tobytes(), place[at].tobytes(), code[at].tobytes()))
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], names)

    def met(group: pa.Table) -> pa.Table:
        several = repeated([np.frombuffer(c.as_buffer(), np.uint64) for c in group.column("codes")])
        parts = []
        for ids, sizes, owner, places, codes in zip(*(group.column(c) for c in names[1:])):
            code = np.frombuffer(codes.as_buffer(), np.uint64)
            # Only the few shingles that meet another document are unpacked.
            at = np.flatnonzero(listed(code, several))
            own = np.frombuffer(owner.as_buffer(), np.uint16)[at]
            place = np.frombuffer(places.as_buffer(), np.uint32)[at].astype(np.int64)
            parts.append((code[at], place, np.frombuffer(sizes.as_buffer(), np.int64)[own], np.frombuffer(ids.as_buffer(), np.int64)[own]))
        code, place, size, doc = map(np.concatenate, zip(*parts))
        order = np.lexsort((doc, size, place, code))
        code, place, size, doc = (x[order] for x in (code, place, size, doc))
        starts = np.flatnonzero(np.concatenate([[True], code[1:] != code[:-1]])[: len(code)])
        pivot = np.repeat(starts, np.diff([*starts, len(code)]))
        columns = [code.view(np.int64), doc, size, place, place[pivot], size[pivot], doc[pivot]]
        return pa.table([pa.array(c) for c in columns], ["shingle", "doc_id", "size", "place", "pivot_place", "pivot_size", "pivot_id"])

    packed = docs.mapInArrow(dealt, "bucket long, ids binary, sizes binary, owner binary, places binary, codes binary")
    return packed.groupBy("bucket").applyInArrow(met, REGIONS)


def common_regions(signed: DataFrame) -> DataFrame:
    """The same for common shingles, whose regions may hold any share of the documents."""
    rows = signed.select("doc_id", "size", F.explode("regions").alias("r")).select("r.shingle", "doc_id", "size", "r.place")
    pivots = rows.groupBy("shingle").agg(F.min(F.struct("place", "size", "doc_id")).alias("pivot"))
    return rows.join(pivots, "shingle").select(
        "shingle", "doc_id", "size", "place", F.col("pivot.place").alias("pivot_place"), F.col("pivot.size").alias("pivot_size"), F.col("pivot.doc_id").alias("pivot_id")
    )


def enough(shared: Column, size: Column, other: Column, percent: int) -> Column:
    """Whether ``shared`` common shingles make sets of these sizes similar, in whole numbers."""
    return shared * (100 + percent) >= (size + other) * percent


def may_link(prefix: str, other: str, percent: int) -> Column:
    """Whether two documents of a region can be similar if its shingle is the first that they share."""
    left, right = (F.col(f"{x}size") - F.col(f"{x}place") for x in (prefix, other))
    return enough(F.least(left, right), F.col(f"{prefix}size"), F.col(f"{other}size"), percent)


def shared_counts(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored ``pairs`` (a, b) with the number of shingles that the two documents share."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1000):
                found = [shingle_set(t).view(np.int64) for t in texts_of(batch.column("text"))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.list_(pa.int64()))], ["doc_id", "shingles"])

    def sets_of(side: str, name: str) -> DataFrame:
        ids = pairs.select(F.col(side).alias("doc_id")).distinct()
        return rows_with(docs.select("doc_id", "text"), ids, "doc_id").mapInArrow(sets, "doc_id long, shingles array<long>").toDF(side, name)

    left, right = sets_of("a", "left"), sets_of("b", "right")
    return pairs.join(left, "a").join(right, "b").select(*pairs.columns, F.size(F.array_intersect("left", "right")).alias("shared"))


def short_codes(shingles: np.ndarray) -> np.ndarray:
    """The upper 16 bits of a set's sorted codes; different shingles may get the same short code."""
    return (shingles >> np.uint64(48)).astype(np.uint16)


def most_shared(one: bytes, two: bytes) -> int:
    """How many short codes two sets have in common, repeats matched one to one: at least what the sets share."""

    def told_apart(codes: bytes) -> np.ndarray:
        code = np.frombuffer(codes, np.uint16)
        repeat = np.arange(len(code)) - np.searchsorted(code, code)
        return code.astype(np.int64) << 40 | repeat

    return len(np.intersect1d(told_apart(one), told_apart(two), assume_unique=True))


def shared_bounds(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Stored ``pairs`` (a, b) with the most shingles that the two documents can share, from their short codes.

    A document may stand in many pairs, so what travels with each pair is a
    quarter of its set.
    """

    columns = pairs.columns

    def short(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 1000):
                found = [short_codes(shingle_set(t)).tobytes() for t in texts_of(batch.column("text"))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.binary())], ["doc_id", "codes"])

    def codes_of(side: str, name: str) -> DataFrame:
        ids = pairs.select(F.col(side).alias("doc_id")).distinct()
        return rows_with(docs.select("doc_id", "text"), ids, "doc_id").mapInArrow(short, "doc_id long, codes binary").toDF(side, name)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shared = [most_shared(one.as_py(), two.as_py()) for one, two in zip(batch.column("left"), batch.column("right"))]
            yield batch.select(columns).append_column("shared", pa.array(shared, pa.int64()))

    met = pairs.join(codes_of("a", "left"), "a").join(codes_of("b", "right"), "b").select(*columns, "left", "right")
    return met.mapInArrow(counted, "a long, b long, a_size long, b_size long, shared long")


def linked_pairs(bounded: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) that link.  Whole sets are compared where the bound on what they share allows a link."""
    linked = enough(F.col("shared"), F.col("a_size"), F.col("b_size"), percent)
    possible = bounded.where(linked).drop("shared").checkpoint()
    return shared_counts(possible, docs).where(linked).select("a", "b").checkpoint()


def link_documents(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id, n_links.

    Documents link when their shingle sets share at least ``percent`` of their
    union; ``component_id`` is the smallest doc_id that links lead to, and
    ``n_links`` the number of other doc_ids that the document links to itself.
    Without words a document has no shingles, no links and its own component.
    Repeated rows each give a row; a doc_id should have one text.  Rows with a
    null doc_id get a null component and no links.  Other columns are ignored.
    """
    signed, groups = similar_groups(docs, percent)
    groups = groups.checkpoint()
    links = links_between_sets(docs, groups, percent)
    found = groups.join(links, "node", "left").select("digest", "component", (F.col("members") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    linked = (F.col("size") > 0) & F.col("doc_id").isNotNull()
    return signed.join(found, "digest", "left").select(
        *component_columns(), F.when(linked, F.col("links")).otherwise(0).alias("n_links")
    )


def component_columns() -> list[Column]:
    """doc_id, n_shingles and component_id of signed documents with their groups."""
    component = F.when(F.col("size") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return [F.col("doc_id"), F.col("size").alias("n_shingles"), component.alias("component_id")]


def links_between_sets(docs: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """How many documents with other, similar sets each ``node`` of ``groups`` links to: (node, links).

    Small groups are dealt to tasks whole.  The sets of a large one are dealt to
    blocks, and every two blocks meet, so no task holds more of it than that.
    """
    sizes = groups.groupBy("component").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    blocks = F.ceil(F.col("sets") / SETS_PER_BLOCK).cast("int")
    nodes = groups.join(sizes, "component").select(F.col("node").alias("doc_id"), "component", "members", blocks.alias("blocks")).checkpoint()
    texts = rows_with(docs.select("doc_id", "text"), nodes, "doc_id", "inner")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    met = texts.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
    # Small groups are counted together; every two blocks of a large one by themselves.
    deal = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(1 + nodes.count() // SETS_PER_BLOCK))).otherwise(F.xxhash64("component", "low", "high"))

    def counted(part: pa.Table) -> pa.Table:
        columns = {name: part.column(name).to_numpy() for name in ("doc_id", "component", "members", "block", "low", "high")}
        texts = part.column("text").combine_chunks()
        out = []
        for _, at in split_by(columns["component"]):
            # Repeated rows of a document count once.
            at = at[np.unique(columns["doc_id"][at], return_index=True)[1]]
            ids, members, block = (columns[name][at] for name in ("doc_id", "members", "block"))
            sets = [shingle_set(t) for t in texts_of(texts.take(pa.array(at)))]
            low, high = columns["low"][at[0]], columns["high"][at[0]]
            out.append((ids, linked_members(sets, members, block if low != high else None, percent)))
        ids, links = map(np.concatenate, zip(*out))
        return pa.table({"node": pa.array(ids, pa.int64()), "links": pa.array(links, pa.int64())})

    dealt = met.select("doc_id", "component", "members", "block", "low", "high", "text", deal.alias("deal"))
    return dealt.groupBy("deal", "low", "high").applyInArrow(counted, "node long, links long").groupBy("node").agg(F.sum("links").alias("links"))


def linked_members(sets: list[np.ndarray], members: np.ndarray, block: np.ndarray | None, percent: int) -> np.ndarray:
    """For each set, the ``members`` of the similar ones added up; with ``block``, only of those in another block."""
    sizes = np.array([len(s) for s in sets])
    _, code, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A bit for each shingle that several sets have.
    place = np.where(count > 1, np.cumsum(count > 1), 0)
    bits = np.zeros((len(sets), 1 + int(place.max()) // 64), np.uint64)
    for row, own in zip(bits, np.split(place[code], np.cumsum(sizes)[:-1])):
        held = np.zeros(64 * len(row), bool)
        held[own] = True
        held[0] = False
        row[:] = np.packbits(held).view(np.uint64)
    links = np.zeros(len(sets), np.int64)
    for i, row in enumerate(bits):
        shared = np.bitwise_count(bits & row).sum(1, dtype=np.int64)
        similar = shared * (100 + percent) >= (sizes + sizes[i]) * percent
        similar &= block != block[i] if block is not None else np.arange(len(sets)) != i
        links[i] = members[similar].sum()
    return links


def similar_groups(docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """The documents' signatures, and each distinct set's digest, node, members and component.

    ``node`` is the smallest doc_id of the set's ``members`` documents.
    """
    named = docs.where("doc_id is not null").select("doc_id", "text")
    buckets = 1 + named.count() // DOCS_PER_BUCKET
    shingles_in = ShingleOrder(common_shingles(named, percent, buckets), percent)
    signed = stored(signatures(docs, shingles_in), "signatures")
    usable = signed.where("size > 0 and doc_id is not null")
    # Equal sets lie in the same regions; their smallest doc_id stands for them from here on.
    classes = usable.groupBy("digest").agg(F.min("doc_id").alias("node"), F.count_distinct("doc_id").alias("members")).checkpoint()
    regions = rare_regions(named, shingles_in, buckets).unionByName(common_regions(usable))
    regions = regions.join(classes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").where("doc_id != pivot_id").distinct()
    regions = stored(regions, "regions")
    pairs = regions.where(may_link("", "pivot_", percent)).select(
        F.col("doc_id").alias("a"), F.col("pivot_id").alias("b"), F.col("size").alias("a_size"), F.col("pivot_size").alias("b_size")
    ).distinct().checkpoint()
    bounded = shared_bounds(pairs, docs).checkpoint()
    links = linked_pairs(bounded, docs, percent)
    labels = component_labels(links)
    others = open_pairs(regions, bounded, labels, percent).checkpoint()
    if not others.isEmpty():
        more = linked_pairs(shared_bounds(others, docs), docs, percent)
        if not more.isEmpty():
            labels = component_labels(links.unionByName(more))
    return signed, classes.join(labels, "node", "left").select("digest", "node", "members", F.coalesce("label", "node").alias("component"))


def open_pairs(regions: DataFrame, bounded: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs of a region that no link has joined yet, though their places and distances to the pivot allow one.

    Distances are between the sets' short codes with repeats.  That is a metric
    too, and never larger than the distance between the sets.
    """
    known = labels.toDF("doc_id", "label")
    distance = 1 - F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))
    to_pivot = bounded.select(F.col("a").alias("doc_id"), F.col("b").alias("pivot_id"), distance.alias("distance"))
    placed = (
        regions.join(known, "doc_id", "left")
        .join(known.toDF("pivot_id", "pivot_label"), "pivot_id", "left")
        .join(to_pivot, ["doc_id", "pivot_id"], "left")
        .select("shingle", "doc_id", "size", "place", "distance", F.coalesce("label", "doc_id").alias("label"), F.coalesce("pivot_label", "pivot_id").alias("pivot_label"))
    )
    columns = ["doc_id", "label", "distance", "size", "place"]
    left = placed.where("label != pivot_label").select("shingle", *[F.col(c).alias(f"a_{c}") for c in columns])
    right = placed.select("shingle", *[F.col(c).alias(f"b_{c}") for c in columns])
    window = F.coalesce(F.abs(F.col("a_distance") - F.col("b_distance")) <= 1 - percent / 100 + 1e-9, F.lit(True))
    met = left.join(right, "shingle").where((F.col("a_label") != F.col("b_label")) & window & may_link("a_", "b_", percent))
    one, two = F.struct(F.col("a_doc_id").alias("id"), F.col("a_size").alias("size")), F.struct(F.col("b_doc_id").alias("id"), F.col("b_size").alias("size"))
    met = met.select(F.least(one, two).alias("one"), F.greatest(one, two).alias("two"))
    return met.select(F.col("one.id").alias("a"), F.col("two.id").alias("b"), F.col("one.size").alias("a_size"), F.col("two.size").alias("b_size")).distinct()


def keep_first_of_groups(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id is the smallest of its group; rows without a doc_id stay."""
    signed, groups = similar_groups(docs, PERCENT)
    copies = signed.join(groups, "digest", "left").select(*component_columns()).where("doc_id > component_id").select("doc_id").distinct().checkpoint()
    return rows_with(docs, copies, "doc_id", "left_anti").select(*docs.columns)


def near_copies_query(spark: SparkSession, folder: str) -> DataFrame:
    """Group the documents whose shingle sets are at least 80 % alike."""
    return link_documents(read_corpus(spark, folder, "documents"))
