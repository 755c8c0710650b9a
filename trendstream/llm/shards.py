"""Balanced label propagation: linked documents share shards, and shards hold equally many rows.

Documents are linked by equal texts.  Linked documents start on shards dealt by
their ids and move, round by round, towards the shard that holds most of their
copies, as far as that shard has room.  Unlinked documents then fill every
shard to its exact share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.numbering import number_rows
from trendstream.llm.tables import read_corpus

ROUNDS = 5


def chance(*cols: Column | str) -> Column:
    """A number from 0 to 1, drawn from the hash of ``cols``."""
    return F.pmod(F.xxhash64(*cols), F.lit(1 << 30)) / F.lit(float(1 << 30))


def per_shard(values: list[float] | list[bool], shard: Column) -> Column:
    """The entry of ``values`` for ``shard``."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), shard.cast("int") + 1)


def propagate(linked: DataFrame, shards: int, room: int, rounds: int) -> DataFrame:
    """Move rows (id, group, shard) towards the shard holding most of their group.

    A shard takes in at most what ``room`` rows leave free, by expectation:
    when more want to come, a hash decides who may.  That fills the shard, so small
    groups that it turned away turn to the next best of theirs.  Small groups move
    whole; a group larger than a tenth of a shard moves row by row, as far as it fits.
    """
    full = [False] * shards
    for turn in range(rounds):
        cells = linked.groupBy("group", "shard").agg(F.count(F.lit(1)).alias("n"))
        fullest, large = F.struct("n", F.xxhash64("group", "shard")), F.sum("n") * 10 > room
        with_room = F.max_by("shard", F.struct(~per_shard(full, F.col("shard")), fullest))
        goals = cells.groupBy("group").agg(F.when(large, F.max_by("shard", fullest)).otherwise(with_room).alias("goal"), F.sum("n").alias("members"))
        wishes = cells.join(goals, "group")
        moving = F.when(F.col("shard") != F.col("goal"), F.col("n")).otherwise(0)
        load, wanted = [0] * shards, [0] * shards
        # At most shards * shards rows.
        for shard, goal, held, move in wishes.groupBy("shard", "goal").agg(F.sum("n"), F.sum(moving)).collect():
            load[shard] += held
            wanted[goal] += move
        if not sum(wanted):
            break
        share = [min(1.0, max(0, room - load[s]) / wanted[s]) if wanted[s] else 0.0 for s in range(shards)]
        full = [full[s] or share[s] < 1 and wanted[s] > 0 for s in range(shards)]
        drawn = F.when(F.col("members") * 10 > room, chance("doc_id", F.lit(turn))).otherwise(chance("group", F.lit(turn)))
        goes = (F.col("shard") != F.col("goal")) & (drawn < per_shard(share, F.col("goal")))
        linked = linked.join(goals, "group").select("doc_id", "group", F.when(goes, F.col("goal")).otherwise(F.col("shard")).alias("shard"), *linked.columns[3:])
        linked = linked.checkpoint()
    return linked


def shard_documents(docs: DataFrame, shards: int = 8, rounds: int = ROUNDS) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, law, shard, slot, grown_shard, copies.

    The law is ``rows``: the shards' row counts differ by at most one, whatever
    the sizes of groups; a group with more rows than a shard spans several.
    ``slot`` numbers a shard's rows from 0.  ``size`` is the text's UTF-8 bytes
    plus 1; a null text counts as an empty one.  ``copies`` is the number of
    rows with the same text.  Rows with a null or repeated doc_id each get a
    slot of their own.  Other columns are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    base = docs.select(
        "doc_id", F.xxhash64(text, F.octet_length(text)).alias("group"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).checkpoint()
    members = base.groupBy("group").agg(F.count(F.lit(1)).alias("copies"))
    counts = members.agg(F.sum("copies"), F.sum(F.when(F.col("copies") > 1, F.col("copies")))).first()
    total, linked_rows = counts[0] or 0, counts[1] or 0
    shares = [total // shards + (s < total % shards) for s in range(shards)]
    first = F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int").alias("shard")
    grouped = base.join(members, "group").select("doc_id", "group", first, "size", "text_crc32", "copies").checkpoint()
    linked = propagate(grouped.where("copies > 1"), shards, total // shards, rounds)
    # Places in the shard; who stands beyond the shard's share goes to the pool that fills gaps.
    placed = number_rows(linked, ["shard"], F.shiftright("group", 20), [F.col("group"), F.col("doc_id")], "slot", linked_rows).checkpoint()
    share = per_shard(shares, F.col("shard"))
    held = [0] * shards
    for shard, n in placed.groupBy("shard").count().collect():
        held[shard] = min(n, shares[shard])
    pool = placed.where(F.col("slot") >= share).drop("slot").unionByName(grouped.where("copies = 1"))
    pool = number_rows(pool, [], F.shiftright("group", 20), [F.col("group"), F.col("doc_id")], "place", total - sum(held))
    starts, at = [], 0
    for s in range(shards):
        starts.append(at)
        at += shares[s] - held[s]
    shard = sum((F.col("place") >= F.lit(start)).cast("int") for start in starts[1:]) if shards > 1 else F.lit(0)
    filled = pool.withColumn("shard", shard).withColumn("slot", F.col("place") - per_shard(starts, F.col("shard")) + per_shard(held, F.col("shard")))
    columns = [
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"), F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"), "copies",
    ]
    return placed.where(F.col("slot") < share).select(*columns).unionByName(filled.select(*columns))


def document_shards_query(spark: SparkSession, folder: str) -> DataFrame:
    """Deal the documents to eight shards of equal row counts, copies together."""
    return shard_documents(read_corpus(spark, folder, "documents"))
