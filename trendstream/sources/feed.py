"""Parsing raw status-feed lines: statuses, control notices and broken lines.

Each line's value is one JSON document.  It is parsed once into a VARIANT with
``try_parse_json`` (a broken line gives NULL instead of failing the job), and
members are checked by their JSON type, so ``{"text": 123}`` is not a status.
A document followed by anything else is broken as a whole.

* status - a JSON object whose top-level ``text`` is a string
* notice - an object with a top-level ``delete``, ``limit``, ``scrub_geo`` or
  ``warning`` member; a deletion retracts nothing, it is only recorded
* broken - everything else: null or blank values, truncated JSON, arrays,
  plain text, objects without a string text
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Top-level members that mark a control notice of the feed, in the order checked.
NOTICE_KINDS = ("delete", "limit", "scrub_geo", "warning")

# So many different hashes of deleted ids fit into a few MB on every executor.
DELETED_MARKS = 1 << 20

STATUS, NOTICE, BROKEN = "status", "notice", "broken"


def _member(doc: Column, path: str) -> Column:
    return F.try_variant_get(doc, path, "variant")


def _json_type(doc: Column, path: str) -> Column:
    return F.schema_of_variant(_member(doc, path))


def typed_member(doc: Column, path: str, kind: str) -> Column:
    """The member at ``path`` if its JSON type is ``kind`` ('string' or 'bigint'), else null."""
    types = {"string": ["STRING"], "bigint": ["BIGINT", "INT", "SMALLINT", "TINYINT"]}[kind]
    return F.when(_json_type(doc, path).isin(types), F.try_variant_get(doc, path, kind))


def accept_repeated_names(spark: SparkSession) -> None:
    """Let the session parse JSON objects that repeat a member name; the last one counts.

    Spark may read the setting as late as when a query runs, so it stays on.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per line_id; replayed lines are whole-row copies."""
    return lines.select("line_id", "received_at", "value").distinct()


def whole_document(value: Column) -> Column:
    """The one JSON document that ``value`` is, as a VARIANT; NULL if it is broken or more follows.

    The parser stops after the first document.  So the value is parsed as the
    first item of an array that ends with the value's hash: the hash is in
    second place only if the value is exactly one document.
    """
    end = F.xxhash64(value)
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit(","), end.cast("string"), F.lit("]")))
    return F.when(F.try_variant_get(both, "$[1]", "bigint") == end, F.try_variant_get(both, "$[0]", "variant"))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed VARIANT), ``kind``, ``typed`` and ``notice_kind``.

    ``typed`` marks statuses with an integer id.  Any other object with a notice
    member has its ``notice_kind``, also if it carries a text that can be relayed.
    """
    accept_repeated_names(lines.sparkSession)
    parsed = lines.withColumn("doc", whole_document(F.col("value")))
    doc = F.col("doc")
    notice = F.lit(None).cast("string")
    for k in reversed(NOTICE_KINDS):
        notice = F.when(_member(doc, f"$.{k}").isNotNull(), F.lit(k)).otherwise(notice)
    is_status = _json_type(doc, "$.text") == F.lit("STRING")
    kind = (
        F.when(is_status, F.lit(STATUS))
        .when(notice.isNotNull(), F.lit(NOTICE))
        .otherwise(F.lit(BROKEN))
    )
    has_id = _json_type(doc, "$.id").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    typed = F.coalesce(is_status & has_id, F.lit(False))
    return (
        parsed.withColumn("kind", kind)
        .withColumn("typed", typed)
        .withColumn("notice_kind", F.when(~F.col("typed"), notice))
    )


def status_text(lines: DataFrame) -> DataFrame:
    """Statuses of the feed: ``line_id, received_at, text`` (text exactly as decoded).

    Notices and broken lines are dropped without failing; replays give one row.
    """
    c = classify_lines(distinct_lines(lines))
    return c.where(F.col("kind") == STATUS).select(
        "line_id", "received_at", F.try_variant_get("doc", "$.text", "string").alias("text")
    )


def record_fields() -> list[Column]:
    """The columns of a typed status, from a classified line; missing members give null."""
    doc = F.col("doc")
    return [
        F.try_variant_get(doc, "$.id", "bigint").alias("status_id"),
        F.try_variant_get(doc, "$.created_at", "string").try_cast("timestamp").alias("created_at"),
        F.try_variant_get(doc, "$.user.id", "bigint").alias("user_id"),
        F.try_variant_get(doc, "$.user.screen_name", "string").alias("screen_name"),
        F.try_variant_get(doc, "$.lang", "string").alias("lang"),
        F.try_variant_get(doc, "$.text", "string").alias("text"),
        F.col("line_id"),
    ]


def status_records(lines: DataFrame) -> DataFrame:
    """Typed statuses, one row per line holding a status with an integer id."""
    return classify_lines(lines).where("typed").select(*record_fields())


def deletion_audit(lines: DataFrame) -> DataFrame:
    """What became of each status that a notice asked to delete: ``status_id, requested_at, relayed, relayed_at``.

    A status may come before or after its notice.  Few statuses are ever
    deleted, so those that can't match are dropped before the shuffle: only ids
    whose hash some deleted id shares stay.  The hashes are at most DELETED_MARKS.
    """
    c = classify_lines(lines)
    doc = F.col("doc")
    named = _json_type(doc, "$.delete.status.id").isin("BIGINT", "INT", "SMALLINT", "TINYINT")
    deleted = (
        c.where(~F.col("typed") & named)
        .groupBy(F.try_variant_get(doc, "$.delete.status.id", "bigint").alias("status_id"))
        .agg(F.min("received_at").alias("requested_at"))
    )
    mark = F.pmod(F.xxhash64("status_id"), F.lit(DELETED_MARKS)).alias("mark")
    statuses = c.where("typed").select(F.try_variant_get(doc, "$.id", "bigint").alias("status_id"), "received_at")
    likely = statuses.withColumn("mark", mark).join(F.broadcast(deleted.select(mark).distinct()), "mark", "left_semi")
    relayed = likely.groupBy("status_id").agg(F.min("received_at").alias("relayed_at"))
    return deleted.join(relayed, "status_id", "left").select(
        "status_id", "requested_at", F.col("relayed_at").isNotNull().alias("relayed"), "relayed_at"
    )


def status_texts_with_time(lines: DataFrame) -> DataFrame:
    """Statuses with their own time: ``line_id, created_at, text``; no parseable time, no row."""
    c = classify_lines(distinct_lines(lines))
    doc = F.col("doc")
    return (
        c.where(F.col("kind") == STATUS)
        .select(
            "line_id",
            F.try_variant_get(doc, "$.created_at", "string").try_cast("timestamp").alias("created_at"),
            F.try_variant_get(doc, "$.text", "string").alias("text"),
        )
        .where(F.col("created_at").isNotNull())
    )
