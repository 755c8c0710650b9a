"""Who moves the status feed: the users who started its trends, and those whom influential users mention."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import tokens
from trendstream.plans.feeds import feed_trending_words
from trendstream.sources.feed import STATUS, classify_lines, distinct_lines, typed_member
from trendstream.sources.tables import read_table

MENTION = "(?<![A-Za-z0-9_])@([A-Za-z0-9_]+)"
DAMPING = 0.85
# So many steps run between two checkpoints.
STEPS_PER_JOB = 12


def trend_origins(lines: DataFrame) -> DataFrame:
    """Each word that ever trended in the feed, with the first status that used it.

    Returns ``word, trended_at`` (the end of the first window that ranks it),
    ``statuses`` and ``users`` that use it, and the ``line_id, created_at,
    user_id`` of the earliest.  Statuses without an integer user id count, but
    add no user.
    """
    trended = feed_trending_words(lines).groupBy("word").agg(F.min("window_end").alias("trended_at"))
    doc = F.col("doc")
    statuses = (
        classify_lines(distinct_lines(lines))
        .where(F.col("kind") == STATUS)
        .select(
            "line_id",
            typed_member(doc, "$.created_at", "string").try_cast("timestamp").alias("created_at"),
            typed_member(doc, "$.user.id", "bigint").alias("user_id"),
            F.array_distinct(tokens(F.try_variant_get(doc, "$.text", "string"))).alias("words"),
        )
        .where(F.col("created_at").isNotNull())
    )
    uses = statuses.select("line_id", "created_at", "user_id", F.explode("words").alias("word"))
    # Few words ever trend, so the others leave before the grouping.
    found = (
        uses.join(trended, "word")
        .groupBy("word", "trended_at")
        .agg(
            F.count(F.lit(1)).alias("statuses"),
            F.count_distinct("user_id").alias("users"),
            F.min(F.struct("created_at", "line_id", "user_id")).alias("first"),
        )
    )
    return found.select("word", "trended_at", "statuses", "users", "first.line_id", "first.created_at", "first.user_id")


def trend_origins_query(spark: SparkSession, folder: str) -> DataFrame:
    """Who was first to use each word that trended in the status feed."""
    return trend_origins(read_table(spark, folder, "feed_lines"))


def plain_name(name: Column) -> Column:
    """A user name with A-Z in lower case; other letters stay."""
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def mentions(lines: DataFrame) -> DataFrame:
    """Every author with each name they mention: ``author, mentioned``; null for a status without mentions."""
    doc = F.col("doc")
    statuses = classify_lines(lines.select("value")).where(F.col("kind") == STATUS)
    named = statuses.select(
        plain_name(typed_member(doc, "$.user.screen_name", "string")).alias("author"),
        F.regexp_extract_all(F.try_variant_get(doc, "$.text", "string"), F.lit(MENTION)).alias("names"),
    ).where(F.col("author").isNotNull())
    return named.select("author", F.explode_outer("names").alias("name")).select("author", plain_name(F.col("name")).alias("mentioned")).distinct()


def link_scores(nodes: DataFrame, links: DataFrame, tolerance: float = 1e-10) -> DataFrame:
    """Score the ``node`` rows by the scores of those that link to them (``source, target``): ``node, score``.

    A node hands 85 % of its score on, in equal parts to its targets.  What is
    left, and the whole score of nodes without targets, goes to all nodes
    alike.  That share is the same for every node, so it is set to 1 while the
    scores settle, and they are scaled to sum to 1 at the end.  From there
    scores only grow, and steps go on until they grow by less than
    ``tolerance`` of their sum.
    """
    parts = links.groupBy("source").agg((F.lit(DAMPING) / F.count(F.lit(1))).alias("part"))
    parts = links.join(parts, "source").checkpoint()
    start = nodes.select("node", F.lit(1.0).alias("score")).checkpoint()
    scores, total, before = start, float(start.count()), 0.0
    while total - before > tolerance * total:
        for _ in range(STEPS_PER_JOB):
            passed = scores.join(parts, scores.node == parts.source).select(F.col("target").alias("node"), (F.col("score") * F.col("part")).alias("score"))
            scores = passed.unionByName(start).groupBy("node").agg(F.sum("score").alias("score"))
        scores = scores.checkpoint()
        total, before = scores.agg(F.sum("score")).first()[0], total
    return scores.select("node", (F.col("score") / F.lit(total)).alias("score"))


def mention_rank(lines: DataFrame) -> DataFrame:
    """Every author and mentioned user with their influence: ``screen_name, mentioned_by, score``.

    Users weigh more the more influential those who mention them are.  Repeated
    mentions count once, and mentions of oneself don't count.
    """
    pairs = mentions(lines).checkpoint()
    users = pairs.select(F.explode(F.array("author", "mentioned")).alias("node")).where("node is not null").distinct()
    links = pairs.where("author != mentioned").toDF("source", "target")
    incoming = links.groupBy(F.col("target").alias("node")).agg(F.count(F.lit(1)).alias("mentioned_by"))
    return link_scores(users, links).join(incoming, "node", "left").select(
        F.col("node").alias("screen_name"), F.coalesce("mentioned_by", F.lit(0)).cast("long").alias("mentioned_by"), "score"
    )


def mention_rank_query(spark: SparkSession, folder: str) -> DataFrame:
    """The influence of each user of the status feed."""
    return mention_rank(read_table(spark, folder, "feed_lines"))


# Reference SQL (DuckDB) over the feed_lines view.
TREND_ORIGINS_SQL = """
WITH d AS (SELECT DISTINCT line_id, value FROM feed_lines WHERE json_valid(value)), s AS (
  SELECT line_id, TRY_CAST(value->>'$.created_at' AS TIMESTAMPTZ) AS created_at,
         CASE WHEN json_type(value, '$.user.id') IN ('BIGINT', 'UBIGINT') THEN CAST(value->>'$.user.id' AS BIGINT) END AS user_id,
         unnest(list_filter(regexp_split_to_array(value->>'$.text', '[ \t\r\n]+'), lambda x: x <> '')) AS word
  FROM d WHERE json_type(value) = 'OBJECT' AND json_type(value, '$.text') = 'VARCHAR'
), t AS (SELECT * FROM s WHERE created_at IS NOT NULL), panes AS (
  SELECT word, epoch_us(created_at) // 3000000 AS slot, count(*) AS c FROM t GROUP BY ALL
), wins AS (SELECT word, slot + o AS tick, sum(c) AS cnt FROM panes, range(3) r(o) GROUP BY ALL), top5 AS (
  SELECT word, tick FROM wins QUALIFY row_number() OVER (PARTITION BY tick ORDER BY cnt DESC, word) <= 5
), trended AS (SELECT word, make_timestamp((min(tick) + 1) * 3000000) AS trended_at FROM top5 GROUP BY word)
SELECT word, trended_at, count(DISTINCT line_id) AS statuses, count(DISTINCT user_id) AS users,
       first(line_id ORDER BY created_at, line_id) AS line_id, min(created_at) AS created_at,
       first(user_id ORDER BY created_at, line_id) AS user_id
FROM t JOIN trended USING (word) GROUP BY word, trended_at
"""
