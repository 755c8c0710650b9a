"""Allow and block rules for web addresses, matched by hashed expressions.

Every address is expanded into the host suffixes and path prefixes that a rule
could name.  Expressions meet the rules in an equi-join on a short digest
prefix; the full digest then confirms the match, and the longest rule decides.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.llm.tables import read_corpus

# (host, path, verdict): the rules of the crawl.
CRAWL_RULES = (
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
)

PREFIX_CHARS = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the next ``/``, ``?`` or ``#``, with A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)\A.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def check_rules(rules: Sequence[tuple[str, str, str]]) -> None:
    """Raise for a rule that could not be matched by its expression."""
    for host, path, verdict in rules:
        if not host or host != host.lower() or not (path.startswith("/") and path.endswith("/")):
            raise ValueError(f"a rule needs a lower-case host and a path from / to /, got {host!r}, {path!r}")
        if verdict not in ("allow", "block"):
            raise ValueError(f"a verdict is allow or block, got {verdict!r}")
    if len({r[:2] for r in rules}) < len(rules):
        raise ValueError("two rules name the same host and path")


def judge_urls(
    pages: DataFrame, rules: Sequence[tuple[str, str, str]], key: str = "page_id", url: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per row of ``pages``: key, host, path, the deciding rule (null if none fits) and the verdict.

    A rule fits its host and all subdomains if the address's path starts with
    the rule's path.  The longest fitting rule wins, by host first and path
    second.  A null address, or one without ``://``, has an empty host and path
    and gets ``default``.  Repeated rows stay; other columns are ignored.
    """
    check_rules(rules)
    spark = pages.sparkSession
    parts = pages.select(F.col(key).alias("_key"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    if not rules:
        return parts.select(F.col("_key").alias(key), "host", "path", F.lit(None).cast("string").alias("rule"), F.lit(default).alias("verdict"))
    table = spark.createDataFrame([(h + p, v) for h, p, v in rules], "rule string, rule_verdict string")
    table = table.select("rule", "rule_verdict", F.sha2("rule", 256).alias("digest")).withColumn("short", F.substring("digest", 1, PREFIX_CHARS))
    # Only as many host labels and path folders as a rule has can match one.
    labels, folders = max(h.count(".") for h, _, _ in rules) + 1, max(p.count("/") for _, p, _ in rules)
    suffixes = F.array(*[F.substring_index("host", ".", -i) for i in range(1, labels + 1)])
    prefixes = F.array(*[F.concat(F.substring_index("path", "/", i), F.lit("/")) for i in range(1, folders + 1)])
    # One row per distinct host and path: a host that fills a third of the pages is looked up once per path.
    addresses = parts.select("host", "path").distinct()
    expressions = (
        addresses.withColumn("h", F.explode(F.array_distinct(suffixes)))
        .withColumn("p", F.explode(F.array_distinct(prefixes)))
        .where((F.col("h") != "") & F.startswith("path", "p"))
    )
    found = (
        expressions.withColumn("full", F.sha2(F.concat("h", "p"), 256))
        .withColumn("short", F.substring("full", 1, PREFIX_CHARS))
        .join(table, "short")
        .where(F.col("full") == F.col("digest"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "rule_verdict"), F.struct(F.length("h"), F.length("p"))).alias("best"))
    )
    return parts.join(found, ["host", "path"], "left").select(
        F.col("_key").alias(key), "host", "path", F.col("best.rule").alias("rule"), F.coalesce("best.rule_verdict", F.lit(default)).alias("verdict")
    )


def crawl_verdicts_query(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every address of the crawled pages by the crawl's rules."""
    return judge_urls(read_corpus(spark, folder, "pages"), CRAWL_RULES)


# The same verdicts by comparing every address with every rule.
CRAWL_VERDICTS_SQL = r"""
WITH rules(host, path, verdict) AS (
    VALUES ('com', '/', 'allow'), ('example.com', '/en/', 'block'), ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'), ('net', '/fr/', 'block')
), parts AS (
    SELECT row_number() OVER () AS n, page_id,
           CASE WHEN contains(url, '://') THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), split AS (
    SELECT n, page_id,
           translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), fits AS (
    SELECT s.n, r.host || r.path AS rule, r.verdict,
           row_number() OVER (PARTITION BY s.n ORDER BY length(r.host) DESC, length(r.path) DESC) AS place
    FROM split s JOIN rules r ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path)
)
SELECT s.page_id, s.host, s.path, f.rule, coalesce(f.verdict, 'allow') AS verdict
FROM split s LEFT JOIN fits f ON s.n = f.n AND f.place = 1
"""
