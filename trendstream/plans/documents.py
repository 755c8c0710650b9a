"""Word counts over the shared documents table.

Tokens are maximal runs of characters other than space, tab, carriage return
and line feed; everything else (case, punctuation, other white space, Unicode
form) is kept.  Each document's text is split whole, and counting aggregates
partially in every task before the shuffle, so frequent words stay cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trendstream.functions.text import tokens
from trendstream.operators.counting import running_count
from trendstream.operators.ranking import top_n_per_group
from trendstream.plans.common import spread_for_cpu
from trendstream.sources.tables import read_table


def document_words(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per token occurrence: ``word`` plus ``extra`` columns of its document."""
    texts = spread_for_cpu(docs.select(*extra, "text"))
    return texts.select(*extra, F.explode(tokens(F.col("text"))).alias("word"))


def document_word_count_query(spark: SparkSession, folder: str) -> DataFrame:
    """Occurrences of each token over all documents: ``word, count``."""
    return running_count(document_words(read_table(spark, folder, "documents")), "word")


def language_top_words(docs: DataFrame, n: int = 10) -> DataFrame:
    """Top ``n`` tokens of each language (null is a language of its own)."""
    counts = document_words(docs, ("lang",)).groupBy("lang", "word").agg(F.count(F.lit(1)).alias("count"))
    return top_n_per_group(counts, ["lang"], "word", "count", n).select("lang", "rank", "word", "count")


def language_top_words_query(spark: SparkSession, folder: str) -> DataFrame:
    return language_top_words(read_table(spark, folder, "documents"))


_SEP = "'[ \t\r\n]+'"
_TOKENS = f"""t AS (
  SELECT lang, unnest(list_filter(regexp_split_to_array(text, {_SEP}), lambda x: x <> '')) AS word
  FROM documents WHERE text IS NOT NULL
)"""

# Reference SQL (DuckDB) over the documents view.
DOCUMENT_WORD_COUNT_SQL = f"""
WITH {_TOKENS}
SELECT word, count(*) AS count FROM t GROUP BY word
"""

LANGUAGE_TOP_WORDS_SQL = f"""
WITH {_TOKENS}, c AS (SELECT lang, word, count(*) AS count FROM t GROUP BY ALL)
SELECT lang, CAST(row_number() OVER (PARTITION BY lang ORDER BY count DESC, word) AS BIGINT) AS rank, word, count
FROM c QUALIFY rank <= 10
"""
