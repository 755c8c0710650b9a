"""Readers of the corpus tables, with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trendstream.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int, toxic int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_corpus(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``table`` from ``folder``; only the columns a job uses are scanned."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(folder, table))
