"""From raw documents to packed training sequences, in five stages.

Each stage takes all that the one before it kept.  Its result is written as
Parquet under the shared folder and read again, so a later failure doesn't
repeat it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from trendstream.llm.decontamination import drop_leaked_documents
from trendstream.llm.near_copies import keep_first_of_groups
from trendstream.llm.packing import VOCABULARY, pack_documents
from trendstream.llm.preferences import keep_good_documents
from trendstream.llm.repeated_spans import remove_repeats
from trendstream.llm.scratch import stored
from trendstream.llm.tables import read_corpus


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality ranker rejects."""
    return keep_good_documents(docs, read_corpus(spark, sf_dir, "labels"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_first_of_groups(docs)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages that an earlier document has as well."""
    return remove_repeats(docs)


def without_test_items(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return drop_leaked_documents(docs, read_corpus(spark, sf_dir, "benchmark"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize what is left and pack it into training sequences."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))


STAGES = [
    ("quality", good_documents),
    ("near_copies", one_of_each_group),
    ("repeated_passages", without_repeated_passages),
    ("decontamination", without_test_items),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_corpus(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
