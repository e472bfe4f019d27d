"""From raw documents to a training mix: five stages, each written before the next one reads it.

1. language: documents whose language cannot be told go (no letters, or hardly a known letter sequence).
2. exact copies: of identical texts one stays.
3. similar texts: of documents that share most of their word five-grams one stays.
4. benchmark: documents that hold a benchmark item go.
5. mix: sources are taken up to their target weights; ``copies`` says how often a document is used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rxspark.llm.decontaminate import drop_contaminated
from rxspark.llm.exact_dedup import drop_exact_copies
from rxspark.llm.jaccard_join import drop_similar
from rxspark.llm.language import keep_identified
from rxspark.llm.mixing import take_mix
from rxspark.llm.store import saved
from rxspark.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return keep_identified(docs)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_exact_copies(docs)


def without_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_similar(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return take_mix(docs)


STAGES = [
    ("language", known_language),
    ("exact copies", without_copies),
    ("similar texts", without_similar),
    ("benchmark", without_benchmark),
    ("mix", mixed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a table folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
