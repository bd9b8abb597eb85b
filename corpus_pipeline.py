"""From raw documents to packed training sequences, one stored table per stage.

Documents whose language isn't recognised and those that fail the quality rules
go, one document of each near-duplicate group stays, sources are mixed to their
target weights, and the mixture is packed into sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from diskfleet.llm import jaccard, language, mixing, packing, quality
from diskfleet.llm.stored import stored
from diskfleet.sources.tables import read_table


#: Texts that a task hands to Python at once. Spark's default is meant for narrower rows.
TEXTS_AT_ONCE = 1000


def _narrow_batches(spark: SparkSession) -> None:
    """Keep the memory of Python workers low, however long the texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_AT_ONCE)


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a recognised language."""
    _narrow_batches(spark)
    return language.keep_identified(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules of their language and source."""
    _narrow_batches(spark)
    return quality.keep_good(docs)


def without_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates."""
    _narrow_batches(spark)
    return jaccard.keep_one(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as their source's target weight asks for."""
    _narrow_batches(spark)
    return mixing.mix(docs)


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents in sequences of up to 2048 tokens."""
    _narrow_batches(spark)
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("duplicates", without_duplicates),
    ("mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
