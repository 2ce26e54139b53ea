"""From raw documents to training sequences.

Documents that the quality rules or the quality classifier reject go; of near duplicates one stays;
the sources are mixed to their weights; and what is left is packed into sequences of 2,048 tokens.
Each stage's result is written as Parquet in the shared checkpoint folder before the next one reads it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm import mixing, packing, quality_rules, shingle_join, subword_classifier
from tessera.llm.common import read, stored


def apply_quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents within the usual range of their language and source."""
    return quality_rules.keep_good(docs)


def apply_quality_classifier(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that a classifier, learned from the table of labels, takes for good ones."""
    return subword_classifier.keep_likely_good(docs, read(spark, folder, "labels"))


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles."""
    return shingle_join.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the sources' target weights ask for."""
    return mixing.mixed(docs).withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of documents with their places in the training sequences."""
    return packing.pack(docs["doc_id"], docs["text"], docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", apply_quality_rules),
    ("quality classifier", apply_quality_classifier),
    ("near duplicates", remove_near_duplicates),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of ``folder``; returns the packed pieces."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"pipeline-{name.replace(' ', '-')}")
    return docs
