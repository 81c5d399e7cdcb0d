"""Prepares a corpus for training: from raw documents to token ids.

Each stage takes the documents that the one before it kept. Its result is written
to the shared folder and read again, so a lost executor costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rental_warehouse.llm import bpe, exact_dedup, language_id, mixing, simhash
from rental_warehouse.llm.common import read_table, written


def in_known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones among them teach; if none is labelled, all that hold a letter."""
    return language_id.keep_identified(docs, language_id.learn_languages(docs))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_dedup.drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs)


def mixed_by_source(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The sources mixed to their target weights; some texts come twice, others in part."""
    return mixing.mix_documents(docs)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of each text."""
    return bpe.encode_documents(docs, bpe.read_vocabulary())


STAGES = [
    ("language", in_known_language),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("mix", mixed_by_source),
    ("tokens", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents of a data folder."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), "corpus-" + name.replace(" ", "-"))
    return docs
