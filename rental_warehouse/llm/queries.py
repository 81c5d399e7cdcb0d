"""The corpus operators over the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rental_warehouse.llm import (
    bpe, exact_dedup, html_text, language_id, licenses, mixing, neighbours, secrets, simhash, toxicity, whitening,
)
from rental_warehouse.llm.common import read_table, share


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The licences that every document names or contains, and where."""
    return licenses.license_digests(licenses.scan_licenses(read_table(spark, data_dir, "documents")))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of the labelled ones; the rest tell how good it is."""
    docs = read_table(spark, data_dir, "documents")
    held_out = F.coalesce(share("doc_id", 5) == 0, F.lit(False))
    network = language_id.learn_languages(docs.where(~held_out))
    return language_id.identify_languages(docs.select("doc_id", held_out.alias("held_out"), "text"), network).select(
        "doc_id", "held_out", "language.*")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth one."""
    return neighbours.nearest(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def toxic_documents(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels; the rest tell how good it is."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    held_out = F.coalesce(share("doc_id", 3) == 1, F.lit(False))
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page and its length."""
    return html_text.extract_texts(read_table(spark, data_dir, "pages"))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document: 4-word shingles, at most 4 differing bits."""
    return simhash.near_duplicates(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of the sources by weight takes of every document."""
    return mixing.mix_shares(read_table(spark, data_dir, "documents"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document encoded by byte-level BPE and decoded again."""
    return bpe.encoding_digests(read_table(spark, data_dir, "documents"), bpe.read_vocabulary())


def secrets_in_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passwords, tokens and keys that stand in documents, as spans."""
    return secrets.secret_digests(secrets.find_secrets(read_table(spark, data_dir, "documents")))


def equal_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents with the same text but for white space, and the hash of every text."""
    return exact_dedup.exact_duplicates(read_table(spark, data_dir, "documents"), hash_all=True).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding along its 32 main components, each scaled to variance one; entries are 64ths."""
    vectors = read_table(spark, data_dir, "embeddings").select(
        "vec_id", whitening.fixed_point("embedding", steps=64, offset=1_000_000).alias("vector"))
    return whitening.whiten(vectors, components=32)
