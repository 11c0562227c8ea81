"""The text operators as jobs over a folder of tables: ``(spark, folder)`` to a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (
    bpe, clustering, embeddings, language, licenses, merging, minhash, mixing, negatives, passages, pii, quality, urls,
)

VOCABULARY = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def vocabulary_file() -> str:
    """The vocabulary file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def judge_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return quality.quality_report(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def filter_urls(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on every page's address.

    A page shows the document whose number ends its path, so that document's
    label is the page's.
    """
    pages = _table(spark, folder, "pages").select("page_id", "url")
    shown = F.try_to_number(F.regexp_extract("url", r"://[^/?#]*/[^/?#]+/(\d{1,18})", 1), F.lit("9" * 18)).cast("bigint")
    labels = _table(spark, folder, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return urls.url_report(pages, pages.select("page_id", shown.alias("doc_id")).join(labels, "doc_id").select("page_id", "bad"))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data in every document."""
    return pii.pii_report(_table(spark, folder, "documents"))


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence names and notices in every document."""
    return licenses.license_report(_table(spark, folder, "documents"))


def encode_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return bpe.encode_documents(_table(spark, folder, "documents"), vocabulary_file())


def find_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose word sequences are nearly the same."""
    return minhash.duplicate_report(_table(spark, folder, "documents"))


def find_similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of nearly parallel vectors with the same label."""
    return embeddings.similarity_report(_table(spark, folder, "embeddings"))


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages that stand in several places."""
    return passages.repeated_passages(_table(spark, folder, "documents"))


def remove_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of earlier documents."""
    return merging.repeated_bytes(_table(spark, folder, "documents"))


def mine_hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """For every hundredth vector the rows of other labels that it matches nearly as well as its positives.

    The labels follow the clusters of the vectors so closely that few others
    would come near; every seventh row therefore moves on to the next of ten labels.
    """
    rows = _table(spark, folder, "embeddings")
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return negatives.hard_negatives(rows.withColumn("label", moved), F.col("vec_id") % 100 == 0)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of all vectors, with distances and digests of the centroids."""
    return clustering.cluster_vectors(_table(spark, folder, "embeddings"))


def detect_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    return language.language_report(_table(spark, folder, "documents"))
