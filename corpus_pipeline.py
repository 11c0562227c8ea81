"""From raw documents to a tokenized training mix.

``run`` applies ``STAGES`` in order. Each stage takes all documents that the
one before kept; its result is written to the shared folder, so a lost executor
costs no earlier stage. ``folder`` holds the tables ``documents`` and ``labels``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import encode_documents
from ledgerline.llm.columns import settled
from ledgerline.llm.jobs import vocabulary_file
from ledgerline.llm.minhash import keep_one_of_each
from ledgerline.llm.mixing import mix
from ledgerline.llm.pii import redact
from ledgerline.llm.quality import keep_good


def drop_low_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group stays whose members share 80% of their word sequences or more."""
    return keep_one_of_each(docs, percent=80)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Personal data gives way to the name of its kind."""
    return redact(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document comes as often as its source's target allows: not at all, once or twice."""
    return mix(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of ids and decoded text."""
    return encode_documents(docs, vocabulary_file(), keep_ids=True)


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, folder), "stage")
    return docs
