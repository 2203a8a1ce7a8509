"""Prepare a corpus for training: filter, deduplicate, redact, mix and encode documents.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame that is written as Parquet and
read again as the next stage's ``docs``. All stages but the last return the columns of
``documents``. ``sf_dir`` holds the tables that stages learn from.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from sparkfeeds.llm import personal_data, piece_encoding, quality_ranking, queries, simhash_groups, source_mixing


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    ranking = queries.learnt_ranking(docs, labels)
    return quality_ranking.with_quality(docs, ranking).where("quality_score >= 0.5").select(*docs.columns)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each near-duplicate group."""
    return simhash_groups.keep_one_per_group(docs, shingle_words=3, distance=2)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace email addresses, IP addresses, card and phone numbers by their kind."""
    return personal_data.redact(docs, personal_data.fit(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents as often as the sources' target weights ask for."""
    return source_mixing.mix_documents(docs)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document of the mix, with digests to check them by."""
    return piece_encoding.encoding_digests(docs, queries.piece_encoder(), with_ids=True)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("near-duplicates", keep_one_of_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_sources),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the last one's result.

    Intermediate tables are written to a new folder under ``spark.checkpoint.dir``.
    """
    folder = f"{spark.conf.get('spark.checkpoint.dir').rstrip('/')}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
