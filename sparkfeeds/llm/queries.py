"""The operators applied to the tables of a folder, with production parameters.

Every function takes (spark, source_dir) and returns one row per document, conversation or
neighbour. Long outputs (texts, token ids, spans) are reduced to digests here; the
operators themselves return them in full.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkfeeds.llm import (
    chat_windows,
    compression_toxicity,
    personal_data,
    piece_encoding,
    quality_ranking,
    quality_rules,
    secret_scan,
    simhash_groups,
    source_mixing,
    spelling_variants,
    target_sampling,
    token_counts,
    vector_search,
)

#: The SentencePiece model in the folder that TOKENIZER_DIR names.
PIECE_MODEL = "piece_bpe_32k.model"
#: Texts with more tokens than this do not fit a training window.
TOKEN_LIMIT = 4096


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def _fold(folds: int) -> Column:
    """A document's fold, from its id alone, so that the same documents are always held out."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from learning."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    model = compression_toxicity.fit(docs, labels.where(_fold(5) != 0))
    return compression_toxicity.score_documents(docs, model).select(
        "doc_id",
        (_fold(5) == 0).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def learnt_ranking(docs: DataFrame, labels: DataFrame) -> quality_ranking.Ranking:
    """The quality ranking, learnt without a held-out third of the documents."""
    return quality_ranking.fit(docs, labels.where(_fold(3) != 1))


def quality_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality of every document by preference ranking; a third is held out from learning."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    ranking = learnt_ranking(docs, labels)
    return quality_ranking.with_quality(docs.select("doc_id", "text"), ranking).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= 0.5).cast("int").alias("predicted"),
    )


def quality_rule_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Word, symbol and repetition counts of every document and whether the rules keep it."""
    docs, labels = _table(spark, source_dir, "documents"), _table(spark, source_dir, "labels")
    return quality_rules.apply_rules(docs, quality_rules.fit(docs, labels))


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = simhash_groups.near_duplicate_groups(_table(spark, source_dir, "documents"))
    return groups.select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def conversation_windows(conversations: DataFrame) -> DataFrame:
    """Every conversation formatted into training windows, read back: counts and digests."""
    return chat_windows.read_back(chat_windows.format_conversations(conversations, piece_encoder()))


def piece_encoder(folder: str | None = None) -> piece_encoding.PieceEncoder:
    """The encoder of the model in ``folder``, by default the one that TOKENIZER_DIR names."""
    return piece_encoding.load(os.path.join(folder or os.environ["TOKENIZER_DIR"], PIECE_MODEL))


def encoded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return piece_encoding.encoding_digests(_table(spark, source_dir, "documents"), piece_encoder())


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets in every document: counts by kind and all spans."""
    return secret_scan.find_secrets(_table(spark, source_dir, "documents"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    return source_mixing.mixing_plan(_table(spark, source_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken")
    )


def personal_data_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Personal data in every document: counts of strict matches by kind and all spans."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text")
    found = personal_data.with_spans(docs, personal_data.fit(docs))
    return found.select(
        "doc_id",
        *(F.size(f"pii_base.{k}").cast("bigint").alias(f"n_{k}") for k in personal_data.KINDS),
        F.sha2(personal_data.listed("pii_base"), 256).alias("base_sha256"),
        personal_data.listed("pii_spans").alias("spans"),
    )


def nearest_vectors(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth vector (by id), among all vectors."""
    vectors = vector_search.usable(_table(spark, source_dir, "embeddings"))
    found = vector_search.nearest(vectors, vectors.where("id % 100 = 0"))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))


def spelling_variants_of_words(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every word that occurs three times, with the spelling it is most likely a variant of."""
    return spelling_variants.spelling_groups(_table(spark, source_dir, "documents"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with its weight for the benchmark's texts; a tenth is drawn and ranked."""
    return target_sampling.draw(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds TOKEN_LIMIT."""
    counter = token_counts.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))
    counts = token_counts.count_tokens(_table(spark, source_dir, "documents"), counter)
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
