"""Jobs over a folder of tables, each ``job(spark, root)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm import (byte_bpe, collocations, decontamination, fingerprints, language_id, language_model, manifest, near_dedup, quality,
                        sentencepiece_codec, sharding, substring_dedup, suffix_dedup)
from kinora.llm.folds import in_fold
from kinora.sources.tables import load_table


def tokenizer_file(name: str = "piece_bpe_32k.model") -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def substring_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once passages of 20 words that came earlier are gone."""
    return substring_dedup.repeated_passage_digests(load_table(spark, root, "documents"))


def fingerprint_job(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of each document, of an edited version and their likeness."""
    return fingerprints.edit_fingerprints(load_table(spark, root, "documents"))


def suffix_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """What is left of each document once strings of 400 bytes that occur twice are gone."""
    return suffix_dedup.repeated_string_digests(load_table(spark, root, "documents"))


def near_dedup_job(spark: SparkSession, root: str) -> DataFrame:
    """The class of near copies that each document belongs to."""
    return near_dedup.near_copies(load_table(spark, root, "documents"))


def sentencepiece_job(spark: SparkSession, root: str, model_file: str | None = None) -> DataFrame:
    """Each document as SentencePiece ids, and whether they decode to the same text."""
    documents = load_table(spark, root, "documents").select("doc_id", "text")
    encoded = sentencepiece_codec.encode_documents(documents, sentencepiece_codec.load_vocabulary(model_file or tokenizer_file()))
    return encoded.select("doc_id", "ids", "n_ids", F.sha2("decoded", 256).alias("decoded_sha256"),
                          (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("restored"))


def decontamination_job(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document are passages of benchmark items, and which items."""
    return decontamination.contamination_report(load_table(spark, root, "documents"), load_table(spark, root, "benchmark"))


def sharding_job(spark: SparkSession, root: str) -> DataFrame:
    """24 shards of documents that are close in language, source and length."""
    return sharding.shard_documents(load_table(spark, root, "documents"), ["lang", "source", "n_chars"])


def language_model_job(spark: SparkSession, root: str) -> DataFrame:
    """Log probability of each document under a bigram model of four fifths of them."""
    return language_model.score_documents(load_table(spark, root, "documents"), in_fold(5, 1))


def quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of each document, learnt from the labels of four fifths of them."""
    return quality.score_quality(load_table(spark, root, "documents"), load_table(spark, root, "labels"), in_fold(5, 0))


def language_id_job(spark: SparkSession, root: str) -> DataFrame:
    """Language of each document, learnt from two thirds of them."""
    documents = load_table(spark, root, "documents")
    told = language_id.identify_languages(documents.select("doc_id", "text"), documents.where(~in_fold(3, 1)))
    return told.select("doc_id", in_fold(3, 1).alias("held_out"), "lang_pred", "score")


def collocation_job(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return collocations.collocations(load_table(spark, root, "documents"))


def byte_bpe_job(spark: SparkSession, root: str, vocabulary_file: str | None = None) -> DataFrame:
    """Number and digest of each document's byte-level BPE ids, and the digest of what they decode to."""
    tokens = byte_bpe.load_ranks(vocabulary_file or tokenizer_file("byte_bpe_50k.tiktoken"))
    return byte_bpe.token_digests(load_table(spark, root, "documents"), tokens)


def manifest_job(spark: SparkSession, root: str) -> DataFrame:
    """A Merkle proof for each document, and whether it still holds once line breaks are gone from half of them."""
    return manifest.tamper_report(load_table(spark, root, "documents"))
