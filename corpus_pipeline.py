"""Prepare a folder's documents for training: a chain of stages, each stored before the next reads it.

Each stage takes (spark, docs, root) and works on all that the one before has kept. All but the
last return the columns of the documents table. Rows with nulls, empty texts and repeated ids pass
through as each stage says; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.llm import decontamination, language_id, near_dedup, sentencepiece_codec, substring_dedup
from kinora.llm.queries import tokenizer_file
from kinora.plans.common import store
from kinora.session import work_dir
from kinora.sources.tables import load_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Fill in the language where it isn't known, and drop texts without a letter, which have none.

    Documents that name their language teach those that don't. If none does, all texts with a letter
    stay as they are.
    """
    told = language_id.identify_languages(docs, docs).where(F.col("text").rlike(r"\p{L}"))
    return told.withColumn("lang", F.coalesce("lang", F.nullif("lang_pred", F.lit("und")))).select(docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document of least id of each class of near copies. Documents without an id stay."""
    others = near_dedup.near_copies(docs).where("doc_id != class_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 20 words that came earlier; a text without any stays as it is.

    A document of which nothing is left goes.
    """
    rest = [c for c in docs.columns if c not in ("doc_id", "text", "n_chars")]
    cut = substring_dedup.drop_repeated_passages(docs, *rest).where("n_removed = 0 or kept != ''")
    text = F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text"))
    cut = cut.select("doc_id", text.alias("text"), *(F.col("row")[c].alias(c) for c in rest))
    return cut.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents of which a twentieth or more are passages of benchmark items."""
    return decontamination.mark_contamination(docs, load_table(spark, root, "benchmark")).where("not contaminated").select(docs.columns)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the SentencePiece ids of each text, and their number; fail if any text doesn't decode to itself."""
    encoded = sentencepiece_codec.encode_documents(docs, sentencepiece_codec.load_vocabulary(tokenizer_file()))
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.where(F.when(same, True).otherwise(F.raise_error(F.lit("a text does not decode to itself")).cast("boolean"))).drop("decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of a folder. Each result is stored under the checkpoint folder."""
    folder = work_dir(spark, "corpus-pipeline")
    docs = load_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, root), f"{folder}/{name}")
    return docs
