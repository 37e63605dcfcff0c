"""Schemas of the stored tables and a loader for a folder of ``<name>.parquet`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

TEXT_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("value", T.StringType()),
])

PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("task", T.StringType()),
    T.StructField("item_id", T.LongType()),
    T.StructField("prediction", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("logged_at", T.TimestampType()),
])

QUESTION_TYPES = T.StructType([
    T.StructField("structural", T.StringType()),
    T.StructField("semantic", T.StringType()),
    T.StructField("detailed", T.StringType()),
])

QA_ITEMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("answer", T.StringType()),
    T.StructField("fullAnswer", T.StringType()),
    T.StructField("imageId", T.StringType()),
    T.StructField("isBalanced", T.BooleanType()),
    T.StructField("types", QUESTION_TYPES),
])

CHOICE_ITEMS_SCHEMA = T.StructType([
    T.StructField("item_id", T.LongType()),
    T.StructField("question", T.StringType()),
    T.StructField("hint", T.StringType()),
    T.StructField("options", T.ArrayType(T.StringType())),
    T.StructField("answer", T.StringType()),
    T.StructField("category", T.StringType()),
])

RESULT_FILES_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modified_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

SCHEMAS = {
    "ratings": RATINGS_SCHEMA,
    "tags": TAGS_SCHEMA,
    "movies": MOVIES_SCHEMA,
    "text_lines": TEXT_LINES_SCHEMA,
    "predictions": PREDICTIONS_SCHEMA,
    "qa_items": QA_ITEMS_SCHEMA,
    "choice_items": CHOICE_ITEMS_SCHEMA,
    "result_files": RESULT_FILES_SCHEMA,
}


def load_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the scan prunes columns and pushes filters down."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")
