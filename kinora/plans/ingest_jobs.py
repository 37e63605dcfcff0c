"""Loading raw files into stored tables, CSV round trips and merging newer ratings.

Every reader uses an explicit schema, so no inference pass runs over the data and the
stored types are those of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kinora.operators.ratings import PAIR_KEYS, latest_per_pair
from kinora.plans.common import out_folder
from kinora.sources.bucketed import BucketedTable
from kinora.sources.csv_io import ingest_if_absent, read_csv_table, write_csv_table
from kinora.sources.tables import (CHOICE_ITEMS_SCHEMA, MOVIES_SCHEMA, QA_ITEMS_SCHEMA, RATINGS_SCHEMA,
                                   TAGS_SCHEMA, load_table)

RATINGS_DATASET = [("ratings", RATINGS_SCHEMA), ("tags", TAGS_SCHEMA), ("movies", MOVIES_SCHEMA)]
BENCHMARK_ITEMS = [("qa_items", QA_ITEMS_SCHEMA), ("choice_items", CHOICE_ITEMS_SCHEMA)]


def ingest_ratings_dataset(spark: SparkSession, csv_dir: str, store_dir: str) -> DataFrame:
    """Load ``<csv_dir>/<name>.csv`` for ratings, tags and movies into ``<store_dir>/<name>``.

    Tables already stored completely are skipped; a partly written one raises. Returns
    one row per table: rows now stored and whether this run wrote them.
    """
    rows = []
    for name, schema in RATINGS_DATASET:
        n, loaded = ingest_if_absent(spark, f"{csv_dir}/{name}.csv", f"{store_dir}/{name}", schema)
        rows.append((name, n, loaded))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, loaded boolean")


def ingest_benchmark_items(spark: SparkSession, qa_path: str, choice_path: str, store_dir: str) -> DataFrame:
    """Read both item sets from JSON lines with their nested schemas and store them.

    The question type is a struct of three strings and the options an ordered array; a
    malformed line fails the load. Returns (table_name, row_count) of the stored tables.
    """
    rows = []
    for (name, schema), path in zip(BENCHMARK_ITEMS, [qa_path, choice_path]):
        items = spark.read.schema(schema).option("mode", "FAILFAST").json(path)
        items.write.mode("overwrite").parquet(f"{store_dir}/{name}")
        rows.append((name, spark.read.parquet(f"{store_dir}/{name}").count()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def tags_csv_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Write tags as headed CSV and read them back with the fixed tags schema.

    Text returns unchanged, except that an empty-string tag reads back as null.
    """
    out = out_folder(spark, out_dir, "tags_csv")
    write_csv_table(load_table(spark, root, "tags").select(*TAGS_SCHEMA.fieldNames()), f"{out}/tags.csv")
    return read_csv_table(spark, f"{out}/tags.csv", TAGS_SCHEMA)


def merge_ratings_upsert(spark: SparkSession, table: str, batch: DataFrame) -> DataFrame:
    """Merge newer rating events into the stored current-ratings table at ``table``.

    Per (userId, movieId) the greatest timestamp wins, ties to the greater rating; new
    pairs are inserted and nothing is deleted. Rows with a null field are skipped. Only the
    buckets that the batch touches are rewritten; a stopped merge leaves the table as it was, and
    merging the same batch again changes nothing.
    """
    current = BucketedTable(spark, table, RATINGS_SCHEMA, PAIR_KEYS, latest_per_pair)
    current.merge(batch)
    return current.read()
