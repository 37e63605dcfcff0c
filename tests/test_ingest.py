import os

import pytest

from table_checks import assert_same_rows, sf_dir
from kinora.operators.ratings import PAIR_KEYS, latest_per_pair
from kinora.plans import ingest_jobs as IJ
from kinora.plans.reference_sql import reference_sql
from kinora.sources.bucketed import BucketedTable
from kinora.sources.tables import RATINGS_SCHEMA

# Tag texts made up for the test: quotes, commas, blanks, no-break spaces and Cyrillic.
ODD_TAGS = [(1, 10, "dark comedy", 1100), (1, 10, "Dark, dark", 1300), (2, 10, '"artsy"', 1400),
            (3, 20, None, 800), (3, 99, "  padded  ", 100), (4, 1, "Привет, «мир»", 5),
            (4, 1, "", 6), (4, 1, "NA", 7), (4, 1, "a\"b\"\"c", 8)]


def test_tags_round_trip_matches_table(spark, tmp_dir):
    root = sf_dir("0.01")
    assert_same_rows(IJ.tags_csv_round_trip(spark, root, out_dir=tmp_dir), reference_sql("tags_csv_round_trip"),
                     root, ["tags"])


def test_merge_is_idempotent_and_ignores_partial_versions(spark, tmp_dir):
    table = f"{tmp_dir}/current"
    first = spark.createDataFrame([(1, 1, 3.0, 10), (1, 2, 4.0, 10)], RATINGS_SCHEMA)
    IJ.merge_ratings_upsert(spark, table, first)
    batch = spark.createDataFrame([(1, 1, 2.0, 20), (1, 2, 5.0, 5), (2, 1, 1.0, 1), (2, 1, None, 9)],
                                  RATINGS_SCHEMA)
    once = sorted(tuple(r) for r in IJ.merge_ratings_upsert(spark, table, batch).collect())
    assert once == [(1, 1, 2.0, 20), (1, 2, 4.0, 10), (2, 1, 1.0, 1)]
    # A merge that stopped half way leaves a version folder without its marker.
    os.makedirs(f"{table}/v=9")
    stored = BucketedTable(spark, table, RATINGS_SCHEMA, PAIR_KEYS, latest_per_pair)
    assert sorted(tuple(r) for r in stored.read().collect()) == once
    twice = sorted(tuple(r) for r in IJ.merge_ratings_upsert(spark, table, batch).collect())
    assert twice == once


def test_merge_rewrites_only_the_buckets_it_touches(spark, tmp_dir):
    table = BucketedTable(spark, f"{tmp_dir}/current", RATINGS_SCHEMA, PAIR_KEYS, latest_per_pair, buckets=8)
    table.merge(spark.createDataFrame([(u, m, 3.0, 10) for u in range(20) for m in range(5)], RATINGS_SCHEMA))
    table.merge(spark.createDataFrame([(3, 3, 5.0, 20)], RATINGS_SCHEMA))
    table.merge(spark.createDataFrame([(3, 3, 4.0, 30)], RATINGS_SCHEMA))

    def buckets(version):
        return [f for f in os.listdir(f"{tmp_dir}/current/v={version}") if f.startswith("bucket=")]

    assert len(buckets(2)) == 1
    # The first merge's copy of that bucket has gone; the copy before the last merge is kept for readers.
    assert (len(buckets(0)), buckets(1)) == (7, buckets(2))
    rows = {(r.userId, r.movieId): r.rating for r in table.read().collect()}
    assert len(rows) == 100 and rows[3, 3] == 4.0 and rows[3, 4] == 3.0


def test_benchmark_items_json(spark, tmp_dir):
    root = sf_dir("0.01")
    for name in ["qa_items", "choice_items"]:
        spark.read.parquet(f"{root}/{name}.parquet").write.option("ignoreNullFields", "false").json(f"{tmp_dir}/{name}")
    got = {r.table_name: r.row_count for r in
           IJ.ingest_benchmark_items(spark, f"{tmp_dir}/qa_items", f"{tmp_dir}/choice_items", f"{tmp_dir}/store").collect()}
    for name in ["qa_items", "choice_items"]:
        src = spark.read.parquet(f"{root}/{name}.parquet")
        stored = spark.read.parquet(f"{tmp_dir}/store/{name}").select(*src.columns)
        assert got[name] == src.count()
        assert src.exceptAll(stored).count() == 0 and stored.exceptAll(src).count() == 0


def test_merge_deals_rows_out_by_key_before_combining_them(spark, tmp_dir):
    plans = []

    def combine(rows):
        plans.append(rows._jdf.queryExecution().optimizedPlan().toString())
        return latest_per_pair(rows)

    rows = spark.createDataFrame([(1, 1, 3.0, 10), (1, 1, 4.0, 20)], RATINGS_SCHEMA)
    table = BucketedTable(spark, f"{tmp_dir}/current", RATINGS_SCHEMA, PAIR_KEYS, combine)
    table.merge(rows)
    assert [tuple(r) for r in table.read().collect()] == [(1, 1, 4.0, 20)]
    assert len(plans) == 1 and all(p.startswith("RepartitionByExpression [userId") for p in plans)


def test_merge_of_incomplete_rows_keeps_the_table(spark, tmp_dir):
    table = BucketedTable(spark, f"{tmp_dir}/current", RATINGS_SCHEMA, PAIR_KEYS, latest_per_pair)
    for rows in ([(1, 1, 3.0, 10), (2, 1, 4.0, 20)], [(None, 7, 1.0, 30), (1, 1, None, 40), (9, 9, None, 1)], []):
        table.merge(spark.createDataFrame(rows, RATINGS_SCHEMA))
        assert sorted(tuple(r) for r in table.read().collect()) == [(1, 1, 3.0, 10), (2, 1, 4.0, 20)]
