import math

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, sf_dir
from kinora.operators import sketches, words
from kinora.plans import corpus_jobs as C
from kinora.plans import ratings_jobs as J
from kinora.plans.reference_sql import reference_sql


def _counts(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    return {r.word: r["count"] for r in words.word_count(df).collect()}


def test_whitespace_tokens_keep_case_and_punctuation(spark):
    got = _counts(spark, ["Marrowmere Marrowmere, marrowmere\tMarrowmere", "a\x0bb c d", "", "   ", None,
                          "x\r", "y\fz"])
    assert got == {"Marrowmere": 2, "Marrowmere,": 1, "marrowmere": 1, "a\x0bb": 1, "c d": 1,
                   "x": 1, "y": 1, "z": 1}


def test_term_count_absent_is_zero(spark):
    counts = spark.createDataFrame([("a", 3)], "word string, count bigint")
    assert words.term_count(counts, "b").collect()[0]["count"] == 0


@pytest.mark.parametrize("name,tables", [
    ("document_word_counts", ["documents"]),
    ("term_counts_lookup", ["text_lines"]),
    ("corpus_search_index", ["text_lines"]),
])
def test_matches_reference_sql(spark, name, tables):
    root = sf_dir("0.01")
    assert_same_rows(getattr(C, name)(spark, root), reference_sql(name), root, tables)


def test_round_trip_over_parts(spark, tmp_dir):
    root = sf_dir("0.01")
    df = C.word_counts_file_round_trip(spark, root, out_dir=tmp_dir)
    assert_same_rows(df, reference_sql("word_counts_file_round_trip"), root, ["text_lines"])


def test_approx_distinct_words_within_bound(spark):
    root = sf_dir("0.01")
    row = C.approx_distinct_words(spark, root).first()
    exact = words.tokens(spark.read.parquet(f"{root}/text_lines.parquet")).agg(
        F.count_distinct("word"), F.count(F.lit(1))).first()
    assert abs(row.distinct_estimate - exact[0]) <= 0.02 * exact[0]
    assert row.total_tokens == exact[1]


def test_top_words_bounds(spark):
    root = sf_dir("0.01")
    k = 100
    got = {r.word: r.est_count for r in C.approx_top_words(spark, root, k=k).collect()}
    exact = {r.word: r["count"] for r in words.word_count(spark.read.parquet(f"{root}/text_lines.parquet")).collect()}
    n = sum(exact.values())
    e = 0.0001 * n
    ck = sorted(exact.values(), reverse=True)[k - 1]
    assert len(got) <= k
    for w, c in got.items():
        assert abs(c - exact[w]) <= e
        assert exact[w] >= ck - 2 * e
    for w, c in exact.items():
        if c >= ck + 2 * e:
            assert w in got


def test_sketch_size_covers_error_share():
    assert sketches.sketch_size(0.0001, 100) >= 35000
    assert sketches.sketch_size(0.5, 100) == 256


def test_approx_movies_users_within_bound(spark):
    root = sf_dir("0.01")
    row = J.approx_distinct_movies_users(spark, root).first()
    exact = spark.read.parquet(f"{root}/ratings.parquet").agg(
        F.count_distinct("movieId"), F.count_distinct("userId")).first()
    assert abs(row.films_estimate - exact[0]) <= 0.02 * exact[0]
    assert abs(row.users_estimate - exact[1]) <= 0.02 * exact[1]


def _rank_ok(values, v, q, slack):
    values = sorted(values)
    n = len(values)
    ranks = [i + 1 for i, x in enumerate(values) if x == v]
    return any(abs(r - q * n) <= slack * n + 1 for r in ranks)


def test_rating_quantiles_rank_bound(spark):
    root = sf_dir("0.01")
    got = {r.movieId: r for r in J.approx_rating_quantiles_by_movie(spark, root).collect()}
    per = {}
    for r in spark.read.parquet(f"{root}/ratings.parquet").where("rating is not null").collect():
        per.setdefault(r.movieId, []).append(r.rating)
    assert set(got) == set(per)
    for m, vals in per.items():
        assert got[m].n == len(vals)
        assert _rank_ok(vals, got[m].p50, 0.5, 0.01)
        assert _rank_ok(vals, got[m].p90, 0.9, 0.01)


def test_time_lag_quantiles_rank_bound(spark):
    root = sf_dir("0.01")
    row = J.approx_time_lag_quantiles(spark, root).first()
    vals = [r.timeDiff for r in J.tag_rating_pairs(spark, root).where("timeDiff is not null").collect()]
    assert row.n == len(vals)
    for q, v in [(0.25, row.p25), (0.5, row.p50), (0.75, row.p75), (0.99, row.p99)]:
        assert _rank_ok(vals, v, q, 0.001)


def test_stored_word_counts_use_the_shuffle_partitions_of_the_session(spark, tmp_dir):
    lines = spark.createDataFrame([("f", i, f"w{i} v{i}") for i in range(500)], "file_name string, line_no long, value string")
    lines.write.parquet(f"{tmp_dir}/text_lines.parquet")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        df = C.word_counts_file_round_trip(spark, tmp_dir, out_dir=f"{tmp_dir}/out")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert df.count() == 1000 and len(df.inputFiles()) == int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_collocations_match_sql_and_a_table_worked_by_hand(spark):
    root = sf_dir("0.01")
    assert_same_rows(C.word_collocations(spark, root), reference_sql("word_collocations"), root, ["text_lines"])
    # Cells 10, 0, 0 and 30, of which 2.5, 7.5, 7.5 and 22.5 are expected.
    lines = spark.createDataFrame([("Old, TOWN",)] * 10 + [("aa bb",)] * 30 + [(None,), ("one",)], "value string")
    got = {r.first_word: r for r in words.word_collocations(lines).collect()}
    assert got["old"].second_word == "town" and got["old"].n == 10 and got["old"].expected == 2.5
    assert got["old"].score == pytest.approx(2 * (10 * math.log(4) + 30 * math.log(4 / 3)))
