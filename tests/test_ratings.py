import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, sf_dir
from kinora.operators import ratings as R
from kinora.plans import ratings_jobs as J
from kinora.plans.reference_sql import reference_sql

RATINGS_CSV_ROWS = [(1, 10, 4.0, 1000), (1, 20, 3.5, 2000), (1, 30, 1.5, 3000),
                    (2, 10, 5.0, 1500), (3, 20, 0.5, 500), (3, 40, 4.5, 900)]
TAGS_ROWS = [(1, 10, "dark comedy", 1100), (1, 10, "Dark, dark", 1300), (2, 10, '"artsy"', 1400),
             (3, 20, None, 800), (3, 99, "orphan", 100)]


@pytest.fixture()
def small(spark):
    r = spark.createDataFrame(RATINGS_CSV_ROWS, "userId bigint, movieId bigint, rating double, timestamp bigint")
    t = spark.createDataFrame(TAGS_ROWS, "userId bigint, movieId bigint, tag string, timestamp bigint")
    return r, t


def test_hand_sized_report(small):
    r, t = small
    row = R.ratings_figures(r, t).first()
    assert (row.ratingsCount, row.tagsCount, row.filmsUnique, row.usersUnique, row.goodRating) == (6, 5, 4, 3, 3)
    assert row.timeDifference == pytest.approx(150.0)
    assert row.avgRating == pytest.approx(3.5)


def test_pairs_count_every_combination(small, spark):
    r, t = small
    # A second rating of (1, 10) doubles that pair's joined rows.
    r2 = r.union(spark.createDataFrame([(1, 10, 2.0, 1200)], r.schema))
    pairs = R.pair_events(r2, t)
    assert pairs.count() == 6
    lag = R.ratings_figures(r2, t).first().timeDifference
    mean = pairs.agg(F.avg("timeDiff")).first()[0]
    assert lag == pytest.approx(mean)


def test_time_lag_null_without_pairs(spark):
    r = spark.createDataFrame([(1, 1, 3.0, 5)], "userId bigint, movieId bigint, rating double, timestamp bigint")
    t = spark.createDataFrame([(2, 2, "x", 9)], "userId bigint, movieId bigint, tag string, timestamp bigint")
    assert R.ratings_figures(r, t).first().timeDifference is None


def test_latest_per_pair_ties_to_greater_rating(spark):
    r = spark.createDataFrame([(1, 1, 3.0, 5), (1, 1, 4.0, 5), (1, 1, 5.0, 4), (1, 1, None, 9), (2, 1, 1.0, 1)],
                              "userId bigint, movieId bigint, rating double, timestamp bigint")
    got = sorted(tuple(x) for x in R.latest_per_pair(r).collect())
    assert got == [(1, 1, 4.0, 5), (2, 1, 1.0, 1)]


@pytest.mark.parametrize("name,tables", [
    ("user_mean_ratings", ["ratings"]),
    ("tag_rating_pairs", ["ratings", "tags"]),
    ("unrated_tags", ["ratings", "tags"]),
    ("user_activity_stats", ["ratings", "tags"]),
    ("rating_histogram", ["ratings"]),
    ("movie_rating_stats", ["ratings", "movies"]),
    ("dedupe_ratings_latest", ["ratings"]),
])
def test_matches_reference_sql(spark, name, tables):
    root = sf_dir("0.01")
    assert_same_rows(getattr(J, name)(spark, root), reference_sql(name), root, tables)


def test_validate_ratings_splits_input(spark, tmp_dir):
    root = sf_dir("0.01")
    checked = J.validate_ratings(spark, root, out_dir=tmp_dir)
    assert_same_rows(checked, reference_sql("validate_ratings"), root, ["ratings", "movies"])
    clean = spark.read.parquet(f"{tmp_dir}/clean").count()
    quarantine = spark.read.parquet(f"{tmp_dir}/quarantine").count()
    assert clean + quarantine == spark.read.parquet(f"{root}/ratings.parquet").count()
    assert quarantine > 0


def test_odd_tables(spark, tmp_dir):
    root = f"{sf_dir('0.001').rsplit('/', 1)[0]}/odd"
    df = J.ratings_report(spark, root, out_dir=tmp_dir)
    assert_same_rows(df, reference_sql("ratings_report"), root, ["ratings", "tags"])


def test_movie_monthly_ratings_matches_sql(spark):
    root = sf_dir("0.01")
    assert_same_rows(J.movie_monthly_ratings(spark, root), reference_sql("movie_monthly_ratings"), root, ["ratings"])


def test_report_reads_each_table_once(spark):
    root = sf_dir("0.001")
    figures = R.ratings_figures(spark.read.parquet(f"{root}/ratings.parquet"), spark.read.parquet(f"{root}/tags.parquet"))
    assert figures._jdf.queryExecution().executedPlan().toString().count("FileScan") == 2


def test_report_of_empty_tables(spark):
    r = spark.createDataFrame([], "userId bigint, movieId bigint, rating double, timestamp bigint")
    t = spark.createDataFrame([], "userId bigint, movieId bigint, tag string, timestamp bigint")
    assert tuple(R.ratings_figures(r, t).first()) == (0, 0, 0, 0, 0, None, None)
