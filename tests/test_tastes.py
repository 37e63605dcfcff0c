"""Similar movies, recommendations, sessions and ratings at the time of a tag. All rows are made up for the test."""

import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from kinora.operators import ratings as R
from kinora.operators.words import spelling_variants
from kinora.plans import ratings_jobs
from kinora.plans.reference_sql import reference_sql
from table_checks import assert_same_rows, sf_dir

RATINGS = "userId bigint, movieId bigint, rating double, timestamp bigint"


@pytest.fixture(scope="module")
def rows():
    """One user rated nearly everything, one pair was rated again and again."""
    rng = random.Random(4)
    rows = [(rng.randint(1, 60), rng.randint(1, 90) ** 2 // 90, rng.choice([3.0, 4.0, 5.0, None]), rng.choice([None, *range(0, 900_000, 9_000)]))
            for _ in range(2500)]
    return rows + [(0, m, 4.5, 50_000 + m) for m in range(85)] + [(1, 1, 2.0 + i % 3, 20_000 * i) for i in range(40)] + rows[:50]


@pytest.mark.parametrize("name, tables", [("rating_when_tagged", ["ratings", "tags"]), ("rating_sessions", ["ratings"]),
                                          ("similar_movies", ["ratings", "movies"])])
def test_matches_reference_sql(spark, name, tables):
    for root in (sf_dir("0.01"), sf_dir("0.01").replace("sf0.01", "odd")):
        assert_same_rows(getattr(ratings_jobs, name)(spark, root), reference_sql(name), root, tables)


def test_sessions_and_ratings_at_tag_time_as_plain_loops(spark, rows):
    ratings = spark.createDataFrame(rows, RATINGS)
    want, last = [], None
    for user, _, _, at in sorted((r for r in rows if r[3] is not None), key=lambda r: (r[0], r[3])):
        if last and last[0] == user and at - last[1] <= 10_000:
            want[-1][2:] = at, want[-1][3] + 1
        else:
            want.append([user, at, at, 1])
        last = user, at
    got = R.rating_sessions(ratings, 10_000).select("userId", "start_ts", "end_ts", "n_ratings").collect()
    assert sorted(map(list, got)) == sorted(want)

    tags = [(user, movie, "t", at) for user, movie in [(1, 1), (0, 5), (99, 1), (7, 7)] for at in (-1, 0, 50_005, 61_000, 10**6)] * 3
    said = R.rating_when_tagged(spark.createDataFrame(tags, "userId bigint, movieId bigint, tag string, timestamp bigint"), ratings).collect()
    known = [r for r in rows if None not in r]
    held = lambda u, m, at: max(((t, x) for a, b, x, t in known if (a, b) == (u, m) and t <= at), default=(None, None))
    assert sorted(map(str, map(tuple, said))) == sorted(str((u, m, t, at, *held(u, m, at)[::-1])) for u, m, t, at in tags)


def test_recommendation_job_beats_the_mean(spark, tmp_dir):
    best = ratings_jobs.recommend_movies(spark, sf_dir("0.01"), tmp_dir)
    errors = spark.read.parquet(f"{tmp_dir}/holdout").first()
    assert errors["n_test"] > 1000 and errors["holdout_rmse"] < 0.95 * errors["baseline_rmse"]
    current = spark.read.parquet(f"{tmp_dir}/current")
    users, movies = current.select("userId").distinct(), current.select("movieId").distinct().count()
    seen = current.groupBy("userId").count().where(F.col("count") > movies - 10).count()
    assert seen == 0 and best.count() == 10 * users.count() and best.join(current, ["userId", "movieId"]).count() == 0


def test_spelling_variants_against_all_pairs(spark):
    rng = random.Random(8)
    tags = ["".join(rng.choice("aabé ") for _ in range(rng.randint(0, 6))) for _ in range(400)]
    tags += ["Sci-Fi", "scifi", "war", "War\xa0", " car", None, "x " * 700, "x " * 699 + "y", "😀", "a😀"]
    forms = defaultdict(int)
    for tag in tags:
        forms[" ".join((tag or "").lower().split())] += 1
    forms.pop("")
    cut = {f: {f[:i] + f[i + 1:] for i in range(len(f))} for f in forms}
    near = lambda a, b: (len(a) == len(b) and sum(x != y for x, y in zip(a, b)) == 1) or a in cut[b] or b in cut[a]
    want = {(a, b, forms[a], forms[b]) for a in forms for b in forms if (-forms[a], a) < (-forms[b], b) and near(a, b)}
    got = spelling_variants(spark.createDataFrame([(t,) for t in tags], "tag string"), "tag").collect()
    assert len(got) == len(want) > 400 and set(map(tuple, got)) == want
