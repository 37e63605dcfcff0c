import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from table_checks import sf_dir
from kinora.operators import features as X
from kinora.operators import ratings as R
from kinora.operators import words as W
from kinora.plans import tag_model_jobs as TM

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

rating_rows = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4),
                                 st.one_of(st.none(), st.sampled_from([0.5, 1.0, 3.5, 4.0, 5.0, 10.0])),
                                 st.one_of(st.none(), st.integers(0, 10_000))), max_size=25)
tag_rows = st.lists(st.tuples(st.integers(1, 4), st.integers(1, 4),
                              st.one_of(st.none(), st.sampled_from(["a", "b c", "Dark, dark", ""])),
                              st.integers(0, 10_000)), max_size=25)
RS = "userId bigint, movieId bigint, rating double, timestamp bigint"
TS = "userId bigint, movieId bigint, tag string, timestamp bigint"


@SETTINGS
@given(rating_rows, tag_rows)
def test_lag_from_pair_sums_equals_mean_over_pairs(spark, r, t):
    ratings = spark.createDataFrame(r, RS)
    tags = spark.createDataFrame(t, TS)
    lag = R.ratings_figures(ratings, tags).first().timeDifference
    pairs = [(tt - rr) for (ru, rm, _, rr) in r for (tu, tm, _, tt) in t
             if ru == tu and rm == tm and rr is not None and tt is not None]
    if not pairs:
        assert lag is None
    else:
        assert lag == pytest.approx(sum(pairs) / len(pairs))


@SETTINGS
@given(rating_rows, st.integers(1, 5))
def test_report_ignores_partitioning(spark, r, parts):
    ratings = spark.createDataFrame(r, RS)
    tags = spark.createDataFrame([(1, 1, "x", 5)], TS)
    a = R.ratings_figures(ratings, tags).first()
    b = R.ratings_figures(ratings.repartition(parts), tags).first()
    for k in a.asDict():
        x, y = a[k], b[k]
        assert (x is None and y is None) or x == pytest.approx(y)


@SETTINGS
@given(st.lists(st.text(alphabet=st.sampled_from(list("ab Z,\t\n\r\x0b\x0c й")), max_size=30), max_size=15))
def test_word_counts_sum_to_tokens(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "value string")
    counts = {r.word: r["count"] for r in W.word_count(df).collect()}
    import re
    expected = {}
    for line in lines:
        for tok in re.findall(r"[^ \t\n\r\f]+", line):
            expected[tok] = expected.get(tok, 0) + 1
    assert counts == expected


def test_split_ignores_partitioning(spark):
    pairs = TM.training_pairs(spark, sf_dir("0.01"))
    a = X.holdout_split(pairs)
    b = X.holdout_split(pairs.repartition(7))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_tfidf_rows_have_unit_norm(spark, tmp_dir):
    t = TM.TagTraining(spark, sf_dir("0.01"), tmp_dir)
    docs = t.groups.groupBy(F.col("tag").alias("key")).agg(F.first("terms").alias("terms"))
    for r in X.tfidf_vectors(docs, t.idf).collect():
        if r.features:
            assert math.isclose(math.sqrt(sum(v * v for v in r.features.values())), 1.0, rel_tol=1e-12)


def test_native_scoring_has_no_python_and_broadcasts_the_model(spark, tmp_dir):
    root = sf_dir("0.001")
    TM.train_tag_model(spark, root, out_dir=tmp_dir)
    plan = TM.predict_tag_ratings(spark, root, model_dir=f"{tmp_dir}/model") \
        ._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "MapInPandas" not in plan
    assert "BroadcastExchange" in plan
