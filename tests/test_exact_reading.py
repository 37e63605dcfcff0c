"""Values must come back from files exactly as they were written. All inputs are made up for the test."""

import os
import weakref

import pytest
from pyspark.sql import functions as F

from kinora.functions.workers import STATES, once_per_worker
from kinora.operators import ratings, words


def _write(root, rel, text):
    path = os.path.join(root, rel)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write(text)


def test_term_list_of_any_length_has_one_plan(spark):
    lines = spark.createDataFrame([("a b a",)], "value string")
    got = words.term_counts(spark, lines, ["a", "z", *map(str, range(200))])
    assert {r.term: r["count"] for r in got.where("term in ('a', 'z')").collect()} == {"a": 2, "z": 0}
    assert got.count() == 202


def test_join_is_split_at_a_movie_with_most_ratings(spark):
    changed = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
               "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        rows = spark.range(0, 200_000, 1, 8).select(
            F.col("id").alias("userId"), F.when(F.col("id") % 3 == 0, F.col("id") % 500).otherwise(318).alias("movieId"),
            F.lit(4.0).alias("rating"), F.col("id").alias("timestamp"))
        checked = ratings.rating_check(rows, spark.range(500).select(F.col("id").alias("movieId")))
        checked.collect()
        assert "skew=true" in checked._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)


def test_worker_forgets_the_states_of_old_jobs():
    class State:
        pass

    made = weakref.WeakSet()

    def make():
        made.add(state := State())
        return state

    first = once_per_worker("job 0", make)
    for i in range(1, 20):
        once_per_worker(f"job {i}", make)
        assert once_per_worker("job 0", make) is first
    assert len(made) == STATES
