import datetime
import os

from kinora.operators import ratings as R
from kinora.sources.tables import RATINGS_SCHEMA, TAGS_SCHEMA, TEXT_LINES_SCHEMA
from kinora.streaming import jobs


def _land(spark, rows, schema, folder, name):
    staging = os.path.join(os.path.dirname(folder), "staging-" + name)
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(staging)
    part = [f for f in os.listdir(staging) if f.endswith(".parquet")][0]
    os.makedirs(folder, exist_ok=True)
    os.rename(os.path.join(staging, part), os.path.join(folder, f"{name}.parquet"))


def test_word_counts_survive_restart(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    _land(spark, [(1, "a", 1, "x y x"), (2, "a", 2, "")], TEXT_LINES_SCHEMA, src, "f1")
    jobs.start_word_counts(spark, src, out, ckpt, max_files=1)
    _land(spark, [(3, "b", 1, "y\tz x")], TEXT_LINES_SCHEMA, src, "f2")
    jobs.start_word_counts(spark, src, out, ckpt, max_files=1)
    # A rerun with nothing new changes nothing.
    jobs.start_word_counts(spark, src, out, ckpt, max_files=1)
    got = {r.word: r["count"] for r in jobs.word_counts_result(spark, out).collect()}
    assert got == {"x": 3, "y": 2, "z": 1}


def test_upsert_stream_keeps_latest(spark, tmp_dir):
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    _land(spark, [(1, 1, 3.0, 10), (1, 2, 2.0, 5)], RATINGS_SCHEMA, src, "f1")
    # The later file holds an event that is older than one already seen.
    _land(spark, [(1, 1, 5.0, 8), (1, 2, 4.0, 6), (2, 2, None, 1)], RATINGS_SCHEMA, src, "f2")
    jobs.start_ratings_upsert(spark, src, out, ckpt, max_files=1)
    got = sorted(tuple(r) for r in jobs.ratings_upsert_result(spark, out).collect())
    assert got == [(1, 1, 3.0, 10), (1, 2, 4.0, 6)]


def test_merged_batch_is_not_added_twice(spark, tmp_dir):
    sums = jobs._daily_counts(spark, tmp_dir)
    day = spark.createDataFrame([(datetime.date(2024, 1, 1), 2, 1, 3.0)], jobs.DAILY_SCHEMA)
    sums.merge(day, 0)
    sums.merge(day, 0)
    assert [r.n_rows for r in sums.read().collect()] == [2]
    sums.merge(day, 1)
    assert [r.n_rows for r in sums.read().collect()] == [4]


def test_report_lines_follow_a_batch_replayed_after_a_stop(spark, tmp_dir):
    r, t, out, ckpt = (f"{tmp_dir}/{n}" for n in ("r", "t", "out", "ckpt"))
    _land(spark, [(1, 1, 4.0, 10)], RATINGS_SCHEMA, r, "f1")
    _land(spark, [(1, 1, "x", 30)], TAGS_SCHEMA, t, "t1")
    jobs.start_ratings_report(spark, r, t, out, ckpt)
    _land(spark, [(2, 1, 2.0, 10)], RATINGS_SCHEMA, r, "f2")
    # The second batch was merged, but its run stopped before the lines were written.
    late = R.pair_events_as_sums(spark.createDataFrame([(2, 1, 2.0, 10)], RATINGS_SCHEMA),
                                 spark.createDataFrame([], TAGS_SCHEMA))
    jobs._pair_sums(spark, out).merge(late, 1)
    jobs.start_ratings_report(spark, r, t, out, ckpt)
    lines = [x.value for x in spark.read.text(f"{out}/report").collect()]
    assert "ratingsCount:2 tagsCount:1" in lines and "filmsUnique:1 usersUnique:2" in lines
    assert tuple(jobs.ratings_report_result(spark, out).first()) == (2, 1, 1, 2, 1, 20.0, 3.0)


def test_live_scores_keep_latest_answer_whatever_the_arrival_order(spark, tmp_dir):
    from kinora.sources.tables import PREDICTIONS_SCHEMA
    import datetime as dt
    src, out, ckpt = f"{tmp_dir}/src", f"{tmp_dir}/out", f"{tmp_dir}/ckpt"
    t = [dt.datetime(2024, 1, 1, 0, 0, s) for s in range(6)]
    # Answer logs made up for the test: item 1 is answered right at t3, and an older
    # wrong answer from t1 arrives later; item 2 is first wrong, then rerun right.
    _land(spark, [("m", "scene_qa_ru", 1, "да", "да", "m/2", t[3]),
                  ("m", "scene_qa_ru", 2, "нет", "да", "m/1", t[1])], PREDICTIONS_SCHEMA, src, "f1")
    jobs.start_benchmark_scores(spark, src, out, ckpt, max_files=1)
    _land(spark, [("m", "scene_qa_ru", 1, "нет", "да", "m/1", t[1]),
                  ("m", "scene_qa_ru", 2, "да", "да", "m/2", t[4]),
                  ("m", "scene_qa_ru", 2, "да", "да", "m/2", t[4])], PREDICTIONS_SCHEMA, src, "f2")
    jobs.start_benchmark_scores(spark, src, out, ckpt, max_files=1)
    r = jobs.benchmark_scores_result(spark, out).collect()
    assert [(x.model, x.task, x.n, x.correct, x.score) for x in r] == [("m", "scene_qa_ru", 2, 2, 1.0)]


def test_pairs_of_rows_that_arrive_in_any_order(spark, tmp_dir):
    r, t, out, ckpt = (f"{tmp_dir}/{n}" for n in ("r", "t", "out", "ckpt"))
    _land(spark, [(1, 1, 4.0, 10), (2, 1, 3.0, 5), (None, 1, 1.0, 1)], RATINGS_SCHEMA, r, "r1")
    _land(spark, [(1, 1, "x", 30), (3, 1, "early", 7), (None, 1, "none", 1)], TAGS_SCHEMA, t, "t1")
    query = jobs.start_tag_rating_pairs(spark, r, t, out, ckpt)
    _land(spark, [(3, 1, 2.0, 9), (1, 1, 5.0, 20)], RATINGS_SCHEMA, r, "r2")
    _land(spark, [(2, 1, "late", 8), (1, 1, "x", 30)], TAGS_SCHEMA, t, "t2")
    jobs.start_tag_rating_pairs(spark, r, t, out, ckpt)
    got = sorted(tuple(x) for x in jobs.tag_rating_pairs_result(spark, out).collect())
    assert got == sorted([(1, 1, 4.0, 10, "x", 30, 20)] * 2 + [(1, 1, 5.0, 20, "x", 30, 10)] * 2
                         + [(2, 1, 3.0, 5, "late", 8, 3), (3, 1, 2.0, 9, "early", 7, -2)])
    # The rows seen are stored, not held as state of the stream.
    assert not query.lastProgress["stateOperators"]


def test_result_files_are_looked_up_in_few_tasks(spark, tmp_dir):
    folder, before = f"{tmp_dir}/logs/some-model", spark.conf.get(jobs.LOOKUP_TASKS)
    os.makedirs(folder)
    for i in range(100):
        with open(f"{folder}/{i}_results.json", "w") as f:
            f.write(f'{{"results": {{"task": {{"score": {i}}}}}}}')
    query = jobs.start_result_file_collection(spark, tmp_dir, f"{tmp_dir}/out", f"{tmp_dir}/ckpt")
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup(str(query.runId)) for s in tracker.getJobInfo(job).stageIds]
    assert stages and max(tracker.getStageInfo(s).numTasks for s in stages) <= 4 * spark.sparkContext.defaultParallelism
    assert spark.conf.get(jobs.LOOKUP_TASKS) == before
    got = jobs.result_file_collection_result(spark, f"{tmp_dir}/out").collect()
    assert sorted(r.value for r in got) == list(range(100))
