import datetime
import math

import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, sf_dir
from kinora.operators import evaluation as E
from kinora.plans import evaluation_jobs as V
from kinora.plans.reference_sql import reference_sql
from kinora.sources.tables import PREDICTIONS_SCHEMA

TABLES = ["predictions", "qa_items", "choice_items", "run_reports"]


def test_dedupe_logs_stored_and_idempotent(spark, tmp_dir):
    root = sf_dir("0.01")
    cur = V.dedupe_prediction_logs(spark, root, out_dir=tmp_dir)
    assert_same_rows(cur, reference_sql("dedupe_prediction_logs"), root, TABLES)
    raw = spark.read.parquet(f"{root}/predictions.parquet")
    again = E.current_answers(raw.unionByName(cur.select(*raw.columns)))
    assert again.exceptAll(cur).count() == 0 and cur.exceptAll(again).count() == 0


def _published(spark, correct, n, task):
    rows = [("m", task, i, "x" if i < correct else "y", "x", "m/1", f"2024-01-01 00:00:{i % 60:02d}")
            for i in range(n)]
    df = spark.createDataFrame(rows, "model string, task string, item_id bigint, prediction string, "
                                     "answer string, run_id string, logged_at string")
    return E.benchmark_scores(df.withColumn("logged_at", F.to_timestamp("logged_at"))).first()


def test_published_scores_reproduced(spark):
    r = _published(spark, 119, 300, "scene_qa_ru")
    assert r.score == pytest.approx(0.39666666666666667, abs=1e-12)
    assert r.stderr == pytest.approx(0.02829149642514491, abs=1e-12)
    r = _published(spark, 135, 300, "scene_qa_ru")
    assert r.score == pytest.approx(0.45, abs=1e-12)
    assert r.stderr == pytest.approx(0.028770804599878935, abs=1e-12)
    assert _published(spark, 235, 300, "picture_choice_ru").score == pytest.approx(78.33333333333333, abs=1e-12)
    assert _published(spark, 207, 300, "picture_choice_ru").score == pytest.approx(69.0, abs=1e-12)


def test_latest_answer_wins_and_null_is_miss(spark):
    rows = [("m", "scene_qa_ru", 1, "a", "a", "m/1", "2024-01-01 00:00:01"),
            ("m", "scene_qa_ru", 1, "b", "a", "m/2", "2024-01-01 00:00:05"),
            ("m", "scene_qa_ru", 1, "b", "a", "m/2", "2024-01-01 00:00:05"),
            ("m", "scene_qa_ru", 2, None, "a", "m/1", "2024-01-01 00:00:02"),
            ("m", "scene_qa_ru", 3, "A ", "A", "m/1", "2024-01-01 00:00:02")]
    df = spark.createDataFrame(rows, "model string, task string, item_id bigint, prediction string, "
                                     "answer string, run_id string, logged_at string") \
        .withColumn("logged_at", F.to_timestamp("logged_at"))
    r = E.benchmark_scores(df).first()
    assert (r.n, r.correct, r.score) == (3, 0, 0.0)
    assert r.stderr == 0.0


def test_contingency_sums_to_shared_items(spark):
    root = sf_dir("0.01")
    rows = V.model_pair_contingency(spark, root).collect()
    assert rows
    cur = E.current_answers(spark.read.parquet(f"{root}/predictions.parquet"))
    items = {(r.task, r.model): set() for r in cur.select("task", "model").distinct().collect()}
    for r in cur.select("task", "model", "item_id").collect():
        items[(r.task, r.model)].add(r.item_id)
    for r in rows:
        shared = items[(r.task, r.model_a)] & items[(r.task, r.model_b)]
        assert r.both_right + r.only_a + r.only_b + r.neither == len(shared)


def test_window_group_limit_in_subset_plan(spark):
    plan = V.eval_subset(spark, sf_dir("0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_stderr_null_for_single_item(spark):
    rows = [("m", "t", 1, "a", "a", "m/1", "2024-01-01 00:00:01")]
    df = spark.createDataFrame(rows, "model string, task string, item_id bigint, prediction string, "
                                     "answer string, run_id string, logged_at string") \
        .withColumn("logged_at", F.to_timestamp("logged_at"))
    r = E.benchmark_scores(df).first()
    assert r.stderr is None and r.score == 1.0 and not math.isnan(r.score)


def test_baseline_run_logs_every_item_once(spark, tmp_dir):
    root = sf_dir("0.001")
    log = V.run_models_on_benchmarks(spark, root, stamp="20240101_000000", out_dir=tmp_dir)
    n_items = (spark.read.parquet(f"{root}/qa_items.parquet").count()
               + spark.read.parquet(f"{root}/choice_items.parquet").count())
    assert log.count() == 2 * n_items
    assert log.select("model", "task", "item_id").distinct().count() == 2 * n_items
    scores = {(r.model, r.task): r for r in E.benchmark_scores(log).collect()}
    first = scores[("baseline__first_option", "picture_choice_ru")]
    a_share = spark.read.parquet(f"{root}/choice_items.parquet").where("answer = 'A'").count() / first.n
    assert first.score == pytest.approx(100 * a_share)


def test_choice_item_reasons(spark):
    # Items made up for the test: a valid letter, a lower-case one, one past the options,
    # a two-letter answer and a missing one.
    rows = [(1, ["x", "y"], "B"), (2, ["x", "y"], "b"), (3, ["x", "y"], "C"), (4, ["x", "y", "z", "w"], "AB"),
            (5, ["x", "y", "z", "w"], None), (6, ["x", "y", "z", "w"], "D")]
    df = spark.createDataFrame(rows, "item_id bigint, options array<string>, answer string")
    got = {r.item_id: (r.n_options, r.reason) for r in E.choice_item_check(df).collect()}
    assert got == {1: (2, None), 2: (2, "bad_letter"), 3: (2, "out_of_range"), 4: (4, "bad_letter"),
                   5: (4, "bad_letter"), 6: (4, None)}


def test_log_check_reasons(spark):
    preds = spark.createDataFrame(
        [("m", "scene_qa_ru", 1, "да", "да"), ("m", "scene_qa_ru", 9, "да", "да"), ("m", "other", 1, "a", "a"),
         ("m", "picture_choice_ru", 1, "A", "B"), ("m", "picture_choice_ru", 1, "A", "A")],
        "model string, task string, item_id bigint, prediction string, answer string") \
        .withColumn("logged_at", F.current_timestamp())
    qa = spark.createDataFrame([(1, "да")], "item_id bigint, answer string")
    ch = spark.createDataFrame([(1, "A")], "item_id bigint, answer string")
    got = sorted((r.task, r.item_id, r.reason or "") for r in E.prediction_log_check(preds, qa, ch).collect())
    assert got == [("other", 1, "unknown_task"), ("picture_choice_ru", 1, ""), ("picture_choice_ru", 1, "gold_mismatch"),
                   ("scene_qa_ru", 1, ""), ("scene_qa_ru", 9, "unknown_item")]


def test_miss_causes_and_votes_by_hand(spark):
    """Answers made up for the test: six models answer one item whose gold answer is doubtful."""
    said = [("a", "да"), ("b", "Да."), ("c", "Ответ: да"), ("d", "дата"), ("e", None), ("f", "дата")]
    logs = spark.createDataFrame([(m, "scene_qa_ru", 1, p, "да", f"{m}/1", datetime.datetime(2024, 1, 1)) for m, p in said],
                                 PREDICTIONS_SCHEMA)
    causes = {r.model: [k for k in ("right", "empty", "format", "wordy", "wrong") if r[k]]
              for r in E.miss_causes(logs).collect()}
    assert causes == {"a": ["right"], "b": ["format"], "c": ["wordy"], "d": ["wrong"], "e": ["empty"], "f": ["wrong"]}
    items = spark.createDataFrame([("scene_qa_ru", 1, "да", "?")], "task string, item_id bigint, gold string, question string")
    assert tuple(E.gold_answer_votes(logs, items).first()) == ("scene_qa_ru", 1, "да", 6, 1, "дата", 2, True, "?")


def _answers(spark, hits):
    """Answers made up for the test, from (model, item, hit)."""
    return spark.createDataFrame([(m, "scene_qa_ru", i, "да" if h else "нет", "да", f"{m}/1", datetime.datetime(2024, 1, 1)) for m, i, h in hits],
                                 PREDICTIONS_SCHEMA)


def test_score_difference_by_hand(spark):
    """a is right on all six questions, b on one; four of these questions are about one image."""
    logs = _answers(spark, [(m, i, m == "a" or i == 1) for m in "ab" for i in range(1, 7)] + [("c", 1, True), ("d", 99, True)])
    items = spark.createDataFrame([(i, "x" if i < 5 else "y") for i in range(1, 6)], "item_id bigint, imageId string")
    got = {(r.model_a, r.model_b): r for r in E.model_score_differences(logs, items).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    # d is 0, 1, 1, 1, 1, 1 and its mean 5/6; the images' sums of d less the mean are -1/3, 1/6 and 1/6.
    assert got["a", "b"].n == 6 and got["a", "b"].difference == pytest.approx(5 / 6) and got["a", "b"].better == "a"
    assert got["a", "b"].stderr == pytest.approx(math.sqrt(1 / 9 + 1 / 36 + 1 / 36) / 6)
    assert (got["a", "c"].difference, got["a", "c"].stderr, got["a", "c"].better) == (0, None, None)


def test_difficulties_are_the_exact_minimum(spark, tmp_dir):
    """Against gradient descent on the whole sum, with models that answered different questions."""
    import random

    import numpy as np

    from kinora.operators.difficulty import question_difficulty

    rng = random.Random(3)
    hits = [(f"m{m}", i, rng.random() < 1 / (1 + math.exp(i / 4 - 3 - m))) for m in range(5) for i in range(40) if rng.random() < 0.7]
    questions, abilities = question_difficulty(_answers(spark, hits), tmp_dir)
    model, item, right = (np.array(x) for x in ([int(m[1]) for m, _, _ in hits], [i for _, i, _ in hits], [h for _, _, h in hits]))
    a, d = np.zeros(5), np.zeros(40)
    for _ in range(20_000):
        gap = 1 / (1 + np.exp(d[item] - a[model])) - right
        a, d = a - 0.05 * (np.bincount(model, gap, 5) + a), d - 0.05 * (d - np.bincount(item, gap, 40))
    got = questions.collect()
    assert len(got) == len(set(item.tolist())) and all(abs(r.difficulty - d[r.item_id]) < 1e-6 for r in got)
    assert all((r.n_models, r.n_right) == ((item == r.item_id).sum(), right[item == r.item_id].sum()) for r in got)
    assert all(abs(r.ability - a[int(r.model[1])]) < 1e-6 for r in abilities.collect())
    assert np.corrcoef([r.difficulty for r in got], [r.item_id for r in got])[0, 1] > 0.7  # as planted


def test_difficulty_of_no_answers(spark, tmp_dir):
    from kinora.operators.difficulty import question_difficulty

    assert question_difficulty(spark.createDataFrame([], PREDICTIONS_SCHEMA), tmp_dir)[0].count() == 0
