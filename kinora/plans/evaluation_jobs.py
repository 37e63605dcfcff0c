"""Benchmark scoring jobs over the per-sample answer logs and the benchmark item sets.

Open questions (task ``scene_qa_ru``) score exact match from 0 to 1; multiple-choice
questions (``picture_choice_ru``) score letter accuracy from 0 to 100. Matching is exact:
case, white space and punctuation count, and a null answer is a miss.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import difficulty
from kinora.operators import evaluation as E
from kinora.operators import harness as H
from kinora.operators.results import published_scores
from kinora.plans.common import out_folder, store
from kinora.sources.result_files import parse_result_documents
from kinora.sources.tables import load_table

SUBSET_SIZE = 300
SUBSET_SEED = 42


def _predictions(spark, root):
    return load_table(spark, root, "predictions")


def benchmark_scores(spark: SparkSession, root: str) -> DataFrame:
    """Per (model, task): items, correct answers, score and its standard error."""
    return E.benchmark_scores(_predictions(spark, root))


def miss_causes(spark: SparkSession, root: str) -> DataFrame:
    """Per (model, task): answers that are right, empty, a slip of format, too wordy or wrong."""
    return E.miss_causes(_predictions(spark, root))


def suspect_gold_answers(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Items with their gold answer, the commonest other answer and how many models gave each.

    Items where the other answer has more models are suspect; they are also written with their
    question to ``<out>/review``.
    """
    out = out_folder(spark, out_dir, "suspect_gold_answers")
    items = [load_table(spark, root, name).select(F.lit(task).alias("task"), "item_id", F.col("answer").alias("gold"), "question")
             for name, task in (("qa_items", E.OPEN_TASK), ("choice_items", E.CHOICE_TASK))]
    votes = store(E.gold_answer_votes(_predictions(spark, root), items[0].unionByName(items[1])), f"{out}/votes")
    votes.where("suspect").write.mode("overwrite").parquet(f"{out}/review")
    return votes.drop("question")


def run_scores_vs_published(spark: SparkSession, root: str) -> DataFrame:
    """Each run's score from the answer logs beside the score in its own result file."""
    reports = load_table(spark, root, "run_reports").where(F.col("path").endswith("_results.json"))
    docs = parse_result_documents(reports.select(F.col("path").alias("source_file"), "content"))
    published = published_scores(docs, {E.CHOICE_TASK: "gpt_eval_score,none"}, "exact_match,none")
    return E.compare_with_published(E.run_scores(_predictions(spark, root)), published)


def dedupe_prediction_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The current per-sample log, one answer per (model, task, item), stored under ``<out>/current``."""
    out = out_folder(spark, out_dir, "current_prediction_log")
    return store(E.current_answers(_predictions(spark, root)), f"{out}/current")


def run_scores(spark: SparkSession, root: str) -> DataFrame:
    """Scores of every evaluation run on its own."""
    return E.run_scores(_predictions(spark, root))


def compare_models(spark: SparkSession, root: str) -> DataFrame:
    """Model-by-task scores with rank and the best model of each task marked."""
    return E.rank_models(benchmark_scores(spark, root))


def _items(spark, root):
    return E.task_items(load_table(spark, root, "qa_items"), load_table(spark, root, "choice_items"))


def eval_subset(spark: SparkSession, root: str, n: int = SUBSET_SIZE) -> DataFrame:
    """The first n items per task by item_id, the same for every model."""
    return E.first_items(_items(spark, root), n, [F.col("item_id")]).select("task", "item_id", "pos")


def hashed_eval_subset(spark: SparkSession, root: str, n: int = SUBSET_SIZE,
                       seed: int = SUBSET_SEED) -> DataFrame:
    """A repeatable pseudo-random n items per task: smallest MD5 of ``<seed>|<item_id>``."""
    items = _items(spark, root).withColumn("h", E.seeded_item_hash(seed))
    return E.first_items(items, n, [F.col("h"), F.col("item_id")]).select("task", "item_id", "h", "pos")


def subset_scores(spark: SparkSession, root: str, n: int = SUBSET_SIZE) -> DataFrame:
    """Scores on the shared first-n subset; unanswered subset items count as misses."""
    return E.subset_scores(_predictions(spark, root), eval_subset(spark, root, n))


def exact_match_by_question_type(spark: SparkSession, root: str) -> DataFrame:
    """Open-question exact match per model and structural question type."""
    cur = E.current_hits(_predictions(spark, root).where(F.col("task") == E.OPEN_TASK))
    items = load_table(spark, root, "qa_items").select("item_id", F.col("types.structural").alias("structural"))
    joined = cur.join(items, "item_id")
    return E.score_groups(joined, ["model", "structural"], F.lit(1.0)).drop("stderr")


def choice_accuracy_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Multiple-choice letter accuracy (0-100) per model and skill category."""
    cur = E.current_hits(_predictions(spark, root).where(F.col("task") == E.CHOICE_TASK))
    items = load_table(spark, root, "choice_items").select("item_id", "category")
    return E.score_groups(cur.join(items, "item_id"), ["model", "category"], F.lit(100.0)).drop("stderr")


def model_pair_contingency(spark: SparkSession, root: str) -> DataFrame:
    """Per task and pair of models: items both, one or neither answered correctly."""
    return E.pair_contingency(_predictions(spark, root))


def validate_choice_items(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check gold letters; valid items go to ``<out>/clean``, others to ``<out>/quarantine``."""
    out = out_folder(spark, out_dir, "validate_choice_items")
    items = load_table(spark, root, "choice_items")
    checked = store(E.choice_item_check(items), f"{out}/checked")
    bad = checked.where(F.col("reason").isNotNull()).select("item_id", "reason")
    items.join(bad, "item_id", "left_anti").write.mode("overwrite").parquet(f"{out}/clean")
    items.join(bad, "item_id").write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def validate_prediction_logs(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Flag log rows with an unknown task, an unknown item or a disagreeing gold answer.

    Flagged rows are written to ``<out>/quarantine``.
    """
    out = out_folder(spark, out_dir, "validate_prediction_logs")
    checked = store(E.prediction_log_check(_predictions(spark, root), load_table(spark, root, "qa_items"),
                                           load_table(spark, root, "choice_items")), f"{out}/checked")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def majority_answers(spark: SparkSession, root: str) -> dict:
    """The most frequent gold answer of each task: one value per task."""
    items = H.benchmark_items(load_table(spark, root, "qa_items"), load_table(spark, root, "choice_items"))
    counted = items.groupBy("task", "answer").agg(F.count(F.lit(1)).alias("n"))
    best = counted.groupBy("task").agg(F.max_by("answer", F.struct("n", F.negative(F.length("answer")))).alias("a"))
    return {r.task: r.a for r in best.collect()}


def baseline_models(spark: SparkSession, root: str) -> dict:
    """Two reference answerers: the task's most frequent gold answer, and the first option
    (letter A) for choice questions with 'да' for open ones."""
    majority = majority_answers(spark, root)

    def load_majority():
        return lambda pdf: [majority.get(t) for t in pdf["task"]]

    def load_first_option():
        return lambda pdf: ["A" if t == E.CHOICE_TASK else "да" for t in pdf["task"]]

    return {"baseline__majority": load_majority, "baseline__first_option": load_first_option}


def run_models_on_benchmarks(spark: SparkSession, root: str, models: dict | None = None,
                             stamp: str | None = None, out_dir: str | None = None) -> DataFrame:
    """Answer every benchmark item with each model in batches and store the answer log.

    ``models`` maps a model name to a loader (see ``kinora.operators.harness``); by default
    the two baseline answerers run. The log is stored under ``<out>/answers`` and can be
    scored with ``benchmark_scores``.
    """
    import datetime

    out = out_folder(spark, out_dir, "model_answers")
    stamp = stamp or datetime.datetime.now(datetime.timezone.utc).strftime("%Y%m%d_%H%M%S")
    items = H.benchmark_items(load_table(spark, root, "qa_items"), load_table(spark, root, "choice_items"))
    log = H.run_models(items, models or baseline_models(spark, root), stamp)
    return store(log, f"{out}/answers")


def model_score_differences(spark: SparkSession, root: str) -> DataFrame:
    """Whether one model really beats another, allowing for chance and for questions that share an image."""
    return E.model_score_differences(_predictions(spark, root), load_table(spark, root, "qa_items"))


def question_difficulty(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """How hard each question is, allowing for which models answered it; ``<out>/abilities`` rates the models."""
    out = out_folder(spark, out_dir, "question_difficulty")
    questions, abilities = difficulty.question_difficulty(_predictions(spark, root), out)
    abilities.write.mode("overwrite").parquet(f"{out}/abilities")
    return questions
