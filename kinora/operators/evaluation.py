"""Scoring model answers from per-sample logs.

The current answer of a model to an item is its latest logged one, found by a max per
key in one shuffle with map-side combining, so reruns, exact repeats and late rows merge
whatever their arrival order. Scoring keeps only the latest hit (a packed bigint, hash
aggregated); the full latest row is kept only where the log itself is the output.
Scores need only (n, correct) per group; the standard error follows from those two
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kinora.functions.hashing import md5_prefix_uint32
from kinora.functions.stats import binary_stderr, task_scale
from kinora.functions.text import folded_words

ANSWER_KEY = ["model", "task", "item_id"]
OPEN_TASK = "scene_qa_ru"
CHOICE_TASK = "picture_choice_ru"
# Gold letters of multiple-choice items, in option order.
CHOICE_LETTERS = ["A", "B", "C", "D"]


def latest_by(df: DataFrame, keys, order_col: str, cols) -> DataFrame:
    """Per key, the row with the greatest ``order_col``; identical copies collapse."""
    packed = F.max(F.struct(F.col(order_col), *[F.col(c) for c in cols])).alias("_w")
    return df.groupBy(*keys).agg(packed).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in [order_col, *cols]])


def current_answers(predictions: DataFrame) -> DataFrame:
    """One row per (model, task, item_id): the latest logged answer with all its columns."""
    return latest_by(predictions, ANSWER_KEY, "logged_at", ["prediction", "answer", "run_id"]) \
        .select("model", "task", "item_id", "prediction", "answer", "run_id", "logged_at")


def timed_hit() -> Column:
    """Time and hit of a logged answer in one bigint (``micros * 2 + hit``).

    The latest answer is then a plain ``max``: a hash aggregate with fixed-width buffers, where a max
    over a struct holding strings would need a sort-based aggregate. Rows logged at the same time are
    copies, so their hits agree.
    """
    return F.coalesce(F.unix_micros("logged_at"), F.lit(-(1 << 61))) * F.lit(2) + hit()


def latest_hits(timed: DataFrame, keys=ANSWER_KEY) -> DataFrame:
    """(*keys, hit) of the latest answer per key, from rows with a ``timed_hit``."""
    return (timed.groupBy(*keys).agg(F.max("timed_hit").alias("_p"))
            .select(*keys, F.pmod(F.col("_p"), F.lit(2)).cast("int").alias("hit")))


def current_hits(predictions: DataFrame, keys=ANSWER_KEY) -> DataFrame:
    """(*keys, hit) of the latest logged answer per key, for scoring."""
    return latest_hits(predictions.select(*keys, timed_hit().alias("timed_hit")), keys)


def hit(prediction="prediction", answer="answer") -> Column:
    """1 when the prediction equals the gold answer exactly, else 0; null is a miss."""
    p = F.col(prediction) if isinstance(prediction, str) else prediction
    a = F.col(answer) if isinstance(answer, str) else answer
    return F.when(p == a, F.lit(1)).otherwise(F.lit(0))


def score_groups(answers: DataFrame, keys, scale: Column | None = None) -> DataFrame:
    """n, correct, score and stderr per group of current answers (rows with a ``hit``)."""
    s = scale if scale is not None else task_scale("task")
    counted = answers.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.sum("hit").cast("bigint").alias("correct"))
    return finish_scores(counted, keys, s)


def finish_scores(counted: DataFrame, keys, scale: Column, with_stderr: bool = True) -> DataFrame:
    """Score columns from (n, correct): scale * correct / n and the binomial stderr."""
    score = F.when(F.col("n") > 0, scale * F.col("correct").cast("double") / F.col("n").cast("double"))
    cols = [*keys, "n", "correct", score.alias("score")]
    if with_stderr:
        cols.append(binary_stderr("n", "correct", 1.0).alias("_se"))
    out = counted.select(*cols)
    if with_stderr:
        out = out.withColumn("stderr", scale * F.col("_se")).drop("_se")
    return out


def benchmark_scores(predictions: DataFrame) -> DataFrame:
    return score_groups(current_hits(predictions), ["model", "task"])


def run_scores(predictions: DataFrame) -> DataFrame:
    """Each run scored on its own: the current answer per item within the run."""
    within = current_hits(predictions, ["run_id", "model", "task", "item_id"])
    return score_groups(within, ["run_id", "model", "task"])


def miss_causes(predictions: DataFrame) -> DataFrame:
    """Per (model, task): current answers, and how many of them are of each kind.

    * right: equals the gold answer exactly;
    * empty: null, or without a letter or number;
    * format: the gold answer but for case, punctuation and blanks;
    * wordy: holds the words of the gold answer side by side, among others;
    * wrong: anything else.
    """
    said, gold = folded_words("prediction"), folded_words("answer")
    spaced = F.concat(F.lit(" "), said, F.lit(" ")), F.concat(F.lit(" "), gold, F.lit(" "))
    cause = (F.when(F.col("prediction") == F.col("answer"), F.lit("right"))
             .when(F.col("prediction").isNull() | (said == ""), F.lit("empty"))
             .when(said == gold, F.lit("format"))
             .when((gold != "") & F.contains(*spaced), F.lit("wordy"))
             .otherwise(F.lit("wrong")))
    current = (predictions.select(*ANSWER_KEY, "logged_at", cause.alias("cause"))
               .groupBy(*ANSWER_KEY).agg(F.max_by("cause", "logged_at").alias("cause")))
    kinds = ["right", "empty", "format", "wordy", "wrong"]
    return current.groupBy("model", "task").agg(
        F.count(F.lit(1)).alias("n"), *[F.count_if(F.col("cause") == k).alias(k) for k in kinds])


def gold_answer_votes(predictions: DataFrame, items: DataFrame) -> DataFrame:
    """Per item: models that gave the gold answer against those that agree on another one.

    ``items`` has (task, item_id, gold, question). The rival is the commonest other answer, ties to the
    least text; null and empty answers are no rivals.
    """
    current = predictions.groupBy(*ANSWER_KEY).agg(F.max_by("prediction", "logged_at").alias("prediction"))
    votes = current.groupBy("task", "item_id", "prediction").agg(F.count(F.lit(1)).alias("votes"))
    is_gold = F.col("prediction").eqNullSafe(F.col("gold"))
    other = ~is_gold & (F.col("prediction") != "")
    rival = F.min(F.when(other, F.struct((-F.col("votes")).alias("less"), F.col("prediction").alias("text"))))
    per_item = votes.join(items, ["task", "item_id"]).groupBy("task", "item_id").agg(
        F.any_value("gold").alias("gold"), F.any_value("question").alias("question"),
        F.sum("votes").alias("n_models"), F.coalesce(F.sum(F.when(is_gold, F.col("votes"))), F.lit(0)).alias("n_gold"),
        rival.alias("r"))
    n_rival = F.coalesce(-F.col("r.less"), F.lit(0)).cast("bigint")
    return per_item.select("task", "item_id", "gold", "n_models", "n_gold", F.col("r.text").alias("rival"),
                           n_rival.alias("n_rival"), (n_rival > F.col("n_gold")).alias("suspect"), "question")


def compare_with_published(scores: DataFrame, published: DataFrame) -> DataFrame:
    """Each run's score beside the one that its result file reports; rows of one side only stay.

    ``published`` has (run_id, model, task, source_file, published).
    """
    gap = F.col("score") - F.col("published")
    return (scores.select("run_id", "model", "task", "n", "score")
            .join(published, ["run_id", "model", "task"], "full_outer")
            .select("run_id", "model", "task", "source_file", "n", "score", "published",
                    F.when(F.abs(gap) < 1e-9, F.lit(0.0)).otherwise(gap).alias("difference")))


def rank_models(scores: DataFrame) -> DataFrame:
    """rank = 1 + models of the task with a strictly higher score; null scores rank last.

    The window runs over the score table, one row per (model, task).
    """
    w = Window.partitionBy("task").orderBy(F.desc_nulls_last("score"))
    return scores.select("task", "model", "score", F.rank().over(w).cast("int").alias("rank")) \
        .withColumn("is_best", (F.col("rank") == 1) & F.col("score").isNotNull())


def task_items(qa_items: DataFrame, choice_items: DataFrame) -> DataFrame:
    """(task, item_id) of both benchmark item sets."""
    return (qa_items.select(F.lit(OPEN_TASK).alias("task"), "item_id")
            .unionByName(choice_items.select(F.lit(CHOICE_TASK).alias("task"), "item_id")))


def first_items(items: DataFrame, n: int, order_cols) -> DataFrame:
    """The first n items per task in the given order, with 1-based ``pos``.

    ``row_number() <= n`` lets Spark keep only n rows per task in each partition before
    the shuffle (a window group limit), so a task's full item list never meets in one task.
    """
    w = Window.partitionBy("task").orderBy(*order_cols)
    return items.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= n) \
        .withColumn("pos", F.col("pos").cast("int"))


def seeded_item_hash(seed: int) -> Column:
    return md5_prefix_uint32(F.concat_ws("|", F.lit(str(seed)), F.col("item_id").cast("string")))


def subset_scores(predictions: DataFrame, subset: DataFrame) -> DataFrame:
    """Scores on a shared item subset; a subset item a model did not answer is a miss.

    n is the subset size of the task for every model, so no model-by-item grid is built:
    hits are counted on answers that fall in the subset and joined to per-task sizes.
    """
    cur = current_hits(predictions)
    sizes = subset.groupBy("task").agg(F.count(F.lit(1)).alias("n"))
    hits = (cur.join(subset.select("task", "item_id"), ["task", "item_id"], "left_semi")
            .groupBy("model", "task").agg(F.sum("hit").cast("bigint").alias("correct")))
    present = predictions.select("model", "task").distinct()
    counted = (present.join(sizes, "task", "left").join(hits, ["model", "task"], "left")
               .select("model", "task", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                       F.coalesce("correct", F.lit(0)).cast("bigint").alias("correct")))
    return finish_scores(counted, ["model", "task"], task_scale("task"))


def pair_contingency(predictions: DataFrame) -> DataFrame:
    """For each task and pair of models a < b: items both, only a, only b or neither got right.

    Only items answered by both count. Rather than pairing answers item by item, each
    item is reduced to the sorted sets of models that answered it and that got it right;
    items are counted per distinct (answered, right) combination, and the pairs of
    models are enumerated on that small table.
    """
    cur = current_hits(predictions).select("task", "item_id", "model", F.col("hit").alias("h"))
    per_item = cur.groupBy("task", "item_id").agg(
        F.array_sort(F.collect_list("model")).alias("answered"),
        F.array_sort(F.collect_list(F.when(F.col("h") == 1, F.col("model")))).alias("right"))
    combos = per_item.groupBy("task", "answered", "right").agg(F.count(F.lit(1)).alias("items"))
    models = predictions.select("task", "model").distinct()
    pairs = (models.alias("a").join(models.alias("b"), "task")
             .where(F.col("a.model") < F.col("b.model"))
             .select("task", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b")))
    j = pairs.join(combos, "task")
    shared = F.array_contains("answered", F.col("model_a")) & F.array_contains("answered", F.col("model_b"))
    ra = F.array_contains("right", F.col("model_a"))
    rb = F.array_contains("right", F.col("model_b"))

    def count_if(cond):
        return F.sum(F.when(shared & cond, F.col("items")).otherwise(F.lit(0))).cast("bigint")

    return j.groupBy("task", "model_a", "model_b").agg(
        count_if(ra & rb).alias("both_right"), count_if(ra & ~rb).alias("only_a"),
        count_if(~ra & rb).alias("only_b"), count_if(~ra & ~rb).alias("neither"))


def choice_item_check(choice_items: DataFrame) -> DataFrame:
    """item_id, answer, n_options and reason ('bad_letter', 'out_of_range' or null)."""
    n_opt = F.size("options").cast("int")
    pos = F.array_position(F.array(*[F.lit(x) for x in CHOICE_LETTERS]), F.col("answer"))
    reason = (F.when(~F.coalesce(F.col("answer").isin(CHOICE_LETTERS), F.lit(False)), F.lit("bad_letter"))
              .when(pos > n_opt, F.lit("out_of_range")))
    return choice_items.select("item_id", "answer", n_opt.alias("n_options"), reason.alias("reason"))


def prediction_log_check(predictions: DataFrame, qa_items: DataFrame, choice_items: DataFrame) -> DataFrame:
    """Each log row with reason: unknown_task, unknown_item, gold_mismatch or null."""
    gold = (qa_items.select(F.lit(OPEN_TASK).alias("task"), "item_id", F.col("answer").alias("gold"))
            .unionByName(choice_items.select(F.lit(CHOICE_TASK).alias("task"), "item_id",
                                             F.col("answer").alias("gold")))
            .withColumn("_known", F.lit(True)))
    j = predictions.join(gold, ["task", "item_id"], "left")
    reason = (F.when(~F.col("task").isin(OPEN_TASK, CHOICE_TASK), F.lit("unknown_task"))
              .when(F.col("_known").isNull(), F.lit("unknown_item"))
              .when(~F.col("answer").eqNullSafe(F.col("gold")), F.lit("gold_mismatch")))
    return j.select("model", "task", "item_id", "logged_at", reason.alias("reason"))


def model_score_differences(predictions: DataFrame, qa_items: DataFrame) -> DataFrame:
    """For each task and two of its models a < b: by how much a scores higher, and the error of that.

    Questions about one image share what is hard about it, so the error comes from sums over images.
    With d = hit of a - hit of b and m its mean over the n items that both answered, it is
    scale / n * sqrt(sum over images of (sum of d - m)^2). Items of other tasks, and items that aren't
    listed, are images of their own. ``better`` names the winner if the difference is beyond 1.96 errors.
    """
    images = qa_items.select(F.lit(OPEN_TASK).alias("task"), "item_id", F.col("imageId").alias("image"))
    said = current_hits(predictions).groupBy("task", "item_id").agg(F.array_sort(F.collect_list(F.struct("model", "hit"))).alias("said"))
    said = said.join(images, ["task", "item_id"], "left")
    own = F.when(F.col("image").isNull(), F.col("item_id")).alias("item")
    pairs = (said.select("task", "image", own, F.posexplode("said").alias("i", "a"), "said")
             .select("task", "image", "item", "a", F.explode(F.expr("slice(said, i + 2, size(said))")).alias("b")))
    clusters = pairs.groupBy("task", F.col("a.model").alias("model_a"), F.col("b.model").alias("model_b"), "image", "item").agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col("a.hit") - F.col("b.hit")).alias("d"))
    # sum (d - n m)^2 = sum d^2 - 2 m sum n d + m^2 sum n^2, all from whole numbers.
    total = lambda x: F.sum(F.expr(x).cast("decimal(38,0)"))
    sums = clusters.groupBy("task", "model_a", "model_b").agg(
        F.sum("n").alias("n"), F.sum("d").alias("d"), F.count(F.lit(1)).alias("clusters"),
        *(total(x).cast("double").alias(name) for name, x in (("dd", "d * d"), ("nd", "n * d"), ("nn", "n * n"))))
    mean, scale = F.col("d") / F.col("n"), task_scale("task")
    squares = F.greatest(F.col("dd") - 2 * mean * F.col("nd") + mean * mean * F.col("nn"), F.lit(0.0))
    error = scale / F.col("n") * F.sqrt(squares)
    out = sums.select("task", "model_a", "model_b", "n", (scale * mean).alias("difference"),
                      F.when(F.col("clusters") > 1, F.when(error < 1e-9, F.lit(0.0)).otherwise(error)).alias("stderr"))
    winner = F.when(F.col("difference") > 0, F.col("model_a")).otherwise(F.col("model_b"))
    return out.withColumn("better", F.when(F.abs("difference") > 1.96 * F.col("stderr"), winner))
