"""Structured Streaming versions of the batch jobs.

Sources are folders that files land in. Every job checkpoints its progress, so a
restart with the same checkpoint folder resumes where it stopped: no input file is
read twice and none is lost. No row is dropped as late: where a result depends on all
rows seen so far (counts, current answers, pairs), the state is kept without a
watermark.

Sinks are exactly-once in one of three ways:

* the file sink (``writeStream.parquet``), whose commit log lists only finished batches;
* ``foreachBatch`` writing ``<out>/<name>/batch_id=<id>``: a replayed batch overwrites
  its own folder with the same rows;
* ``foreachBatch`` merging into a ``BucketedTable`` under the batch id: a batch rewrites only the
  buckets it touches, and a replayed one that was already merged is skipped.

Each ``start_*`` function starts the query; with ``once=True`` (the default) it uses an
``availableNow`` trigger, processes what has landed, stops and returns the finished
query. Each ``*_result`` function reads the job's current result back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.operators import evaluation as E
from kinora.operators import ratings as R
from kinora.operators import regression as M
from kinora.operators import results as RS
from kinora.operators import words as W
from kinora.plans.common import store
from kinora.plans.ratings_jobs import REPORT_LAYOUT
from kinora.sources.bucketed import BucketedTable
from kinora.sources.result_files import RESULTS_GLOB, parse_result_documents, relative_source
from kinora.sources.tables import PREDICTIONS_SCHEMA, RATINGS_SCHEMA, TAGS_SCHEMA, TEXT_LINES_SCHEMA
from kinora.sources.text_io import report_lines, write_lines


def file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(path)


def _run(writer, checkpoint: str, once: bool = True):
    writer = writer.option("checkpointLocation", checkpoint)
    q = writer.trigger(availableNow=True).start() if once else writer.start()
    if once:
        q.awaitTermination()
    return q


def _exists(spark: SparkSession, path: str) -> bool:
    from kinora.sources.csv_io import path_exists
    return path_exists(spark, path)


def _batch_folder_sink(out: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")
    return sink


# ---------------------------------------------------------------- word counts

WORD_COUNT_SCHEMA = T.StructType([T.StructField("word", T.StringType()), T.StructField("count", T.LongType())])


def start_word_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                      max_files: int | None = None, once: bool = True):
    """Running word counts: a stateful count per word, each batch's changed counts
    appended to ``<out>/updates`` (update mode)."""
    lines = file_stream(spark, source, TEXT_LINES_SCHEMA, max_files)
    counts = W.tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    writer = counts.writeStream.outputMode("update").foreachBatch(_batch_folder_sink(f"{out}/updates"))
    return _run(writer, checkpoint, once)


def word_counts_result(spark: SparkSession, out: str) -> DataFrame:
    """Current count per word: the value from the latest batch that changed it."""
    if not _exists(spark, f"{out}/updates"):
        return spark.createDataFrame([], WORD_COUNT_SCHEMA)
    ups = spark.read.parquet(f"{out}/updates")
    return ups.groupBy("word").agg(F.max_by("count", "batch_id").alias("count"))


# ---------------------------------------------------------------- ratings upsert

def _current_ratings(spark: SparkSession, out: str) -> BucketedTable:
    return BucketedTable(spark, f"{out}/current", RATINGS_SCHEMA, R.PAIR_KEYS, R.latest_per_pair)


def start_ratings_upsert(spark: SparkSession, source: str, out: str, checkpoint: str,
                         max_files: int | None = None, once: bool = True):
    """Merge every batch of rating events into the stored current-ratings table."""
    events = file_stream(spark, source, RATINGS_SCHEMA, max_files)
    return _run(events.writeStream.foreachBatch(_current_ratings(spark, out).merge), checkpoint, once)


def ratings_upsert_result(spark: SparkSession, out: str) -> DataFrame:
    return _current_ratings(spark, out).read()


# ---------------------------------------------------------------- benchmark scores

ANSWERS_SCHEMA = T.StructType([T.StructField("model", T.StringType()), T.StructField("task", T.StringType()),
                               T.StructField("item_id", T.LongType()), T.StructField("timed_hit", T.LongType())])


def start_benchmark_scores(spark: SparkSession, source: str, out: str, checkpoint: str,
                           max_files: int | None = None, once: bool = True):
    """Live scores: a running maximum holds the latest answer per model, task and item; those that a
    batch changed are appended to ``<out>/answers`` (update mode)."""
    logs = file_stream(spark, source, PREDICTIONS_SCHEMA, max_files)
    latest = (logs.select(*E.ANSWER_KEY, E.timed_hit().alias("timed_hit"))
              .groupBy(*E.ANSWER_KEY).agg(F.max("timed_hit").alias("timed_hit")))
    writer = latest.writeStream.outputMode("update").foreachBatch(_batch_folder_sink(f"{out}/answers"))
    return _run(writer, checkpoint, once)


def benchmark_scores_result(spark: SparkSession, out: str) -> DataFrame:
    """Scores of the answers seen so far."""
    if _exists(spark, f"{out}/answers"):
        answers = spark.read.schema(ANSWERS_SCHEMA).parquet(f"{out}/answers")
    else:
        answers = spark.createDataFrame([], ANSWERS_SCHEMA)
    return E.score_groups(E.latest_hits(answers), ["model", "task"])


# ---------------------------------------------------------------- result files

LOOKUP_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def start_result_file_collection(spark: SparkSession, folder: str, out: str, checkpoint: str,
                                 max_files: int | None = None, once: bool = True):
    """Flatten result files as they land (each file once) and append the rows to ``<out>/rows``.

    Spark looks up the files of a batch in a task each, up to 10,000. While the query runs, the session
    does so in a few tasks for each core; with ``once=False`` that setting stays.
    """
    reader = spark.readStream.option("recursiveFileLookup", True)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    files = reader.text(folder, wholetext=True, pathGlobFilter=RESULTS_GLOB)
    docs = parse_result_documents(files.select(relative_source(spark, folder, F.input_file_name()).alias("source_file"),
                                               F.col("value").alias("content")))
    rows = RS.flatten(docs).select("source_file", "model", "task", "metric", "value_raw", "value")
    writer = rows.writeStream.format("parquet").option("path", f"{out}/rows").outputMode("append")
    before = spark.conf.get(LOOKUP_TASKS)
    spark.conf.set(LOOKUP_TASKS, min(int(before), 4 * spark.sparkContext.defaultParallelism))
    try:
        return _run(writer, checkpoint, once)
    finally:
        if once:
            spark.conf.set(LOOKUP_TASKS, before)


def result_file_collection_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/rows")


# ---------------------------------------------------------------- tag-rating pairs

SEEN_SCHEMA = T.StructType([*TAGS_SCHEMA.fields, T.StructField("rating", T.DoubleType()),
                            T.StructField("batch_id", T.LongType()), T.StructField("is_tag", T.IntegerType())])


def start_tag_rating_pairs(spark: SparkSession, ratings_source: str, tags_source: str, out: str,
                           checkpoint: str, max_files: int | None = None, once: bool = True):
    """Pair the tags and ratings of a user and movie, however far apart they arrive.

    Each batch adds its rows to ``<out>/seen`` and joins them with all rows there, so no state is held in
    memory. A pair belongs to the batch of its later row and is emitted only then.
    """
    ratings = file_stream(spark, ratings_source, RATINGS_SCHEMA, max_files).withColumns(
        {"tag": F.lit(None).cast("string"), "is_tag": F.lit(0)})
    tags = file_stream(spark, tags_source, TAGS_SCHEMA, max_files).withColumns(
        {"rating": F.lit(None).cast("double"), "is_tag": F.lit(1)})
    sink = _batch_folder_sink(f"{out}/pairs")

    def pair(batch: DataFrame, batch_id: int) -> None:
        known = batch.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull())
        known.write.mode("overwrite").partitionBy("is_tag").parquet(f"{out}/seen/batch_id={batch_id}")
        seen = spark.read.schema(SEEN_SCHEMA).parquet(f"{out}/seen")
        new, old = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        r, t = seen.where("is_tag = 0"), seen.where("is_tag = 1")
        sink(R.pair_events(r.where(new), t.where(new | old)).unionByName(R.pair_events(r.where(old), t.where(new))), batch_id)

    return _run(ratings.unionByName(tags).writeStream.foreachBatch(pair), checkpoint, once)


def tag_rating_pairs_result(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/pairs").drop("batch_id")


# ---------------------------------------------------------------- daily rating counts

DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("n_rows", T.LongType()),
                             T.StructField("n_rated", T.LongType()), T.StructField("sum_rating", T.DoubleType())])


def utc_day(epoch_seconds) -> F.Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.col(epoch_seconds) / F.lit(86400)).cast("int"))


def _add_days(days: DataFrame) -> DataFrame:
    return days.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n_rows", "n_rated", "sum_rating")])


def _daily_counts(spark: SparkSession, out: str) -> BucketedTable:
    return BucketedTable(spark, f"{out}/daily", DAILY_SCHEMA, ["day"], _add_days, buckets=1, many_keys=False)


def start_daily_rating_counts(spark: SparkSession, source: str, out: str, checkpoint: str,
                              max_files: int | None = None, once: bool = True):
    """Ratings per UTC day; each batch adds its own counts to the stored days."""
    events = file_stream(spark, source, RATINGS_SCHEMA, max_files).where(F.col("timestamp").isNotNull())
    days = events.select(utc_day("timestamp").alias("day"), F.lit(1).cast("bigint").alias("n_rows"),
                         F.col("rating").isNotNull().cast("bigint").alias("n_rated"),
                         F.col("rating").alias("sum_rating"))
    return _run(days.writeStream.foreachBatch(_daily_counts(spark, out).merge), checkpoint, once)


def daily_rating_counts_result(spark: SparkSession, out: str) -> DataFrame:
    return _daily_counts(spark, out).read().select(
        "day", "n_rows", "n_rated", F.when(F.col("n_rated") > 0, F.col("sum_rating") / F.col("n_rated")).alias("mean_rating"))


# ---------------------------------------------------------------- ratings report

def _pair_sums(spark: SparkSession, out: str) -> BucketedTable:
    return BucketedTable(spark, f"{out}/pairs", R.PAIR_SUMS_SCHEMA, R.PAIR_KEYS, R.add_pair_sums)


def start_ratings_report(spark: SparkSession, ratings_source: str, tags_source: str, out: str,
                         checkpoint: str, max_files: int | None = None, once: bool = True):
    """The ratings report over both streams, rewritten after every batch.

    Counts and sums per user and movie are stored; all figures follow from them. A batch that is
    replayed after a stop leaves the sums alone and writes the figures and report lines again.
    """
    sums = _pair_sums(spark, out)
    events = R.pair_events_as_sums(file_stream(spark, ratings_source, RATINGS_SCHEMA, max_files),
                                   file_stream(spark, tags_source, TAGS_SCHEMA, max_files))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        sums.merge(batch, batch_id)
        figures = store(R.figures_of_pair_sums(sums.read()), f"{out}/figures")
        write_lines(spark, report_lines(figures.first().asDict(), REPORT_LAYOUT), f"{out}/report")

    return _run(events.writeStream.foreachBatch(refresh), checkpoint, once)


def ratings_report_result(spark: SparkSession, out: str) -> DataFrame:
    """The figures over all rows merged so far."""
    return R.figures_of_pair_sums(_pair_sums(spark, out).read())


# ---------------------------------------------------------------- tag scoring

SCORED_SCHEMA = T.StructType([T.StructField("userId", T.LongType()), T.StructField("movieId", T.LongType()),
                              T.StructField("tag", T.StringType()), T.StructField("rating", T.DoubleType()),
                              T.StructField("predictedRating", T.DoubleType())])


def _in_memory_model(spark: SparkSession, model_dir: str) -> M.TextModel:
    """Read the saved model tables once; they are at most ``max_features`` rows."""
    m = M.load_model(spark, model_dir)
    return M.TextModel(spark.createDataFrame(m.vocab.collect(), m.vocab.schema),
                       spark.createDataFrame(m.weights.collect(), m.weights.schema),
                       spark.createDataFrame(m.meta.collect(), m.meta.schema))


def start_tag_scoring(spark: SparkSession, tags_source: str, ratings_path: str, model_dir: str, out: str,
                      checkpoint: str, max_files: int | None = None, once: bool = True):
    """Score arriving tags with a saved model, labelled with every rating of their pair.

    The ratings table is read in full at each batch; the model is loaded once when the
    query starts. Scored rows go to ``<out>/scored/batch_id=<id>``.
    """
    model = _in_memory_model(spark, model_dir)
    sink = _batch_folder_sink(f"{out}/scored")

    def score(batch: DataFrame, batch_id: int) -> None:
        ratings = spark.read.parquet(ratings_path).select(*R.PAIR_KEYS, "rating")
        joined = batch.join(ratings, R.PAIR_KEYS, "inner").select(*R.PAIR_KEYS, "tag", "rating")
        scored = M.predict_rating(joined, "tag", model, texts=batch.select("tag"))
        sink(scored.select(*SCORED_SCHEMA.fieldNames()), batch_id)

    tags = file_stream(spark, tags_source, TAGS_SCHEMA, max_files)
    return _run(tags.writeStream.foreachBatch(score), checkpoint, once)


def tag_scoring_result(spark: SparkSession, out: str) -> DataFrame:
    if not _exists(spark, f"{out}/scored"):
        return spark.createDataFrame([], SCORED_SCHEMA)
    return spark.read.parquet(f"{out}/scored").select(*SCORED_SCHEMA.fieldNames())
