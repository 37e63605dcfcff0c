"""Ratings and tags jobs: the headline report and per-user, per-movie and per-pair views.

Each job takes the folder of stored tables (``root``) and returns a DataFrame. Jobs that
must leave output behind write it under ``out_dir`` (default: a fresh folder under the
shared checkpoint folder) and return a read of what they stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import ratings as R
from kinora.operators import recommend
from kinora.operators.features import SPLIT_SEED, holdout_flag
from kinora.operators.words import spelling_variants
from kinora.plans.common import out_folder, store
from kinora.sources.tables import load_table
from kinora.sources.text_io import report_lines, write_lines

REPORT_LAYOUT = [
    ["ratingsCount", "tagsCount"],
    ["filmsUnique", "usersUnique"],
    ["goodRating"],
    ["timeDifference"],
    ["avgRating"],
]


def _ratings(spark, root):
    return load_table(spark, root, "ratings")


def _tags(spark, root):
    return load_table(spark, root, "tags")


def ratings_figures(spark: SparkSession, root: str) -> DataFrame:
    """The seven report figures as a lazy one-row DataFrame (nothing written)."""
    return R.ratings_figures(_ratings(spark, root), _tags(spark, root))


def ratings_report(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Headline figures of raw ratings and tags, stored and written as report lines.

    Writes ``<out>/figures`` (one-row Parquet) and ``<out>/report`` (text lines
    ``ratingsCount:<n> tagsCount:<n>``, ``filmsUnique:<n> usersUnique:<n>``,
    ``goodRating:<n>``, ``timeDifference:<x>``, ``avgRating:<x>``), replacing earlier output.
    """
    out = out_folder(spark, out_dir, "ratings_report")
    figures = store(ratings_figures(spark, root), f"{out}/figures")
    row = figures.first().asDict()
    write_lines(spark, report_lines(row, REPORT_LAYOUT), f"{out}/report")
    return figures


def user_mean_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Per user in ratings: count of non-null ratings and their mean."""
    return R.group_means(_ratings(spark, root), "userId", "rating")


def tag_rating_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each tag paired with each rating of the same user and movie, with the signed lag."""
    return R.pair_events(_ratings(spark, root), _tags(spark, root))


def unrated_tags(spark: SparkSession, root: str) -> DataFrame:
    """Tags rows with no rating of the same user and movie."""
    return R.unrated_tags(_tags(spark, root), _ratings(spark, root))


def user_activity_stats(spark: SparkSession, root: str) -> DataFrame:
    """Activity profile of every user found in ratings or tags."""
    return R.user_activity(_ratings(spark, root), _tags(spark, root))


def rating_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Rows per distinct rating value, nulls and off-scale values included."""
    return R.rating_histogram(_ratings(spark, root))


def movie_rating_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per movie: rated rows, mean, good ratings and title."""
    return R.movie_stats(_ratings(spark, root), load_table(spark, root, "movies"))


def dedupe_ratings_latest(spark: SparkSession, root: str) -> DataFrame:
    """Current rating per (user, movie): latest timestamp wins, ties to the greater rating."""
    return R.latest_per_pair(_ratings(spark, root))


def validate_ratings(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Check every ratings row; write clean rows and a quarantine with reasons.

    The checked rows are stored once; the clean table (``<out>/clean``, the four ratings
    columns) and the quarantine (``<out>/quarantine``, with ``reason``) are both filtered
    from that stored copy, so the check runs a single time.
    """
    out = out_folder(spark, out_dir, "validate_ratings")
    checked = store(R.rating_check(_ratings(spark, root), load_table(spark, root, "movies")),
                    f"{out}/checked")
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").parquet(f"{out}/clean")
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{out}/quarantine")
    return checked


def approx_distinct_movies_users(spark: SparkSession, root: str, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimates of distinct movies and users in ratings (0.5% deviation)."""
    return _ratings(spark, root).agg(
        F.approx_count_distinct("movieId", rsd).alias("films_estimate"),
        F.approx_count_distinct("userId", rsd).alias("users_estimate"))


def approx_rating_quantiles_by_movie(spark: SparkSession, root: str,
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile rating per movie, with the exact count.

    ``percentile_approx`` keeps a mergeable sketch per movie, so a movie holding a large
    share of all ratings is summarised map-side like any other.
    """
    q = F.percentile_approx("rating", [0.5, 0.9], accuracy)
    return (_ratings(spark, root).where(F.col("rating").isNotNull())
            .groupBy("movieId")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("movieId", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_time_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 100000) -> DataFrame:
    """Approximate quartiles and 99th percentile of the signed tag-to-rating lag."""
    pairs = R.pair_events(_ratings(spark, root), _tags(spark, root)).where(F.col("timeDiff").isNotNull())
    q = F.percentile_approx("timeDiff", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (pairs.agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("n", *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p99"])]))


def movie_monthly_ratings(spark: SparkSession, root: str) -> DataFrame:
    """Ratings per movie and UTC calendar month of the rating time.

    One row per (movieId, month) with rows (repeats counted), rated rows and their mean;
    rows without a timestamp are left out. The monthly companion of the daily counts,
    for following a movie's reception over time.
    """
    r = _ratings(spark, root).where(F.col("timestamp").isNotNull())
    month = F.trunc(F.date_from_unix_date(F.floor(F.col("timestamp") / F.lit(86400)).cast("int")), "month")
    return (r.groupBy("movieId", month.alias("month"))
            .agg(F.count(F.lit(1)).alias("n_rows"), F.count("rating").alias("n_rated"),
                 F.avg("rating").alias("mean_rating")))


def rating_when_tagged(spark: SparkSession, root: str) -> DataFrame:
    """Each tag with the rating that its user had given the movie by then, not one changed later."""
    return R.rating_when_tagged(_tags(spark, root), _ratings(spark, root))


def rating_sessions(spark: SparkSession, root: str, gap: int = 86_400) -> DataFrame:
    """Sessions of each user's activity: how often users come back, and how much they rate each time."""
    return R.rating_sessions(_ratings(spark, root), gap)


def tag_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of tags that one typing slip tells apart, the more common one first, so that they can be merged."""
    return spelling_variants(_tags(spark, root), "tag")


def similar_movies(spark: SparkSession, root: str) -> DataFrame:
    """People who liked this also liked: each movie's ten closest by the share of common fans."""
    return recommend.similar_movies(_ratings(spark, root), load_table(spark, root, "movies"))


def recommend_movies(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The ten movies that each user would rate highest among those they haven't rated.

    Tastes are learnt from current valid ratings. A fit on four fifths of them is measured on the rest:
    ``<out>/holdout`` and the line ``<out>/report`` hold its error beside that of predicting the mean. The
    model fitted on all of them is saved under ``<out>/model``; ``TasteModel.load`` reads it back.
    """
    out = out_folder(spark, out_dir, "recommend_movies")
    movies = load_table(spark, root, "movies")
    valid = R.rating_check(_ratings(spark, root), movies).where("reason is null").drop("reason")
    current = store(R.latest_per_pair(valid).withColumn("is_test", holdout_flag(SPLIT_SEED, "userId", "movieId")), f"{out}/current")
    trial = recommend.fit_tastes(current.where("not is_test"))
    gap = lambda c: F.sqrt(F.avg((F.col("rating") - c) * (F.col("rating") - c)))
    errors = store(trial.predict(current.where("is_test")).agg(
        F.count(F.lit(1)).alias("n_test"), gap(F.col("predicted")).alias("holdout_rmse"), gap(F.lit(trial.mean)).alias("baseline_rmse")),
        f"{out}/holdout").first()
    write_lines(spark, [f"holdout_rmse:{errors['holdout_rmse']} baseline_rmse:{errors['baseline_rmse']}"], f"{out}/report")
    recommend.fit_tastes(current).save(f"{out}/model")
    return recommend.recommend(recommend.TasteModel.load(spark, f"{out}/model"), current, movies)
