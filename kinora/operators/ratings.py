"""Rating and tag statistics as lazy DataFrame operators.

Every operator returns a DataFrame without running a job. Global figures are single-row
aggregates; per-key figures are ``groupBy`` aggregates whose partial (map-side) step
absorbs hot keys such as a blockbuster movie holding a large share of all ratings.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.operators.ordered import in_order, latest

PAIR_KEYS = ["userId", "movieId"]
GOOD_RATING = 4.0
# The clean rating scale: 0.5 to 5.0 in half steps.
VALID_RATINGS = [0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0]


def one_row(*frames: DataFrame) -> DataFrame:
    """Put several single-row aggregates side by side, without a join.

    Each input is a global aggregate with exactly one row and its own columns. The rows
    are stacked (each filling only its own columns) and folded by one more global
    aggregate, in which every column has at most one non-null value.
    """
    fields = [f for frame in frames for f in frame.schema.fields]
    names = [f.name for f in fields]
    aligned = []
    for frame in frames:
        own = set(frame.columns)
        aligned.append(frame.select(*[F.col(f.name) if f.name in own else F.lit(None).cast(f.dataType).alias(f.name)
                                      for f in fields]))
    stacked = reduce(lambda a, b: a.unionByName(b), aligned)
    return stacked.agg(*[F.max(n).alias(n) for n in names])


def time_lag(tag_ts, rating_ts) -> Column:
    """Signed seconds from the rating to the tag; negative when the tag came first."""
    t = F.col(tag_ts) if isinstance(tag_ts, str) else tag_ts
    r = F.col(rating_ts) if isinstance(rating_ts, str) else rating_ts
    return t - r


def pair_events(ratings: DataFrame, tags: DataFrame, keys=PAIR_KEYS) -> DataFrame:
    """Every (rating row, tag row) of the same user and movie, with both times and the lag.

    k ratings and m tags of one pair give k*m rows; rows without a partner drop out.
    """
    r = ratings.select(*keys, "rating", F.col("timestamp").alias("rating_ts"))
    t = tags.select(*keys, "tag", F.col("timestamp").alias("tag_ts"))
    return (r.join(t, keys, "inner")
            .select(*keys, "rating", "rating_ts", "tag", "tag_ts",
                    time_lag("tag_ts", "rating_ts").alias("timeDiff")))


def group_means(df: DataFrame, key: str = "userId", value: str = "rating",
                count_name: str = "n_ratings", mean_name: str = "mean_rating") -> DataFrame:
    """Per key: number of non-null values and their mean (null if none)."""
    return df.groupBy(key).agg(F.count(value).alias(count_name), F.avg(value).alias(mean_name))


PAIR_SUMS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("movieId", T.LongType()),
    T.StructField("n_ratings", T.LongType()), T.StructField("n_good", T.LongType()),
    T.StructField("n_rated", T.LongType()), T.StructField("sum_rating", T.DoubleType()),
    T.StructField("n_rating_times", T.LongType()), T.StructField("rating_times", T.DecimalType(20, 0)),
    T.StructField("n_tags", T.LongType()), T.StructField("n_tag_times", T.LongType()),
    T.StructField("tag_times", T.DecimalType(20, 0)),
])


def _as_pair_sums(df: DataFrame, **values: Column) -> DataFrame:
    """Each row as the sums of one event; sums without a value are 0, or null for those of times and ratings."""
    sums = PAIR_SUMS_SCHEMA.fields[2:]
    empty = {f.name: F.lit(0 if f.name.startswith("n_") else None) for f in sums}
    return df.select(*PAIR_KEYS, *[(empty | values)[f.name].cast(f.dataType).alias(f.name) for f in sums])


def pair_events_as_sums(ratings: DataFrame, tags: DataFrame, threshold: float = GOOD_RATING) -> DataFrame:
    """Rating and tag rows, stacked in the form that ``add_pair_sums`` adds up; works on streams too."""
    time = F.col("timestamp")
    timed = time.isNotNull().cast("bigint")
    good = F.coalesce(F.col("rating") >= F.lit(threshold), F.lit(False)).cast("bigint")
    rated = F.col("rating").isNotNull().cast("bigint")
    return _as_pair_sums(ratings, n_ratings=F.lit(1), n_good=good, n_rated=rated, sum_rating=F.col("rating"),
                         n_rating_times=timed, rating_times=time) \
        .unionByName(_as_pair_sums(tags, n_tags=F.lit(1), n_tag_times=timed, tag_times=time))


def add_pair_sums(sums: DataFrame) -> DataFrame:
    """One row per user and movie with all its counts and sums."""
    return sums.groupBy(*PAIR_KEYS).agg(*[F.sum(f.name).cast(f.dataType).alias(f.name)
                                          for f in PAIR_SUMS_SCHEMA.fields[2:]])


def figures_of_pair_sums(pairs: DataFrame) -> DataFrame:
    """The seven headline figures of the ratings report from one row per user and movie.

    * ``timeDifference``: mean signed tag-minus-rating time over all k*m pairs of a rating and a tag of
      the same user and movie, without building them: the lags of k ratings and m tags sum to
      k * sum(tag times) - m * sum(rating times). Null when no pair has both times.
    * ``avgRating``: mean over users of each user's mean rating.

    Every row is dealt to its user and to its movie, so that both are counted in one pass.
    """
    both = F.col("userId").isNotNull() & F.col("movieId").isNotNull()
    k, m = F.col("n_rating_times").cast("decimal(12,0)"), F.col("n_tag_times").cast("decimal(12,0)")
    lags = F.when(both, k * F.col("tag_times") - m * F.col("rating_times")).cast("decimal(38,0)")
    lagged = F.when(both, k * m).cast("decimal(38,0)")
    counts = ["n_ratings", "n_tags", "n_good", "n_rated", "sum_rating"]
    of_user = F.struct(F.lit(True).alias("is_user"), F.col("userId").alias("id"), *counts,
                       lags.alias("lags"), lagged.alias("lagged"))
    of_movie = F.struct(F.lit(False).alias("is_user"), F.col("movieId").alias("id"), "n_ratings",
                        *[F.lit(0).cast("bigint").alias(c) for c in counts[1:-1]],
                        F.lit(None).cast("double").alias("sum_rating"),
                        *[F.lit(None).cast("decimal(38,0)").alias(c) for c in ("lags", "lagged")])
    sides = pairs.select(F.inline(F.array(of_user, of_movie))).groupBy("is_user", "id") \
        .agg(*[F.sum(c).alias(c) for c in [*counts, "lags", "lagged"]])
    user, seen = F.col("is_user"), F.col("n_ratings") > 0

    def total(name: str) -> Column:
        return F.coalesce(F.sum(F.when(user, F.col(name))), F.lit(0)).cast("bigint")

    return sides.agg(
        total("n_ratings").alias("ratingsCount"), total("n_tags").alias("tagsCount"),
        F.count_if(~user & seen).alias("filmsUnique"), F.count_if(user & seen).alias("usersUnique"),
        total("n_good").alias("goodRating"),
        F.try_divide(F.sum("lags").cast("double"), F.sum("lagged").cast("double")).alias("timeDifference"),
        F.avg(F.when(user & (F.col("n_rated") > 0), F.col("sum_rating") / F.col("n_rated"))).alias("avgRating"))


def ratings_figures(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """The seven headline figures of the ratings report as one row; reads each table once."""
    return figures_of_pair_sums(add_pair_sums(pair_events_as_sums(ratings, tags)))


def label_tags(tags: DataFrame, ratings: DataFrame, keys=PAIR_KEYS) -> DataFrame:
    """Tags with the rating of the same user and movie attached (inner join, k*m rows)."""
    return tags.join(ratings.select(*keys, "rating"), keys, "inner") \
        .select(*keys, "tag", "timestamp", "rating")


def unrated_tags(tags: DataFrame, ratings: DataFrame, keys=PAIR_KEYS) -> DataFrame:
    """Tags rows whose user and movie have no rating (anti join; repeats kept)."""
    return tags.join(ratings.select(*keys), keys, "left_anti")


def rating_histogram(ratings: DataFrame) -> DataFrame:
    """Rows per distinct rating value; null and off-scale values get their own rows."""
    return ratings.groupBy("rating").agg(F.count(F.lit(1)).alias("n"))


def user_activity(ratings: DataFrame, tags: DataFrame) -> DataFrame:
    """Per user in ratings or tags: rating rows, distinct movies, time range and tag rows."""
    r = ratings.groupBy("userId").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("movieId").alias("n_movies"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
    )
    t = tags.groupBy("userId").agg(F.count(F.lit(1)).alias("n_tags"))
    return (r.join(t, "userId", "full_outer")
            .select("userId",
                    F.coalesce("n_ratings", F.lit(0)).alias("n_ratings"),
                    F.coalesce("n_movies", F.lit(0)).alias("n_movies"),
                    "first_ts", "last_ts",
                    F.coalesce("n_tags", F.lit(0)).alias("n_tags")))


def movie_stats(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Per movie in ratings: rated rows, mean rating, good ratings, and its title if listed."""
    s = ratings.groupBy("movieId").agg(
        F.count("rating").alias("n_ratings"),
        F.avg("rating").alias("mean_rating"),
        F.count_if(F.col("rating") >= F.lit(GOOD_RATING)).alias("n_good"),
    )
    return (s.join(movies.select("movieId", "title"), "movieId", "left")
            .select("movieId", "title", "n_ratings", "mean_rating", "n_good"))


def latest_per_pair(ratings: DataFrame, keys=PAIR_KEYS) -> DataFrame:
    """Current rating per pair: greatest timestamp wins, ties to the greater rating.

    A max over a (timestamp, rating) struct is an ordinary partial aggregate, so it
    needs no sort and is the same whatever the arrival order. Rows with a null field
    are ignored.
    """
    complete = ratings.where(F.col("userId").isNotNull() & F.col("movieId").isNotNull()
                             & F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
    return (complete.groupBy(*keys)
            .agg(F.max(F.struct("timestamp", "rating")).alias("w"))
            .select(*keys, F.col("w.rating").alias("rating"), F.col("w.timestamp").alias("timestamp")))


def rating_check(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Every ratings row with ``reason``: null when valid, else the first failing check.

    Checks in order: a missing field, a rating off the half-step scale, an unknown movie.
    Movie ids are unique in ``movies``; without a grouping below it, Spark can split the
    join where one movie holds a large share of the ratings.
    """
    known = movies.select("movieId").withColumn("_known", F.lit(True))
    j = ratings.join(known, "movieId", "left")
    missing = (F.col("userId").isNull() | F.col("movieId").isNull()
               | F.col("rating").isNull() | F.col("timestamp").isNull())
    bad = ~F.col("rating").isin(VALID_RATINGS)
    reason = (F.when(missing, F.lit("missing_field"))
              .when(bad, F.lit("bad_rating"))
              .when(F.col("_known").isNull(), F.lit("unknown_movie")))
    return j.select("userId", "movieId", "rating", "timestamp", reason.alias("reason"))


def rating_when_tagged(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Each tags row with the rating that its user had last given the movie by then, if any.

    Tags and ratings are sorted together by user, movie and time, and each tag takes the rating before
    it, so the k*m pairs of a rating and a tag are never built. A rating of the same second counts;
    of two such ratings the greater does.
    """
    given = (ratings.where(F.col("rating").isNotNull() & F.col("timestamp").isNotNull())
             .repartition(*PAIR_KEYS, "timestamp")  # Few rows repeat, so a task would hold all that it reads.
             .groupBy(*PAIR_KEYS, "timestamp").agg(F.max("rating").alias("rating")))
    events = given.select(*PAIR_KEYS, F.col("timestamp").alias("at"), F.lit(False).alias("is_tag"), F.lit(None).cast("string").alias("tag"), "rating") \
        .unionByName(tags.select(*PAIR_KEYS, F.col("timestamp").alias("at"), F.lit(True).alias("is_tag"), "tag", F.lit(None).cast("double").alias("rating")))
    rating = F.when(~F.col("is_tag"), F.struct(*PAIR_KEYS, "rating", F.col("at").alias("rating_ts")))
    # The tag comes last, only to spread the many tags that one pair may have at one time.
    known = latest(in_order(events, *PAIR_KEYS, "at", "is_tag", "tag"), rating, "last").where("is_tag")
    own = (F.col("last.userId") == F.col("userId")) & (F.col("last.movieId") == F.col("movieId")) & F.col("at").isNotNull()
    return known.select(*PAIR_KEYS, "tag", F.col("at").alias("tag_ts"), F.when(own, F.col("last.rating")).alias("rating"),
                        F.when(own, F.col("last.rating_ts")).alias("rating_ts"))


def rating_sessions(ratings: DataFrame, gap: int = 86_400) -> DataFrame:
    """Each user's ratings in sessions, which end when no further rating follows within ``gap`` seconds.

    Rows without a timestamp are left out; repeated ones and those without a rating count as activity.
    """
    rows = in_order(ratings.where("timestamp is not null"), "userId", "timestamp", "movieId", "rating")
    rows = latest(rows, F.struct("userId", "timestamp"), "before", before=True)
    goes_on = F.col("before.userId").eqNullSafe(F.col("userId")) & (F.col("timestamp") - F.col("before.timestamp") <= gap)
    begins = ~F.coalesce(goes_on, F.lit(False))
    rows = latest(rows, F.when(begins, F.col("timestamp")), "start_ts")
    return rows.groupBy("userId", "start_ts").agg(
        F.max("timestamp").alias("end_ts"), F.count(F.lit(1)).alias("n_ratings"), F.count_distinct("movieId").alias("n_movies"),
        F.avg("rating").alias("mean_rating"))
