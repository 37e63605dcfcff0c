"""The text model that predicts a rating from tag text, and its training and scoring jobs.

Training rows are tags joined to the ratings of the same user and movie (k*m rows per
pair), without null tags or ratings. A hash of each row fixes an 80/20 split before
anything is fitted. The vocabulary (2,000 unigrams and bigrams by total count), the
smoothed IDF and the ridge fit all use the training side only.

Rows are reduced once to (tag, rating, is_test, mult) and stored: repeated tags are then
tokenized once, and every later step (vocabulary, IDF, fit, hold-out error) reads that
compact table instead of re-joining tags and ratings.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.functions.text import WORD_TOKEN_PATTERN, word_tokens
from kinora.operators import features as X
from kinora.operators import ratings as R
from kinora.operators import regression as M
from kinora.plans.common import out_folder, store
from kinora.sources.tables import load_table
from kinora.sources.text_io import write_lines

PREVIEW_ROWS = 50


def _inputs(spark, root):
    return load_table(spark, root, "tags"), load_table(spark, root, "ratings")


def training_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Tag texts labelled with the rating of the same user and movie."""
    tags, ratings = _inputs(spark, root)
    return X.training_pairs(tags, ratings)


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    """Training pairs with the repeatable 80/20 ``is_test`` flag."""
    return X.holdout_split(training_pairs(spark, root))


def _distinct_tags(spark, root) -> DataFrame:
    return load_table(spark, root, "tags").where(F.col("tag").isNotNull()).select("tag").distinct()


def tag_word_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Word tokens of each distinct tag as the text model sees them."""
    return _distinct_tags(spark, root).select("tag", word_tokens("tag").alias("tokens"))


def tag_ngrams(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and bigram terms of each distinct tag."""
    return X.with_terms(_distinct_tags(spark, root), "tag")


class TagTraining:
    """The stored (tag, rating, is_test, mult) table and the fitted pieces derived from it."""

    def __init__(self, spark: SparkSession, root: str, work: str):
        self.spark = spark
        split = X.holdout_split(training_pairs(spark, root))
        grouped = (split.groupBy("tag", "rating", "is_test")
                   .agg(F.count(F.lit(1)).alias("mult")))
        self.groups = store(X.with_terms(grouped, "tag"), f"{work}/training_groups")
        self.train = self.groups.where(~F.col("is_test"))
        self.test = self.groups.where(F.col("is_test")).drop("terms")
        train_docs = (self.train.groupBy(F.col("tag").alias("key"))
                      .agg(F.sum("mult").alias("mult"), F.first("terms").alias("terms")))
        self.vocab = store(X.fit_vocabulary(train_docs), f"{work}/vocabulary")
        self.idf = store(X.fit_idf(train_docs, self.vocab), f"{work}/idf")

    def fit(self) -> M.TextModel:
        return M.fit_linear_model(self.spark, self.train, self.idf, "tag", "rating", weight_col="mult",
                                  params={"max_features": X.MAX_FEATURES, "seed": X.SPLIT_SEED},
                                  terms_col="terms")

    def holdout_errors(self, model: M.TextModel) -> DataFrame:
        """Hold-out RMSE of the model and of predicting the training mean."""
        scored = M.predict_rating(self.test, "tag", model, "pred")
        mean = self.train.agg((F.sum(F.col("rating") * F.col("mult")) / F.sum("mult")).alias("m")).scalar()
        w = F.col("mult")
        return scored.agg(
            F.sum(w).alias("n_test"),
            F.sqrt(F.sum(w * M.squared_error("pred", "rating")) / F.sum(w)).alias("holdout_rmse"),
            F.sqrt(F.sum(w * M.squared_error(mean, "rating")) / F.sum(w)).alias("baseline_rmse"))


def _training(spark, root, name):
    return TagTraining(spark, root, out_folder(spark, None, name))


def tag_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """The 2,000-term vocabulary: (term, tf, idx)."""
    return _training(spark, root, "tag_vocabulary").vocab.select("term", "tf", "idx")


def tag_idf(spark: SparkSession, root: str) -> DataFrame:
    """Smoothed IDF of each vocabulary term: (term, idx, df, idf)."""
    return _training(spark, root, "tag_idf").idf


def tag_tfidf_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Sparse TF-IDF vector of each distinct tag of the training pairs (train and test)."""
    t = _training(spark, root, "tag_tfidf_vectors")
    docs = t.groups.groupBy(F.col("tag").alias("key")).agg(F.first("terms").alias("terms"))
    return X.tfidf_vectors(docs, t.idf).withColumnRenamed("key", "tag")


def fit_tag_regression(spark: SparkSession, root: str) -> DataFrame:
    """Fitted coefficients: one row per vocabulary term plus ``(intercept)``."""
    model = _training(spark, root, "fit_tag_regression").fit()
    terms = model.coefficients().select(F.col("term").alias("name"), "weight")
    intercept = model.meta.select(F.lit("(intercept)").alias("name"), F.col("intercept").alias("weight"))
    return terms.unionByName(intercept)


def train_tag_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Fit, report hold-out error and save the model tables under ``<out>/model``.

    Also writes ``<out>/holdout`` (one row: n_test, holdout_rmse, baseline_rmse) and a
    one-line text report ``<out>/report``. Returns (term, idx, idf, weight).
    """
    out = out_folder(spark, out_dir, "train_tag_model")
    t = TagTraining(spark, root, out)
    model = t.fit()
    model.save(f"{out}/model")
    saved = M.load_model(spark, f"{out}/model")
    errors = store(t.holdout_errors(saved), f"{out}/holdout").first()
    write_lines(spark, [f"holdout_rmse:{errors['holdout_rmse']} baseline_rmse:{errors['baseline_rmse']}"],
                f"{out}/report")
    return saved.coefficients()


def _saved_model(spark, root, model_dir):
    if model_dir is None:
        out = out_folder(spark, None, "tag_model")
        train_tag_model(spark, root, out_dir=out)
        model_dir = f"{out}/model"
    return M.load_model(spark, model_dir)


def _joined(spark, root) -> DataFrame:
    tags, ratings = _inputs(spark, root)
    return tags.join(ratings.select(*R.PAIR_KEYS, "rating"), R.PAIR_KEYS, "inner") \
        .select(*R.PAIR_KEYS, "tag", "rating")


def predict_tag_ratings(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Score every tag that has a rating with a saved model (trained first if none is given)."""
    model = _saved_model(spark, root, model_dir)
    tags = load_table(spark, root, "tags").select("tag")
    return M.predict_rating(_joined(spark, root), "tag", model, texts=tags) \
        .select(*R.PAIR_KEYS, "tag", "rating", "predictedRating")


def prediction_preview(spark: SparkSession, root: str, model_dir: str | None = None,
                       n: int = PREVIEW_ROWS) -> DataFrame:
    """The first n scored rows in a fixed order (nulls first), a top-n over all rows."""
    scored = predict_tag_ratings(spark, root, model_dir)
    return scored.orderBy(F.asc_nulls_first("userId"), F.asc_nulls_first("movieId"),
                          F.asc_nulls_first("tag"), F.asc_nulls_first("rating"),
                          F.asc_nulls_first("predictedRating")).limit(n)


def model_predictor(model: M.TextModel):
    """A loader for ``batch_predict`` that scores text in Python.

    The model has at most ``max_features`` terms, so it travels to the workers with the loader, and these
    need no access to where it is stored. Summation runs in idx order like the native scorer, so the
    figures agree.
    """
    lookup = {r["term"]: (r["idx"], r["idf"], r["weight"]) for r in model.coefficients().collect()}
    intercept = model.meta.first()["intercept"]

    def load():
        import regex

        pattern = regex.compile(WORD_TOKEN_PATTERN)

        def score(text: str) -> float:
            toks = pattern.findall(text.lower())
            terms = toks + [f"{a} {b}" for a, b in zip(toks, toks[1:])]
            counts: dict = {}
            for term in terms:
                if term in lookup:
                    counts[term] = counts.get(term, 0) + 1
            entries = sorted((lookup[t][0], c * lookup[t][1], lookup[t][2]) for t, c in counts.items())
            if not entries:
                return intercept
            norm2 = 0.0
            dot = 0.0
            for _, raw, w in entries:
                norm2 += raw * raw
            for _, raw, w in entries:
                dot += raw * w
            return intercept + dot / math.sqrt(norm2)

        return lambda texts: [score(t) for t in texts]
    return load


def batch_predict_tags(spark: SparkSession, root: str, model_dir: str | None = None) -> DataFrame:
    """Apply a Python predictor to every joined tag in Arrow batches, loaded once per worker."""
    predictor = model_predictor(_saved_model(spark, root, model_dir))
    return M.batch_predict(_joined(spark, root), predictor, "tag", "predictedRating")


def tag_model_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Predict each distinct tag, save the model, reload it in a new session and predict again."""
    out = out_folder(spark, out_dir, "tag_model_round_trip")
    t = TagTraining(spark, root, out)
    model = t.fit()
    tags = load_table(spark, root, "tags").select("tag").distinct()
    before = store(M.predict_rating(tags, "tag", model, "before"), f"{out}/before")
    model.save(f"{out}/model")
    other = spark.newSession()
    after = M.predict_rating(other.read.parquet(f"{out}/before").select("tag"), "tag",
                             M.load_model(other, f"{out}/model"), "after")
    after = store(after, f"{out}/after")
    b = spark.read.parquet(f"{out}/before")
    a = spark.read.parquet(f"{out}/after")
    return b.join(a, b["tag"].eqNullSafe(a["tag"]), "inner").select(b["tag"], "before", "after")


def ratings_report_with_model(spark: SparkSession, root: str, out_dir: str | None = None,
                              model_dir: str | None = None) -> DataFrame:
    """The ratings report plus ``rmse``: square root of the summed squared error of the tag
    model over every tag joined to its ratings (training rows included).

    The name and formula are kept from the original report: the sum is not divided by the
    number of rows, so the figure grows with the data. Rows are reduced to (tag, rating)
    counts before the error is summed.
    """
    from kinora.plans.ratings_jobs import REPORT_LAYOUT, ratings_figures
    from kinora.sources.text_io import report_lines

    out = out_folder(spark, out_dir, "ratings_report_with_model")
    model = _saved_model(spark, root, model_dir)
    groups = _joined(spark, root).groupBy("tag", "rating").agg(F.count(F.lit(1)).alias("mult"))
    scored = M.predict_rating(groups, "tag", model, "pred", texts=load_table(spark, root, "tags").select("tag"))
    used = scored.where(F.col("pred").isNotNull() & F.col("rating").isNotNull())
    rmse = used.agg(F.sqrt(F.coalesce(F.sum(F.col("mult") * M.squared_error("pred", "rating")),
                                      F.lit(0.0))).alias("rmse"))
    figures = store(R.one_row(ratings_figures(spark, root), rmse), f"{out}/figures")
    row = figures.first().asDict()
    write_lines(spark, report_lines(row, REPORT_LAYOUT + [["rmse"]]), f"{out}/report")
    return figures


def train_document_quality_model(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """The same TF-IDF linear model fitted on document text to predict the quality label.

    Each document is its own row (keyed by doc_id); the split hashes ``42|<doc_id>``.
    Saves the model tables and a hold-out report under ``out``; returns
    (term, idx, idf, weight).
    """
    out = out_folder(spark, out_dir, "document_quality_model")
    docs = load_table(spark, root, "documents").select("doc_id", "text")
    labels = load_table(spark, root, "labels").select("doc_id", "quality")
    rows = (docs.join(labels, "doc_id")
            .where(F.col("text").isNotNull() & F.col("quality").isNotNull())
            .select("doc_id", "text", F.col("quality").cast("double").alias("label"),
                    X.holdout_flag(X.SPLIT_SEED, "doc_id").alias("is_test")))
    rows = store(X.with_terms(rows, "text"), f"{out}/rows")
    train = rows.where(~F.col("is_test"))
    train_docs = train.select(F.col("doc_id").alias("key"), "terms", F.lit(1).cast("bigint").alias("mult"))
    vocab = store(X.fit_vocabulary(train_docs), f"{out}/vocabulary")
    idf = store(X.fit_idf(train_docs, vocab), f"{out}/idf")
    model = M.fit_linear_model(spark, train, idf, "text", "label",
                               params={"max_features": X.MAX_FEATURES, "seed": X.SPLIT_SEED}, terms_col="terms")
    model.save(f"{out}/model")
    saved = M.load_model(spark, f"{out}/model")
    test = rows.where(F.col("is_test"))
    mean = train.agg(F.avg("label").alias("m")).scalar()
    scored = M.predict_by_key(test, "doc_id", "text", saved, "pred", terms_col="terms")
    errors = store(scored.agg(
        F.count(F.lit(1)).alias("n_test"),
        F.sqrt(F.avg(M.squared_error("pred", "label"))).alias("holdout_rmse"),
        F.sqrt(F.avg(M.squared_error(mean, "label"))).alias("baseline_rmse")), f"{out}/holdout").first()
    write_lines(spark, [f"holdout_rmse:{errors['holdout_rmse']} baseline_rmse:{errors['baseline_rmse']}"],
                f"{out}/report")
    return saved.coefficients()


def sgd_tag_regression(spark: SparkSession, root: str, out_dir: str | None = None,
                       max_iter: int = 1000, tol: float = 1e-3, seed: int = 42) -> DataFrame:
    """Refit the tag model with stochastic gradient descent instead of the exact solver.

    Same split, vocabulary, idf and features as ``train_tag_model``; each training row
    (tag, rating) carries its number of copies as a sample weight. The sparse rows are
    stored once and every epoch reads them back. Saves the model tables under
    ``<out>/model`` and the hold-out errors under ``<out>/holdout``; returns
    (term, idx, idf, weight).
    """
    import json

    from kinora.operators.sgd import sgd_fit

    out = out_folder(spark, out_dir, "sgd_tag_model")
    t = TagTraining(spark, root, out)
    docs = t.train.groupBy(F.col("tag").alias("key")).agg(F.first("terms").alias("terms"))
    vecs = X.tfidf_vectors(docs, t.idf)
    entries = F.array_sort(F.map_entries("features"))
    rows = (t.train.join(vecs, t.train["tag"] == vecs["key"])
            .select(F.transform(entries, lambda e: e["key"]).alias("idx"),
                    F.transform(entries, lambda e: e["value"]).alias("val"),
                    F.col("rating").alias("y"), F.col("mult").cast("double").alias("sw")))
    rows = store(rows, f"{out}/sgd_rows")
    vocab = t.idf.select("term", "idx", "idf").orderBy("idx").collect()
    w, b, epochs, converged = sgd_fit(rows, len(vocab), max_iter=max_iter, tol=tol, seed=seed)
    weights = spark.createDataFrame([(r["idx"], float(w[r["idx"]])) for r in vocab], "idx int, weight double")
    params = json.dumps({"solver": "sgd", "epochs": epochs, "converged": converged, "tol": tol,
                         "max_iter": max_iter, "seed": seed}, sort_keys=True)
    meta = spark.createDataFrame([(float(b), params)], "intercept double, params string")
    model = M.TextModel(t.idf.select("term", "idx", "idf"), weights, meta)
    model.save(f"{out}/model")
    saved = M.load_model(spark, f"{out}/model")
    store(t.holdout_errors(saved), f"{out}/holdout")
    return saved.coefficients()


def tag_model_feature_importance(spark: SparkSession, root: str, model_dir: str | None = None,
                                 n: int = 25) -> DataFrame:
    """The n vocabulary terms with the largest absolute weight in the saved tag model.

    A top-n report over the model tables (at most ``max_features`` rows), for seeing
    which words push a predicted rating up or down; ties go to the term.
    """
    model = _saved_model(spark, root, model_dir)
    coef = model.coefficients()
    return (coef.select("term", "idx", "idf", "weight", F.abs("weight").alias("abs_weight"))
            .orderBy(F.desc("abs_weight"), F.asc("term")).limit(n))
