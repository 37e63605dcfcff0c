"""TF-IDF text features as DataFrame operators.

Texts become "term documents": one row per key with the text's terms (unigrams plus
adjacent bigrams of its word tokens) and a multiplicity. Repeated texts, such as the
same tag applied many times, are reduced to one row with a count before anything is
exploded, so each distinct text is tokenized once.

Vocabulary: the ``max_features`` terms with the highest total count over the training
rows, ties broken by term; indexed in ascending term order. IDF is the smoothed
``ln((1 + n) / (1 + df)) + 1``. A text's features are raw term counts times IDF,
divided by the Euclidean norm of the row. The vocabulary is bounded by ``max_features``,
which is what makes broadcasting it safe.
"""

from __future__ import annotations

from pyspark.ml.feature import NGram
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from kinora.functions.hashing import TEST_SHARE_CUTOFF, seeded_key_hash
from kinora.functions.text import ngrams, word_tokens
from kinora.operators.ratings import PAIR_KEYS, label_tags

MAX_FEATURES = 2000
SPLIT_SEED = 42


def training_pairs(tags: DataFrame, ratings: DataFrame) -> DataFrame:
    """Tags labelled with the rating of the same user and movie; null tags or ratings dropped.

    Texts such as ``NA`` or the empty string are ordinary tags. Repeats are kept.
    """
    return (label_tags(tags, ratings)
            .where(F.col("tag").isNotNull() & F.col("rating").isNotNull())
            .select(*PAIR_KEYS, F.col("tag").cast("string").alias("tag"), "timestamp", "rating"))


def holdout_flag(seed: int, *cols) -> F.Column:
    """True for the test share: MD5 bucket of ``<seed>|<cols...>`` at or below 20% of 2^32."""
    return seeded_key_hash(seed, *cols) <= F.lit(TEST_SHARE_CUTOFF)


def holdout_split(pairs: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``is_test`` from a hash of (userId, movieId, timestamp, tag): the same row always
    lands on the same side, whatever the partitioning or order."""
    return pairs.withColumn("is_test", holdout_flag(seed, "userId", "movieId", "timestamp", "tag"))


def text_terms(col) -> F.Column:
    """Terms the model sees, as one column expression: unigrams then bigrams."""
    return ngrams(word_tokens(col))


def with_terms(df: DataFrame, text_col: str, out_col: str = "terms") -> DataFrame:
    """Add the model's terms of ``text_col``: unigrams then bigrams of its word tokens.

    Tokens are computed once into a column and MLlib's ``NGram`` (compiled JVM code)
    pairs neighbours, which is cheaper than a per-element lambda on long texts. A null
    text gets no terms.
    """
    tok = df.withColumn("_tok", F.coalesce(word_tokens(text_col), F.array().cast("array<string>")))
    pairs = NGram(n=2, inputCol="_tok", outputCol="_bi").transform(tok)
    return pairs.withColumn(out_col, F.concat("_tok", "_bi")).drop("_tok", "_bi")


def term_docs(df: DataFrame, text_col: str, key_col: str | None = None) -> DataFrame:
    """(key, terms, mult) rows for fitting.

    Without ``key_col`` rows are grouped by their text: key is the text and mult the
    number of rows holding it. With ``key_col`` every row is its own document.
    """
    if key_col is None:
        grouped = df.groupBy(F.col(text_col).alias("key")).agg(F.count(F.lit(1)).alias("mult"))
        return with_terms(grouped, "key").select("key", "terms", "mult")
    rows = df.select(F.col(key_col).alias("key"), F.col(text_col).alias("_text"),
                     F.lit(1).cast("bigint").alias("mult"))
    return with_terms(rows, "_text").select("key", "terms", "mult")


def fit_vocabulary(docs: DataFrame, max_features: int = MAX_FEATURES) -> DataFrame:
    """(term, tf, idx): top terms by total count, ties by term, indexed alphabetically.

    The cut is a top-k (``TakeOrderedAndProject``), so only k rows per task travel; the
    final index runs over at most ``max_features`` rows.
    """
    tf = (docs.select(F.explode("terms").alias("term"), "mult")
          .groupBy("term").agg(F.sum("mult").alias("tf")))
    top = tf.orderBy(F.desc("tf"), F.asc("term")).limit(max_features)
    return top.withColumn("idx", (F.row_number().over(Window.orderBy("term")) - 1).cast("int"))


def fit_idf(docs: DataFrame, vocab: DataFrame) -> DataFrame:
    """(term, idx, df, idf) with n = all documents (those with no term included)."""
    # n enters as a scalar subquery: computed once, used as a value, no join.
    n = docs.agg(F.coalesce(F.sum("mult"), F.lit(0)).alias("n")).scalar()
    present = (docs.select(F.explode(F.array_distinct("terms")).alias("term"), "mult")
               .join(F.broadcast(vocab.select("term")), "term")
               .groupBy("term").agg(F.sum("mult").alias("df")))
    with_df = vocab.select("term", "idx").join(present, "term", "left")
    df_col = F.coalesce("df", F.lit(0))
    return with_df.select("term", "idx", df_col.alias("df"),
                          (F.log((F.lit(1.0) + n) / (F.lit(1.0) + df_col)) + F.lit(1.0)).alias("idf"))


def tfidf_entries(docs: DataFrame, vocab_idf: DataFrame, extra=()) -> DataFrame:
    """(key, idx, raw, *extra): raw term count times idf per known term of each document.

    ``vocab_idf`` is at most ``max_features`` rows and is broadcast to the term scan.
    """
    cols = ["term", "idx", "idf", *extra]
    return (docs.select("key", F.explode("terms").alias("term"))
            .join(F.broadcast(vocab_idf.select(*cols)), "term")
            .groupBy("key", "idx", "idf", *extra).agg(F.count(F.lit(1)).alias("cnt"))
            .select("key", "idx", (F.col("cnt") * F.col("idf")).alias("raw"), *extra))


def _ordered_entries(entries: DataFrame, fields) -> DataFrame:
    """Per key, the entries sorted by idx: a fixed summation order makes sums exact repeats."""
    return entries.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("idx", *fields))).alias("e"))


def _sum_over(arr, fn):
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + fn(x))


def tfidf_vectors(docs: DataFrame, vocab_idf: DataFrame) -> DataFrame:
    """(key, features map<int,double>): L2-normalised TF-IDF; empty map when no term is known."""
    per_key = _ordered_entries(tfidf_entries(docs, vocab_idf), ["raw"])
    # The norm enters the lambda as a repeated array, so it is computed once per row.
    norm = F.sqrt(_sum_over(F.col("e"), lambda x: x["raw"] * x["raw"]))
    norms = F.array_repeat(norm, F.size("e"))
    vec = per_key.select("key", F.map_from_entries(
        F.zip_with("e", norms, lambda x, n: F.struct(x["idx"], x["raw"] / n))).alias("features"))
    keys = docs.select("key").distinct()
    return (keys.join(vec, "key", "left")
            .select("key", F.coalesce("features", F.create_map().cast("map<int,double>")).alias("features")))
