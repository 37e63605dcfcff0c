"""Word counting over text columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.functions.text import whitespace_tokens, word_tokens


def tokens(df: DataFrame, col: str = "value") -> DataFrame:
    """One row per whitespace token of ``col`` (column ``word``); null text gives none."""
    return df.select(F.explode(whitespace_tokens(col)).alias("word"))


def word_count(df: DataFrame, col: str = "value") -> DataFrame:
    """(word, count) over every token of every row; the map-side partial count absorbs
    frequent words before the shuffle."""
    return tokens(df, col).groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def word_index(lines: DataFrame) -> DataFrame:
    """(word, file_name, count, n_lines, first_line_no): where each word occurs.

    The words of a line are sorted, so that a word's first copy can stand for the line; counts then
    combine map-side, however common the word.
    """
    in_order = F.array_sort(whitespace_tokens("value"))
    before = F.concat(F.array(F.lit(None).cast("string")), in_order)
    words = (lines.select("file_name", "line_no", F.explode(F.arrays_zip(in_order.alias("word"), before.alias("before"))).alias("w"))
             .where(F.col("w.word").isNotNull()))
    new_line = ~F.col("w.word").eqNullSafe(F.col("w.before"))
    return (words.groupBy(F.col("w.word").alias("word"), "file_name")
            .agg(F.count(F.lit(1)).alias("count"), F.count_if(new_line).alias("n_lines"),
                 F.min("line_no").alias("first_line_no")))


def term_count(counts: DataFrame, term: str) -> DataFrame:
    """One row (term, count) for an exact word match; 0 when the word is absent."""
    return (counts.where(F.col("word") == F.lit(term))
            .agg(F.coalesce(F.sum("count"), F.lit(0)).cast("bigint").alias("count"))
            .select(F.lit(term).alias("term"), "count"))


def term_counts(spark: SparkSession, df: DataFrame, terms: list[str], col: str = "value") -> DataFrame:
    """Exact counts of the listed terms, 0 for absent ones, one row per distinct term.

    All words are counted first, which shuffles one row per word and task, however common
    the word; the list then picks its counts.
    """
    wanted = spark.createDataFrame([(t,) for t in dict.fromkeys(terms)],
                                   T.StructType([T.StructField("term", T.StringType())]))
    counts = word_count(df, col)
    return (wanted.join(counts, wanted.term == counts.word, "left")
            .select("term", F.coalesce("count", F.lit(0)).cast("bigint").alias("count")))


def token_totals(df: DataFrame, col: str = "value", rsd: float = 0.005) -> DataFrame:
    """One row: HyperLogLog++ estimate of distinct tokens and the exact token total."""
    return tokens(df, col).agg(
        F.approx_count_distinct("word", rsd).alias("distinct_estimate"),
        F.count(F.lit(1)).alias("total_tokens"))


def word_collocations(df: DataFrame, col: str = "value", least: float = 10.83) -> DataFrame:
    """(first_word, second_word, n, expected, score): neighbours that occur more often than chance explains.

    ``score`` is the log-likelihood ratio of the two-by-two table `first word or not` by `second word
    or not`; chance alone passes 10.83 once in 1,000. Neighbours are counted map-side, so a
    common pair or word costs no more than a rare one.
    """
    words = df.select(word_tokens(col).alias("w"))
    count = F.greatest(F.size("w") - 1, F.lit(0))
    pairs = F.arrays_zip(F.slice("w", 1, count).alias("first_word"), F.slice("w", 2, count).alias("second_word"))
    counts = words.select(F.inline(pairs)).groupBy("first_word", "second_word").agg(F.count(F.lit(1)).alias("n"))
    totals = [counts.groupBy(word).agg(F.sum("n").alias(name)) for word, name in (("first_word", "row"), ("second_word", "column"))]
    n, row, column, total = F.col("n"), F.col("row"), F.col("column"), counts.agg(F.sum("n")).scalar()

    def cell(observed: Column, one: Column, other: Column) -> Column:
        expected = one.cast("double") * other / total
        return F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0.0)

    score = 2 * (cell(n, row, column) + cell(row - n, row, total - column) + cell(column - n, total - row, column)
                 + cell(total - row - column + n, total - row, total - column))
    joined = counts.join(totals[0], "first_word").join(totals[1], "second_word")
    scored = joined.select("first_word", "second_word", "n", (row.cast("double") * column / total).alias("expected"), score.alias("score"))
    return scored.where((F.col("n") > F.col("expected")) & (F.col("score") >= least))


def spelling_variants(df: DataFrame, col: str) -> DataFrame:
    """(common, variant, n_common, n_variant): texts of a column that are one typing slip apart.

    Texts are compared in lower case with single blanks. Two of them are a slip apart if inserting,
    deleting or replacing one character turns one into the other; then they agree once that
    character is left out. So each text is filed under what is left without its first, second, ...
    character, and only texts that meet there are compared. Files are 64-bit hashes, so long texts cost
    no more room than short ones.
    """
    form = F.trim(F.regexp_replace(F.lower(F.col(col)), r"\p{IsWhite_Space}+", " "))
    forms = df.select(form.alias("form")).where("form != ''").groupBy("form").agg(F.count(F.lit(1)).alias("n"))
    forms = forms.withColumn("id", F.unhex(F.md5("form")))
    places = F.sequence(F.lit(1), F.char_length("form"))
    without = lambda i: F.concat(F.substring("form", F.lit(1), i - 1), F.substring("form", i + 1, F.char_length("form")))
    # A replaced character leaves the same rest at the same place; a missing one leaves the other text.
    filed = forms.select("id", F.posexplode(F.transform(places, lambda i: F.xxhash64(without(i)))).alias("place", "rest"))
    whole = forms.select("id", F.xxhash64("form").alias("rest"))
    one, other = filed.alias("one"), filed.alias("other")
    pairs = one.join(other, (F.col("one.rest") == F.col("other.rest")) & (F.col("one.place") == F.col("other.place"))).where("one.id < other.id")
    pairs = pairs.select(F.col("one.id").alias("a"), F.col("other.id").alias("b")).unionByName(
        filed.alias("one").join(whole.alias("other"), "rest").select(F.col("one.id").alias("a"), F.col("other.id").alias("b")))
    pairs = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()
    named = lambda side: forms.select(F.col("id").alias(side), F.struct((-F.col("n")).alias("less"), "form").alias(f"{side}_form"))
    found = pairs.join(named("a"), "a").join(named("b"), "b").where(F.levenshtein("a_form.form", "b_form.form", 1) == 1)
    common, variant = F.least("a_form", "b_form"), F.greatest("a_form", "b_form")
    return found.select(common["form"].alias("common"), variant["form"].alias("variant"), (-common["less"]).alias("n_common"),
                        (-variant["less"]).alias("n_variant"))
