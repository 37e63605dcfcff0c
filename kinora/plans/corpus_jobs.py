"""Word-count jobs over the ``text_lines`` table and the shared ``documents`` corpus.

Tokens are maximal runs of characters other than space, tab, line feed, carriage return
and form feed; case, accents and punctuation are kept, so ``Marrowmere`` and
``Marrowmere,`` are different words.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kinora.operators import sketches, words
from kinora.plans.common import out_folder, store
from kinora.sources.tables import load_table
from kinora.sources.text_io import read_text_lines, read_word_counts, write_lines, write_word_counts

DEFAULT_TERM = "Marrowmere"
# Default lookup list: spellings of the frequent place name, a common English word,
# a Cyrillic and an accented word, and a word that never occurs.
DEFAULT_TERMS = ["Marrowmere", "marrowmere", "MARROWMERE", "Marrowmere,", "«Marrowmere»",
                 "the", "туман", "café", "zzz-absent"]
TOP_WORDS_K = 100
TOP_WORDS_ERROR_SHARE = 0.0001


def _lines(spark, root):
    return load_table(spark, root, "text_lines")


def corpus_word_counts(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Count every token of the text lines and store ``word<TAB>count`` sorted by word.

    The stored folder (``<out>/word_counts``) replaces any earlier output; the returned
    DataFrame reads it back from every part file.
    """
    out = out_folder(spark, out_dir, "corpus_word_counts")
    write_word_counts(words.word_count(_lines(spark, root)), f"{out}/word_counts")
    return read_word_counts(spark, f"{out}/word_counts")


def corpus_term_report(spark: SparkSession, root: str, term: str = DEFAULT_TERM,
                       out_dir: str | None = None) -> DataFrame:
    """Exact count of one word from the stored word counts, written as a one-line file.

    The full counts are stored first; the lookup reads all their parts. The bare number
    goes to ``<out>/term_count``, replacing earlier output. A failed count raises.
    """
    out = out_folder(spark, out_dir, "corpus_term_report")
    counts = corpus_word_counts(spark, root, out_dir=out)
    result = words.term_count(counts, term)
    write_lines(spark, [str(result.first()["count"])], f"{out}/term_count")
    return result


def corpus_search_index(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Per word and file: occurrences, lines that hold it and the first of them.

    Stored under ``<out>/index``, replacing an earlier one, so that a word can be looked up without
    reading the text; sorted by word, so that a lookup reads few row groups.
    """
    out = out_folder(spark, out_dir, "corpus_search_index")
    return store(words.word_index(_lines(spark, root)).repartitionByRange("word", "file_name")
                 .sortWithinPartitions("word", "file_name"), f"{out}/index")


def word_count_text_files(spark: SparkSession, folder: str, term: str = DEFAULT_TERM,
                          out_dir: str | None = None) -> DataFrame:
    """Count the words of every plain-text file under ``folder`` and report one word's count.

    Writes ``<out>/word_counts`` (``word<TAB>count``, sorted by word) and the bare count of
    ``term`` to ``<out>/term_count``; both replace earlier output. A failed count raises.
    """
    out = out_folder(spark, out_dir, "word_count_text_files")
    write_word_counts(words.word_count(read_text_lines(spark, folder)), f"{out}/word_counts")
    counts = read_word_counts(spark, f"{out}/word_counts")
    write_lines(spark, [str(words.term_count(counts, term).first()["count"])], f"{out}/term_count")
    return counts


def word_counts_file_round_trip(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Store the corpus word counts over several part files and read them back typed."""
    out = out_folder(spark, out_dir, "word_counts_round_trip")
    counts = words.word_count(_lines(spark, root))
    (counts.repartitionByRange("word").sortWithinPartitions("word")
     .select(F.concat_ws("\t", "word", F.col("count").cast("string")).alias("value"))
     .write.mode("overwrite").text(f"{out}/word_counts"))
    return read_word_counts(spark, f"{out}/word_counts")


def term_counts_lookup(spark: SparkSession, root: str, terms: list[str] | None = None) -> DataFrame:
    """Exact counts of a list of words, 0 for words that never occur."""
    return words.term_counts(spark, _lines(spark, root), list(terms or DEFAULT_TERMS))


def document_word_counts(spark: SparkSession, root: str) -> DataFrame:
    """The word count over the whole text of every document."""
    return words.word_count(load_table(spark, root, "documents"), "text")


def approx_distinct_words(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct tokens (HyperLogLog++, 0.5% deviation) and the exact total."""
    return words.token_totals(_lines(spark, root))


def approx_top_words(spark: SparkSession, root: str, k: int = TOP_WORDS_K,
                     error_share: float = TOP_WORDS_ERROR_SHARE) -> DataFrame:
    """The k most frequent words with counts estimated by a mergeable frequent-items sketch."""
    return sketches.heavy_hitters(words.tokens(_lines(spark, root)), k, error_share)


def word_collocations(spark: SparkSession, root: str) -> DataFrame:
    """Words that stand side by side more often than chance explains, such as names and set phrases."""
    return words.word_collocations(_lines(spark, root))
