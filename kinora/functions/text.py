"""Tokenizers and n-grams as native column expressions (no Python workers)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Word-count tokens: maximal runs of anything but space, tab, LF, CR and FF.
# Vertical tab and no-break space are ordinary characters, unlike Java's \s.
WHITESPACE_TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# Text-model tokens: runs of two or more letters (any script), digits or underscore,
# taken after lower-casing. Java's \w is ASCII-only, so the classes are spelled out.
WORD_TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whitespace_tokens(col) -> Column:
    """array<string> of whitespace-separated tokens; case and punctuation kept; null stays null."""
    return F.regexp_extract_all(_col(col), F.lit(WHITESPACE_TOKEN_PATTERN), 0)


def word_tokens(col) -> Column:
    """array<string> of lower-cased word tokens of two or more word characters, in text order."""
    return F.regexp_extract_all(F.lower(_col(col)), F.lit(WORD_TOKEN_PATTERN), 0)


def ngrams(tokens) -> Column:
    """Unigrams followed by adjacent bigrams joined by one space.

    Bigrams pair ``slice(t, 1, n-1)`` with ``slice(t, 2, n-1)`` element by element
    (``greatest`` keeps the length at 0 for empty input, since ``sequence(1, 0)`` would
    count down). No lambda refers to the token array itself and every use of it is
    unconditional, so code generation computes the tokens once per row. Null stays null.
    """
    t = _col(tokens)
    n_bigrams = F.greatest(F.size(t) - 1, F.lit(0))
    bigrams = F.zip_with(F.slice(t, 1, n_bigrams), F.slice(t, 2, n_bigrams),
                         lambda a, b: F.concat_ws(" ", a, b))
    return F.concat(t, bigrams)


def folded_words(col) -> Column:
    """Lower-cased words of letters, combining marks and numbers, joined by one space."""
    return F.trim(F.regexp_replace(F.lower(_col(col)), r"[^\p{L}\p{M}\p{N}]+", " "))
