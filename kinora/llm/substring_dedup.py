"""Remove passages that a corpus has already held, word by word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.llm import blocks
from kinora.llm.repeats import Search, without_repeats
from kinora.llm.spans import SEPARATORS, strings, utf8, word_hashes, word_spans

#: Every distance modulo 13 is a difference of two of these residues.
PERIOD, COVER = 13, (0, 1, 3, 9)


def _words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8(table["text"])
    starts, ends, words = word_spans(data, bounds, ~SEPARATORS)
    return word_hashes(data, starts, ends), words


def _join_kept(table: pa.Table, removed: np.ndarray) -> pa.Table:
    data, bounds = utf8(table["text"])
    starts, ends, words = word_spans(data, bounds, ~SEPARATORS)
    kept = np.flatnonzero(~removed)
    last = np.searchsorted(kept, words[1:]) - 1  # each text's last kept word needs no blank behind it
    blank = np.ones(len(kept), bool)
    blank[last[last >= 0]] = False
    steps = np.zeros(len(data) + 1, np.int8)
    steps[starts[kept]] += 1
    steps[ends[kept]] -= 1
    chosen = np.cumsum(steps[:-1], dtype=np.int8) > 0
    data = data.copy()
    data[ends[kept[blank]]] = 0x20
    chosen[ends[kept[blank]]] = True
    lengths = np.concatenate(([0], np.cumsum(chosen)))[bounds]
    gone = np.concatenate(([0], np.cumsum(removed)))[words]
    out = {"doc_id": table["doc_id"], "text": table["text"], "n_words": np.diff(words), "n_removed": np.diff(gone),
           "kept": strings(data[chosen], lengths)}
    return pa.table(out | ({"row": table["row"]} if "row" in table.column_names else {}))


def drop_repeated_passages(documents: DataFrame, *carried: str, window: int = 20) -> DataFrame:
    """doc_id, text, n_words, n_removed and ``kept``, the words that stay, joined by single blanks.

    A word goes if it lies in a run of ``window`` words that also starts earlier: in a document
    of smaller id, or before it in the same one. Runs are judged on the input. Words are what
    blanks, tabs and line breaks separate. ``carried`` columns return in struct ``row``.

    A null or empty text has no words and keeps an empty text. Rows without an id come first;
    rows that share an id are ordered by text, so of equal rows one keeps its words. An empty
    table gives an empty result. Window hashes have 64 bits: the chance that a unique window is
    taken for a repeat is the number of compared windows over 2**64.
    """
    if window < PERIOD:
        raise ValueError(f"window must be at least {PERIOD} words")
    row = [T.StructField("row", documents.select(*(f"`{c}`" for c in carried)).schema)] if carried else []
    schema = T.StructType([documents.schema["doc_id"], documents.schema["text"], T.StructField("n_words", T.LongType()),
                           T.StructField("n_removed", T.LongType()), T.StructField("kept", T.StringType()), *row])
    search = Search(_words, window, PERIOD, COVER, first_stays=True)
    return without_repeats(blocks.in_blocks(documents, *carried), search, _join_kept, schema)


def repeated_passage_digests(documents: DataFrame) -> DataFrame:
    """One row a document: its words, how many go as repeats, and the SHA-256 of the rest."""
    return drop_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
