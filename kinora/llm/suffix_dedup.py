"""Remove long byte strings that a corpus holds more than once, all copies included."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.llm import blocks
from kinora.llm.repeats import Search, without_repeats
from kinora.llm.spans import BYTE_VALUES, strings, utf8

#: Every distance modulo 133 is a difference of two of these residues.
PERIOD, COVER = 133, (1, 11, 16, 40, 41, 43, 52, 60, 74, 78, 121, 128)


def _bytes(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    data, bounds = utf8(table["text"])
    return BYTE_VALUES[data], bounds


def _rest(table: pa.Table, removed: np.ndarray) -> pa.Table:
    data, bounds = utf8(table["text"])
    begins = removed.copy()
    begins[1:] &= ~removed[:-1]
    starts = bounds[:-1][np.diff(bounds) > 0]
    begins[starts] = removed[starts]
    total = lambda marks: np.concatenate(([0], np.cumsum(marks)))[bounds]
    return pa.table({"doc_id": table["doc_id"], "n_bytes": np.diff(bounds), "n_removed": np.diff(total(removed)),
                     "n_spans": np.diff(total(begins)), "kept": strings(data[~removed], total(~removed), pa.binary())})


def drop_repeated_strings(documents: DataFrame, length: int = 400) -> DataFrame:
    """doc_id, n_bytes, n_removed, n_spans and the ``kept`` bytes of each document.

    A byte goes if it lies in a string of ``length`` bytes that starts anywhere else too, in the
    same document or another. Matches overlap freely and never cross documents. ``n_spans``
    counts the removed runs. What is kept may cut a character, so it is binary.

    The suffixes at cover positions are sorted first, bucket by bucket, by their leading bytes;
    suffixes near a cover suffix that repeats are then sorted the same way by ``length`` bytes.
    Order is that of 64-bit hashes, as only ties matter here.

    A null text counts as empty and keeps nothing; equal rows all lose what they share, also
    when they share an id. An empty table gives an empty result.
    """
    if length < PERIOD:
        raise ValueError(f"length must be at least {PERIOD} bytes")
    schema = T.StructType([documents.schema["doc_id"], *(T.StructField(c, T.LongType()) for c in ("n_bytes", "n_removed", "n_spans")),
                           T.StructField("kept", T.BinaryType())])
    search = Search(_bytes, length, PERIOD, COVER, first_stays=False)
    return without_repeats(blocks.in_blocks(documents), search, _rest, schema)


def repeated_string_digests(documents: DataFrame) -> DataFrame:
    """One row a document: its bytes, what goes as repeats, and the SHA-256 of the rest."""
    return drop_repeated_strings(documents).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
