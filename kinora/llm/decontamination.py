"""Find the passages of benchmark items that documents hold."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kinora.llm.spans import ALPHANUMERIC, LOWER, Prefix, covered, member, slices, utf8, word_hashes, word_spans

#: Text bytes of benchmark items that one pass over the documents looks for.
PASS_BYTES = 16 << 20


@dataclass(frozen=True)
class Index:
    """Distinct windows, each filed under its rarest word, in the order of these words.

    Window ``w`` belongs to ``items[bounds[w]:bounds[w + 1]]``; an instruction may stand in all of them.
    """

    rarest: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray
    items: np.ndarray
    names: list[str]


def words(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case alphanumeric words of all texts, and each text's bounds in them."""
    data, bounds = utf8(table["text"])
    data = LOWER[data]
    starts, ends, counts = word_spans(data, bounds, ALPHANUMERIC)
    return word_hashes(data, starts, ends), counts


def index_windows(items: pa.Table, window: int, vocabulary: np.ndarray, frequency: np.ndarray) -> Index:
    """File every window of every item; an item of fewer words is one window."""
    hashes, bounds = words(items)
    lengths = np.minimum(np.diff(bounds), window)
    counts = np.where(lengths > 0, np.diff(bounds) - lengths + 1, 0)
    item = np.repeat(np.arange(len(counts)), counts)
    starts = bounds[:-1][item] + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    size = lengths[item]
    frequent = frequency[np.searchsorted(vocabulary, hashes)]
    places = starts[:, None] + np.minimum(np.arange(window), size[:, None] - 1)
    offsets = frequent[places].argmin(axis=1) if len(places) else np.zeros(0, np.int64)
    rarest = hashes[starts + offsets]
    windows = Prefix(hashes).spans(starts, starts + size)
    order = np.lexsort((item, windows, rarest))
    first = np.flatnonzero(np.append(True, windows[order][1:] != windows[order][:-1])[:len(order)])
    some = order[first]
    return Index(rarest[some], offsets[some], size[some], windows[some], np.append(first, len(order)), item[order], items["item_id"].to_pylist())


def occurrences(hashes: np.ndarray, bounds: np.ndarray, index: Index) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and number of each window that occurs, among the words of several texts.

    A place is looked at only if its word is the rarest of some window, and only if the whole
    window fits into the text around it.
    """
    places = np.flatnonzero(member(hashes, index.rarest))
    low, high = (np.searchsorted(index.rarest, hashes[places], side) for side in ("left", "right"))
    counts = high - low
    filed = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
    starts = np.repeat(places, counts) - index.offsets[filed]
    text = np.repeat(np.searchsorted(bounds, places, "right") - 1, counts)
    fits = (starts >= bounds[text]) & (starts + index.lengths[filed] <= bounds[text + 1])
    starts, filed = starts[fits], filed[fits]
    ends = starts + index.lengths[filed]
    equal = Prefix(hashes).spans(starts, ends) == index.hashes[filed]
    return starts[equal], ends[equal], filed[equal]


def word_counts(documents: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of an ascending vocabulary of hashes occurs in all documents."""
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary), np.int64)
        for table in slices(batches):
            hashes, _ = words(table)
            total += np.bincount(np.searchsorted(vocabulary, hashes[member(hashes, vocabulary)]), minlength=len(vocabulary))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"word": pa.array(used), "n": pa.array(total[used])})

    rows = documents.select("text").mapInArrow(counted, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(len(vocabulary), np.int64)
    out[rows["word"].to_numpy(np.int64)] = rows["n"].to_numpy(np.int64)
    return out


def mark_contamination(documents: DataFrame, benchmark: DataFrame, window: int = 13) -> DataFrame:
    """Add n_words, n_hit, ``items`` (ids of the items found, sorted as strings) and contaminated.

    Words are runs of digits, letters a-z after lower-casing and non-ASCII characters. A document
    word is hit if it lies in ``window`` consecutive words of an item, or in all words of a shorter
    item. A document is contaminated if a twentieth of its words or more are hit.

    The benchmark is looked for in passes of ``PASS_BYTES`` of its text, so what is sent to the
    workers at once is bounded; one pass is enough for most benchmarks. A null or empty text has no
    words and is clean; items without words or id are never found, repeated ones count once.
    Columns of these names are replaced. Empty tables of either kind are allowed.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text").where("item_id is not null and text is not null")
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    passes = 1 + size // PASS_BYTES
    added = ("n_words", "n_hit", "items", "contaminated")
    marked = documents.drop(*added).withColumns({"n_words": F.lit(0).cast("long"), "items": F.array().cast("array<string>"),
                                                 "hit": F.array().cast("array<int>")})
    for i in range(passes):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == i).toArrow()
        vocabulary = np.unique(words(part)[0])
        index = index_windows(part, window, vocabulary, word_counts(documents, vocabulary))
        marked = _search(marked, index)
    return (marked.withColumns({"n_hit": F.size("hit").cast("long"), "items": F.array_sort("items")}).drop("hit")
            .withColumn("contaminated", F.expr("n_hit > 0 and 20 * n_hit >= n_words")))


def _search(marked: DataFrame, index: Index) -> DataFrame:
    """Add to the hit word places and the items found so far."""
    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches):
            hashes, bounds = words(table)
            starts, ends, windows = occurrences(hashes, bounds, index)
            places = np.flatnonzero(covered(len(hashes), starts, ends))
            hits, found = table["hit"].to_pylist(), table["items"].to_pylist()
            text = np.searchsorted(bounds, places, "right") - 1
            for t in np.unique(text):
                hits[t] = np.union1d(hits[t], places[text == t] - bounds[t]).astype(int).tolist()
            text = np.searchsorted(bounds, starts, "right") - 1
            for t in np.unique(text):
                items = {i for w in np.unique(windows[text == t]) for i in index.items[index.bounds[w]:index.bounds[w + 1]].tolist()}
                found[t] = sorted({*found[t], *(index.names[i] for i in items)})
            new = {"n_words": pa.array(np.diff(bounds).astype(np.int64)), "hit": pa.array(hits, pa.list_(pa.int32())),
                   "items": pa.array(found, pa.list_(pa.string()))}
            for name, column in new.items():
                table = table.set_column(table.column_names.index(name), name, column)
            yield from table.to_batches()

    schema = T.StructType([T.StructField(f.name, f.dataType) for f in marked.schema])
    return marked.mapInArrow(searched, schema)


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row a document: how many words are hit, and a digest of the items found."""
    marked = mark_contamination(documents.select("doc_id", "text"), benchmark)
    return marked.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")
