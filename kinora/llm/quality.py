"""Score the quality of texts with gradient-boosted trees over simple text statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora.llm.folds import at_random
from kinora.llm.spans import LOWER, SEPARATORS, mix, slices, utf8, word_hashes, word_spans
from kinora.plans.common import store
from kinora.session import work_dir

STATISTICS = ("log_bytes", "log_words", "word_bytes", "upper", "digits", "stops", "marks", "non_ascii", "blanks", "lines",
              "repeated_next", "distinct_words", "distinct_lines", "words_ending_in_marks", "one_byte_words", "capitalised")

_BYTE = np.arange(256)
UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
DIGITS = (_BYTE >= 0x30) & (_BYTE <= 0x39)
STOPS = np.isin(_BYTE, [ord(c) for c in ".,;:'\"()-?"])
MARKS = (_BYTE > 0x20) & (_BYTE < 0x7F) & ~UPPER & ~DIGITS & ~STOPS & ~((_BYTE >= 0x61) & (_BYTE <= 0x7A))


def statistics(table: pa.Table) -> np.ndarray:
    """One row of numbers a text, in the order of ``STATISTICS``. Shares of an empty text are 0."""
    data, bounds = utf8(table["text"])
    count = len(bounds) - 1
    starts, ends, words = word_spans(data, bounds, ~SEPARATORS)
    size, n_words = np.diff(bounds), np.diff(words)
    text = np.repeat(np.arange(count), n_words)
    total = lambda marks, at: np.diff(np.concatenate(([0], np.cumsum(marks)))[at])
    share = lambda part, whole: part / np.maximum(whole, 1)

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        _, first = np.unique(mix(hashes + owner.astype(np.uint64)), return_index=True)
        return np.bincount(owner[first], minlength=count)

    hashes = word_hashes(LOWER[data], starts, ends)
    again = np.zeros(len(hashes), bool)
    again[1:] = (hashes[1:] == hashes[:-1]) & (text[1:] == text[:-1])
    line_starts, line_ends, lines = word_spans(data, bounds, _BYTE != 0x0A)
    line_text, n_lines = np.repeat(np.arange(count), np.diff(lines)), np.diff(lines)
    last = data[ends - 1] if len(ends) else data[:0]
    first = data[starts] if len(starts) else data[:0]
    columns = [np.log1p(size), np.log1p(n_words), share(total(ends - starts, words), n_words),
               *(share(total(kind[data], bounds), size) for kind in (UPPER, DIGITS, STOPS, MARKS, _BYTE >= 0x80, SEPARATORS)),
               share(n_lines, n_words), share(total(again, words), n_words), share(distinct(hashes, text), n_words),
               share(distinct(word_hashes(data, line_starts, line_ends), line_text), n_lines),
               share(total(MARKS[last], words), n_words), share(total(ends - starts == 1, words), n_words),
               share(total(UPPER[first], words), n_words)]
    return np.stack(columns, axis=1)


def _described(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in slices(batches):
        values = pa.FixedSizeListArray.from_arrays(pa.array(statistics(table).ravel()), len(STATISTICS))
        yield from table.select(["doc_id"]).append_column("x", values.cast(pa.list_(pa.float64()))).to_batches()


class Trees:
    """Boosted trees as arrays, one row a tree, so that NumPy walks all texts down at once."""

    def __init__(self, feature: np.ndarray, threshold: np.ndarray, left: np.ndarray, right: np.ndarray, value: np.ndarray):
        self.feature, self.threshold, self.left, self.right, self.value = feature, threshold, left, right, value

    @classmethod
    def flatten(cls, model: GBTClassificationModel) -> Trees:
        trees = []
        for tree, weight in zip(model.trees, model.treeWeights, strict=True):
            nodes: list[tuple] = []

            def walk(node, nodes=nodes, weight=weight) -> int:
                at = len(nodes)
                nodes.append((0, np.inf, at, at, weight * node.prediction()))
                if node.subtreeDepth():
                    split = node.split()
                    nodes[at] = (split.featureIndex(), split.threshold(), walk(node.leftChild()), walk(node.rightChild()), 0.0)
                return at

            walk(tree._call_java("rootNode"))
            trees.append(nodes)
        most = max(map(len, trees))
        padded = [nodes + [(0, np.inf, 0, 0, 0.0)] * (most - len(nodes)) for nodes in trees]
        kinds = (np.int64, np.float64, np.int64, np.int64, np.float64)
        return cls(*(np.array([[node[i] for node in nodes] for nodes in padded], kind) for i, kind in enumerate(kinds)))

    def probability(self, x: np.ndarray) -> np.ndarray:
        """Chance of label 1 for each row of statistics."""
        margin = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, threshold, left, right, value in zip(self.feature, self.threshold, self.left, self.right, self.value, strict=True):
            node = np.zeros(len(x), np.int64)
            while True:
                below = np.where(x[rows, feature[node]] <= threshold[node], left[node], right[node])
                if (below == node).all():
                    break
                node = below
            margin += value[node]
        return 1 / (1 + np.exp(-2 * margin))


def score_quality(documents: DataFrame, labels: DataFrame, held_out: Column, accepted: float = 0.3, most_rows: int = 50_000,
                  rounds: int = 30, depth: int = 4) -> DataFrame:
    """doc_id, held_out, score and predicted of each document: how likely ``labels.quality`` is 1.

    Trees are grown on histograms of the labelled documents that are not ``held_out``. Of these
    about ``most_rows`` are used, chosen by a hash of their id. Only statistics of the text enter a
    score. ``predicted`` is 1 from a score of ``accepted`` on.

    A null text counts as empty; empty texts are scored like others. Labels that are null, or whose
    id is null or unknown, teach nothing; a document with several labels teaches each. If fewer
    than two kinds of label are left, every score is the share of label 1 (0.5 without labels).
    An empty table gives an empty result.
    """
    described = store(documents.select("doc_id", "text").mapInArrow(
        _described, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, x array<double>"),
        f"{work_dir(documents.sparkSession, 'quality')}/statistics")
    known = labels.where("quality in (0, 1) and doc_id is not null").select("doc_id", F.col("quality").cast("double").alias("label"))
    taught = described.where(~held_out).join(known, "doc_id")
    size, ones = taught.agg(F.count("*"), F.sum("label")).first()
    if ones in (None, 0, size):
        always = 0.5 if not size else ones / size
        probability = lambda x: np.full(len(x), always)
    else:
        sample = taught.where(at_random() < most_rows / size).select(array_to_vector("x").alias("features"), "label")
        booster = GBTClassifier(maxIter=rounds, maxDepth=depth, maxBins=64, stepSize=0.2, seed=1, cacheNodeIds=False)
        probability = Trees.flatten(booster.fit(sample)).probability

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch["x"].flatten().to_numpy().reshape(-1, len(STATISTICS))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(probability(x))], ["doc_id", "score"])

    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, score double"
    return described.mapInArrow(scored, schema).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= accepted).cast("int").alias("predicted"))
