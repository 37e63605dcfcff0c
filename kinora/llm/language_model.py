"""Score texts by a bigram model whose counts sit in a log-frequency Bloom filter."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kinora.llm import blocks
from kinora.llm.spans import LOWER, PART, SEPARATORS, mix, slices, unique, utf8, word_hashes, word_spans
from kinora.plans.common import store
from kinora.session import work_dir

#: Hash of the token that ends a text.
END = np.uint64(0x5851F42D4C957F2D)
#: Bits that each entry of the filter sets, and bits of filter it is given.
PROBES, BITS = 4, 8
#: Share of the bigram estimate in the probability of a token.
PAIR_WEIGHT = 0.3
WORDS, PAIRS = 0, 1


def _levels() -> np.ndarray:
    """Counts that open a new level: each a fifth more than the last, or one more."""
    out = [1]
    while out[-1] < 2**40:
        out.append(max(out[-1] + 1, out[-1] * 6 // 5))
    return np.array(out)


LEVELS = _levels()
#: What a count of each level is taken for; 0 for no level.
LEVEL_COUNTS = np.concatenate(([0.0], (LEVELS[:-1] + LEVELS[1:] - 1) / 2))


def tokens(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of lower-case words with an end after each text, and each text's bounds in them."""
    data, bounds = utf8(table["text"])
    data = LOWER[data]
    starts, ends, counts = word_spans(data, bounds, ~SEPARATORS)
    counts = counts + np.arange(len(counts))
    out = np.full(counts[-1], END, np.uint64)
    words = np.ones(len(out), bool)
    words[counts[1:] - 1] = False
    out[words] = word_hashes(data, starts, ends)
    return out, counts


def token_pairs(hashes: np.ndarray) -> np.ndarray:
    """Each token with the one before it; the first token of a text follows an end."""
    return mix(np.concatenate(([END], hashes[:-1])) * np.uint64(3) + hashes)


class Filter:
    """A Bloom filter in segments, one for each range of keys, that holds levels of counts.

    A key of level 5 is entered five times, as level 1 to 5; a look-up probes level after level
    until one is missing. A false hit can thus only raise a count by a few levels.
    """

    def __init__(self, segments: np.ndarray):
        self.segments = segments  # one row of bytes each

    def places(self, keys: np.ndarray, level: int) -> Iterator[np.ndarray]:
        entry = mix(keys + np.uint64(level * 0x9E3779B97F4A7C15 % 2**64))
        step = (entry >> np.uint64(32)) | np.uint64(1)
        for i in range(PROBES):
            yield ((entry + np.uint64(i) * step) & np.uint64(0xFFFFFFFF)) * np.uint64(8 * self.segments.shape[1]) >> np.uint64(32)

    def add(self, segment: int, keys: np.ndarray, levels: np.ndarray) -> None:
        for level in range(1, 1 + levels.max(initial=0)):
            for at in self.places(keys[levels >= level], level):
                np.bitwise_or.at(self.segments[segment], at >> np.uint64(3), np.uint8(1) << (at & np.uint64(7)).astype(np.uint8))

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 if the key is not in the filter."""
        if len(keys) > PART:  # what a part needs stays in the processor's cache
            return np.concatenate([self.levels(keys[at:at + PART]) for at in range(0, len(keys), PART)])
        found, open_ = np.zeros(len(keys), np.int64), np.arange(len(keys))
        rows = blocks.bucket_of(keys, len(self.segments))
        for level in range(1, len(LEVELS)):
            hit = np.ones(len(open_), bool)
            for at in self.places(keys[open_], level):
                hit &= (self.segments[rows[open_], at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)
            open_ = open_[hit]
            if not len(open_):
                break
            found[open_] = level
        return found

    def counts(self, keys: np.ndarray) -> np.ndarray:
        """The count that each key's level stands for, 0 if the key is not in the filter."""
        return LEVEL_COUNTS[self.levels(keys)]


def low_bits(keys: np.ndarray) -> np.ndarray:
    return keys.astype(np.uint32).view(np.int32)


def look_up(asked: pa.Table, known: pa.Table) -> pa.Table:
    """Answer each row's ``keys`` with their counts and its ``pairs`` with their levels, in the same order; 0 if unknown."""
    out = asked.select(["bucket", "block"])
    for wanted, value in (("keys", "n"), ("pairs", "levels")):
        keys, values, sought = blocks.flat(known, wanted), blocks.flat(known, value), blocks.flat(asked, wanted)
        found = np.zeros(len(sought), values.dtype)
        if len(keys):
            order = np.argsort(keys, kind="stable")
            at = order[np.minimum(np.searchsorted(keys, sought, sorter=order), len(keys) - 1)]
            found = np.where(keys[at] == sought, values[at], found)
        bounds = np.concatenate(([0], np.cumsum(pc.list_value_length(asked[wanted]).to_numpy()))).astype(np.int32)
        out = out.append_column(value, pa.ListArray.from_arrays(pa.array(bounds), pa.array(found)))
    return out


def count_tokens(documents: DataFrame, folder: str, filter_bytes: int) -> DataFrame:
    """Counts of all tokens, and the filter of frequent token pairs, a row for each range of keys.

    A range's segment of the filter has a fixed size. Where its pairs need more, those below the
    level ``least`` are listed in ``pairs`` with their ``levels`` instead, so that false hits stay
    rare and no pair is lost at any size of corpus. Such a pair is known by its range and the lower
    32 bits of its key.
    """
    buckets = blocks.bucket_count(documents.sparkSession)
    width = max(64, filter_bytes // buckets)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in slices(batches, 1 << 23):
            hashes, _ = tokens(table)
            for kind, keys in ((WORDS, hashes), (PAIRS, token_pairs(hashes))):
                keys, n = np.unique(keys, return_counts=True)
                yield from blocks.asked(kind, keys, buckets, n=n.astype(np.int32)).to_batches()

    def summed(table: pa.Table) -> pa.Table:
        out = {}
        for kind in (WORDS, PAIRS):
            part = table.filter(pa.array(table["block"].to_numpy() == kind))
            keys, place = np.unique(blocks.flat(part), return_inverse=True)
            out[kind] = keys, np.bincount(place, weights=blocks.flat(part, "n"), minlength=len(keys)).astype(np.int64)
        keys, n = out[PAIRS]
        levels = np.searchsorted(LEVELS, n, "right")
        size = np.bincount(levels, weights=levels, minlength=1)[::-1].cumsum()[::-1]  # entries if counts start at a level
        least = int(np.argmax(np.append(size, 0) * BITS <= 8 * width))
        segment = Filter(np.zeros((1, width), np.uint8))
        segment.add(0, keys[levels >= least], levels[levels >= least])
        rest = levels < least
        rare, rare_levels = low_bits(keys[rest]), levels[rest].astype(np.int16)
        keys, n = out[WORDS]
        whole = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x))
        return pa.table({"bucket": table["bucket"][:1], "keys": whole(keys.view(np.int64)), "n": whole(n),
                         "pairs": whole(rare), "levels": whole(rare_levels), "least": pa.array([least], pa.int32()),
                         "filter": pa.array([segment.segments.tobytes()], pa.binary())})

    rows = documents.select("text").mapInArrow(counted, f"{blocks.ASKED}, n array<int>")
    schema = "bucket int, keys array<bigint>, n array<bigint>, pairs array<int>, levels array<smallint>, least int, filter binary"
    return store(rows.groupBy("bucket").applyInArrow(summed, schema), f"{folder}/counts")


def score_documents(documents: DataFrame, held_out: Column, filter_bytes: int = 64 << 20) -> DataFrame:
    """doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score of each document.

    The model learns from the documents that are not ``held_out``. Tokens are lower-case words and
    an end for each text. ``base_score`` adds up log10((c + 0.5) / (N + 0.5 (V + 1))) over the
    tokens: c is a token's count in training, N that of all tokens, V that of distinct ones.
    ``score`` is the log10 probability under a mix of that estimate and the token's share among
    those that follow the token before it. Counts of frequent pairs come from a log-frequency Bloom
    filter of ``filter_bytes`` that every worker holds; token counts, which are exact, and counts of
    the pairs that the filter has no room for are looked up by joins.

    A null or empty text has one token, its end. Repeated rows are scored and counted each. With
    no training documents, every token is as likely as any. An empty table gives an empty result.
    """
    spark = documents.sparkSession
    buckets = blocks.bucket_count(spark)
    counts = count_tokens(documents.where(~held_out), work_dir(spark, "language-model"), filter_bytes)
    total, distinct = counts.select(F.sum(F.expr("aggregate(n, 0L, (a, x) -> a + x)")), F.sum(F.size("keys"))).first()
    total, distinct = total or 0, distinct or 0
    segments = np.zeros((buckets, max(64, filter_bytes // buckets)), np.uint8)
    least = np.zeros(buckets, np.int64)
    for row in counts.select("bucket", "least", "filter").toLocalIterator():
        segments[row["bucket"]], least[row["bucket"]] = np.frombuffer(row["filter"], np.uint8), row["least"]
    shared = spark.sparkContext.broadcast((segments, least))

    def rare_pairs(pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The level of each pair in the filter, and which pairs must be looked up instead."""
        segments, least = shared.value
        levels = Filter(segments).levels(pairs)
        return levels, levels < least[blocks.bucket_of(pairs, buckets)]

    def ask(table: pa.Table) -> pa.Table:
        hashes, _ = tokens(table)
        words, pairs = unique(hashes), unique(token_pairs(hashes))
        pairs = pairs[rare_pairs(pairs)[1]]
        places = [blocks.bucket_of(keys, buckets) for keys in (words, pairs)]
        filled = unique(np.concatenate(places))
        bounds = [pa.array(np.append(np.searchsorted(place, filled), len(place)).astype(np.int32)) for place in places]
        return pa.table({"bucket": filled.astype(np.int32), "block": np.full(len(filled), blocks.block_of(table), np.int64),
                         "keys": pa.ListArray.from_arrays(bounds[0], pa.array(words.view(np.int64))),
                         "pairs": pa.ListArray.from_arrays(bounds[1], pa.array(low_bits(pairs)))})

    def score(table: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")  # the order of the keys that the block asked about
        hashes, bounds = tokens(table)
        words, place = np.unique(hashes, return_inverse=True)
        n = blocks.flat(answers, "n")
        c = n[place]
        alone = (c + 0.5) / (total + 0.5 * (distinct + 1))
        pairs, place = np.unique(token_pairs(hashes), return_inverse=True)
        levels, rare = rare_pairs(pairs)
        levels[rare] = blocks.flat(answers, "levels")
        before = np.concatenate((n[words == END], c[:-1]))
        after = np.minimum(LEVEL_COUNTS[levels][place], before) / np.maximum(before, 1)
        mixed = np.where(before > 0, PAIR_WEIGHT * after + (1 - PAIR_WEIGHT) * alone, alone)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        total_of = lambda x: np.bincount(text, weights=x, minlength=len(bounds) - 1)
        return pa.table({"doc_id": table["doc_id"], "n_tokens": np.diff(bounds), "n_known": total_of(c > 0).astype(np.int64),
                         "base_score": total_of(np.log10(alone)), "score": total_of(np.log10(mixed))})

    grouped = blocks.in_blocks(documents).groupBy("block")
    asked = grouped.applyInArrow(ask, f"{blocks.ASKED}, pairs array<int>")
    answers = asked.groupBy("bucket").cogroup(counts.select("bucket", "keys", "n", "pairs", "levels").groupBy("bucket")).applyInArrow(
        look_up, "bucket int, block long, n array<bigint>, levels array<smallint>")
    kind = documents.schema["doc_id"].dataType.simpleString()
    scored = grouped.cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, n_tokens long, n_known long, base_score double, score double")
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"),
                         "base_score", "score")
