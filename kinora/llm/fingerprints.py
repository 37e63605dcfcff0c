"""Fingerprints of documents, taken from prefix polynomial hashes of their characters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.llm.blocks import bucket_count
from kinora.llm.spans import Prefix, mix

#: Characters in a hashed span, and how many of a text's least span hashes its fingerprint keeps.
SPAN, KEPT = 12, 64


class Texts:
    """Prefix hashes over the characters of several texts laid end to end."""

    def __init__(self, texts: list[str]):
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        self.bounds = np.concatenate(([0], np.cumsum(lengths)))
        codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
        self.prefix = Prefix(mix(codes.astype(np.uint64) + np.uint64(1)))

    def same_span(self, one: np.ndarray, other: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Whether the spans of these lengths that start at ``one`` and at ``other`` are equal."""
        return self.prefix.spans(one, one + lengths) == self.prefix.spans(other, other + lengths)

    def common_extension(self, one: np.ndarray, other: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How far the texts agree from ``one`` and ``other`` on, up to ``most``, by binary search."""
        low, high = np.zeros_like(most), most.copy()
        while (low < high).any():
            middle = (low + high + 1) // 2
            same = self.same_span(one, other, middle)
            low, high = np.where(same, middle, low), np.where(same, high, middle - 1)
        return low

    def sketches(self) -> Iterator[np.ndarray]:
        """For each text the least distinct hashes of its spans; a shorter text is one span."""
        hashes = self.prefix.windows(SPAN)
        for start, end in zip(self.bounds[:-1], self.bounds[1:], strict=True):
            if end - start < SPAN:
                yield self.prefix.spans(np.array([start]), np.array([end])) >> np.uint64(32)
                continue
            own = hashes[start:end - SPAN + 1]
            low = own[own < np.uint64(min(2**64 - 1, 2**64 * 4 * KEPT // len(own)))]
            least = np.unique(low >> np.uint64(32))
            if len(least) < KEPT and len(low) < len(own):
                least = np.unique(own >> np.uint64(32))
            yield least[:KEPT]


def likeness(one: np.ndarray, other: np.ndarray) -> float:
    """The estimated share of spans that two texts have in common (Dice), from their sketches."""
    both = np.union1d(one, other)[:KEPT]
    common = len(np.intersect1d(np.intersect1d(one, other), both)) / len(both)
    return 2 * common / (1 + common)


def written(sketch: np.ndarray) -> str:
    return sketch.astype(">u4").tobytes().hex()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(bytes.fromhex(fingerprint), ">u4").astype(np.uint64)


def with_next(documents: DataFrame) -> tuple[DataFrame, int]:
    """Deal the documents into ranges of ids, and the first of each range to the range before too.

    So each range holds the successor of each of its documents. ``place`` is the range, ``home``
    the range that the row belongs to. The range limits are ids of the table, one a range.
    """
    spark = documents.sparkSession
    parts = bucket_count(spark)
    rows = documents.select("doc_id", "text", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63))).alias("id"))
    limits = rows.agg(F.min("id"), F.percentile_approx("id", [i / parts for i in range(1, parts)], 20 * parts)).first()
    firsts = np.unique(np.array([limits[0], *limits[1]] if limits[1] else [0], np.int64))

    @F.pandas_udf("array<int>")
    def places(ids: pd.Series) -> pd.Series:
        home = np.searchsorted(firsts, ids.to_numpy(), "right") - 1
        guest = (firsts[home] == ids.to_numpy()) & (len(firsts) > 1)
        return pd.Series([[h, (h - 1) % len(firsts)] if g else [h] for h, g in zip(home, guest, strict=True)])

    dealt = rows.withColumn("places", places("id"))
    return dealt.select("doc_id", "text", "id", F.col("places")[0].alias("home"), F.explode("places").alias("place")), len(firsts)


def edit_fingerprints(documents: DataFrame) -> DataFrame:
    """Each document's fingerprint beside those of an edited text and of the next document.

    The edited text has its last quarter (rounded down) replaced by as many characters from the
    start of the next document by id, or by all of it if it is shorter; the first document
    follows the last. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness from 0 to 1, 1 for equal texts), and unedited_chars: how
    far text and edited text agree.

    A null text counts as empty; empty texts have a fingerprint of their own. Rows without an id
    come first, rows of one id are ordered by text, and a lone document is its own successor.
    An empty table gives an empty result.
    """
    dealt, _ = with_next(documents)

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by([("id", "ascending"), ("text", "ascending")])
        home = table["home"].to_numpy() == table["place"].to_numpy()
        own, guests = table.filter(pa.array(home)), table.filter(pa.array(~home))
        texts = [x or "" for x in own["text"].to_pylist()]
        follower = guests["text"][0].as_py() or "" if guests.num_rows else (texts or [""])[0]
        texts.append(follower)
        count = len(texts) - 1
        edited = [a[:len(a) - len(a) // 4] + b[:len(a) // 4] for a, b in zip(texts[:-1], texts[1:], strict=True)]
        both = Texts(texts + edited)
        sketches = list(both.sketches())
        starts, lengths = both.bounds[:-1], np.diff(both.bounds)
        agree = both.common_extension(starts[:count], starts[count + 1:], np.minimum(lengths[:count], lengths[count + 1:]))
        return pa.table({
            "doc_id": own["doc_id"], "n_chars": pa.array(lengths[:count]), "edited": pa.array(edited, pa.string()),
            "fingerprint": pa.array([written(x) for x in sketches[:count]], pa.string()),
            "edited_fingerprint": pa.array([written(x) for x in sketches[count + 1:]], pa.string()),
            "near_edited": pa.array(map(likeness, sketches[:count], sketches[count + 1:]), pa.float64()),
            "near_next": pa.array(map(likeness, sketches[:count], sketches[1:count + 1]), pa.float64()),
            "unedited_chars": pa.array(agree)})

    kind = documents.schema["doc_id"].dataType.simpleString()
    found = dealt.groupBy("place").applyInArrow(compare, f"""doc_id {kind}, n_chars long, edited string, fingerprint string,
        edited_fingerprint string, near_edited double, near_next double, unedited_chars long""")
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), "fingerprint", "edited_fingerprint",
                        "near_edited", "near_next", "unedited_chars")
