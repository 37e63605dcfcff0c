"""Group near copies of documents: Order MinHash finds candidates, banded alignment checks them."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kinora.llm import blocks
from kinora.llm.decontamination import words
from kinora.llm.spans import Prefix, mix, slices, utf8
from kinora.plans.common import store
from kinora.session import work_dir

#: Words in a shingle, sketches a document, shingles kept in each sketch.
SHINGLE, SKETCHES, TAKEN = 5, 20, 2
#: Bytes of text in a part of a large group, and bytes that each text counts for besides its own.
PART, LEAST_SIZE = 1 << 21, 1 << 11


def shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of five words of each text, and the text's bounds in them.

    A text of one to four words is one shingle.
    """
    counts = np.diff(bounds)
    each = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    ends = np.cumsum(each)
    text = np.repeat(np.arange(len(counts)), each)
    starts = bounds[:-1][text] + np.arange(len(text)) - (ends - each)[text]
    return Prefix(hashes).spans(starts, starts + np.minimum(counts, SHINGLE)[text]), np.concatenate(([0], ends))


def order_minhash(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sketches of texts that have shingles: one row a text.

    Shingles are labelled with how often they occurred before in the text. Each sketch orders them
    by a hash of its own, takes the least ones and keeps these in the order of the text.
    """
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((hashes, text))
    fresh = np.ones(len(order), bool)
    fresh[1:] = (hashes[order][1:] != hashes[order][:-1]) | (text[order][1:] != text[order][:-1])
    place = np.arange(len(order))
    labelled = hashes.copy()
    labelled[order] += (place - np.maximum.accumulate(np.where(fresh, place, 0))).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
    labelled = mix(labelled)
    out = np.empty((len(bounds) - 1, SKETCHES), np.uint64)
    for s, odd in enumerate(mix(np.arange(1, SKETCHES + 1, dtype=np.uint64)) | np.uint64(1)):
        scores, taken = (labelled ^ (labelled >> np.uint64(29))) * odd, []
        for _ in range(TAKEN):
            least = np.minimum.reduceat(scores, bounds[:-1])
            at = np.flatnonzero(scores == least[text])
            at = at[np.unique(text[at], return_index=True)[1]]
            taken.append(at)
            scores[at] = np.uint64(2**64 - 1)
        sketch = np.zeros(len(bounds) - 1, np.uint64)
        for at in np.sort(np.stack(taken), axis=0):
            sketch = mix(sketch * np.uint64(3) + hashes[at])
        out[:, s] = sketch
    return out


def edit_distances(pairs: list[tuple[np.ndarray, np.ndarray]], band: int) -> np.ndarray:
    """Edit distance of each pair of word arrays, exact up to ``band``; larger ones come out larger.

    All pairs are aligned at once, a word a step, along a band of that many cells to each side.
    """
    sizes = np.array([(len(a), len(b)) for a, b in pairs])
    one = np.zeros((len(pairs), sizes[:, 0].max()), np.uint64)
    other = np.ones((len(pairs), max(sizes[:, 1].max(), sizes[:, 0].max()) + 2 * band + 1), np.uint64)
    for i, (a, b) in enumerate(pairs):
        one[i, :len(a)] = a
        other[i, band:band + len(b)] = b
    far, shift = np.int32(1 << 28), np.arange(2 * band + 1, dtype=np.int32)
    row = np.broadcast_to(np.where(shift >= band, shift - band, far), (len(pairs), len(shift))).astype(np.int32)
    out = np.full(len(pairs), far)
    last = sizes[:, 1] - sizes[:, 0] + band
    reached = (last >= 0) & (last <= 2 * band)
    for i in range(one.shape[1] + 1):
        done = np.flatnonzero(reached & (sizes[:, 0] == i))
        out[done] = row[done, last[done]]
        if i == one.shape[1]:
            return out
        step = row + (one[:, i:i + 1] != other[:, i:i + 2 * band + 1])
        step[:, :-1] = np.minimum(step[:, :-1], row[:, 1:] + 1)
        step[:, :max(0, band - i - 1)] = far  # before the start of the other text
        row = np.minimum.accumulate(step - shift, axis=1) + shift
    return out


def alike(pairs: list[tuple[np.ndarray, np.ndarray]], similarity: float) -> np.ndarray:
    """Which pairs have an edit distance of at most 1 - similarity of the longer text's words."""
    most = np.array([int((1 - similarity) * max(len(a), len(b))) for a, b in pairs], np.int64)
    out, open_, band = np.zeros(len(pairs), bool), np.arange(len(pairs)), 16
    while len(open_):
        for group in np.array_split(open_, -(-len(open_) * band // 4096)):
            if len(group):
                found = edit_distances([pairs[i] for i in group], band)
                out[group] = found <= most[group]
                most[group[(found <= band) | (most[group] <= band)]] = -1
        open_, band = open_[most[open_] >= 0], 4 * band
    return out


def _sketched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in slices(batches, 1 << 21):
        hashes, bounds = shingles(*words(table))
        some = np.flatnonzero(np.diff(bounds))
        sketches = order_minhash(hashes, np.append(bounds[some], bounds[-1])) if len(some) else np.empty((0, SKETCHES), np.uint64)
        lists = pa.FixedSizeListArray.from_arrays(pa.array(sketches.view(np.int64).ravel()), SKETCHES).cast(pa.list_(pa.int64()))
        rows = table.select(["doc_id"]).take(pa.array(some)).append_column("sketches", lists)
        rows = rows.append_column("size", pa.array(np.diff(utf8(table["text"])[1])[some] + LEAST_SIZE))
        yield from rows.to_batches()


def _verified(similarity: float):
    def verify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = pa.Table.from_batches([batch.slice(start, 256)])
                sides = [words(part.select([c]).rename_columns(["text"])) for c in ("one", "other")]
                sets = [shingles(*side) for side in sides]
                near, pairs = [], []
                for i in range(part.num_rows):
                    one, other = (np.unique(h[b[i]:b[i + 1]]) for h, b in sets)
                    common = len(np.intersect1d(one, other, assume_unique=True))
                    if common >= similarity * (len(one) + len(other) - common):
                        near.append(i)
                        pairs.append(tuple(h[b[i]:b[i + 1]] for h, b in sides))
                kept = np.array(near, np.int64)[alike(pairs, similarity)] if near else np.array([], np.int64)
                yield from part.select(["a", "b"]).take(pa.array(kept)).to_batches()
    return verify


def common_shingles(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many distinct shingles each two texts have in common, and how many each text has."""
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    order = np.lexsort((text, hashes))
    hashes, text = hashes[order], text[order]
    new = np.append(True, hashes[1:] != hashes[:-1])[:len(hashes)]
    kept = new | np.append(True, text[1:] != text[:-1])[:len(hashes)]
    column, text = np.cumsum(new)[kept] - 1, text[kept]
    each = np.bincount(text, minlength=len(bounds) - 1)
    shared = np.bincount(column)[column] > 1
    column, text = np.unique(column[shared], return_inverse=True)[1], text[shared]
    common = np.zeros((len(each), len(each)), np.float32)
    for start in range(0, column.max(initial=-1) + 1, 4096):
        first, last = np.searchsorted(column, (start, start + 4096))
        holds = np.zeros((len(each), column[last - 1] - start + 1), np.float32)
        holds[text[first:last], column[first:last] - start] = 1
        common += holds @ holds.T
    return common, each


def missing_links(texts: pa.Table, classes: np.ndarray, similarity: float) -> Iterator[tuple[int, int]]:
    """Rows of linked texts that join all classes which any linked pair of these texts joins."""
    hashes, bounds = words(texts)
    common, each = common_shingles(*shingles(hashes, bounds))
    one, other = np.nonzero(np.triu(common >= similarity * (each[:, None] + each - common), 1))
    classes = classes.copy()
    while len(one):
        apart = classes[one] != classes[other]
        one, other = one[apart], other[apart]
        tried = np.unique(one, return_index=True)[1]
        pairs = [tuple(hashes[bounds[i]:bounds[i + 1]] for i in pair) for pair in zip(one[tried], other[tried], strict=True)]
        for at in tried[alike(pairs, similarity)] if pairs else ():
            a, b = classes[one[at]], classes[other[at]]
            if a != b:
                classes[classes == a] = b
                yield one[at], other[at]
        one, other = np.delete(one, tried), np.delete(other, tried)


def links_between_classes(company: DataFrame, roots: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all classes which any linked pair of texts with a common sketch joins.

    Only sketches whose texts lie in several classes are looked at. The texts of a frequent sketch
    are dealt into parts, and each two parts meet in a cell of their own, so every pair meets.
    """
    spark = company.sparkSession
    bins = blocks.bucket_count(spark)
    placed = company.join(roots, company["doc_id"] == roots["node"], "left").select(
        "number", "sketch", "doc_id", "size", F.coalesce("root", "doc_id").alias("class_id"))
    mixed = placed.groupBy("number", "sketch").agg(F.ceil(F.sum("size") / PART).alias("parts"), F.min("class_id").alias("least"),
                                                   F.max("class_id").alias("most")).where("least < most").drop("least", "most")
    own = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    met = placed.join(mixed, ["number", "sketch"]).withColumn("own", own).withColumn(
        "other", F.explode(F.expr("filter(sequence(0L, parts - 1), i -> i != own or parts = 1)")))
    met = met.select("doc_id", "class_id", F.xxhash64("number", "sketch", F.least("own", "other"), F.greatest("own", "other")).alias("cell"))
    met = met.join(texts, "doc_id").withColumn("bin", F.pmod("cell", F.lit(bins)))

    def link(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cells, ids, found = table["cell"].to_numpy(), table["doc_id"].to_numpy(), []
        bounds = np.flatnonzero(np.concatenate(([True], cells[1:] != cells[:-1], [True])))
        for start, end in zip(bounds[:-1], bounds[1:], strict=True):
            classes = table["class_id"].slice(start, end - start).to_numpy()
            if (classes != classes[0]).any():
                pairs = missing_links(table.select(["text"]).slice(start, end - start), classes, similarity)
                found += [(ids[start + a], ids[start + b]) for a, b in pairs]
        found = np.array(found, np.int64).reshape(-1, 2)
        return pa.table({"a": found.max(axis=1), "b": found.min(axis=1)})

    return met.groupBy("bin").applyInArrow(link, "a long, b long").distinct()


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """Columns ``node`` and ``root``, the least node of its component, from edges (a, b).

    Large and small stars take turns until each node hangs on its root: every node tells its
    larger neighbours, then its smaller ones, of the least neighbour it knows. Each turn is stored.
    """
    def turn(pairs: DataFrame, number: int, large: bool) -> DataFrame:
        both = pairs.union(pairs.select("b", "a")) if large else pairs.select(F.greatest("a", "b"), F.least("a", "b"))
        both = both.toDF("a", "b")
        least = store(both.groupBy("a").agg(F.least("a", F.min("b")).alias("m")), f"{folder}/least-{number}-{large}")
        told = both.join(least, "a")
        told = told.where("b > a").select("b", "m") if large else told.select("b", "m").union(least.select("a", "m"))
        return store(told.toDF("a", "b").where("a != b").distinct(), f"{folder}/edges-{number}-{large}")

    seen, number = None, 0
    while True:
        edges = turn(turn(edges, number, True), number, False)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, number = now, number + 1


def near_copies(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """doc_id and class_id, the least id among the documents that are linked to it.

    Two texts are linked if they are equal, or if at least ``similarity`` of their distinct runs
    of five words (together) are common to both and they align with at most 1 - ``similarity``
    edits a word. Words are lower-case alphanumeric runs. Links carry over: a copy of a copy is in
    the class. Candidates share an Order MinHash sketch; texts of 0.8 similarity share one of the
    20 with a chance above 0.999999. Each candidate is first held against the most typical text
    among those that share the sketch, the one that has most company in its other sketches, which
    joins most groups at a few comparisons a member. Texts that share a sketch and are still in
    different classes are then held against each other, so no link between candidates is missed.

    Null texts stand alone, other texts without words only join equal ones. A null id has a null
    class. Rows that share an id count as one document and return one row each. An empty table
    gives an empty result.
    """
    folder = work_dir(documents.sparkSession, "near-copies")
    known = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    digests = store(known.select("doc_id", F.unhex(F.md5("text")).alias("digest")), f"{folder}/digests")
    firsts = store(digests.groupBy("digest").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("most"))
                   .where("b < most").select("digest", "b"), f"{folder}/firsts")
    copies = digests.join(firsts, "digest").where("doc_id != b").select(F.col("doc_id").alias("a"), "b").distinct()
    copies = store(copies, f"{folder}/copies")

    sketched = store(known.mapInArrow(_sketched, "doc_id long, sketches array<bigint>, size long"), f"{folder}/sketches")
    sketched = sketched.join(copies, sketched["doc_id"] == copies["a"], "left_anti")
    rows = sketched.select("doc_id", "size", F.posexplode("sketches").alias("number", "sketch"))
    sizes = store(rows.groupBy("number", "sketch").count().where("count > 1"), f"{folder}/sizes")
    company = store(rows.join(sizes, ["number", "sketch"]), f"{folder}/company")
    typical = store(company.groupBy("doc_id").agg(F.sum(F.log2("count")).alias("company")), f"{folder}/typical")
    ranked = company.join(typical, "doc_id").select("number", "sketch", F.struct("company", -F.col("doc_id")).alias("rank"))
    leaders = store(ranked.groupBy("number", "sketch").agg((-F.max("rank")["col2"]).alias("b")), f"{folder}/leaders")
    pairs = company.join(leaders, ["number", "sketch"]).where("doc_id != b")
    pairs = store(pairs.select(F.least("doc_id", "b").alias("a"), F.greatest("doc_id", "b").alias("b")).distinct(), f"{folder}/pairs")

    # Both joins deal the texts out alike, so Spark does it once; the hint keeps that plan at any size.
    texts = known.hint("merge")
    paired = pairs.join(texts, pairs["a"] == texts["doc_id"]).select("a", "b", F.col("text").alias("one"))
    paired = paired.join(texts, paired["b"] == texts["doc_id"]).select("a", "b", "one", F.col("text").alias("other"))
    links = paired.mapInArrow(_verified(similarity), "a long, b long")
    links = store(links, f"{folder}/links")
    roots = connected(links.union(copies), folder)
    more = store(links_between_classes(company, roots, known, similarity), f"{folder}/more-links")
    roots = connected(roots.toDF("a", "b").union(more), f"{folder}/joined")
    ids = documents.select("doc_id")
    return (ids.join(roots, ids["doc_id"] == roots["node"], "left")
            .select("doc_id", F.coalesce("root", F.col("doc_id").cast("long")).alias("class_id")))
