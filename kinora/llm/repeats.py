"""Find every window of a fixed length that occurs more than once in a corpus.

A difference cover modulo ``period`` is a set of residues in which every distance occurs. Two
equal windows, wherever they start, therefore hold a pair of equal anchors at the same offset
that both start at covered positions. So the search has three steps, each over less text:

1. Anchors at covered positions alone, which are a fraction of all positions.
2. Around anchors that several blocks share, runs of neighbouring windows. Their content says where
   a run ends, so copies have equal runs, and one hash settles all windows of a run.
3. The single windows of runs that no other block holds. Of equal runs, only the first block asks
   for its windows, on behalf of all.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kinora.llm import blocks
from kinora.llm.spans import Prefix, covered, member, unique

#: A run holds this many windows on average; a power of two.
MEAN_RUN = 32


@dataclass(frozen=True)
class Search:
    """``units`` turns a block's texts into 64-bit values and the bounds of each text in them."""

    units: Callable[[pa.Table], tuple[np.ndarray, np.ndarray]]
    window: int
    period: int
    cover: tuple[int, ...]
    first_stays: bool

    @property
    def anchor(self) -> int:
        return self.window - self.period + 1


def fitting(bounds: np.ndarray, length: int) -> np.ndarray:
    """Starts of all spans of ``length`` units that lie within one text."""
    counts = np.maximum(np.diff(bounds) - length + 1, 0)
    before = np.cumsum(counts) - counts
    return np.arange(counts.sum()) + np.repeat(bounds[:-1] - before, counts)


def anchors(values: np.ndarray, bounds: np.ndarray, search: Search) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the anchors at covered positions, counted from each text's start."""
    lengths = np.diff(bounds)
    places = np.add.outer(np.arange(0, lengths.max(initial=0), search.period), np.sort(search.cover)).ravel()
    counts = np.searchsorted(places, lengths - search.anchor, "right")
    before = np.cumsum(counts) - counts
    starts = places[np.arange(counts.sum()) - np.repeat(before, counts)] + np.repeat(bounds[:-1], counts)
    return starts, Prefix(values).spans(starts, starts + search.anchor)


def near(shared: np.ndarray, bounds: np.ndarray, search: Search) -> np.ndarray:
    """Which places a window can start at to hold an anchor that starts at any of ``shared``."""
    return covered(bounds[-1], np.maximum(shared - search.period + 1, 0), shared + 1)


@dataclass(frozen=True)
class Windows:
    """All windows of a block, and the runs they form: the first window, length and hash of each."""

    starts: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    lengths: np.ndarray
    runs: np.ndarray

    def within(self, runs: np.ndarray) -> np.ndarray:
        """Which windows belong to the chosen runs."""
        return np.repeat(runs, self.lengths)


def windows(values: np.ndarray, bounds: np.ndarray, search: Search) -> Windows:
    """A run ends with its text and before each window whose hash has a low part of 0."""
    prefix = Prefix(values)
    starts = fitting(bounds, search.window)
    hashes = prefix.windows(search.window)[starts]
    begins = hashes & np.uint64(MEAN_RUN - 1) == 0
    begins[:1] = True
    begins[1:] |= np.diff(starts) > 1
    first = np.flatnonzero(begins)
    lengths = np.diff(np.append(first, len(starts)))
    return Windows(starts, hashes, first, lengths,
                   prefix.spans(starts[first], starts[first + lengths - 1] + search.window))


def repeats_within(found: Windows, values: np.ndarray, bounds: np.ndarray, search: Search) -> np.ndarray:
    """Which windows a block itself holds more than once; where ``first_stays``, not the first of each."""
    starts, hashes = anchors(values, bounds, search)
    order = np.argsort(hashes)
    same = np.flatnonzero(hashes[order][1:] == hashes[order][:-1])
    some = np.flatnonzero(near(starts[unique(np.concatenate((order[same], order[same + 1])))], bounds, search)[found.starts])
    order = some[np.argsort(found.hashes[some], kind="stable")]
    same = found.hashes[order][1:] == found.hashes[order][:-1]
    repeated = np.zeros(len(found.starts), bool)
    repeated[order[1:]] = same
    if not search.first_stays:
        repeated[order[:-1]] |= same
    return repeated


def tell_runs(table: pa.Table) -> pa.Table:
    """Answer for every run: whether a block of smaller ids holds it too, and whether any other does."""
    table = table.sort_by("block")
    before, behind = blocks.holders(table)
    kinds = [(True, True, before), (False, True, behind & ~before), (False, False, ~before & ~behind)]
    told = [blocks.answer(table, chosen) for _, _, chosen in kinds]
    return pa.concat_tables(t.append_column("earlier", pa.array([earlier] * len(t), pa.bool_()))
                            .append_column("shared", pa.array([shared] * len(t), pa.bool_()))
                            for t, (earlier, shared, _) in zip(told, kinds, strict=True))


def without_repeats(documents: DataFrame, search: Search,
                    finish: Callable[[pa.Table, np.ndarray], pa.Table], schema: str) -> DataFrame:
    """Apply ``finish`` to each block of ``documents`` (from ``blocks.in_blocks``) and its repeated units."""
    buckets = blocks.bucket_count(documents.sparkSession)

    def ask_anchors(table: pa.Table) -> pa.Table:
        _, hashes = anchors(*search.units(table), search)
        return blocks.asked_short(blocks.block_of(table), unique(blocks.shortened(hashes, buckets)))

    def ask_runs(table: pa.Table, answers: pa.Table) -> pa.Table:
        values, bounds = search.units(table)
        starts, hashes = anchors(values, bounds, search)
        shared = starts[member(blocks.shortened(hashes, buckets), np.sort(blocks.flat(answers)))]
        found = windows(values, bounds, search)
        places = np.flatnonzero(near(shared, bounds, search)[found.starts])
        runs = unique(np.searchsorted(found.first, places, "right") - 1)
        return blocks.asked(blocks.block_of(table), unique(found.runs[runs]), buckets)

    def ask_windows(table: pa.Table, answers: pa.Table) -> pa.Table:
        found = windows(*search.units(table), search)
        own = answers.filter(pc.invert(answers["earlier"]))
        keys = unique(found.hashes[found.within(member(found.runs, np.sort(blocks.flat(own))))])
        settled = answers.filter(answers["earlier" if search.first_stays else "shared"])
        out = blocks.asked(blocks.block_of(table), keys, buckets)
        out = out.append_column("settled", pa.array([False] * len(out), pa.bool_()))
        return pa.concat_tables([out, pa.table({
            "bucket": pa.array(np.arange(len(settled)) % buckets, pa.int32()), "block": settled["block"],
            "keys": settled["keys"], "settled": pa.array([True] * len(settled), pa.bool_())}).cast(out.schema)])

    def tell_windows(table: pa.Table) -> pa.Table:
        known = blocks.in_earlier_blocks if search.first_stays else blocks.in_other_blocks
        answers = known(table.filter(pc.invert(table["settled"])))
        return pa.concat_tables([answers, table.filter(table["settled"]).select(answers.column_names).cast(answers.schema)])

    def finished(table: pa.Table, answers: pa.Table) -> pa.Table:
        table = blocks.ordered(table)
        values, bounds = search.units(table)
        found, elsewhere = windows(values, bounds, search), np.sort(blocks.flat(answers))
        repeated = member(found.hashes, elsewhere) | found.within(member(found.runs, elsewhere))
        starts = found.starts[repeated | repeats_within(found, values, bounds, search)]
        return finish(table, covered(len(values), starts, starts + search.window))

    grouped = documents.groupBy("block")
    shared = grouped.applyInArrow(ask_anchors, blocks.ASKED_SHORT).groupBy("bucket").applyInArrow(
        lambda table: blocks.in_other_blocks(blocks.lengthened(table)), blocks.ANSWERED)
    runs = grouped.cogroup(shared.groupBy("block")).applyInArrow(ask_runs, blocks.ASKED).groupBy("bucket").applyInArrow(
        tell_runs, f"{blocks.ANSWERED}, earlier boolean, shared boolean")
    answers = grouped.cogroup(runs.groupBy("block")).applyInArrow(ask_windows, f"{blocks.ASKED}, settled boolean").groupBy(
        "bucket").applyInArrow(tell_windows, blocks.ANSWERED)
    return grouped.cogroup(answers.groupBy("block")).applyInArrow(finished, schema)
