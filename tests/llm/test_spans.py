"""Helpers over hashes and long texts. The texts are made up for the test."""

import numpy as np

from kinora.llm import repeats, spans


def test_long_arrays_are_worked_through_in_parts():
    values = np.random.default_rng(0).integers(0, 2**64, 3 * spans.PART + 5, np.uint64)
    assert (spans.mix(values) == np.concatenate([spans.mix(values[i:i + 999]) for i in range(0, len(values), 999)])).all()
    assert len(spans.mix(values[:0])) == len(spans.unique(values[:0])) == 0


def test_unique_values_of_hashes_without_a_hash_table():
    values = np.random.default_rng(0).integers(0, 2**64, 400_000, np.uint64)
    values = np.concatenate((values, values[::3]))
    assert (spans.unique(values) == sorted(set(values.tolist()))).all()


def test_membership_searches_for_few_of_the_hashes_that_are_missing(monkeypatch):
    values = np.random.default_rng(0).integers(0, 2**64, 100_000, np.uint64)
    ordered = np.sort(np.concatenate((values[::50], values[::70] ^ np.uint64(1 << 63))))  # the latter differ in the highest bit alone
    sought, search = [], np.searchsorted
    monkeypatch.setattr(np, "searchsorted", lambda a, v, *rest, **more: sought.append(len(v)) or search(a, v, *rest, **more))
    found = spans.member(values, ordered)
    assert set(np.flatnonzero(found).tolist()) == set(range(0, 100_000, 50)) and sum(sought) < 20_000
    assert not spans.member(values, ordered[:0]).any()


def test_anchors_start_at_covered_places_of_each_text():
    search = repeats.Search(None, 20, 13, (9, 0, 3, 1), first_stays=True)
    lengths = [0, 7, 8, 9, 40, 0, 100]
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    starts, hashes = repeats.anchors(np.arange(bounds[-1]).astype(np.uint64), bounds, search)
    assert starts.tolist() == [a + i for a, n in zip(bounds, lengths) for i in range(n - 7) if i % 13 in search.cover]
    assert len(set(hashes.tolist())) == len(starts)
    assert repeats.fitting(bounds, 8).tolist() == [a + i for a, n in zip(bounds, lengths) for i in range(n - 7)]


def test_word_hashes_do_not_depend_on_parts():
    text = ("one two three " * 40 + "x" * 50 + " one").encode()
    data, bounds = np.frombuffer(text, np.uint8), np.array([0, len(text)])
    starts, ends, _ = spans.word_spans(data, bounds, ~spans.SEPARATORS)
    whole = spans.word_hashes(data, starts, ends)
    assert len(np.unique(whole)) == 4 and whole[0] == whole[-1]
    for part in (1, 7, 16, len(text)):
        assert (spans.word_hashes(data, starts, ends, part) == whole).all()
    nothing = np.zeros(2, np.int64)
    assert len(set(spans.word_hashes(data[:0], nothing, nothing).tolist())) == 1
