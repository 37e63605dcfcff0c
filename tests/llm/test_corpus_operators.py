"""Each operator against a plain version of what it promises. All texts are made up for the test."""

import gc
import hashlib
import math
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kinora.llm import (blocks, decontamination, fingerprints, language_id, language_model, near_dedup, quality, sentencepiece_codec,
                        sharding, substring_dedup, suffix_dedup)
from kinora.llm.folds import in_fold

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, block string, keys string"
SYLLABLES = {"en": ["th", "ing", "er", "wh", "ly"], "de": ["sch", "ung", "ein", "ß", "keit"], "fr": ["eau", "ç", "oi", "é", "eux"]}


def sha(data) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, shared passages, nulls, empty and odd texts; some columns clash with names used inside."""
    rng = random.Random(5)
    word = lambda lang: "".join(rng.choice(SYLLABLES[lang]) for _ in range(rng.randint(1, 4)))
    passages = [" ".join(word("en") for _ in range(90)) for _ in range(3)]
    texts = []
    for i in range(90):
        lang = rng.choice(list(SYLLABLES))
        texts.append((" ".join(word(lang) for _ in range(rng.randint(1, 400))), lang))
        if i % 6 == 0:
            texts[-1] = (f"{texts[-1][0]}\n{rng.choice(passages)} {word(lang)}", lang)
        if i % 7 == 0:
            texts.append(texts[rng.randrange(len(texts))])
        if i % 5 == 0:
            words = texts[rng.randrange(len(texts))][0].split(" ")
            words[rng.randrange(len(words))] = "edit"
            texts.append((" ".join(words), lang))
    texts += [(None, "en"), ("", None), ("", "en"), ("!!! 12", None), ("a b " * 300, "en"), ("x" * 5000, "de"), ("ÀÉ ▁ \t\x0b😀\n", "fr")]
    return [(7 * i, t, lang, f"src{i % 3}", len(t or ""), "r", "b", "k") for i, (t, lang) in enumerate(texts)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(autouse=True)
def small_blocks(monkeypatch):
    monkeypatch.setattr(blocks, "BLOCK_BITS", 6)  # about nine documents a block


def test_repeated_passages(documents, rows):
    seen, want = set(), {}
    for doc_id, text, *_ in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = [False] * len(words)
        for i in range(len(words) - 19):
            if (key := tuple(words[i:i + 20])) in seen:
                gone[i:i + 20] = [True] * 20
            seen.add(key)
        want[doc_id] = len(words), sum(gone), sha(" ".join(w for w, g in zip(words, gone, strict=True) if not g))
    got = {r[0]: tuple(r[1:]) for r in substring_dedup.repeated_passage_digests(documents).collect()}
    assert got == want and sum(n for _, n, _ in want.values()) > 1000


def test_repeated_strings(documents, rows):
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    seen = Counter(t[i:i + 400] for t in texts.values() for i in range(len(t) - 399))
    want = {}
    for doc_id, text in texts.items():
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if seen[text[i:i + 400]] > 1:
                gone[i:i + 400] = b"\1" * 400
        want[doc_id] = len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), sha(bytes(b for b, g in zip(text, gone, strict=True) if not g))
    assert {r[0]: tuple(r[1:]) for r in suffix_dedup.repeated_string_digests(documents).collect()} == want


def test_fingerprints(documents, rows):
    got = {r.doc_id: r for r in fingerprints.edit_fingerprints(documents).collect()}
    texts = [r[1] or "" for r in rows]
    for (doc_id, *_), text, after in zip(rows, texts, texts[1:] + texts[:1], strict=True):
        cut = len(text) // 4
        edited = text[:len(text) - cut] + after[:cut]
        agree = len(os.path.commonprefix([text, edited]))
        assert (got[doc_id].n_chars, got[doc_id].edited_sha256, got[doc_id].unedited_chars) == (len(text), sha(edited), agree)
        assert text != edited or got[doc_id].near_edited == 1
    assert len({(r[1] or "", got[r[0]].fingerprint) for r in rows}) == len(set(texts))


def linked_classes(rows):
    """The class of each document when every pair is compared."""
    words = {r[0]: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (r[1] or "").lower()) for r in rows}
    sets = {k: {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for k, w in words.items()}
    root = {k: k for k in sets}
    for a, text, *_ in rows:
        for b, other, *_ in rows:
            common = len(sets[a] & sets[b])
            if b < a and (text == other is not None or common and common >= 0.8 * len(sets[a] | sets[b])):
                old, new = max(root[a], root[b]), min(root[a], root[b])
                root = {k: new if v == old else v for k, v in root.items()}
    return root


def test_near_copies(documents, rows):
    assert dict(map(tuple, near_dedup.near_copies(documents).collect())) == linked_classes(rows)


@pytest.mark.parametrize("part", [near_dedup.PART, 1 << 16])
def test_near_copies_among_pages_of_one_template(spark, monkeypatch, part):
    """Pages that are too far from each other to be linked, but for some pairs."""
    monkeypatch.setattr(near_dedup, "PART", part)
    template, pages = [f"t{i}" for i in range(170)], []
    for i in range(60):
        own = [f"p{i}x{j}" for j in range(30)]
        edited = own[:10 if i % 2 else 0]
        edited += [f"q{i}x{j}" for j in range(30 - len(edited))]
        pages += [(2 * i, " ".join(template + own)), (2 * i + 1, " ".join(template + edited))]
    want = linked_classes(pages)
    assert len(set(want.values())) == 90
    assert dict(map(tuple, near_dedup.near_copies(spark.createDataFrame(pages, "doc_id long, text string")).collect())) == want


def test_sentencepiece_ids_and_round_trip(documents, rows):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    for r in sentencepiece_codec.encode_documents(documents, sentencepiece_codec.load_vocabulary(path)).collect():
        assert r.decoded == (r.text or "") and r.n_ids == len(r.ids)
        if "▁" not in (r.text or ""):
            assert r.ids == library.encode(r.text or "")


def test_words_with_a_common_beginning_share_its_paths(monkeypatch):
    """The words are made up for the test."""
    pieces = ["th", "ing", "in", "the", "er", "ther", "ng", "hi", "thing", "e", "t", "h", "i", "n", "g", "r"]
    paths, steps = sentencepiece_codec.Paths({piece: -float(i) for i, piece in enumerate(pieces)}), []
    extend = paths.extend
    monkeypatch.setattr(paths, "extend", lambda characters, *rest: steps.append(len(characters)) or extend(characters, *rest))
    rng = random.Random(3)
    words = {"thingother" * 2 + "".join(rng.choices("thingerß", k=rng.randint(0, 6))) for _ in range(200)}
    got = dict(paths.splits(words))
    assert sum(steps) < sum(map(len, words)) / 3
    assert got == {word: sentencepiece_codec.merged(word, paths.fits.scores) for word in words} == {word: list(paths.pieces(word)) for word in words}


def test_a_worker_keeps_one_encoder_of_a_vocabulary(spark, documents):
    def encoders(batches):
        for _ in batches:
            kinds = [type(x) for x in gc.get_objects()]
            yield pa.RecordBatch.from_pydict({"n": [sum((k.__module__, k.__name__) == (sentencepiece_codec.__name__, "Encoder") for k in kinds)]})

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    for _ in range(3):
        sentencepiece_codec.encode_documents(documents.repartition(8), sentencepiece_codec.load_vocabulary(path)).collect()
    assert {r.n for r in spark.range(800).repartition(8).mapInArrow(encoders, "n long").collect()} <= {0, 1}


def test_contamination(spark, documents, rows):
    items = [("i2", " ".join(rows[0][1].split(" ")[3:30])), ("i10", "Edit"), ("i3", None), ("i4", "..."), (None, "a"), ("i2", "a b")]
    got = {r.doc_id: r for r in decontamination.mark_contamination(documents, spark.createDataFrame(items, "item_id string, text string")).collect()}
    find = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+").findall
    windows = {(name, tuple(w[i:i + 13])) for name, text in items if name and (w := find((text or "").lower())) for i in range(max(1, len(w) - 12))}
    for doc_id, text, *_ in rows:
        words, hit, found = find(re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), set(), set()
        for name, window in windows:
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit.update(range(i, i + len(window)))
                    found.add(name)
        assert (got[doc_id].n_words, got[doc_id].n_hit, got[doc_id]["items"]) == (len(words), len(hit), sorted(found))
        assert got[doc_id].contaminated == (len(hit) > 0 and 20 * len(hit) >= len(words))


def test_items_that_share_an_instruction(spark):
    """The instruction is looked for once, however many items begin with it."""
    instruction = " ".join(f"i{n}" for n in range(20))
    items = spark.createDataFrame([(f"q{i}", f"{instruction} question {i}") for i in range(2000)], "item_id string, text string")
    texts = spark.createDataFrame([(0, f"some words {instruction}"), (1, f"{instruction} question 7"), (2, "question 7")], "doc_id long, text string")
    got = {r.doc_id: r for r in decontamination.mark_contamination(texts, items).collect()}
    assert [(got[i].n_hit, len(got[i]["items"])) for i in range(3)] == [(20, 2000), (22, 2000), (0, 0)]


def test_repeats_among_rows_without_an_id(spark):
    text = " ".join(f"w{i}" for i in range(100))
    rows = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text + " end"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_removed for r in substring_dedup.repeated_passage_digests(rows).collect()) == [0, 0, 100, 100, 100]
    assert sorted(r.n_removed for r in suffix_dedup.repeated_string_digests(rows).collect()) == [0, 0, 0, 0, 0]
    assert {r.n_removed for r in suffix_dedup.repeated_string_digests(rows.withColumn("text", F.repeat("text", 3))).collect()} > {0}


def test_hilbert_curve_moves_one_cell_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    index = sharding.hilbert_index(cells, 3)
    assert sorted(index) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(index)], axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even(documents, rows):
    got = sharding.shard_documents(documents, ["lang", "source", "n_chars"], shards=7).collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(7)}
    assert all(v == list(range(len(v))) for v in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    texts = {r[0]: (r[1] or "").encode() for r in rows}
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {k: (len(t) + 8, zlib.crc32(t)) for k, t in texts.items()}


def test_language_model(documents, rows):
    tokens = {r[0]: [w.lower() for w in re.findall(r"[^\x20\x09-\x0D]+", (r[1] or "").replace("ÀÉ", "àé"))] + [None] for r in rows[:-1]}
    held = lambda i: zlib.crc32(str(i).encode()) % 5 == 1
    counts = Counter(w for i, t in tokens.items() if not held(i) for w in t)
    total, distinct = sum(counts.values()), len(counts)
    some = documents.where(F.col("doc_id") < rows[-1][0])
    scored = language_model.score_documents(some, in_fold(5, 1), filter_bytes=1 << 20).collect()
    for r in scored:
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (distinct + 1))) for w in tokens[r.doc_id])
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held(r.doc_id), len(tokens[r.doc_id]), total)
        assert r.n_known == sum(w in counts for w in tokens[r.doc_id]) and math.isclose(r.base_score, base, rel_tol=1e-9)
    assert sum(r.score for r in scored if not r.held_out) > sum(r.base_score for r in scored if not r.held_out)


def test_scores_keep_pairs_that_the_filter_has_no_room_for(documents):
    large, small = ({r.doc_id: r.score for r in language_model.score_documents(documents, in_fold(5, 1), size).collect()} for size in (1 << 22, 1))
    assert large.keys() == small.keys() and all(math.isclose(large[k], small[k], rel_tol=0.01) for k in large)


def test_count_filter():
    rng = np.random.default_rng(0)
    keys, counts = language_model.mix(np.arange(1, 4001, dtype=np.uint64)), rng.geometric(0.05, 2000)
    held = language_model.Filter(np.zeros((1, 1 << 15), np.uint8))
    held.add(0, keys[:2000], np.searchsorted(language_model.LEVELS, counts, "right"))
    got = held.counts(keys)
    assert np.median(np.abs(got[:2000] / counts - 1)) < 0.1 and (got[2000:] > 0).mean() < 0.05


def test_quality_on_held_out_documents(spark, documents, rows):
    bad = documents.select((F.col("doc_id") + 1).alias("doc_id"), F.regexp_replace("text", " ", "%%% ").alias("text")).where("length(text) > 100")
    both = documents.select("doc_id", "text").union(bad)
    labels = both.select("doc_id", (F.col("doc_id") % 7 == 0).cast("int").alias("quality"))
    got = quality.score_quality(both, labels, in_fold(5, 0), rounds=5).where("held_out").join(both, "doc_id").where("length(text) > 100").collect()
    assert np.mean([r.predicted == (r.doc_id % 7 == 0) for r in got]) > 0.9
    assert all(0 <= r.score <= 1 for r in got)


def test_languages_of_held_out_documents(documents):
    got = language_id.identify_languages(documents, documents.where(~in_fold(3, 1))).collect()
    assert all((r.lang_pred == "und") == (not re.search(r"[^\W\d_]", r.text or "")) for r in got)
    long = [r for r in got if len(r.text or "") > 200 and "edit" not in r.text and zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert np.mean([r.lang == r.lang_pred for r in long]) > 0.8


def test_empty_tables(spark, documents):
    empty, labels = documents.limit(0), spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id string, text string")
    for out in (substring_dedup.repeated_passage_digests(empty), suffix_dedup.repeated_string_digests(empty), near_dedup.near_copies(empty),
                fingerprints.edit_fingerprints(empty), decontamination.mark_contamination(empty, items), sharding.shard_documents(empty, ["lang"]),
                language_model.score_documents(empty, in_fold(5, 1), 1 << 16), quality.score_quality(empty, labels, in_fold(5, 0)),
                language_id.identify_languages(empty, empty)):
        assert out.count() == 0
