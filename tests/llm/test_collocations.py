"""Phrases against a plain count of all of them. All texts are made up for the test."""

import glob
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from kinora.llm import collocations

SCHEMA = "doc_id long, text string, lang string, phrase string, block string, n string"


def expected(rows, most, least):
    counts, sizes = {}, Counter()
    for _, text, lang, *_ in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.setdefault(lang, Counter()).update(tuple(words[i:i + k]) for k in (1, 2, 3) for i in range(len(words) - k + 1))
    out = set()
    for lang, f in counts.items():
        found = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        best = []
        for p, a in found.items():
            score, k = min((1_000_000 * a * a // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            if not any(len(q) > len(p) and p in (q[:2], q[1:]) and 2 * b >= a for q, b in found.items()):
                best.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(best)[:most], 1):
            out.add((lang, rank, phrase.decode(), -a, l, r, sizes[lang], -score))
    return out


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    names = ["New York City", "new york", "Éa ßo", "ab\xa0c d", "x y z", "to be or not"]
    words = [f"w{i}" for i in range(40)] + ["the"] * 20 + ["a\x0bb", "ÀB", "(it"]
    rows = [(i, " ".join(rng.choice(names) if rng.random() < 0.3 else rng.choice(words) + rng.choice(["", "", ",", ".\n", "\t", "  "])
                         for _ in range(rng.randint(0, 150))), rng.choice(["en", "en", "de", None, "und"]), "p", "b", "n") for i in range(150)]
    return rows + [(None, None, None, None, None, None), (7, "", "fr", "", "", ""), (8, "the the the " * 4000, "en", "", "", ""), rows[3], rows[3]]


@pytest.mark.parametrize("most, block", [(2000, 1 << 23), (15, 2000)])
def test_phrases_of_each_language(spark, rows, most, block):
    found = collocations.frequent_phrases(spark.createDataFrame(rows, SCHEMA).repartition(4), 10, block)
    got = collocations.best_phrases(*found, most).collect()
    want = expected(rows, most, 10)
    assert len(want) > 2 * min(most, 30) and len(got) == len(want) and set(map(tuple, got)) == want


def test_scores_beyond_64_bits(spark):
    """Counts of a corpus of some trillion words."""
    a, l, r = 3_000_000_019, 5_000_000_000_017, 4_000_000_000_021
    phrases = spark.createDataFrame([("en", "a b", 2, a, l, r, None, None)], "lang string, phrase string, length int, a long, l long, r long, l2 long, r2 long")
    sizes = spark.createDataFrame([("en", 10**13)], "lang string, n long")
    assert collocations.best_phrases(phrases, sizes, 1).first()["score"] == 1_000_000 * a * a // (l * r)


def test_no_documents(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0


def test_each_block_is_stored_in_a_row_group_of_its_own(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(collocations, "work_dir", lambda *_: tmp_dir)
    rows = [(i, "red fox runs home " * 20, "en", None, None, None) for i in range(12)]
    collocations.frequent_phrases(spark.createDataFrame(rows, SCHEMA).coalesce(1), 2, block_bytes=400)
    stored = [pq.ParquetFile(path).metadata for path in glob.glob(f"{tmp_dir}/words/*.parquet")]
    assert sum(file.num_rows for file in stored) == sum(file.num_row_groups for file in stored) > 1
