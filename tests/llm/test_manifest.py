"""The tree against one built by hand. All texts are made up for the test."""

import zlib
from hashlib import sha256

import pytest

from kinora.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, first string, tree string"


def h(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def leaf(doc_id, text, lang, source, n_chars, *_):
    return h(*("-" if x is None else f"{len(str(x).encode())}:{x}" for x in (doc_id, source, lang, n_chars, text)))


def grown(digests):
    """The root over some digests, and the siblings to the left and right of each of them, level by level."""
    paths, under = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        runs = [range(i, min(i + 3, len(digests))) for i in range(0, len(digests), 3)]
        for run in runs:
            for i in run:
                for leaf_number in under[i]:
                    paths[leaf_number].append(("".join(digests[j] for j in run if j < i), "".join(digests[j] for j in run if j > i)))
        digests, under = [h(*(digests[i] for i in run)) for run in runs], [sum((under[i] for i in run), []) for run in runs]
    return digests[0], paths


def expected(rows):
    sources = sorted({r[3] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees, out = [], []
    for source in sources:
        own = sorted((r for r in rows if r[3] == source), key=lambda r: (r[0] is not None, r[0] or 0, leaf(*r)))
        trees.append((own, *grown([leaf(*r) for r in own])))
    root, above = grown([t[1] for t in trees])
    for (own, subroot, paths), rest in zip(trees, above, strict=True):
        for r, path in zip(own, paths, strict=True):
            even = r[0] is not None and zlib.crc32(str(r[0]).encode()) % 2 == 0
            node = leaf(r[0], r[1].replace("\n", "") if even and r[1] else r[1], *r[2:])
            for left, right in path + rest:
                node = h(left, node, right)
            out.append((r[0], leaf(*r), subroot, root, h(*(a + b for a, b in path + rest)), node, node == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("count", [1, 3, 4, 100])
def test_digests_and_proofs(spark, count):
    """One source holds most rows; some ids are null or repeated, some rows equal."""
    rows = [(i, f"text {i}\nline" if i % 3 else "plain", "en", "hot" if i % 4 else f"s{i % 7}", i, "r", "f", "t") for i in range(count)]
    if count > 10:
        rows += [(5, "again\n", None, "hot", 1, "r", "f", "t"), rows[6], rows[6], (None, None, None, None, None, None, None, None),
                 (None, "", "en", "", 0, "r", "f", "t"), (-3, "é\n" * 5000, "fr", "ähnlich", 9, "r", "f", "t"), (None, "x\n", "en", "hot", 0, "r", "f", "t")]
    got = manifest.tamper_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_other_columns_stay_and_an_empty_table_is_empty(spark):
    rows = spark.createDataFrame([(1, "a", "b", "c"), (2, "a", "b", "c")], "doc_id long, source string, tree string, path string")
    rows = rows.withColumn("leaf", manifest.row_digest("doc_id"))
    out = manifest.prove_rows(rows, "source", "doc_id")
    assert out.columns == ["doc_id", "source", "tree", "leaf", "subroot", "root", "path"] and out.where("tree = 'b'").count() == 2
    assert manifest.tamper_report(spark.createDataFrame([], SCHEMA)).count() == 0
