"""Each stage of the corpus pipeline, alone and in a row. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def text(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "on", "el", "sh"]) for _ in range(rng.randint(1, 4))) for _ in range(words))


@pytest.fixture()
def root(spark, tmp_dir):
    passage = text(1000, 60)
    texts = [text(i) for i in range(20)]
    texts += [texts[3], texts[4] + " end", text(30, 500) + " " + passage, text(31, 500) + " " + passage, text(2000, 40) + " und", None, "", "12 + 3"]
    rows = [(i, t, "en" if i % 2 else "de", "s", len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_dir}/documents.parquet")
    spark.createDataFrame([("q1", text(2000, 40))], "item_id string, text string").write.parquet(f"{tmp_dir}/benchmark.parquet")
    return tmp_dir


def kept(spark, root, name, docs=None):
    docs = spark.read.parquet(f"{root}/documents.parquet") if docs is None else docs
    out = dict(corpus_pipeline.STAGES)[name](spark, docs, root)
    assert out.columns[:5] == docs.columns and (name == "sentencepiece" or out.schema == docs.schema)
    return {r["doc_id"]: r for r in out.collect()}


def test_stages(spark, root):
    assert set(kept(spark, root, "language_id")) == set(range(25))
    assert set(range(28)) - set(kept(spark, root, "near_dedup")) == {20, 21}
    cut = kept(spark, root, "substring_dedup")
    assert 20 not in cut and cut[22].n_chars - cut[23].n_chars > 100 and cut[25].text is None and cut[23].n_chars == len(cut[23].text)
    assert set(range(28)) - set(kept(spark, root, "decontamination")) == {24}
    assert all(len(r["ids"]) == r["n_ids"] for r in kept(spark, root, "sentencepiece").values())


def test_languages_are_filled_in(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    some = kept(spark, root, "language_id", docs.selectExpr("doc_id", "text", "if(doc_id < 12, lang, null) lang", "source", "n_chars"))
    assert len(some) == 25 and {r.lang for r in some.values()} == {"de", "en"}
    none = kept(spark, root, "language_id", docs.selectExpr("doc_id", "text", "cast(null as string) lang", "source", "n_chars"))
    assert set(none) == set(range(25)) and {r.lang for r in none.values()} == {None}


def test_all_stages(spark, root):
    assert {r.doc_id for r in corpus_pipeline.run(spark, root).collect()} == set(range(20)) | {22, 23}
    assert corpus_pipeline.encode(spark, spark.createDataFrame([], SCHEMA), root).count() == 0
