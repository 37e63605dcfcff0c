import numpy as np
import pytest
from pyspark.sql import functions as F

from table_checks import assert_same_rows, sf_dir
from kinora.functions.text import ngrams, word_tokens
from kinora.operators import features as X
from kinora.plans import tag_model_jobs as TM
from kinora.plans.reference_sql import reference_sql


def _tokens(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r.x for r in df.select(word_tokens("t").alias("x")).collect()]


def test_word_tokens_cases(spark):
    got = _tokens(spark, ["Sci-Fi a I x2", "Misérables, Les", "Привет МИР", "don't", ""])
    assert got == [["sci", "fi", "x2"], ["misérables", "les"], ["привет", "мир"], ["don"], []]


def test_ngrams_edges(spark):
    df = spark.createDataFrame([([],), (["a"],), (["a", "b", "c"],)], "t array<string>")
    got = [r.x for r in df.select(ngrams("t").alias("x")).collect()]
    assert got == [[], ["a"], ["a", "b", "c", "a b", "b c"]]


@pytest.fixture()
def hand_docs(spark):
    rows = [("dark comedy", 1), ("Dark, dark", 1), ('"artsy"', 1)]
    df = spark.createDataFrame(rows, "key string, mult bigint")
    return df.select("key", X.text_terms("key").alias("terms"), "mult")


def test_idf_and_tfidf_hand_case(hand_docs):
    vocab = X.fit_vocabulary(hand_docs)
    idf = {r.term: r.idf for r in X.fit_idf(hand_docs, vocab).collect()}
    assert idf["dark"] == pytest.approx(1.287682, abs=1e-6)
    for t in ["artsy", "comedy", "dark comedy", "dark dark"]:
        assert idf[t] == pytest.approx(1.693147, abs=1e-6)
    vi = X.fit_idf(hand_docs, vocab)
    idx = {r.term: r.idx for r in vi.collect()}
    vecs = {r.key: r.features for r in X.tfidf_vectors(hand_docs, vi).collect()}
    v = vecs["dark comedy"]
    assert v[idx["dark"]] == pytest.approx(0.473630, abs=1e-6)
    assert v[idx["comedy"]] == pytest.approx(0.622766, abs=1e-6)
    v = vecs["Dark, dark"]
    assert v[idx["dark"]] == pytest.approx(0.835592, abs=1e-6)
    assert v[idx["dark dark"]] == pytest.approx(0.549351, abs=1e-6)


def test_vocabulary_cut_breaks_ties_by_term(hand_docs):
    got = {r.term for r in X.fit_vocabulary(hand_docs, max_features=2).collect()}
    assert got == {"dark", "artsy"}


def _closed_form(spark, t):
    vocab = t.idf.orderBy("idx").collect()
    pos = {r.term: r.idx for r in vocab}
    idf = np.array([r.idf for r in vocab])
    rows = t.train.select("tag", "rating", "mult", X.text_terms("tag").alias("terms")).collect()
    X_ = np.zeros((len(rows), len(vocab)))
    y = np.zeros(len(rows))
    w = np.zeros(len(rows))
    for i, r in enumerate(rows):
        for term in r.terms:
            if term in pos:
                X_[i, pos[term]] += 1
        X_[i] *= idf
        nrm = np.linalg.norm(X_[i])
        if nrm > 0:
            X_[i] /= nrm
        y[i], w[i] = r.rating, r.mult
    sw = w.sum()
    xm = (w[:, None] * X_).sum(0) / sw
    ym = (w * y).sum() / sw
    Xc, yc = X_ - xm, y - ym
    A = (Xc * w[:, None]).T @ Xc / sw + 1e-4 * np.eye(len(vocab))
    coef = np.linalg.solve(A, (Xc * w[:, None]).T @ yc / sw)
    return coef, ym - xm @ coef


def test_fit_matches_closed_form_ridge(spark, tmp_dir):
    t = TM.TagTraining(spark, sf_dir("0.01"), tmp_dir)
    model = t.fit()
    coef, intercept = _closed_form(spark, t)
    got = {r.idx: r.weight for r in model.weights.collect()}
    assert max(abs(got[i] - coef[i]) for i in range(len(coef))) < 1e-6
    assert abs(model.meta.first().intercept - intercept) < 1e-6
    err = t.holdout_errors(model).first()
    assert err.holdout_rmse < err.baseline_rmse


def test_vocabulary_and_idf_match_sql(spark):
    root = sf_dir("0.01")
    assert_same_rows(TM.tag_vocabulary(spark, root), reference_sql("tag_vocabulary"), root, ["ratings", "tags"])
    assert_same_rows(TM.tag_idf(spark, root), reference_sql("tag_idf"), root, ["ratings", "tags"])


@pytest.mark.parametrize("name", ["training_pairs", "holdout_split", "tag_word_tokens", "tag_ngrams"])
def test_matches_reference_sql(spark, name):
    root = sf_dir("0.01")
    assert_same_rows(getattr(TM, name)(spark, root), reference_sql(name), root, ["ratings", "tags"])


def test_split_is_disjoint_and_complete(spark):
    root = sf_dir("0.01")
    df = TM.holdout_split(spark, root)
    n = df.count()
    share = df.where("is_test").count() / n
    assert n == TM.training_pairs(spark, root).count()
    assert 0.15 < share < 0.25


def test_round_trip_predicts_the_same(spark, tmp_dir):
    df = TM.tag_model_round_trip(spark, sf_dir("0.001"), out_dir=tmp_dir)
    rows = df.collect()
    assert len(rows) == spark.read.parquet(f"{sf_dir('0.001')}/tags.parquet").select("tag").distinct().count()
    for r in rows:
        assert r.before == r.after
        assert (r.tag is None) == (r.before is None)


def test_batch_predict_equals_native_scoring(spark, tmp_dir):
    root = sf_dir("0.001")
    TM.train_tag_model(spark, root, out_dir=tmp_dir)
    native = TM.predict_tag_ratings(spark, root, model_dir=f"{tmp_dir}/model")
    batch = TM.batch_predict_tags(spark, root, model_dir=f"{tmp_dir}/model")
    key = ["userId", "movieId", "tag", "rating"]
    a = sorted(((tuple(r[k] for k in key), r.predictedRating) for r in native.collect()), key=repr)
    b = sorted(((tuple(r[k] for k in key), r.predictedRating) for r in batch.collect()), key=repr)
    assert len(a) == len(b)
    for (ka, pa), (kb, pb) in zip(a, b):
        assert ka == kb
        assert (pa is None and pb is None) or abs(pa - pb) < 1e-9


def test_preview_is_first_rows_in_order(spark, tmp_dir):
    root = sf_dir("0.001")
    TM.train_tag_model(spark, root, out_dir=tmp_dir)
    prev = TM.prediction_preview(spark, root, model_dir=f"{tmp_dir}/model").collect()
    assert len(prev) == 50
    keys = [(r.userId, r.movieId, r.tag is not None, r.tag or "") for r in prev]
    assert keys == sorted(keys)


def test_document_model_closed_form_and_holdout(spark, tmp_dir):
    root = sf_dir("0.01")
    coef_rows = TM.train_document_quality_model(spark, root, out_dir=tmp_dir).collect()
    rows = spark.read.parquet(f"{tmp_dir}/rows").where(~F.col("is_test")).select(
        "label", X.text_terms("text").alias("terms")).collect()
    vocab = sorted(coef_rows, key=lambda r: r.idx)
    pos = {r.term: r.idx for r in vocab}
    idf = np.array([r.idf for r in vocab])
    X_ = np.zeros((len(rows), len(vocab)))
    y = np.array([r.label for r in rows])
    for i, r in enumerate(rows):
        for term in r.terms:
            if term in pos:
                X_[i, pos[term]] += 1
        X_[i] *= idf
        nrm = np.linalg.norm(X_[i])
        if nrm > 0:
            X_[i] /= nrm
    Xc, yc = X_ - X_.mean(0), y - y.mean()
    coef = np.linalg.solve(Xc.T @ Xc / len(y) + 1e-4 * np.eye(len(vocab)), Xc.T @ yc / len(y))
    assert max(abs(r.weight - coef[r.idx]) for r in vocab) < 1e-6
    err = spark.read.parquet(f"{tmp_dir}/holdout").first()
    assert err.holdout_rmse < err.baseline_rmse


def _sequential_sgd(rows, n_features, epochs, seed, alpha=1e-4, eta0=0.01, power_t=0.25, decay=0.01):
    """Plain per-row updates, written out directly, for one partition and one batch."""
    w = np.zeros(n_features)
    b, t = 0.0, 1.0
    for epoch in range(epochs):
        order = np.random.default_rng([seed, epoch, 0, 0]).permutation(len(rows))
        for i in order:
            idx, val, y, sw = rows[i]
            p = sum(w[j] * v for j, v in zip(idx, val)) + b
            eta = eta0 / t ** power_t
            g = (p - y) * sw
            w *= 1.0 - eta * alpha
            for j, v in zip(idx, val):
                w[j] -= eta * g * v
            b -= eta * g * decay
            t += 1.0
    return w, b


def test_sgd_tag_model_converges_and_beats_mean(spark, tmp_dir):
    import json
    TM.sgd_tag_regression(spark, sf_dir("0.01"), out_dir=tmp_dir)
    params = json.loads(spark.read.parquet(f"{tmp_dir}/model/meta").first().params)
    assert params["converged"] and params["epochs"] < 1000
    err = spark.read.parquet(f"{tmp_dir}/holdout").first()
    assert err.holdout_rmse < err.baseline_rmse


def test_feature_importance_is_top_weights(spark, tmp_dir):
    root = sf_dir("0.001")
    TM.train_tag_model(spark, root, out_dir=tmp_dir)
    top = TM.tag_model_feature_importance(spark, root, model_dir=f"{tmp_dir}/model", n=10).collect()
    weights = sorted((abs(r.weight) for r in spark.read.parquet(f"{tmp_dir}/model/weights").collect()), reverse=True)
    assert [round(r.abs_weight, 12) for r in top] == [round(w, 12) for w in weights[:10]]
