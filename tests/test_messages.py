"""Spam jobs: TF-IDF and naive Bayes against DuckDB; splits and models by their laws."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.operators import text as X
from plover.plans import messages
from tests.oracle import assert_same

CASES = [
    (messages.tfidf_vectors, messages.TFIDF_VECTORS_SQL),
    (messages.nb_class_probabilities, messages.NB_CLASS_PROBABILITIES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_tfidf_worked_example(spark):
    docs = spark.createDataFrame([(1, "alpha beta"), (2, "beta x"), (3, "Beta gamma")], "id long, text string")
    counts = X.term_counts(docs, "id", "text")
    vocab = {r.term: r.idf for r in X.fit_idf(counts, "id", 3).collect()}
    assert vocab["alpha"] == pytest.approx(1 + math.log(2))
    assert vocab["beta"] == pytest.approx(1.0)
    assert "x" not in vocab


def test_tokens_unicode_and_bigrams(spark):
    df = spark.createDataFrame([("Été à l'école, FREE free_2 a",)], "t string")
    toks = df.select(X.tokens("t").alias("k")).collect()[0].k
    assert toks == ["été", "école", "free", "free_2"]
    toks = df.select(X.tokens("t", stop_words=["free"], bigrams=True).alias("k")).collect()[0].k
    assert toks == ["été", "école", "free_2", "été école", "école free_2"]


def test_pipeline_weights_equal_long_form(spark, odd):
    msgs = spark.read.parquet(os.path.join(odd, "messages.parquet"))
    model = X.fit_tfidf_model(msgs, "text", min_df=3)
    vocab = X.vocabulary(model)
    vec = model.transform(msgs).select("msg_id", "features").collect()
    got = {}
    for r in vec:
        for i, v in zip(r.features.indices, r.features.values):
            got[(r.msg_id, vocab[i])] = v
    want = {(r.msg_id, r.term): r.weight for r in messages.tfidf_vectors(spark, odd).collect()}
    assert set(got) == set(want)
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)


def test_logistic_reaches_l2_optimum(spark, odd):
    msgs = messages.labelled_messages(spark, odd).withColumn("y", (F.col("label") == "spam").cast("double"))
    feats = X.fit_tfidf_model(msgs, "text", min_df=3)
    data = feats.transform(msgs).select("features", "y")
    rows = data.collect()
    model = messages._logistic(len(rows), 2000).fit(data)
    dim = len(X.vocabulary(feats))
    xs = np.zeros((len(rows), dim))
    for n, r in enumerate(rows):
        xs[n, r.features.indices] = r.features.values
    y = np.array([r.y for r in rows])
    w, b = model.coefficients.toArray(), model.intercept
    p = 1 / (1 + np.exp(-(xs @ w + b)))
    grad_w = xs.T @ (p - y) + w
    grad_b = (p - y).sum()
    assert np.abs(grad_w).max() < 1e-3 and abs(grad_b) < 1e-3


def test_top_term_weights_shape(spark, odd):
    rows = messages.top_term_weights(spark, odd).collect()
    sides = {s: [r for r in rows if r.side == s] for s in ("spam", "ham")}
    assert [r.rank for r in sides["spam"]] == list(range(1, 21))
    assert min(r.weight for r in sides["spam"]) >= max(r.weight for r in sides["ham"])


def test_spam_classifier_quality(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    board = {r.model: r for r in messages.spam_text_classifier(spark, root, str(tmp_path / "spam")).collect()}
    assert set(board) == {"logistic", "naive_bayes"}
    assert board["logistic"].f1 >= 0.9
    assert sum(r.best for r in board.values()) == 1
    model = messages.load_spam_model(str(tmp_path / "spam" / "best_model"))
    scored = messages.score_messages(model, spark.read.parquet(os.path.join(root, "messages.parquet"))).limit(5)
    for r in scored.collect():
        assert sum(r.probabilities.values()) == pytest.approx(1.0)
        assert r.predicted == max(r.probabilities, key=lambda c: (r.probabilities[c], c == "ham"))


def test_spam_naive_bayes_quality(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    board = {r.model: r for r in messages.spam_text_classifier(spark, root, str(tmp_path / "nb")).collect()}
    assert board["naive_bayes"].f1 >= 0.82
