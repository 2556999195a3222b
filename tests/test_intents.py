"""Intent matching against DuckDB; the linear head by its laws and accuracy."""

from __future__ import annotations

import os

import numpy as np
import pytest

from plover.operators import embeddings as E
from plover.plans import intents
from tests.oracle import assert_same

CASES = [
    (intents.intent_centroids, intents.INTENT_CENTROIDS_SQL),
    (intents.intent_ranking, intents.INTENT_RANKING_SQL),
    (intents.embedding_confusion_matrix, intents.EMBEDDING_CONFUSION_MATRIX_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_zero_vector_and_ties(spark):
    df = spark.createDataFrame([(1, [0.0, 0.0], 1), (2, [1.0, 0.0], 2), (3, [0.0, 1.0], 3), (4, [1.0, 1.0], None)],
                               "vec_id long, embedding array<float>, label int")
    cents = E.intent_centroids(df)
    got = {r.label: r.centroid for r in cents.collect()}
    assert got[1] == [0.0, 0.0] and got[2] == pytest.approx([1.0, 0.0])
    ranks = E.rank_intents(df, cents, 3).where("vec_id = 4").orderBy("rank").collect()
    assert [r.label for r in ranks] == [2, 3, 1]
    assert sum(r.prob for r in ranks) == pytest.approx(1.0)


def test_linear_head_accuracy(spark, data_root, tmp_path):
    root = os.path.join(data_root, "sf0.01")
    out = str(tmp_path / "head")
    preds = intents.linear_head(spark, root, out_dir=out).toPandas()
    acc = (preds.actual == preds.predicted).mean()
    split = spark.read.parquet(os.path.join(out, "split")).toPandas()
    train = split[split.split == "train"]
    feats = np.stack(train.features.apply(lambda v: v.toArray()))
    feats /= np.maximum(np.linalg.norm(feats, axis=1, keepdims=True), 1e-12)
    labels = sorted(train.label.unique())
    cents = np.stack([feats[train.label.to_numpy() == l].mean(0) for l in labels])
    cents /= np.maximum(np.linalg.norm(cents, axis=1, keepdims=True), 1e-12)
    test = split[split.split == "test"]
    tf = np.stack(test.features.apply(lambda v: v.toArray()))
    nearest = np.array(labels)[np.argmax(tf @ cents.T, axis=1)]
    base = (nearest == test.label.to_numpy()).mean()
    assert acc >= base - 0.02
    assert spark.read.parquet(os.path.join(out, "loss_history")).count() > 1


def test_answer_for_intent(spark):
    # Made-up intents and answers for the test.
    answers = spark.createDataFrame([(1, 5, None), (2, 5, "hello"), (3, 5, "later"), (4, 6, None)],
                                    "id long, label int, answer string")
    preds = spark.createDataFrame([(10, 5), (11, 6), (12, 7)], "vec_id long, label int")
    got = {r.vec_id: r.answer for r in E.answer_for_intent(preds, answers).collect()}
    assert got == {10: "hello", 11: "", 12: ""}
