"""Hard negatives against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from plover.llm import jobs, negatives


@pytest.mark.parametrize("shape", [(100, 70, 65), (33, 33, 33), (129, 64, 200), (5, 64, 7), (0, 40, 40)])
def test_product_is_exact(shape):
    rng = np.random.default_rng(0)
    for high in (500, 1 << 28):
        a, b = rng.integers(-high, high, shape[:2]), rng.integers(-high, high, shape[1:])
        assert (negatives.product(a, b) == a @ b).all()


def brute_force(ids, labels, vectors, anchors, low=80, high=100):
    whole, out = np.floor(vectors * 256).astype(np.int64), []
    for a in anchors:
        scores = whole @ whole[a]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != ids[a]]
        for p in [i for i in order if labels[i] == labels[a]][:5]:
            found = [i for i in order if labels[i] != labels[a] and low * scores[p] <= 100 * scores[i] <= high * scores[p]][:5]
            out += [(ids[a], ids[p], rank, ids[n], scores[p], scores[n]) for rank, n in enumerate(found, 1)]
    return sorted(tuple(map(int, row)) for row in out)


def test_mining_is_exact(spark):
    rng = np.random.default_rng(2)
    vectors = np.round(rng.normal(size=(700, 70)), 1)
    vectors[100:300] = vectors[50]
    labels = rng.integers(0, 3, 700)
    rows = [(i, v.tolist(), int(label), "x") for i, (v, label) in enumerate(zip(vectors, labels))]
    odd = [(900, None, 1, "x"), (901, [float("nan")] * 70, 1, "x"), (902, [None] * 70, 1, "x"), (903, [1.0] * 70, None, "x"), (None, [1.0] * 70, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, rank string")
    want = brute_force(np.arange(700), labels, vectors, range(0, 700, 100))
    for block in (3, 1000):
        got = negatives.mine(table, table.where("vec_id % 100 = 0"), block=block)
        assert sorted(map(tuple, got.collect())) == want
    assert negatives.mine(table, table.limit(0)).isEmpty() and negatives.mine(table.limit(0), table).isEmpty()


def test_job_shifts_labels(spark, small):
    table = spark.read.parquet(f"{small}/embeddings.parquet").toPandas()
    ids = table.vec_id.to_numpy()
    labels = np.where(ids % 7 == 0, (table.label + 1) % 10, table.label)
    got = sorted(map(tuple, jobs.hard_negatives(spark, small).collect()))
    assert got == brute_force(ids, labels, np.stack(table.embedding).astype(float), np.flatnonzero(ids % 100 == 0))
