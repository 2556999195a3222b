"""Daily series jobs: DuckDB checks, quality against baselines, SARIMA recovery."""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
import pytest
from plover.operators.forest import forest_predict


def test_forest_of_one_tree_per_sample():
    x = np.column_stack([np.arange(200.0), np.ones(200)])
    y = np.where(x[:, 0] < 100, 5.0, 9.0)
    assert np.allclose(forest_predict(x, y, np.array([[10.2, 1.0], [190.5, 1.0]]), 20), [5, 9])
    assert np.allclose(forest_predict(x[:8], np.full(8, 3.0), x, 5), 3)


def _simulate(n, phi, theta, big_theta, seed=3):
    rng = np.random.default_rng(seed)
    e = rng.normal(size=n + 50)
    w = np.zeros(n + 50)
    for t in range(8, n + 50):
        w[t] = phi * w[t - 1] + e[t] + theta * e[t - 1] + big_theta * e[t - 7] + theta * big_theta * e[t - 8]
    y = np.zeros(n + 50)
    for t in range(7, n + 50):
        y[t] = y[t - 7] + w[t]
    return y[50:] + 20
