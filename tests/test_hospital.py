"""Hospital jobs against DuckDB; survival and Cox against NumPy."""

from __future__ import annotations

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.operators import allocation, survival


def test_km_worked_example(spark):
    df = spark.createDataFrame([(1.0, 1), (2.0, 0), (2.0, 1), (3.0, 1)], "t double, e int")
    got = {r.t: r.survival for r in survival.kaplan_meier(df, "t", "e").collect()}
    assert got == pytest.approx({0.0: 1.0, 1.0: 0.75, 2.0: 0.5, 3.0: 0.0})


def test_allocation_worked_and_infeasible(spark):
    plan = spark.createDataFrame([("a", 3), ("b", 10), ("c", 101)], "department string, demand long")
    plan = plan.withColumn("capacity", F.greatest(F.lit(5).cast("long"), F.bround(plan.demand * 0.8, 0).cast("long")))
    got = sorted(tuple(r) for r in allocation.allocate_beds(plan).collect())
    assert got == [("a", 3, 5, 3, 0), ("b", 10, 8, 8, 2), ("c", 101, 81, 81, 20)]
    bad = spark.createDataFrame([("a", 3, 5), ("b", 10, -1)], "department string, demand long, capacity long")
    assert [r.served for r in allocation.allocate_beds(bad).collect()] == [0, 0]


def test_auc_worked_example(spark):
    df = spark.createDataFrame([(0.8, 1), (0.5, 1), (0.5, 0), (0.2, 0)], "s double, y int")
    assert survival.feature_auc(df, ["s"], "y").collect()[0].auc == pytest.approx(0.875)


def _efron_numpy(t, e, x):
    """Independent Newton–Raphson for the Efron partial likelihood."""
    beta = np.zeros(x.shape[1])
    for _ in range(50):
        grad = np.zeros_like(beta)
        hess = np.zeros((len(beta), len(beta)))
        w = np.exp(x @ beta)
        for time in np.unique(t[e == 1]):
            risk = t >= time
            ev = (t == time) & (e == 1)
            d = ev.sum()
            r0, r1, r2 = w[risk].sum(), (w[risk, None] * x[risk]).sum(0), (w[risk, None, None] * x[risk, :, None] * x[risk, None, :]).sum(0)
            d0, d1, d2 = w[ev].sum(), (w[ev, None] * x[ev]).sum(0), (w[ev, None, None] * x[ev, :, None] * x[ev, None, :]).sum(0)
            grad += x[ev].sum(0)
            for ell in range(d):
                f = ell / d
                phi, m1, m2 = r0 - f * d0, r1 - f * d1, r2 - f * d2
                grad -= m1 / phi
                hess += m2 / phi - np.outer(m1, m1) / phi ** 2
        step = np.linalg.solve(hess, grad)
        beta = beta + step
        if np.abs(step).max() < 1e-10:
            break
    return beta, np.sqrt(np.diag(np.linalg.inv(hess)))


def test_cox_matches_numpy(spark):
    rng = np.random.default_rng(7)
    n = 300
    x = rng.normal(size=(n, 2))
    t = np.round(rng.exponential(scale=np.exp(-(x @ np.array([0.5, -0.3]))) * 10), 0) + 1
    e = (rng.uniform(size=n) < 0.8).astype(int)
    df = spark.createDataFrame([(float(a), int(b), float(c), float(d)) for a, b, (c, d) in zip(t, e, x)],
                               "t double, e int, a double, b double")
    fit = {r["covariate"]: r for r in survival.cox_regression(df, "t", "e", ["a", "b"])}
    beta, se = _efron_numpy(t, e, x)
    assert fit["a"]["coef"] == pytest.approx(beta[0], abs=1e-6)
    assert fit["b"]["coef"] == pytest.approx(beta[1], abs=1e-6)
    assert fit["a"]["se"] == pytest.approx(se[0], rel=1e-5)
    assert fit["a"]["p"] == pytest.approx(math.erfc(abs(beta[0] / se[0]) / math.sqrt(2)), rel=1e-4)
