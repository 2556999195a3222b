"""Survival analysis: Kaplan–Meier curves, medians and Cox regression.

Everything aggregates to one row per (group, distinct time) first; running
sums and products then run over those few rows, never over raw rows.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.metrics import auc_from_counts

Z95 = 1.959964


#: Events of one time that a row expands at once; the blocks are spread over all tasks.
TIE_BLOCK = 10_000


def _km_counts(df: DataFrame, duration: str, event: str, by: str | None) -> DataFrame:
    """Rows and events per (group, time), plus an overall curve with group null.

    One scan and one aggregation with grouping sets: (group, time) and
    (time) give the group and overall counts; (group) and () only mark each
    curve's existence and become its time-0 row with no rows or events.
    """
    base = df.select((F.col(by) if by else F.lit(None).cast("string")).alias("grp"),
                     F.col(duration).cast("double").alias("t"),
                     (F.col(event) == 1).cast("long").alias("e"))
    sets = [["grp", "t"], ["t"], ["grp"], []] if by else [["t"], []]
    counted = base.groupingSets(sets, "grp", "t").agg(
        F.count(F.lit(1)).alias("n"), F.sum("e").alias("events"), F.grouping_id().alias("_gid"))
    per_group_total = F.col("_gid").isin(1, 3)
    rows = counted.select(
        F.when(F.col("_gid") >= 2, F.lit(None).cast("string")).otherwise(F.col("grp")).alias("grp"),
        F.when(per_group_total, F.lit(0.0)).otherwise(F.col("t")).alias("t"),
        F.when(per_group_total, F.lit(0)).otherwise(F.col("n")).cast("long").alias("n"),
        F.when(per_group_total, F.lit(0)).otherwise(F.col("events")).cast("long").alias("events"))
    return rows.groupBy("grp", "t").agg(F.sum("n").alias("n"), F.sum("events").alias("events"))


def kaplan_meier(df: DataFrame, duration: str, event: str, by: str | None = None,
                 z: float = Z95) -> DataFrame:
    """Kaplan–Meier survival with log-log Greenwood confidence bands.

    One curve per value of ``by`` and one overall (``by`` null). Rows: time
    0 and every distinct duration. Rows censored at ``t`` are at risk at
    ``t``. Columns: grp, t, at_risk, events, censored, survival, ci_lower,
    ci_upper.
    """
    counts = _km_counts(df, duration, event, by)
    later = Window.partitionBy("grp").orderBy(F.col("t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    upto = Window.partitionBy("grp").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    risk = counts.withColumn("at_risk", F.sum("n").over(later))
    frac = F.try_divide(F.col("events").cast("double"), F.col("at_risk").cast("double"))
    green = F.try_divide(F.col("events").cast("double"),
                         F.col("at_risk").cast("double") * (F.col("at_risk") - F.col("events")))
    curve = (risk.withColumn("survival", F.product(1 - F.coalesce(frac, F.lit(0.0))).over(upto))
                 .withColumn("_v", F.sum(green).over(upto)))
    s = F.col("survival")
    sigma = F.sqrt("_v") / F.abs(F.log(s))
    band = lambda sign: (F.when(s == 0, F.lit(None).cast("double"))
                         .when(s == 1, F.lit(1.0))
                         .otherwise(F.pow(s, F.exp(sign * z * sigma))))
    return curve.select("grp", "t", "at_risk", "events", (F.col("n") - F.col("events")).alias("censored"),
                        "survival", band(1).alias("ci_lower"), band(-1).alias("ci_upper"))


def median_survival(curves: DataFrame, threshold: float = 0.5, tol: float = 1e-9) -> DataFrame:
    """Smallest curve time with survival at or below ``threshold`` per curve.

    A survival of exactly the threshold, computed as a running product of
    fractions, may land a rounding error above it; ``tol`` absorbs that.
    """
    hit = F.col("survival") <= threshold + tol
    return curves.groupBy("grp").agg(F.min(F.when(hit, F.col("t"))).alias("median_time"))


def feature_auc(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """AUC of each numeric feature as a score for a 0/1 label.

    Ties count half. Aggregates to one row per (feature, distinct value)
    with positive and negative counts, then a distributed running sum of
    negatives over the ordered values (see ``metrics.auc_from_counts``).
    """
    long = df.select(F.col(label).alias("_y"),
                     F.explode(F.array(*[F.struct(F.lit(f).alias("feature"),
                                                  F.col(f).cast("double").alias("value")) for f in features]))
                      .alias("_kv")).select("_y", "_kv.*").where(F.col("value").isNotNull())
    per = long.groupBy("feature", "value").agg(
        F.count(F.when(F.col("_y") == 1, 1)).alias("pos"), F.count(F.when(F.col("_y") == 0, 1)).alias("neg"))
    return auc_from_counts(per, ["feature"], "value", "pos", "neg")


def _efron_terms(rows: DataFrame, covariates: list[str], beta: np.ndarray) -> dict[str, float]:
    """Log partial likelihood, gradient and Hessian at ``beta`` (Efron ties).

    Per distinct time: sums of w = exp(x·beta), w·x and w·x·xᵀ over all rows
    and over the events; reverse running sums give the risk sets; Efron's
    correction expands each event time into its d tie steps.
    """
    p = len(covariates)
    eta = sum(F.col(c) * float(b) for c, b in zip(covariates, beta))
    w = F.exp(eta)
    is_event = F.col("_e") == 1
    aggs: list[Column] = [F.sum(w).alias("s0"), F.sum(F.when(is_event, w).otherwise(0.0)).alias("d0"),
                          F.sum(F.when(is_event, 1).otherwise(0)).alias("d"),
                          F.sum(F.when(is_event, eta).otherwise(0.0)).alias("xb")]
    for i, a in enumerate(covariates):
        aggs.append(F.sum(w * F.col(a)).alias(f"s1_{i}"))
        aggs.append(F.sum(F.when(is_event, w * F.col(a)).otherwise(0.0)).alias(f"d1_{i}"))
        aggs.append(F.sum(F.when(is_event, F.col(a)).otherwise(0.0)).alias(f"x_{i}"))
        for j in range(i, p):
            prod = w * F.col(a) * F.col(covariates[j])
            aggs.append(F.sum(prod).alias(f"s2_{i}_{j}"))
            aggs.append(F.sum(F.when(is_event, prod).otherwise(0.0)).alias(f"d2_{i}_{j}"))
    per_time = rows.groupBy("_t").agg(*aggs)
    later = Window.orderBy(F.col("_t").desc()).rowsBetween(Window.unboundedPreceding, 0)
    risk_cols = ["s0"] + [f"s1_{i}" for i in range(p)] + [f"s2_{i}_{j}" for i in range(p) for j in range(i, p)]
    risk = per_time.select(
        "*", *[F.sum(c).over(later).alias("r" + c) for c in risk_cols]).where("d > 0")
    blocks = (risk.withColumn("_from", F.explode(F.sequence(F.lit(0), F.col("d") - 1, F.lit(TIE_BLOCK))))
                  .repartition("_t", "_from"))
    steps = blocks.withColumn("_l", F.explode(F.sequence("_from", F.least(F.col("_from") + TIE_BLOCK, "d") - 1)))
    frac = F.col("_l") / F.col("d")
    phi = F.col("rs0") - frac * F.col("d0")
    m = [F.col(f"rs1_{i}") - frac * F.col(f"d1_{i}") for i in range(p)]
    first = F.col("_l") == 0
    out: list[Column] = [F.sum(F.log(phi)).alias("log_phi"), F.sum(F.when(first, F.col("xb"))).alias("xb")]
    for i in range(p):
        out.append(F.sum(F.when(first, F.col(f"x_{i}"))).alias(f"x_{i}"))
        out.append(F.sum(m[i] / phi).alias(f"g_{i}"))
        for j in range(i, p):
            m2 = F.col(f"rs2_{i}_{j}") - frac * F.col(f"d2_{i}_{j}")
            out.append(F.sum(m2 / phi - m[i] * m[j] / (phi * phi)).alias(f"h_{i}_{j}"))
    totals = steps.agg(*out).collect()[0].asDict()
    grad = np.array([totals[f"x_{i}"] - totals[f"g_{i}"] for i in range(p)])
    info = np.zeros((p, p))
    for i in range(p):
        for j in range(i, p):
            info[i, j] = info[j, i] = totals[f"h_{i}_{j}"]
    return {"loglik": totals["xb"] - totals["log_phi"], "grad": grad, "info": info}


def cox_regression(df: DataFrame, duration: str, event: str, covariates: list[str],
                   max_iter: int = 50, tol: float = 1e-9) -> list[dict]:
    """Cox proportional hazards by Newton–Raphson with Efron's tie handling.

    Rows with a null covariate, duration or event are dropped. Covariates
    are centred (which leaves the coefficients unchanged) for stable
    exponentials. Each Newton step is one Spark aggregation over the rows;
    only the p-vector gradient and p×p information matrix reach the driver.
    Returns one dict per covariate with coef, exp_coef, se, bounds, z, p.
    """
    p = len(covariates)
    rows = df.select(F.col(duration).cast("double").alias("_t"), F.col(event).cast("int").alias("_e"),
                     *[F.col(c).cast("double").alias(c) for c in covariates]).dropna()
    means = rows.agg(*[F.avg(c).alias(c) for c in covariates]).collect()[0].asDict()
    centred = rows.select("_t", "_e", *[(F.col(c) - float(means[c] or 0.0)).alias(c) for c in covariates])
    centred = centred.persist()
    beta = np.zeros(p)
    state = _efron_terms(centred, covariates, beta)
    for _ in range(max_iter):
        step = np.linalg.solve(state["info"], state["grad"])
        scale = 1.0
        while True:
            trial = beta + scale * step
            trial_state = _efron_terms(centred, covariates, trial)
            if trial_state["loglik"] >= state["loglik"] - 1e-12 or scale < 1e-4:
                break
            scale /= 2
        converged = abs(trial_state["loglik"] - state["loglik"]) < tol * max(1.0, abs(state["loglik"]))
        beta, state = trial, trial_state
        if converged and np.max(np.abs(scale * step)) < 1e-7:
            break
    centred.unpersist()
    cov = np.linalg.inv(state["info"])
    out = []
    for i, name in enumerate(covariates):
        se = math.sqrt(cov[i, i])
        zval = beta[i] / se
        out.append({"covariate": name, "coef": float(beta[i]), "exp_coef": math.exp(beta[i]), "se": se,
                    "coef_lower": float(beta[i] - Z95 * se), "coef_upper": float(beta[i] + Z95 * se),
                    "z": float(zval), "p": math.erfc(abs(zval) / math.sqrt(2.0))})
    return out
