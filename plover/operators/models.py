"""Regression and classification models on MLlib, with their objectives stated.

MLlib minimises mean losses and scales penalties differently from the
textbook objectives, so helpers convert their parameters.

L2 logistic with C, ``C·Σ log-loss + ½‖w‖²``, has the MLlib regParam 1/(C·n),
without internal standardisation and with a free intercept.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame


ROWS_PER_PARTITION = 200_000


def sized_for_training(df: DataFrame, rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, int]:
    """Persist training rows in partitions of about ``rows_per_partition`` rows.

    Iterative learners run one job per step; on small tables the task
    overhead of many near-empty partitions dominates, on large tables the
    partition count grows with the rows. Returns the persisted frame and
    its row count.
    """
    n = df.count()
    parts = max(1, -(-n // rows_per_partition))
    current = df.rdd.getNumPartitions()
    sized = df.coalesce(parts) if parts < current else df.repartition(parts)
    return sized.persist(), n


def boosted_regressor(n_trees: int, depth: int, rate: float, features: str = "features",
                      label: str = "label", seed: int = 42) -> GBTRegressor:
    """Gradient-boosted regression trees with squared loss."""
    return GBTRegressor(featuresCol=features, labelCol=label, maxIter=n_trees, maxDepth=depth, stepSize=rate,
                        lossType="squared", seed=seed, maxBins=64, maxMemoryInMB=512, checkpointInterval=10)


def logistic(n_rows: int, c: float = 1.0, max_iter: int = 200, features: str = "features",
             label: str = "label") -> LogisticRegression:
    """L2 logistic regression with inverse strength C on the summed log-loss."""
    return LogisticRegression(featuresCol=features, labelCol=label, regParam=1.0 / (c * max(1, n_rows)),
                              elasticNetParam=0.0, standardization=False, maxIter=max_iter, tol=1e-9)


def forest_classifier(n_trees: int = 300, features: str = "features", label: str = "label",
                      seed: int = 42) -> RandomForestClassifier:
    """Random forest with square-root feature sampling; its size does not grow with the rows."""
    return RandomForestClassifier(featuresCol=features, labelCol=label, numTrees=n_trees, maxDepth=12,
                                  featureSubsetStrategy="sqrt", seed=seed, minInstancesPerNode=20,
                                  maxMemoryInMB=512, cacheNodeIds=True, checkpointInterval=10)
