"""What every classifier job stores about its held-out predictions."""

from __future__ import annotations

import os

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.operators import metrics as M
from plover.sources.tables import write_parquet


def class_number(labels: list[str], label: str) -> Column:
    """Place of a label among ``labels`` from 0, as MLlib classifiers expect; null for others."""
    return F.nullif(F.array_position(F.array(*map(F.lit, labels)), F.col(label)), F.lit(0)).cast("double") - 1


def prediction_columns(labels: list[str]) -> list[Column]:
    """``predicted`` label and its probability ``prob`` from the columns of an MLlib classifier."""
    at = F.col("prediction").cast("int") + 1
    return [F.element_at(F.array(*map(F.lit, labels)), at).alias("predicted"), F.element_at(vector_to_array("probability"), at).alias("prob")]


def store_predictions(predictions: DataFrame, out_dir: str) -> DataFrame:
    """Write ``predictions`` (with ``actual`` and ``predicted``), their confusion matrix and classification report; return them as stored."""
    stored = write_parquet(predictions, os.path.join(out_dir, "predictions"))
    confusion = write_parquet(M.confusion_matrix(stored, "actual", "predicted"), os.path.join(out_dir, "confusion_matrix"))
    write_parquet(M.classification_report(confusion), os.path.join(out_dir, "classification_report"))
    return stored
