"""Nearest-intent matching on embedding vectors.

Centroids are model-sized (one vector per label): they are computed with a
grouped aggregation, collected once and broadcast; each task scores its
Arrow batches with one matrix product, so ranking needs neither a join nor
a shuffle.
"""

from __future__ import annotations

import numpy as np
import pandas as pd

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plover
from plover.functions.scalar import l2_normalize
from plover.session import ship_code

NORM_FLOOR = 1e-12


def intent_centroids(df: DataFrame, label: str = "label", vec: str = "embedding") -> DataFrame:
    """Per label: mean of L2-normalised vectors, normalised again; and the row count.

    ``Summarizer.mean`` aggregates whole vectors with partial aggregation,
    so a label holding most rows is still reduced map-side.
    """
    rows = df.where(F.col(label).isNotNull() & F.col(vec).isNotNull())
    normed = rows.select(label, array_to_vector(l2_normalize(vec)).alias("_v"))
    means = normed.groupBy(label).agg(Summarizer.mean(F.col("_v")).alias("_m"), F.count(F.lit(1)).alias("n"))
    return means.select(label, l2_normalize(vector_to_array("_m")).alias("centroid"), F.col("n").cast("long"))


def _rank_batches(block, k: int, id_col: str, vec: str, label: str):
    """mapInPandas body: cosine scores of a batch against all centroids."""
    def run(batches):
        labels, cents = block.value
        order_labels = np.argsort(np.argsort(labels, kind="stable"), kind="stable")
        for pdf in batches:
            if pdf.empty:
                continue
            q = np.stack(pdf[vec].to_numpy()).astype(np.float64)
            q /= np.maximum(np.linalg.norm(q, axis=1, keepdims=True), NORM_FLOOR)
            scores = q @ cents.T
            top = scores.max(axis=1, keepdims=True)
            probs = np.exp(scores - top)
            probs /= probs.sum(axis=1, keepdims=True)
            ranked = np.lexsort((np.broadcast_to(order_labels, scores.shape), -scores), axis=1)[:, :k]
            rows = np.repeat(np.arange(len(pdf)), ranked.shape[1])
            cols = ranked.ravel()
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy()[rows],
                                "rank": np.tile(np.arange(1, ranked.shape[1] + 1, dtype=np.int32), len(pdf)),
                                label: labels[cols], "score": scores[rows, cols], "prob": probs[rows, cols]})
    return run


def rank_intents(queries: DataFrame, centroids: DataFrame, k: int = 5, id_col: str = "vec_id",
                 vec: str = "embedding", label: str = "label") -> DataFrame:
    """Top ``k`` labels per query by cosine score, with softmax over all labels.

    Scores are dot products of the normalised query (norm floored at 1e-12)
    and each centroid; ties break by label. The centroids are model-sized
    (labels x dimension): they are collected once and broadcast, and each
    task scores its Arrow batches with one matrix product. Output: id, rank,
    label, score, prob.
    """
    spark = queries.sparkSession
    ship_code(spark, plover)
    cents = centroids.select(label, "centroid").orderBy(label).collect()
    labels = np.asarray([r[label] for r in cents])
    matrix = np.asarray([r["centroid"] for r in cents], dtype=np.float64)
    block = spark.sparkContext.broadcast((labels, matrix))
    label_type = centroids.schema[label].dataType.simpleString()
    id_type = queries.schema[id_col].dataType.simpleString()
    schema = f"{id_col} {id_type}, rank int, {label} {label_type}, score double, prob double"
    rows = queries.where(F.col(vec).isNotNull()).select(id_col, vec)
    return rows.mapInPandas(_rank_batches(block, k, id_col, vec, label), schema)


def answer_for_intent(predictions: DataFrame, answers: DataFrame, label: str = "label", id_col: str = "id",
                      answer: str = "answer") -> DataFrame:
    """Attach each predicted intent's stored answer, or '' when it has none.

    An intent's answer is its first non-null answer by id (one aggregation);
    the answer table has one row per intent after that, and is broadcast
    only after a size check.
    """
    from plover.operators.ranking import broadcast_if_small

    stored = (answers.where(F.col(answer).isNotNull())
                     .groupBy(label).agg(F.min_by(answer, id_col).alias("_answer")))
    return (predictions.join(broadcast_if_small(stored), label, "left")
                       .withColumn(answer, F.coalesce("_answer", F.lit(""))).drop("_answer"))
