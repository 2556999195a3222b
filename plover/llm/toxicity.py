"""Toxicity scores from sparse logistic regression over hashed word n-grams.

Features are the words of a text, its neighbouring pairs and its pairs with
one word between, hashed to ``2 ** BITS`` columns and counted once each. The
weights are learned with FTRL-proximal: every column has its own learning rate,
and an L1 term keeps columns without clear evidence at exactly zero, so few
weights remain to broadcast.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plover
from plover.llm.wordtable import WordTable, kept, small_batches
from plover.session import ship_code

BITS = 20
MIX = np.uint64(0x9E3779B97F4A7C15)
PUNCTUATION = ".,;:!?\"'()[]{}|*-"


class Features:
    """Hashed columns of a text, possibly repeated."""

    def __init__(self):
        self.words = WordTable(lambda word: xxhash.xxh3_64_intdigest(word.strip(PUNCTUATION)))

    def __call__(self, text: str | None) -> np.ndarray:
        self.words.restart_if_full()
        words = (text or "").lower().split()
        one = np.fromiter(map(self.words.__getitem__, words), np.uint64, len(words))
        pairs = [one[:-gap] * MIX ^ one[gap:] + np.uint64(gap) for gap in (1, 2) if len(one) > gap]
        return (np.concatenate([one, *pairs]) * MIX >> np.uint64(64 - BITS)).astype(np.int64)


class Ftrl:
    """Online logistic regression; ``rate`` and ``smooth`` set the step size per column, ``l1`` and ``l2`` the penalties."""

    def __init__(self, rate: float = 0.2, smooth: float = 1.0, l1: float = 1.0, l2: float = 0.1):
        self.rate, self.smooth, self.l1, self.l2 = rate, smooth, l1, l2
        self.push = np.zeros((1 << BITS) + 1)
        self.squares = np.zeros((1 << BITS) + 1)

    def weights(self, columns: np.ndarray | slice) -> np.ndarray:
        push = self.push[columns]
        scale = (self.smooth + np.sqrt(self.squares[columns])) / self.rate + self.l2
        return np.where(np.abs(push) <= self.l1, 0.0, (np.sign(push) * self.l1 - push) / scale)

    def learn(self, columns: np.ndarray, label: int) -> None:
        """One step on a text whose distinct columns are ``columns``; the last column of all is the constant."""
        columns = np.append(columns, 1 << BITS)
        weights = self.weights(columns)
        error = 1 / (1 + np.exp(-np.clip(weights.sum(), -30, 30))) - label
        squares = self.squares[columns]
        self.push[columns] += error - (np.sqrt(squares + error * error) - np.sqrt(squares)) / self.rate * weights
        self.squares[columns] = squares + error * error


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_documents: int = 8000, epochs: int = 3) -> tuple[np.ndarray, np.ndarray]:
    """Columns and weights learned from ``docs`` (``doc_id, text``) and ``labels`` (``doc_id, toxic``).

    At most about ``max_documents`` labelled documents are used, chosen by a
    hash of ``doc_id``; one task learns from them in the order of that hash.
    Null labels are not used. Without labels there are no weights.
    """
    ship_code(docs.sparkSession, plover)
    labels = labels.where("toxic IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "toxic").distinct()
    share = max_documents / max(1, labels.count())
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    chosen = F.broadcast(labels.where(draw < share))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, model = Features(), Ftrl()
        rows = [(np.unique(features(text)), toxic) for batch in small_batches(batches)
                for text, toxic in zip(*(batch.column(i).to_pylist() for i in (0, 1)))]
        for _ in range(epochs):
            for columns, toxic in rows:
                model.learn(columns, toxic)
        weights = model.weights(slice(None))
        used = np.flatnonzero(weights)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(weights[used])], names=["column", "weight"])

    rows = (docs.select("doc_id", "text").join(chosen, "doc_id").repartition(1)
                .sortWithinPartitions(F.xxhash64("doc_id"), "doc_id", "text").select("text", "toxic")
                .mapInArrow(fit, "column long, weight double").toArrow())
    return rows["column"].to_numpy(), rows["weight"].to_numpy()


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """Score ``doc_id, text``: ``doc_id``, ``score`` (0 to 1). Null and empty texts get the score of no features."""
    spark = docs.sparkSession
    ship_code(spark, plover)
    shared = spark.sparkContext.broadcast(model)
    key = uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = kept(key, Features)
        weights = np.zeros((1 << BITS) + 1)
        weights[shared.value[0]] = shared.value[1]
        for batch in small_batches(batches):
            sums = []
            for text in batch.column(1).to_pylist():
                columns = features(text)
                sums.append(weights[np.unique(columns[weights[columns] != 0])].sum() + weights[-1])
            scores = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
