"""Hard negatives for contrastive training, by exact integer products.

A hard negative has another label than its anchor and yet scores nearly as high
as one of the anchor's positives. Anchors go out in blocks of bounded size.
Every task multiplies them with tiles of its vectors by Strassen's recursion on
64-bit integers and keeps the best rows of each anchor in a small heap; the
heaps of all tasks are merged. A first scan finds the positives, a second one
the negatives in the score window below each positive.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import plover
from plover.llm.vector_search import to_integers, usable
from plover.session import scratch_dir, ship_code

SCALE = 256
#: Matrices with a side up to this are multiplied directly.
SMALL = 32
#: Vectors in a tile, and anchors multiplied with it at once.
TILE, ANCHORS = 4096, 256
FAR = np.iinfo(np.int64).max // 2


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Product of integer matrices, in floating point where that is exact."""
    if a.size and b.size and float(np.abs(a).max()) * float(np.abs(b).max()) * a.shape[1] < 2.0 ** 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact product of 64-bit integer matrices by Strassen's seven half-size products; odd sides are padded with zeros."""
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= SMALL:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    (a11, a12), (a21, a22) = [np.hsplit(half, 2) for half in np.vsplit(a, 2)]
    (b11, b12), (b21, b22) = [np.hsplit(half, 2) for half in np.vsplit(b, 2)]
    both = product(a11 + a22, b11 + b22)
    low_left = product(a21 + a22, b11)
    high_right = product(a11, b12 - b22)
    low_right = product(a22, b21 - b11)
    high_left = product(a11 + a12, b22)
    out = np.block([[both + low_right - high_left + product(a12 - a22, b21 + b22), high_right + high_left],
                    [low_left + low_right, both - low_left + high_right + product(a21 - a11, b11 + b12)]])
    return out[:rows, :columns]


class Heaps:
    """The ``k`` best rows of each goal: highest score first, then smallest id."""

    def __init__(self, lowest: np.ndarray, k: int):
        self.k = k
        #: Score that a row needs to enter each goal's heap.
        self.least = lowest.copy()
        self.goals = self.scores = self.ids = np.zeros(0, np.int64)

    def add(self, goals: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        goals, scores, ids = (np.concatenate(c) for c in ((self.goals, goals), (self.scores, scores), (self.ids, ids)))
        order = np.lexsort((ids, -scores, goals))
        goals = goals[order]
        place = np.arange(len(goals)) - np.searchsorted(goals, goals)
        order = order[place < self.k]
        self.goals, self.scores, self.ids = goals[place < self.k], scores[order], ids[order]
        full = place == self.k - 1
        self.least[goals[full]] = scores[order][place[place < self.k] == self.k - 1]


def _scan(rows: DataFrame, anchors: tuple[np.ndarray, np.ndarray, np.ndarray], goals: np.ndarray, same: bool, k: int) -> DataFrame:
    """The ``k`` best rows for each goal: ``goal, rank, id, score``.

    ``anchors`` are ids, labels and vectors. ``goals`` has the columns anchor
    number (ascending), lowest and highest score. Rows must have the anchor's
    label if ``same``, else another one.
    """
    shared = rows.sparkSession.sparkContext.broadcast((*anchors, goals))

    def tiles(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        for batch in batches:
            for start in range(0, batch.num_rows, TILE):
                piece = batch.slice(start, TILE)
                yield piece.column(0).to_numpy(), piece.column(1).to_numpy(), to_integers(piece, 2, width, SCALE).astype(np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, labels, vectors, goals = shared.value
        starts = range(0, len(own), ANCHORS)
        bounds = np.searchsorted(goals[:, 0], [*starts, len(own)])
        parts = [goals[a:b] for a, b in zip(bounds, bounds[1:])]
        heaps = [Heaps(part[:, 1], k) for part in parts]
        for ids, kinds, tile in tiles(batches, vectors.shape[1]):
            for start, part, heap in zip(starts, parts, heaps):
                scores = product(vectors[start:start + ANCHORS], tile.T)[part[:, 0] - start]
                fits = (scores >= heap.least[:, None]) & (scores <= part[:, 2:])
                fits &= ((labels[part[:, 0], None] == kinds) == same) & (own[part[:, 0], None] != ids)
                goal, at = np.nonzero(fits)
                if len(goal):
                    heap.add(goal, scores[goal, at], ids[at])
        for first, heap in zip(bounds, heaps):
            yield pa.RecordBatch.from_arrays([pa.array(heap.goals + first), pa.array(heap.scores), pa.array(heap.ids)], names=["goal", "score", "id"])

    order = Window.partitionBy("goal").orderBy(F.desc("score"), "id")
    return (rows.mapInArrow(run, "goal long, score long, id long")
                .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k))


def mine(rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100,
         block: int = 65_536) -> DataFrame:
    """Hard negatives from ``rows`` for each of ``anchors`` and each of its positives.

    Both tables have ``vec_id``, an integer ``label`` and ``embedding``, whose
    components count as ``floor(256 x)``; other columns are left out. An
    anchor's positives are the ``positives`` other rows of its label with the
    highest inner product; ties go to the smaller id. The negatives of a
    positive are the best rows of other labels whose score is ``low`` to
    ``high`` percent of the positive's. Returns ``anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score``; a positive without a
    negative has no row.

    Rows without id or label, or with a missing, null or non-finite component,
    take no part; vectors of other lengths are filled up with zeros or cut to the longest
    anchor's. Repeated rows are candidates of their own; repeated anchors count
    once. Scores must fit 64-bit integers.
    """
    spark = rows.sparkSession
    ship_code(spark, plover)
    clean = lambda df: df.where(usable("embedding") & F.col("vec_id").isNotNull() & F.col("label").isNotNull()).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), "embedding")
    rows, asked = clean(rows), clean(anchors).distinct()
    blocks = max(1, -(-asked.count() // block))
    folder = scratch_dir(spark, "negatives")
    for i in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == i).toArrow().combine_chunks()
        width = max(map(len, part["embedding"].to_pylist()), default=0)
        vectors = [to_integers(b, 2, width, SCALE).astype(np.int64) for b in part.to_batches()]
        known = part["vec_id"].to_numpy(), part["label"].to_numpy(), np.concatenate([np.zeros((0, width), np.int64), *vectors])
        number = np.arange(len(part))
        near = _scan(rows, known, np.stack([number, number * 0 - FAR, number * 0 + FAR], axis=1), True, positives).toArrow().sort_by("goal")
        anchor, score = near["goal"].to_numpy(), near["score"].to_numpy()
        windows = np.stack([anchor, -(-score * low // 100), score * high // 100], axis=1)
        named = spark.createDataFrame(pa.table({"goal": np.arange(len(near)), "anchor_id": known[0][anchor], "positive_id": near["id"],
                                                "positive_score": near["score"]}), "goal long, anchor_id long, positive_id long, positive_score long")
        (_scan(rows, known, windows, False, negatives).join(F.broadcast(named), "goal")
            .select("anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
            .write.parquet(f"{folder}/{i}"))
    return spark.read.parquet(*[f"{folder}/{i}" for i in range(blocks)])
