"""Exact top-k inner products with a vector-approximation table.

Every vector is stored twice in one Parquet table: exactly, as integers, and
as cells of one byte a component. The search scans the cells alone. They bound
each score from below and above, so all but a few vectors drop out unread. The
exact vectors of the rest are then read in the order of their bounds: first the
``k`` most promising of each query, then those that can still beat the k-th.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

import plover
from plover.session import scratch_dir, ship_code
from plover.sources.tables import write_parquet

SCALE = 1024
PIECE = 1024
CANDIDATES = "query long, query_id long, row long, vec_id long, lower double, upper double"


def usable(column: str):
    """Vectors without null, infinite or undefined components."""
    return F.col(column).isNotNull() & F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def to_integers(batch: pa.RecordBatch, at: int, width: int, scale: int = SCALE) -> np.ndarray:
    """The vectors of a batch as ``floor(scale * x)``; missing components count as 0, further ones are left out."""
    lists = batch.column(at)
    ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    flat = np.floor(lists.flatten().to_numpy().astype(np.float64) * scale)
    if len(ends) > 1 and (np.diff(ends) == width).all():
        return flat.reshape(-1, width)
    out = np.zeros((len(lists), width))
    for i, (a, b) in enumerate(zip(ends, ends[1:])):
        out[i, :min(width, b - a)] = flat[a:b][:width]
    return out


def whole_vectors(df: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id`` and ``vector``, the components as ``floor(scale * x)``, of rows with an id and a usable vector."""
    return df.where(usable("embedding") & F.col("vec_id").isNotNull()).select(
        F.col("vec_id").cast("long"), F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector"))


def store_cells(vectors: DataFrame, k: int, path: str) -> DataFrame:
    """Write the search table: ``row, vec_id, vector, width, cells``.

    ``cells`` holds each component divided by the row's ``width``, the least
    whole number that makes all of them fit in a byte. Of equal vectors the
    ``k + 1`` smallest ids are stored, each once: they score alike, and one of
    them may be the query itself, so a later one is never among the best ``k``.
    Spark applies that limit before the shuffle too, so a very common vector does not
    fill one task.
    """
    copies = Window.partitionBy("vector").orderBy("vec_id")
    kept = (vectors.withColumns({"_id": F.dense_rank().over(copies), "_rank": F.rank().over(copies), "_row": F.row_number().over(copies)})
                   .where((F.col("_id") <= k + 1) & (F.col("_row") == F.col("_rank"))).drop("_id", "_rank", "_row"))
    largest = F.coalesce(F.array_max(F.transform("vector", lambda x: F.abs(x))), F.lit(0))
    sized = kept.withColumn("width", F.floor(largest / 127) + 1)
    return write_parquet(sized.select(
        F.monotonically_increasing_id().alias("row"), "vec_id", "vector", "width",
        F.transform("vector", lambda x: F.floor(x / F.col("width")).cast("byte")).alias("cells")), path)


def score_bounds(queries: np.ndarray, cells: np.ndarray, width: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest inner product of every query with any vector of the given cells."""
    reach = (width - 1) / 2
    about = queries @ (cells * width[:, None] + reach[:, None]).T
    error = np.outer(np.abs(queries).sum(axis=1), reach)
    return about - error, about + error


def _scan(cells: DataFrame, part: pa.Table, k: int) -> DataFrame:
    """Rows of ``cells`` that may be among the best ``k`` of a query in ``part``, as far as one task can tell."""
    length = max([len(v) for v in part["vector"].to_pylist()], default=0)
    batches = part.to_batches()
    queries = np.concatenate([to_integers(b, 2, length, 1) for b in batches]) if batches else np.zeros((0, length))
    shared = cells.sparkSession.sparkContext.broadcast((queries, part["query"].to_numpy(), part["vec_id"].to_numpy()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries, numbers, own = shared.value
        best = np.full((len(queries), k), -np.inf)
        held = []
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE):
                piece = batch.slice(start, PIECE)
                row, ids, width = (piece.column(i).to_numpy() for i in range(3))
                lower, upper = score_bounds(queries, to_integers(piece, 3, queries.shape[1], 1), width)
                itself = own[:, None] == ids
                lower[itself] = upper[itself] = -np.inf
                best = -np.partition(-np.concatenate([best, lower], axis=1), k - 1, axis=1)[:, :k]
                q, v = np.nonzero((upper >= best.min(axis=1)[:, None]) & ~itself)
                held.append((q, row[v], ids[v], lower[q, v], upper[q, v]))
        least = best.min(axis=1)
        for q, row, ids, lower, upper in held:
            able = upper >= least[q]
            q = q[able]
            yield pa.RecordBatch.from_arrays(
                [pa.array(a) for a in (numbers[q], own[q], row[able], ids[able], lower[able], upper[able])],
                names=["query", "query_id", "row", "vec_id", "lower", "upper"])

    return cells.mapInArrow(run, CANDIDATES)


def _reaching(rows: DataFrame, score: str, found: DataFrame, bound: str, k: int) -> DataFrame:
    """The ``found`` rows whose ``bound`` reaches the k-th highest ``score`` of their query in ``rows``."""
    order = Window.partitionBy("query").orderBy(F.desc(score))
    least = (rows.withColumn("_turn", F.row_number().over(order)).where(F.col("_turn") <= k)
                 .groupBy("query").agg(F.min(score).alias("_least"), F.count(F.lit(1)).alias("_n")))
    return (found.join(least, "query", "left").where((F.coalesce("_n", F.lit(0)) < k) | (F.col(bound) >= F.col("_least")))
                 .drop("_least", "_n"))


def _exact(candidates: DataFrame, asked: DataFrame, table: DataFrame) -> DataFrame:
    """Candidates with their inner product; a component missing on either side counts as 0."""
    pairs = (candidates.join(table.select("row", "vector"), "row")
                       .join(asked.select("query", F.col("vector").alias("_asked")), "query"))
    products = F.zip_with("vector", "_asked", lambda x, y: F.coalesce(x * y, F.lit(0)))
    return pairs.select("query", "query_id", "vec_id", F.aggregate(products, F.lit(0).cast("long"), lambda s, x: s + x).alias("score"))


def candidates(table: DataFrame, asked: DataFrame, k: int, block: int, folder: str) -> DataFrame:
    """Pairs of a query and a stored row that the cells alone cannot rule out of the best ``k``.

    Queries go out in blocks of about ``block`` rows; each block scans the
    cells once and leaves the exact vectors unread.
    """
    cells = table.select("row", "vec_id", "width", "cells")
    blocks = max(1, -(-asked.count() // block))
    for i in range(blocks):
        part = asked.where(F.pmod(F.xxhash64("query"), F.lit(blocks)) == i).select("query", "vec_id", "vector").toArrow()
        _scan(cells, part.combine_chunks(), k).write.parquet(f"{folder}/{i}")
    found = table.sparkSession.read.parquet(*[f"{folder}/{i}" for i in range(blocks)])
    return _reaching(found, "lower", found, "upper", k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 10, block: int = 2048) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each row of ``queries``.

    Both have ``vec_id`` and ``embedding``. Returns ``query_id, rank, vec_id,
    score``; ties go to the smaller ``vec_id``. Rows without an id or with an
    unusable vector take no part, and rows with a query's own id are no
    candidates. Repeated rows count once. Scores must stay below 2**53. An empty table on either side gives no rows.
    """
    spark = vectors.sparkSession
    ship_code(spark, plover)
    folder = scratch_dir(spark, "nearest")
    table = store_cells(whole_vectors(vectors), k, f"{folder}/vectors")
    asked = write_parquet(whole_vectors(queries).distinct().withColumn("query", F.monotonically_increasing_id()), f"{folder}/queries")
    able = write_parquet(candidates(table, asked, k, block, f"{folder}/bounds"), f"{folder}/candidates")
    turn = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("upper"), "row"))
    able = able.withColumn("_first", turn <= k)
    first = write_parquet(_exact(able.where("_first"), asked, table), f"{folder}/first")
    rest = _exact(_reaching(first, "score", able.where("NOT _first"), "upper", k), asked, table)
    order = Window.partitionBy("query", "query_id").orderBy(F.desc("score"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
                 .select("query_id", "rank", "vec_id", "score"))
