"""Random forests of a 0/1 target, grown on the distinct binned rows of a table.

Rows whose features fall into the same bins go the same way through every
tree, so trees only need how many there are and how many of them have target 1.
Drawing rows with replacement then means drawing both counts of each such cell.
Trees do not depend on each other: every task grows some of them on all cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import plover
from plover.operators.boosting import Layout, code_columns, feature_layout
from plover.operators.features import TabularModel
from plover.session import ship_code
from plover.sources.tables import write_parquet

#: Most cells that a task holds to grow trees on, about 30 bytes each.
CELLS_IN_TASK = 5_000_000

TREE = "tree int, split array<int>, below array<int>, value array<double>"


def second_side(layout: Layout, codes: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Whether each cell (a column of ``codes``) goes to the second side of the split at its column of the layout."""
    feature = layout.feature[columns]
    code, border = codes[feature, np.arange(len(columns))], columns - layout.starts[feature]
    return np.where(np.array(layout.ordered)[feature], code > border, code != border)


def some_columns(layout: Layout, nodes: int, rng: np.random.Generator) -> np.ndarray:
    """The split columns that each node may use: those of a random choice of the features, as many as the root of their number.

    An ordered feature counts as one, and so does each known level of another.
    """
    bins = np.arange(len(layout.feature)) - layout.starts[layout.feature]
    ordered = np.array(layout.ordered)[layout.feature]
    number = np.cumsum(np.where(ordered, bins == 0, bins > 0)) - 1
    n = int(number[-1]) + 1
    rank = rng.random((nodes, n)).argsort(axis=1).argsort(axis=1)
    return (rank < np.ceil(np.sqrt(n)))[:, number] & (ordered | (bins > 0))


def grow_tree(layout: Layout, codes: np.ndarray, zeros: np.ndarray, ones: np.ndarray, depth: int, least: int,
              rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """One tree on a sample of the rows, drawn with replacement.

    ``codes`` has a row per feature and a column per cell, ``layout`` counts each
    feature alone. Returns for each
    node, level by level, its split column (-1 for a leaf), the first of the two
    nodes below it, and the share of ones. Each side of a split has at least
    ``least`` rows.
    """
    zeros, ones = rng.poisson(zeros).astype(np.float32), rng.poisson(ones).astype(np.float32)
    count = zeros + ones
    drawn = np.flatnonzero(count)
    codes, count, ones = codes[:, drawn], count[drawn], ones[drawn]
    node, known = np.zeros(len(drawn), np.int32), 1
    splits, belows = [], []
    values = [np.array([ones.sum(dtype=float) / max(count.sum(dtype=float), 1)])]
    for level in range(depth):
        nodes = len(values[-1])
        split, below = np.full(nodes, -1), np.zeros(nodes, np.int64)
        splits.append(split)
        belows.append(below)
        # Nodes too small to be split have left with their cells.
        rows = np.bincount(node, count, minlength=nodes)
        going = np.flatnonzero(rows >= 2 * least)
        place = np.full(nodes, -1, np.int32)
        place[going] = np.arange(len(going))
        kept = place[node] >= 0
        codes, count, ones, node = codes[:, kept], count[kept], ones[kept], place[node[kept]]
        if not len(going):
            break
        sums = layout.sums([codes[group[0]] for group in layout.groups], node, len(going), (count, ones))
        best, sides = layout.split(sums, some_columns(layout, len(going), rng), least)
        parted = best >= 0
        split[going] = best
        below[going[parted]] = known + 2 * np.arange(parted.sum())
        known += 2 * int(parted.sum())
        if not parted.any():
            break
        size, hits = (s.reshape(-1, 2)[parted].ravel() for s in sides)
        values.append(hits / size)
        kept = parted[node]
        codes, count, ones, node = codes[:, kept], count[kept], ones[kept], node[kept]
        node = (2 * (np.cumsum(parted) - 1)[node] + second_side(layout, codes, best[node])).astype(np.int32)
    missing = known - sum(map(len, splits))
    return (np.concatenate([*splits, np.full(missing, -1)]), np.concatenate([*belows, np.zeros(missing, np.int64)]), np.concatenate(values))


def tree_values(layout: Layout, codes: np.ndarray, split: np.ndarray, below: np.ndarray, value: np.ndarray) -> np.ndarray:
    """The share of ones in the leaf that each cell reaches."""
    node = np.zeros(codes.shape[1], np.int64)
    going = np.flatnonzero(split[node] >= 0)
    while len(going):
        at = node[going]
        node[going] = below[at] + second_side(layout, codes[:, going], split[at])
        going = going[split[node[going]] >= 0]
    return value[node]


def grow_forest(table: DataFrame, fx: TabularModel, path: str, n_trees: int = 300, depth: int = 12, least: int = 20, seed: int = 42) -> DataFrame:
    """Grow trees on the cells of ``boosting.cells`` that were learned from, and store them in ``path``: a row per tree."""
    spark, names = table.sparkSession, code_columns(fx)
    ship_code(spark, plover)
    layout = feature_layout(table, fx, together=1)
    kind = np.min_scalar_type(max(layout.bins))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            yield pd.DataFrame({"codes": [part[names].to_numpy(kind).tobytes()], "n": [part.n.to_numpy("<i8").tobytes()],
                                "total": [part.total.to_numpy("<i8").tobytes()]})

    def grow(part: pa.Table) -> pa.Table:
        codes, n, total = (np.concatenate([np.frombuffer(b.as_buffer(), t) for b in part[c]]) for c, t in (("codes", kind), ("n", "<i8"), ("total", "<i8")))
        codes = codes.reshape(-1, len(names)).T
        # Cells come in any order, but a seed draws the same rows for the same cells.
        order = np.lexsort(codes)
        codes, zeros, ones = np.ascontiguousarray(codes[:, order]), (n - total)[order], total[order]
        first = part["first"][0].as_py()
        numbers = range(first, n_trees, tasks)
        trees = [grow_tree(layout, codes, zeros, ones, depth, least, np.random.default_rng([seed, i])) for i in numbers]
        return pa.table([pa.array(numbers, pa.int32()), *(pa.array(c, pa.list_(t)) for c, t in zip(zip(*trees), (pa.int32(), pa.int32(), pa.float64())))],
                        names=["tree", "split", "below", "value"])

    tasks = min(n_trees, 4 * spark.sparkContext.defaultParallelism)
    packed = (table.where("n > 0").select(*names, "n", F.col("total").cast("long").alias("total"))
                   .mapInPandas(pack, "codes binary, n binary, total binary").withColumn("first", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))))
    # A fixed number of partitions keeps small groups from being merged into few tasks.
    return write_parquet(packed.repartition(4 * tasks, "first").groupBy("first").applyInArrow(grow, TREE), path)


def forest_risks(table: DataFrame, fx: TabularModel, trees: DataFrame) -> DataFrame:
    """The bins of every cell with rows not learned from, and ``p``, the mean over all trees of the share of ones in its leaf."""
    names, layout = code_columns(fx), feature_layout(table, fx, together=1)
    grown = trees.orderBy("tree").select("split", "below", "value").toArrow()
    grown = table.sparkSession.sparkContext.broadcast([tuple(c.values.to_numpy() for c in tree) for tree in zip(*grown.columns)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            codes = np.ascontiguousarray(part.to_numpy(np.int64).T)
            yield part.assign(p=sum(tree_values(layout, codes, *tree) for tree in grown.value) / len(grown.value))

    held = table.where("held_n > 0").select(*names).repartition(table.sparkSession.sparkContext.defaultParallelism)
    return held.mapInPandas(score, ", ".join([f"{c} int" for c in names] + ["p double"]))
