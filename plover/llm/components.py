"""Connected components of a large graph, kept as tables throughout."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.session import scratch_dir
from plover.sources.tables import write_parquet


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node: ``node``, ``component``.

    ``edges`` has two columns of comparable values. Rounds of two steps point
    every node at smaller neighbours until each component is a star around its
    smallest node; the number of rounds grows with the logarithm of the longest
    path. Every round is a written table, so none depends on lost executors.
    """
    folder = scratch_dir(edges.sparkSession, "components")
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = write_parquet(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                          f"{folder}/start")
    state, turn = None, 0
    while True:
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionAll(
                edges.select("v", "v").distinct())
        state, turn = now, turn + 1
        edges = write_parquet(_towards_smallest(_larger_neighbours(edges)), f"{folder}/{turn}")


def _larger_neighbours(edges: DataFrame) -> DataFrame:
    """Connect every node's larger neighbours to its smallest neighbour (or itself)."""
    both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return (both.where("v > u").join(smallest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                .where("u <> v").distinct())


def _towards_smallest(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("m"))
    joined = edges.join(smallest, "u")
    return (joined.select(F.col("v").alias("u"), F.col("m").alias("v")).unionAll(smallest.select("u", F.col("m").alias("v")))
                  .where("u <> v").distinct())
