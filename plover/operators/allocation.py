"""Bed capacity from demand, and the served/unserved allocation.

Each department's allocation is independent (the linear program separates),
so serving ``min(demand, capacity)`` is optimal. A plan with any negative
demand or capacity is infeasible: every department then serves 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def demand_capacity(df: DataFrame, key: str, ratio: float = 0.8, floor: int = 5) -> DataFrame:
    """Demand = rows per key; capacity = max(floor, round-half-even(ratio * demand))."""
    demand = df.groupBy(key).agg(F.count(F.lit(1)).alias("demand"))
    return demand.withColumn(
        "capacity", F.greatest(F.lit(floor).cast("long"), F.bround(F.col("demand") * ratio, 0).cast("long")))


def allocate_beds(plan: DataFrame) -> DataFrame:
    """Served and unserved beds per row of a (key, demand, capacity) plan."""
    everyone = Window.partitionBy(F.lit(0))
    feasible = F.min(F.least("demand", "capacity")).over(everyone) >= 0
    served = F.when(feasible, F.least("demand", "capacity")).otherwise(F.lit(0).cast("long"))
    return (plan.withColumn("served", served)
                .withColumn("unserved", F.col("demand") - F.col("served")))
