"""Global row numbers, dense ids and running sums against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from plover.operators.ranking import dense_index, with_row_number, with_running_sum


def test_row_numbers_are_a_permutation_in_order(spark):
    df = spark.range(0, 20000).withColumn("k", F.xxhash64("id") % 97)
    out = with_row_number(df, [F.col("k"), F.col("id")], "pos").toPandas()
    assert sorted(out.pos) == list(range(20000))
    want = out.sort_values(["k", "id"]).pos.tolist()
    assert want == list(range(20000))


def test_row_numbers_survive_a_pruned_second_use(spark):
    """The count branch reads fewer columns than the main branch."""
    df = spark.range(0, 5000).select("id", (F.col("id") % 7).alias("g"), F.lit("pad").alias("p"))
    out = with_row_number(df, [F.col("g"), F.col("id")], "pos")
    out.write.format("noop").mode("overwrite").save()
    agg = out.agg(F.count_distinct("pos"), F.max("pos")).collect()[0]
    assert tuple(agg) == (5000, 4999)


def test_dense_index_skips_null_and_repeats(spark):
    df = spark.createDataFrame([("b",), ("a",), ("b",), (None,), ("c",)], "k string")
    got = {r.k: r.idx for r in dense_index(df, "k", "idx").collect()}
    assert got == {"a": 0, "b": 1, "c": 2}


def test_running_sum_matches_cumsum(spark):
    rng = np.random.default_rng(3)
    vals = rng.integers(0, 10, size=3000)
    df = spark.createDataFrame([(i, int(v)) for i, v in enumerate(vals)], "i long, v long")
    out = with_running_sum(df, [F.col("i")], "v", "before").orderBy("i").toPandas()
    assert out.before.tolist() == (np.cumsum(vals) - vals).tolist()
