"""House price jobs: feature matrix against DuckDB, folds and models by their laws."""

from __future__ import annotations

import os

import numpy as np
from plover.operators.ranking import table_fingerprint


def test_fingerprint_tracks_content(spark):
    a = spark.createDataFrame([(1, "x"), (2, "y")], "Id long, v string")
    b = spark.createDataFrame([(2, "y"), (1, "x")], "Id long, v string")
    c = spark.createDataFrame([(1, "x"), (2, "z")], "Id long, v string")
    assert table_fingerprint(a) == table_fingerprint(b) != table_fingerprint(c)
