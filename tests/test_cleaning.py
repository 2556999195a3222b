"""Cleaning helpers on hand-made rows, including bad values and absent columns."""

from __future__ import annotations

import json

import pytest

from plover.functions import scalar
from plover.operators import cleaning as C
from plover.sources.tables import first_non_empty, read_any


def test_to_panel_and_coercions(spark):
    df = spark.createDataFrame([("A", "2000", "1.5"), ("B", "n/a", "2"), ("C", "2001.0", "x")],
                               "c string, y string, v string")
    got = sorted(tuple(r) for r in C.to_panel(df, "c", "y", "v", "gdp").collect())
    assert got == [("A", 2000, "gdp", 1.5), ("C", 2001, "gdp", None)]
    num = C.coerce_numeric(df, ["v", "absent"]).collect()
    assert [r.v for r in num] == [1.5, 2.0, None]
    dates = spark.createDataFrame([("2024-01-02 03:04:05",), ("soon",)], "d string")
    assert [r.d is None for r in C.coerce_datetime(dates, ["d"]).collect()] == [False, True]


def test_series_columns_by_name_or_place(spark):
    df = spark.createDataFrame([(1, 2.0, "a", 0, "2024-01-01", 3.0)],
                               "Id long, x double, c string, target int, Date string, Sales double")
    s = C.to_series(df.select("Date", "Sales"))
    assert s.columns == ["ds", "y"] and s.count() == 1
    typed = spark.createDataFrame([("2024-01-01", "5", "2"), (None, "6", "2"), ("2024-01-03", None, "2")], "day string, amount string, note string")
    assert [tuple(map(str, r)) for r in C.to_series(typed).collect()] == [("2024-01-01", "5.0")]
    with pytest.raises(Exception, match="unreadable date in column day: soon"):
        C.to_series(spark.createDataFrame([("soon", "1")], "day string, amount string")).collect()


def test_sort_preview_and_drop(spark):
    df = spark.createDataFrame([(1, None), (2, 5.0), (3, 1.0)], "k long, v double")
    assert [r.k for r in C.sort_table(df, ["v"], [True]).collect()] == [2, 3, 1]
    assert [r.k for r in C.preview(df, ["k"], 2, tail=True).collect()] == [2, 3]
    assert C.drop_missing(df, ["v"]).count() == 2


def test_read_any_and_first_non_empty(spark, tmp_path):
    js = tmp_path / "t.json"
    js.write_text(json.dumps([{"a": 1}, {"a": 2}]))
    csv = tmp_path / "t.csv"
    csv.write_text('a,b\n1,"x, y"\n')
    assert read_any(spark, str(js)).count() == 2
    assert read_any(spark, str(csv)).collect()[0].b == "x, y"
    empty = spark.createDataFrame([], "a long")
    assert first_non_empty(empty, read_any(spark, str(js))).count() == 2
    assert first_non_empty(empty) is None


def test_scalar_helpers(spark):
    row = spark.range(1).select(scalar.sigmoid("id").alias("s"), scalar.decide(scalar.sigmoid("id")).alias("d"),
                                scalar.unlog(scalar.log_target("id")).alias("u")).collect()[0]
    assert row.s == 0.5 and row.d == 1 and row.u == 0.0


def test_csv_ingest_tokens_and_missing_column(spark, tmp_path):
    from pyspark.sql import types as T

    from plover.sources.csv import load_csv

    # Made-up extract rows for the test.
    path = tmp_path / "adm.csv"
    path.write_text('age,sex,note\n42,F,"a, b"\nNA,N/A,null\n,NaN,x\n')
    schema = T.StructType([T.StructField("age", T.LongType()), T.StructField("sex", T.StringType()),
                           T.StructField("note", T.StringType()), T.StructField("absent", T.DoubleType())])
    rows = load_csv(spark, str(path), schema, required=["age", "sex"]).collect()
    assert [tuple(r) for r in rows] == [(42, "F", "a, b", None), (None, None, None, None), (None, None, "x", None)]
    with pytest.raises(ValueError, match="diagnosis"):
        load_csv(spark, str(path), schema, required=["age", "diagnosis"])
