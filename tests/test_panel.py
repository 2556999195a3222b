"""Indicator panel jobs against DuckDB, plus edge cases on hand-made rows."""

from __future__ import annotations

import pytest

from plover.operators import panel as P
from plover.plans import panel as plans
from tests.oracle import assert_same

CASES = [
    (plans.panel_ingest, plans.PANEL_INGEST_SQL),
    (plans.indicator_series_filter, plans.INDICATOR_SERIES_FILTER_SQL),
    (plans.indicator_latest_values, plans.INDICATOR_LATEST_VALUES_SQL),
    (plans.indicator_top_countries, plans.INDICATOR_TOP_COUNTRIES_SQL),
    (plans.panel_domains, plans.PANEL_DOMAINS_SQL),
    (plans.preset_members, plans.PRESET_MEMBERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_latest_value_null_and_revisions(spark):
    df = spark.createDataFrame(
        [("A", "2000", "x", 1.0), ("A", "2001", "x", None), ("B", "2001", "x", 3.0),
         ("B", "2001", "x", 5.0), ("B", "2001", "x", None), ("B ", "1999.0", "x", 2.0),
         ("C", "n/a", "x", 9.0)],
        "country string, year string, indicator string, value double")
    got = {r.country: (r.year, r.last_year_value)
           for r in P.latest_per_country(P.clean_panel(df)).collect()}
    assert got == {"A": (2001, None), "B": (2001, 5.0), "B ": (1999, 2.0)}


def test_filter_empty_list_gives_no_rows(spark):
    df = spark.createDataFrame([("A", 2000, "x", 1.0)], "country string, year int, indicator string, value double")
    assert P.filter_panel(df, "x", countries=[]).count() == 0
    assert P.filter_panel(df, "x", countries=None).count() == 1


def test_top_k_ties_and_default_year(spark):
    df = spark.createDataFrame(
        [("B", 2001, "x", 5.0), ("A", 2001, "x", 5.0), ("A", 2001, "x", 5.0), ("C", 2001, "x", None),
         ("D", 2000, "x", 99.0), ("E", 2001, "x", 1.0), ("E", 2001, "x", 2.0)],
        "country string, year int, indicator string, value double")
    got = [tuple(r) for r in P.top_countries(df, "x", k=3).collect()]
    assert got == [(1, "A", 5.0), (2, "B", 5.0), (3, "E", 2.0)]


def test_wide_upload_melts(spark):
    df = spark.createDataFrame([("A", "x", 1.0, None), ("B", "x", None, 2.0)],
                               "`Country Name` string, Region string, `2000` double, `2001` double")
    assert P.is_wide(df)
    got = sorted(tuple(r) for r in P.pivot_long(df).collect())
    assert got == [("A", 2000, "value", 1.0), ("A", 2001, "value", None),
                   ("B", 2000, "value", None), ("B", 2001, "value", 2.0)]


def test_missing_column_is_named(spark):
    df = spark.createDataFrame([("A", "2000", 1.0)], "Country string, YEAR string, value double")
    with pytest.raises(ValueError, match="indicator"):
        P.pivot_long(df)
