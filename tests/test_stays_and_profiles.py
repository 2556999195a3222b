"""Bed occupancy, readmission labels, country profiles and climate extremes."""

from __future__ import annotations

import os

import pytest

from plover.plans import countries, stays


@pytest.fixture
def few_stays(spark, tmp_path):
    """Made-up stays: one patient who returns twice, copies, and unusable days."""
    rows = [(1, 7, "a", 3, "2024-01-01", "2024-01-04"), (1, 7, "a", 3, "2024-01-01", "2024-01-04"),
            (2, 7, "a", 2, "2024-01-04", "unknown"), (3, 7, "b", 1, "2024-02-20 10:00:00", "2024-02-21"),
            (4, 8, "a", 0, "2024-01-02", "2024-01-02"), (5, 8, "a", 1, None, "2024-01-02"),
            (6, 9, "b", 1, "2024-02-25", "2024-02-24")]
    spark.createDataFrame(rows, "admission_id long, patient_id long, department string, length_of_stay long, "
                                "admit_date string, discharge_date string").write.parquet(str(tmp_path / "admissions.parquet"))
    return str(tmp_path)


def test_occupancy_worked_example(spark, few_stays, tmp_path):
    got = stays.bed_occupancy_daily(spark, few_stays, str(tmp_path / "out")).orderBy("department", "day").collect()
    assert [(r.department, r.day.day, r.arrivals, r.departures, r.occupied) for r in got] == [
        ("a", 1, 1, 0, 1), ("a", 2, 0, 0, 1), ("a", 3, 0, 0, 1), ("a", 4, 1, 1, 1), ("a", 5, 0, 0, 1), ("a", 6, 0, 1, 0),
        ("b", 20, 1, 0, 1), ("b", 21, 0, 1, 0)]
    aside = spark.read.parquet(os.path.join(tmp_path, "out", "set_aside")).collect()
    assert {(r.admission_id, r.reason) for r in aside} == {
        (4, "not discharged on a later day"), (5, "no admission day"), (6, "not discharged on a later day")}


def test_labels_worked_example(spark, few_stays, tmp_path):
    got = stays.readmission_labels(spark, few_stays, str(tmp_path / "out")).orderBy("admission_id").collect()
    assert [tuple(r) for r in got] == [(1, 7, 0, 0, 47.0, 1), (3, 7, 2, None, 4.0, 0), (4, 8, 0, 0, 54.0, 0)]


def test_unmatched_countries_are_counted(spark, odd, tmp_path):
    countries.country_year_profile(spark, odd, str(tmp_path))
    unmatched = spark.read.parquet(os.path.join(tmp_path, "unmatched"))
    names = {r.name.strip().lower() for r in spark.read.parquet(os.path.join(odd, "countries.parquet")).collect()}
    assert unmatched.count() > 0
    assert not [r for r in unmatched.collect() if r.country.strip().lower() in names]
