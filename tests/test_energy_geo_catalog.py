"""Energy, outbreak map and catalogue jobs against DuckDB, plus edge cases."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from plover.operators import catalog as C
from plover.operators import energy as E
from plover.operators import geo
from plover.plans import catalog, energy, outbreaks
from tests.oracle import assert_same, duck

CASES = [
    (energy.emissions_timeline, energy.EMISSIONS_TIMELINE_SQL),
    (energy.energy_kpis, energy.ENERGY_KPIS_SQL),
    (energy.energy_mix_long, energy.ENERGY_MIX_LONG_SQL),
    (energy.energy_decade_means, energy.ENERGY_DECADE_MEANS_SQL),
    (outbreaks.outbreak_map_layer, outbreaks.OUTBREAK_MAP_LAYER_SQL),
    (outbreaks.outbreak_map_center, outbreaks.OUTBREAK_MAP_CENTER_SQL),
    (outbreaks.outbreak_fatality_timeline, outbreaks.OUTBREAK_FATALITY_TIMELINE_SQL),
    (catalog.catalog_collection_search, catalog.CATALOG_COLLECTION_SEARCH_SQL),
    (catalog.catalog_item_search, catalog.CATALOG_ITEM_SEARCH_SQL),
    (catalog.catalog_asset_listing, catalog.CATALOG_ASSET_LISTING_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, odd, job, sql):
    assert_same(job(spark, odd), odd, sql)


def test_center_approx_within_rank_band(spark, odd):
    got = outbreaks.outbreak_map_center_approx(spark, odd).collect()[0]
    pts = duck(odd, """SELECT c.lat, c.lon FROM outbreaks o JOIN countries c ON lower(o.country) = lower(c.name)
                       WHERE o.year = 2010 AND o.disease IS NOT NULL""")
    n = len(pts)
    assert got.n_points == n
    for col in ("lat", "lon"):
        ordered = sorted(pts[col])
        band = [ordered[i] for i in range(n) if abs(i - n / 2) <= 0.01 * n + 1]
        assert getattr(got, col) in band


def test_decade_and_mix_edge_rows(spark):
    df = spark.createDataFrame(
        [("Dalland", "DAL", 1987, 5.0, 0.0, 0.0, 0.0, 0.0, float("nan")),
         ("Dalland", "DAL", 1987, 7.0, 60.0, 30.0, 10.0, 3.0, 1.0),
         ("Zed", None, 1959, None, 50.0, 50.0, 0.0, 10.0, 1.0)],
        "country string, iso_code string, year int, co2 double, fossil_share double, "
        "renewables_share double, nuclear_share double, solar_share double, energy_per_capita double")
    mix = {(r.country, r.energy): r.pct for r in E.energy_mix_long(df).collect()}
    assert mix[("Dalland", "fossil")] == pytest.approx(60.0)
    assert mix[("Dalland", "solar")] == pytest.approx(3.0)
    assert mix[("Zed", "renewables")] == pytest.approx(50.0)
    tl = E.emissions_timeline(df, "dal", 1960).collect()
    assert {r.decade for r in tl} == {"1980s"} and len(tl) == 2
    assert all(r.energy_per_capita is None or r.energy_per_capita == 1.0 for r in tl)


def test_regex_characters_and_empty_pattern(spark):
    df = spark.createDataFrame([("A (b)", None, 2000, 1.0), ("Ärk", "xyz", 2000, 2.0), (None, None, 2000, 3.0)],
                               "country string, iso_code string, year int, co2 double")
    assert E.search_entities(df, r"\(B\)", 1960).count() == 1
    assert E.search_entities(df, "ärk", 1960).count() == 1
    assert E.search_entities(df, "", 1960).count() == 3


def test_story_payload_shape(spark, odd):
    row = energy.energy_story_payload(spark, odd).where("year = 2010").limit(1).collect()[0]
    doc = json.loads(row.payload)
    assert set(doc) == {"year", "series", "kpis", "focus", "chapter", "meta"}
    assert [s["key"] for s in doc["series"]] == ["fossil", "renewables", "nuclear", "solar"]
    assert set(doc["kpis"]) == {"total_energy", "pct_renewables", "co2"}
    row = energy.energy_story_payload(spark, odd, series={"solar": ("Sun", "#aa0")}, title="Roofs").first()
    doc = json.loads(row.payload)
    assert [(s["key"], s["label"], s["color"]) for s in doc["series"]] == [("solar", "Sun", "#aa0")]
    assert doc["meta"]["title"] == "Roofs"


def test_story_chapter_selects_energies(spark, odd):
    chapters = {"Power": ["renewables", "nuclear"], "Roofs": ["solar"]}
    picked = {"nuclear": ("Atom", "#00a"), "fossil": ("Coal", "#000"), "renewables": ("Wind", "#0a0")}

    def shown(chapter):
        row = energy.energy_story_payload(spark, odd, series=picked, chapter=chapter, chapters=chapters).first()
        return [(s["key"], s["label"]) for s in json.loads(row.payload)["series"]]

    assert shown("Power") == [("nuclear", "Atom"), ("renewables", "Wind")]
    assert shown("Roofs") == [("solar", "Solar")]
    assert shown("Other") == [("nuclear", "Atom"), ("fossil", "Coal"), ("renewables", "Wind")]


def test_marker_values(spark):
    df = spark.createDataFrame([("a", "d", 9.0), ("a", "d", 400.0), ("a", "d", 10000.0), ("a", "d", None),
                                ("a", "d", 12345.9)], "country string, disease string, cases double")
    gaz = spark.createDataFrame([("A", 1.0, 2.0)], "name string, lat double, lon double")
    rows = geo.outbreak_markers(df.withColumn("year", F.lit(2010)),
                                gaz).collect()
    got = sorted((r.value, r.radius, r.label) for r in rows)
    assert got == [(0.0, 5.0, "0"), (9.0, 5.0, "9"), (400.0, 20.0, "400"), (10000.0, 40.0, "10,000"),
                   (12345.9, 40.0, "12,345")]


def test_empty_center_defaults(spark):
    empty = spark.createDataFrame([], "lat double, lon double")
    assert tuple(geo.map_center(empty).collect()[0]) == (20.0, 0.0, 0)


def test_bbox_and_interval_parsing():
    assert C.parse_bbox(" 1, 2,3 ,4") == (1.0, 2.0, 3.0, 4.0)
    assert C.parse_bbox("1,2,3") is None and C.parse_bbox("a,b,c,d") is None
    assert C.parse_interval("../..") is None and C.parse_interval("") is None
    lo, hi = C.parse_interval("2018-01-01T00:00:00Z/..")
    assert hi is None and lo.year == 2018


def test_instants_at_the_end_of_summer_time(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Zurich")
    try:
        df = spark.createDataFrame([("2024-10-27T00:30:00Z",), ("2024-10-27T01:30:00Z",), ("n/a",)], "t string")
        got = df.select(C.rfc3339_to_utc(F.col("t")).cast("string")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [r[0] for r in got] == ["2024-10-27 00:30:00", "2024-10-27 01:30:00", None]
