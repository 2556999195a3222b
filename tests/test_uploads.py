"""Uploads of foreign shape: JSON in two forms, external panels, map documents. All contents are made up for the tests."""

from __future__ import annotations

import json

import pytest

from plover.operators import catalog as C
from plover.plans import catalog, intents, panel
from plover.sources.json import read_json_upload
from tests.oracle import assert_same


def upload(folder, name: str, content) -> str:
    path = folder / f"{name}.json"
    path.write_text(content if isinstance(content, str) else json.dumps(content))
    return str(path)


def test_both_json_forms_give_the_same_rows(spark, tmp_path):
    rows = [{"TEXT": "hi", "Intent": " Greet\t", "answer": None, "more": [1]}, {"Intent": "bye", "TEXT": "", "answer": "so long"},
            {"TEXT": None, "Intent": "x"}, {"TEXT": "y", "Intent": None}, {"TEXT": "hi", "Intent": " Greet\t", "answer": None}]
    columns = {name: {str(9 - i): row.get(name) for i, row in enumerate(rows)} for name in ("answer", "Intent", "TEXT")}
    paths = [upload(tmp_path, "a", rows), upload(tmp_path, "b", columns), upload(tmp_path, "c", []), upload(tmp_path, "d", "\n " + json.dumps(columns))]
    found: dict[str, list] = {}
    for r in intents.ingest_examples(spark, paths, str(tmp_path / "out")).collect():
        found.setdefault(r.form, []).append((r.text, r.intent, r.answer, r.example_id))
    want = sorted([("hi", "greet", None, None), ("", "bye", "so long", None), ("hi", "greet", None, None)], key=repr)
    assert sorted(found["records"], key=repr) == want and sorted(found["columns"], key=repr) == sorted(want * 2, key=repr)


@pytest.mark.parametrize("content, message", [([{"text": "a"}], "intent"), ({"Intent": {"0": "a"}}, "text"), ("no json", "neither"), ('[{"text": ', "neither")])
def test_unusable_json_uploads(spark, tmp_path, content, message):
    with pytest.raises(ValueError, match=message):
        read_json_upload(spark, upload(tmp_path, "bad", content), ["text", "intent"])


def test_external_panel(spark, odd):
    assert_same(panel.panel_external_import(spark, odd), odd, panel.PANEL_EXTERNAL_IMPORT_SQL)
    with pytest.raises(ValueError, match="gdp"):
        panel.panel_external_import(spark, odd, value="gdp")
    instead = panel.panel_external_import(spark, odd, year="iso_code")
    assert_same(instead, odd, panel.PANEL_INGEST_SQL)


def points(value) -> list[list[float]]:
    if isinstance(value, list):
        return [value] if value and not isinstance(value[0], list) else [p for v in value for p in points(v)]
    return []


def plain_features(body: str | None) -> list[tuple] | None:
    try:
        doc = json.loads(body or "")
    except ValueError:
        return None
    if not isinstance(doc, dict) or doc.get("type") != "FeatureCollection" or not isinstance(doc.get("features"), list):
        return None
    out = []
    for i, feature in enumerate(doc["features"]):
        geometry = (feature or {}).get("geometry") or {}
        lon, lat = zip(*[p[:2] for p in points(geometry.get("coordinates"))]) if geometry.get("coordinates") else ((), ())
        box = (min(lon), min(lat), max(lon), max(lat)) if lon else (None,) * 4
        out.append((i, ((feature or {}).get("properties") or {}).get("name"), geometry.get("type"), *box))
    return out


def test_map_documents(spark):
    collection = lambda *features: json.dumps({"features": list(features), "type": "FeatureCollection"})
    shape = lambda kind, coordinates: {"geometry": {"type": kind, "coordinates": coordinates}, "properties": {"name": kind.lower()}}
    bodies = [collection(), collection(shape("Point", [1, -2.5e1, 400]), shape("Polygon", [[[1, 2], [3, -4], [0.5, 9]]]), None, {"geometry": None}),
              collection(shape("MultiPolygon", [[[[5, 6], [7, 8]]], [[[-179.5, 1], [2, 3]], [[4, 4.25], [4, 4]]]]), shape("LineString", [])),
              None, "", "{", '{"type": "Feature"}', "[]", "<html>", collection() + " more", collection() + "," + collection(), '{"type": "FeatureCollection", "features": {}}']
    features, aside = C.geojson_features(spark.createDataFrame([(str(i), b) for i, b in enumerate(bodies)], "href string, body string"))
    want = {str(i): plain_features(b) for i, b in enumerate(bodies)}
    assert sorted(map(tuple, features.collect())) == sorted((href, *f) for href, found in want.items() for f in found or [])
    assert {r.href for r in aside.collect()} == {href for href, found in want.items() if found is None}


def test_catalogue_features(spark, odd, tmp_path):
    got = catalog.catalog_feature_ingest(spark, odd, str(tmp_path))
    assets = C.list_assets(spark.read.parquet(f"{odd}/stac_items.parquet")).collect()
    bodies = {r.href: r.body for r in spark.read.parquet(f"{odd}/asset_documents.parquet").collect()}
    want = [(a.item_id, a.asset_key, *f) for a in assets for f in plain_features(bodies.get(a.href)) or []]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    aside = [r.href for r in spark.read.parquet(str(tmp_path / "set_aside")).collect()]
    known = {a.href for a in assets}
    assert sorted(aside) == sorted(h for h, body in bodies.items() if h not in known or plain_features(body) is None)
