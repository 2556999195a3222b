"""Geodata catalogue jobs over ``stac_collections`` and ``stac_items``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import catalog as C
from plover.session import scratch_dir
from plover.sources.tables import read_table, write_parquet

DEFAULT_PROVIDER_TEXT = "survey"
DEFAULT_COLLECTION = "ortho-mosaic-10cm"
DEFAULT_BBOX = "7.0,46.0,8.0,47.0"
DEFAULT_INTERVAL = "2018-01-01T00:00:00Z/.."


def catalog_collection_search(spark: SparkSession, root: str,
                              text: str = DEFAULT_PROVIDER_TEXT) -> DataFrame:
    """Collections whose provider names contain ``text``, ignoring case."""
    found = C.filter_by_provider(read_table(spark, root, "stac_collections"), text)
    return found.select("collection_id", "title", "license")


CATALOG_COLLECTION_SEARCH_SQL = f"""
SELECT collection_id, title, license FROM stac_collections
WHERE coalesce(list_bool_or(list_transform(providers,
        lambda p: coalesce(contains(lower(p.name), '{DEFAULT_PROVIDER_TEXT}'), false))), false)
"""


def catalog_item_search(spark: SparkSession, root: str, collection: str = DEFAULT_COLLECTION,
                        bbox: str = DEFAULT_BBOX, interval: str = DEFAULT_INTERVAL,
                        limit: int = 100) -> DataFrame:
    """First ``limit`` items by id of a collection, box and time interval."""
    return C.search_items(read_table(spark, root, "stac_items"), collection, bbox, interval, limit)


CATALOG_ITEM_SEARCH_SQL = f"""
SELECT item_id, collection, bbox, properties.datetime AS datetime FROM stac_items
WHERE collection = '{DEFAULT_COLLECTION}'
  AND len(bbox) = 4 AND bbox[1] <= 8.0 AND bbox[3] >= 7.0 AND bbox[2] <= 47.0 AND bbox[4] >= 46.0
  AND TRY_CAST(properties.datetime AS TIMESTAMPTZ) >= TIMESTAMPTZ '2018-01-01 00:00:00+00'
ORDER BY item_id LIMIT 100
"""


def catalog_asset_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per asset of every item, with file name and JSON flag."""
    return C.list_assets(read_table(spark, root, "stac_items"))


CATALOG_ASSET_LISTING_SQL = """
WITH a AS (
  SELECT item_id, unnest(map_keys(assets)) AS asset_key, unnest(map_values(assets)) AS asset
  FROM stac_items WHERE assets IS NOT NULL
)
SELECT item_id, asset_key, asset.href AS href, asset.type AS type,
       CASE WHEN asset.href IS NULL THEN NULL
            ELSE regexp_extract(asset.href, '[^/]*$') END AS file_name,
       coalesce(contains(lower(asset.type), 'json'), false)
         OR coalesce(ends_with(lower(asset.href), '.json'), false)
         OR coalesce(ends_with(lower(asset.href), '.geojson'), false) AS is_json
FROM a
"""


def ingest_catalog(spark: SparkSession, collections_path: str, items_path: str,
                   out_dir: str) -> DataFrame:
    """Read catalogue JSON dumps with declared schemas and write typed tables.

    Writes ``collections`` and ``items`` Parquet tables below ``out_dir`` and
    returns the items table read back.
    """
    collections = C.read_collections_json(spark, collections_path)
    write_parquet(collections, os.path.join(out_dir, "collections"))
    items = C.read_items_json(spark, items_path)
    return write_parquet(items, os.path.join(out_dir, "items"))


def catalog_ingest_from_dumps(spark: SparkSession, dumps_dir: str) -> DataFrame:
    """Ingest ``collections.jsonl`` and ``items.jsonl`` found in ``dumps_dir``."""
    return ingest_catalog(spark, os.path.join(dumps_dir, "collections.jsonl"),
                          os.path.join(dumps_dir, "items.jsonl"), scratch_dir(spark, "catalog"))


def catalog_feature_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Map features behind the catalogue's assets, with their bounding boxes.

    Writes ``features``, one row per asset and feature, and ``set_aside``, the
    documents that are not a FeatureCollection or that no asset points to, with
    the reason. Returns the features.
    """
    out = out_dir or scratch_dir(spark, "catalog-features")
    docs = read_table(spark, root, "asset_documents")
    features, unusable = C.geojson_features(docs)
    assets = C.list_assets(read_table(spark, root, "stac_items")).where(F.col("href").isNotNull()).select("item_id", "asset_key", "href")
    unknown = docs.join(assets, "href", "left_anti").select("href", F.lit("no asset has this address").alias("reason"))
    write_parquet(unusable.unionByName(unknown.join(unusable, "href", "left_anti")), os.path.join(out, "set_aside"))
    return write_parquet(assets.join(features, "href").select(
        "item_id", "asset_key", "position", "name", "geometry_type", "lon_min", "lat_min", "lon_max", "lat_max"), os.path.join(out, "features"))
