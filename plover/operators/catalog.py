"""Geodata catalogue (STAC-style collections and items) search and listing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

PROVIDER = T.StructType([T.StructField("name", T.StringType()),
                         T.StructField("roles", T.ArrayType(T.StringType()))])
COLLECTION_SCHEMA = T.StructType([
    T.StructField("collection_id", T.StringType()),
    T.StructField("title", T.StringType()),
    T.StructField("license", T.StringType()),
    T.StructField("providers", T.ArrayType(PROVIDER)),
])
ASSET = T.StructType([T.StructField("href", T.StringType()), T.StructField("type", T.StringType())])
FEATURE_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("id", T.StringType()),
    T.StructField("collection", T.StringType()),
    T.StructField("bbox", T.ArrayType(T.DoubleType())),
    T.StructField("properties", T.StructType([T.StructField("datetime", T.StringType()),
                                              T.StructField("gsd", T.DoubleType())])),
    T.StructField("assets", T.MapType(T.StringType(), ASSET)),
])
GEOJSON_SCHEMA = T.StructType([
    T.StructField("type", T.StringType()),
    T.StructField("features", T.ArrayType(T.StructType([
        T.StructField("type", T.StringType()),
        T.StructField("id", T.StringType()),
        T.StructField("geometry", T.StructType([T.StructField("type", T.StringType()),
                                                T.StructField("coordinates", T.StringType())])),
        T.StructField("properties", T.MapType(T.StringType(), T.StringType())),
    ]))),
])


def read_collections_json(spark, path: str) -> DataFrame:
    """Collections from JSON lines with a declared schema (no inference)."""
    return spark.read.schema(COLLECTION_SCHEMA).json(path)


def read_items_json(spark, path: str) -> DataFrame:
    """Item features from JSON lines with a declared schema, flattened.

    ``datetime`` is the RFC 3339 instant as UTC wall time; ``n_assets``
    counts asset entries (0 when null or empty). No row is dropped.
    """
    feats = spark.read.schema(FEATURE_SCHEMA).json(path)
    return feats.select(F.col("id").alias("item_id"), "collection", "bbox",
                        rfc3339_to_utc(F.col("properties.datetime")).alias("datetime"),
                        F.coalesce(F.size("assets"), F.lit(0)).cast("int").alias("n_assets"))


def rfc3339_to_utc(text: Column) -> Column:
    """RFC 3339 text as a UTC wall-clock ``timestamp_ntz`` (null if unparsable).

    The wall time is counted from 1970, not read off the session's clock,
    which shows one hour twice when summer time ends.
    """
    seconds = (F.unix_micros(text.try_cast("timestamp")).cast("decimal(20,0)") / 1_000_000).cast("decimal(18,6)")
    return F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")) + F.make_dt_interval(secs=seconds)


def filter_by_provider(collections: DataFrame, text: str) -> DataFrame:
    """Collections with a provider name containing ``text``, ignoring case.

    Null provider lists, empty lists and null names never match; an empty
    text keeps every collection.
    """
    if not text:
        return collections
    needle = F.lit(text.lower())
    hit = F.exists("providers", lambda p: F.coalesce(F.lower(p["name"]).contains(needle), F.lit(False)))
    return collections.where(F.coalesce(hit, F.lit(False)))


def parse_bbox(text: str | None) -> tuple[float, float, float, float] | None:
    """``'lon_min,lat_min,lon_max,lat_max'`` as four numbers, else None."""
    if not text:
        return None
    parts = [p.strip() for p in text.split(",")]
    if len(parts) != 4:
        return None
    try:
        x0, y0, x1, y1 = (float(p) for p in parts)
    except ValueError:
        return None
    return x0, y0, x1, y1


def _parse_instant(text: str) -> datetime:
    return datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(timezone.utc).replace(tzinfo=None)


def parse_interval(text: str | None) -> tuple[datetime | None, datetime | None] | None:
    """``'start/end'`` RFC 3339 with ``..`` for an open end; None = no filter."""
    if not text or text.strip() in ("..", "../.."):
        return None
    start, _, end = text.partition("/")
    lo = None if start.strip() in ("", "..") else _parse_instant(start.strip())
    hi = None if end.strip() in ("", "..") else _parse_instant(end.strip())
    if lo is None and hi is None:
        return None
    return lo, hi


def search_items(items: DataFrame, collection: str | None, bbox: str | None,
                 interval: str | None, limit: int = 100) -> DataFrame:
    """Items of a collection overlapping a box within a time interval.

    Boxes touch-or-overlap; an item without exactly four bbox values fails a
    box filter, and a null datetime fails a time filter. Returns the first
    ``limit`` items by id (a top-k, not a full sort).
    """
    rows = items
    if collection is not None:
        rows = rows.where(F.col("collection") == collection)
    box = parse_bbox(bbox)
    if box is not None:
        x0, y0, x1, y1 = box
        b = F.col("bbox")
        rows = rows.where((F.size(b) == 4) & (b[0] <= x1) & (b[2] >= x0) & (b[1] <= y1) & (b[3] >= y0))
    span = parse_interval(interval)
    if span is not None:
        when = rfc3339_to_utc(F.col("properties.datetime"))
        cond = when.isNotNull()
        if span[0] is not None:
            cond = cond & (when >= F.lit(span[0]).cast("timestamp_ntz"))
        if span[1] is not None:
            cond = cond & (when <= F.lit(span[1]).cast("timestamp_ntz"))
        rows = rows.where(cond)
    return (rows.select("item_id", "collection", "bbox", F.col("properties.datetime").alias("datetime"))
                .orderBy("item_id").limit(limit))


def list_assets(items: DataFrame) -> DataFrame:
    """One row per asset: key, href, type, file name and whether it is JSON."""
    exploded = items.select("item_id", F.explode("assets").alias("asset_key", "asset"))
    href = F.col("asset.href")
    kind = F.col("asset.type")
    is_json = (F.coalesce(F.lower(kind).contains("json"), F.lit(False))
               | F.coalesce(F.lower(href).endswith(".json"), F.lit(False))
               | F.coalesce(F.lower(href).endswith(".geojson"), F.lit(False)))
    return exploded.select("item_id", "asset_key", href.alias("href"), kind.alias("type"),
                           F.substring_index(href, "/", -1).alias("file_name"),
                           is_json.alias("is_json"))


def preview_features(docs: DataFrame, text_col: str = "content", n: int = 3) -> DataFrame:
    """First ``n`` features of each JSON document that is a FeatureCollection."""
    parsed = docs.withColumn("_doc", F.from_json(F.col(text_col), GEOJSON_SCHEMA))
    keep = parsed.where(F.col("_doc.type") == "FeatureCollection")
    return (keep.select(*[c for c in docs.columns if c != text_col],
                        F.size("_doc.features").alias("n_features"),
                        F.slice(F.coalesce("_doc.features", F.array()), 1, n).alias("preview"))
                .select("*", F.posexplode_outer("preview").alias("position", "feature"))
                .drop("preview"))


def _get(value: str, path: str, kind: str) -> Column:
    return F.try_variant_get(value, path, kind)


def geojson_features(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Features of the GeoJSON documents ``href, body``, and the documents set aside.

    The first table has one row per feature: ``href, position, name,
    geometry_type`` and the box ``lon_min, lat_min, lon_max, lat_max`` around
    all its points. Missing geometries and names give nulls. The second has
    ``href`` and the ``reason`` why a body is not a FeatureCollection.
    """
    # With a mark after the body in one list, text that follows a complete document makes the list invalid or longer.
    parsed = docs.select("href", "body", F.try_parse_json(F.concat(F.lit("["), "body", F.lit(',"end"]'))).alias("_list"))
    whole = F.coalesce(F.size(_get("_list", "$", "array<variant>")) == 2, F.lit(False))
    parsed = parsed.select("href", "body", whole.alias("_whole"), _get("_list", "$[0].type", "string").alias("_type"),
                           _get("_list", "$[0].features", "array<variant>").alias("_features"))
    usable = F.col("_whole") & F.coalesce(F.col("_type") == "FeatureCollection", F.lit(False)) & F.col("_features").isNotNull()
    reason = (F.when(F.col("body").isNull(), "no body").when(~F.col("_whole"), "not valid JSON")
               .when(~F.coalesce(F.col("_type") == "FeatureCollection", F.lit(False)), "not a FeatureCollection").otherwise("features are not a list"))
    features = parsed.where(usable).select("href", F.posexplode("_features").alias("position", "_feature"))
    # A point is an innermost list, however deep the geometry nests it.
    points = F.coalesce(_get("_feature", "$.geometry.coordinates", "variant"), _get("_feature", "$.geometry.geometries", "variant"))
    text = F.regexp_replace(F.to_json(points), r'"bbox":\[[^\]]*\]', "")
    number = r"(-?[0-9][0-9.eE+-]*)"
    part = lambda group: F.transform(F.regexp_extract_all(text, F.lit(rf"\[{number},{number}[^\[\]]*\]"), F.lit(group)), lambda x: x.cast("double"))
    boxed = features.select("href", "position", _get("_feature", "$.properties.name", "string").alias("name"),
                            _get("_feature", "$.geometry.type", "string").alias("geometry_type"), part(1).alias("_lon"), part(2).alias("_lat"))
    return (boxed.select("href", "position", "name", "geometry_type", F.array_min("_lon").alias("lon_min"), F.array_min("_lat").alias("lat_min"),
                         F.array_max("_lon").alias("lon_max"), F.array_max("_lat").alias("lat_max")),
            parsed.where(~usable).select("href", reason.alias("reason")))
