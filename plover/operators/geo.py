"""Map layers: geocoding by a gazetteer, markers and the map centre."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.scalar import marker_radius, thousands_label
from plover.operators.ranking import broadcast_if_small, with_row_number

PALETTE_SIZE = 8
DEFAULT_CENTER = (20.0, 0.0)


def geocode(df: DataFrame, gazetteer: DataFrame, key: str = "country") -> DataFrame:
    """Attach ``lat, lon`` where the lower-cased key equals a lower-cased name.

    No trimming: padded names do not match. Unmatched rows are dropped. The
    gazetteer is broadcast when its size check passes.
    """
    places = gazetteer.select(F.lower("name").alias("_key"), "lat", "lon")
    return (df.withColumn("_key", F.lower(key))
              .join(broadcast_if_small(places), "_key", "inner")
              .drop("_key"))


def category_index(df: DataFrame, col: str, out_col: str, modulo: int = PALETTE_SIZE) -> DataFrame:
    """Zero-based position of each distinct non-null value (sorted), modulo ``modulo``."""
    ranked = with_row_number(df.select(col).where(F.col(col).isNotNull()).distinct(), [F.col(col)], "_pos")
    return ranked.select(col, (F.col("_pos") % modulo).cast("int").alias(out_col))


def outbreak_markers(outbreaks: DataFrame, gazetteer: DataFrame, year: int = 2010,
                     diseases: list[str] | None = None, metric: str = "cases") -> DataFrame:
    """Markers of one year's outbreaks: position, value, radius, label, colour.

    ``diseases=None`` keeps every disease, an empty list none. The colour is
    the disease's rank among all diseases of the whole table, so colours do
    not change when the selection does.
    """
    colours = category_index(outbreaks, "disease", "color_index")
    rows = outbreaks.where(F.col("year") == year)
    if diseases is not None:
        rows = rows.where(F.col("disease").isin(list(diseases))) if diseases else rows.where(F.lit(False))
    else:
        rows = rows.where(F.col("disease").isNotNull())
    rows = rows.withColumn("value", F.coalesce(F.col(metric).cast("double"), F.lit(0.0)))
    placed = geocode(rows.select("country", "disease", "value"), gazetteer)
    return (placed.join(broadcast_if_small(colours), "disease", "left")
                  .select("country", "disease", "lat", "lon", "value",
                          marker_radius("value").alias("radius"),
                          thousands_label("value").alias("label"), "color_index"))


def map_center(markers: DataFrame) -> DataFrame:
    """Exact median latitude and longitude of the markers, and their count.

    Spark's exact ``median`` keeps a value-to-count map, so its memory grows
    with the number of distinct coordinates, which is bounded by the
    gazetteer, not by the number of markers. With no markers the centre is
    (20, 0).
    """
    agg = markers.agg(F.median("lat").alias("lat"), F.median("lon").alias("lon"),
                      F.count(F.lit(1)).alias("n_points"))
    return agg.select(F.coalesce("lat", F.lit(DEFAULT_CENTER[0])).alias("lat"),
                      F.coalesce("lon", F.lit(DEFAULT_CENTER[1])).alias("lon"), "n_points")


def map_center_approx(markers: DataFrame, accuracy: int = 100_000) -> DataFrame:
    """Approximate median centre for very large marker sets.

    ``percentile_approx`` with ``accuracy`` bounds the rank error by
    ``n / accuracy``, well inside a 1% rank band, in one pass with partial
    aggregation and bounded memory.
    """
    agg = markers.agg(F.percentile_approx("lat", 0.5, accuracy).alias("lat"),
                      F.percentile_approx("lon", 0.5, accuracy).alias("lon"),
                      F.count(F.lit(1)).alias("n_points"))
    return agg.select(F.coalesce("lat", F.lit(DEFAULT_CENTER[0])).alias("lat"),
                      F.coalesce("lon", F.lit(DEFAULT_CENTER[1])).alias("lon"), "n_points")
