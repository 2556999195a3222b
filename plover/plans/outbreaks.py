"""Outbreak map jobs over the ``outbreaks`` table and the ``countries`` gazetteer."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import geo
from plover.sources.tables import read_table

DEFAULT_YEAR = 2010


def outbreak_map_layer(spark: SparkSession, root: str, year: int = DEFAULT_YEAR,
                       diseases: list[str] | None = None, metric: str = "cases") -> DataFrame:
    """Markers for one year's outbreaks of the chosen diseases."""
    return geo.outbreak_markers(read_table(spark, root, "outbreaks"),
                                read_table(spark, root, "countries"), year, diseases, metric)


OUTBREAK_MAP_LAYER_SQL = """
WITH d AS (
  SELECT disease, CAST((row_number() OVER (ORDER BY disease) - 1) % 8 AS INTEGER) AS color_index
  FROM (SELECT DISTINCT disease FROM outbreaks WHERE disease IS NOT NULL)
), o AS (
  SELECT country, disease, coalesce(CAST(cases AS DOUBLE), 0.0) AS value
  FROM outbreaks WHERE year = 2010 AND disease IS NOT NULL
)
SELECT o.country, o.disease, c.lat, c.lon, o.value,
       least(greatest(sqrt(o.value), 5.0), 40.0) AS radius,
       format('{:,}', CAST(trunc(o.value) AS BIGINT)) AS label,
       d.color_index
FROM o JOIN countries c ON lower(o.country) = lower(c.name)
LEFT JOIN d ON d.disease = o.disease
"""


def outbreak_map_center(spark: SparkSession, root: str) -> DataFrame:
    """Median latitude and longitude of the default map layer's markers."""
    return geo.map_center(outbreak_map_layer(spark, root))


OUTBREAK_MAP_CENTER_SQL = """
WITH m AS (
  SELECT c.lat, c.lon FROM outbreaks o JOIN countries c ON lower(o.country) = lower(c.name)
  WHERE o.year = 2010 AND o.disease IS NOT NULL
)
SELECT coalesce(median(lat), 20.0) AS lat, coalesce(median(lon), 0.0) AS lon,
       CAST(count(*) AS BIGINT) AS n_points FROM m
"""


def outbreak_map_center_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median centre of the default map layer, rank error under 1%."""
    return geo.map_center_approx(outbreak_map_layer(spark, root))


def outbreak_fatality_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Reports, cases, deaths and case-fatality rate of each disease and year; repeated rows count once."""
    rows = read_table(spark, root, "outbreaks").distinct()
    both = F.col("cases").isNotNull() & F.col("deaths").isNotNull()
    known = lambda c: F.sum(F.when(both, F.col(c))).cast("double")
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return rows.groupBy("year", "disease").agg(F.count(F.lit(1)).alias("reports"), total("cases"), total("deaths"),
                                               (100 * F.try_divide(known("deaths"), known("cases"))).alias("fatality_pct"))


OUTBREAK_FATALITY_TIMELINE_SQL = """
SELECT year, disease, count(*) AS reports, CAST(coalesce(sum(cases), 0) AS BIGINT) AS cases, CAST(coalesce(sum(deaths), 0) AS BIGINT) AS deaths,
       100.0 * sum(deaths) FILTER (cases IS NOT NULL AND deaths IS NOT NULL)
             / nullif(sum(cases) FILTER (cases IS NOT NULL AND deaths IS NOT NULL), 0) AS fatality_pct
FROM (SELECT DISTINCT * FROM outbreaks) GROUP BY year, disease
"""
