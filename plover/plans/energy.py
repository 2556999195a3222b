"""Energy and emissions jobs over the ``energy_emissions`` table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.operators import energy as E
from plover.sources.tables import read_table

DEFAULT_PATTERN = "dal"


def emissions_timeline(spark: SparkSession, root: str, pattern: str = DEFAULT_PATTERN,
                       min_year: int = 1960) -> DataFrame:
    """Timeline from ``min_year`` of entities whose name or code matches ``pattern``."""
    return E.emissions_timeline(read_table(spark, root, "energy_emissions"), pattern, min_year)


EMISSIONS_TIMELINE_SQL = f"""
SELECT country, iso_code, year,
       coalesce(CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's', 'NA') AS decade,
       CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2,
       CASE WHEN isnan(energy_per_capita) THEN NULL ELSE energy_per_capita END AS energy_per_capita,
       CASE WHEN isnan(primary_energy_consumption) THEN NULL ELSE primary_energy_consumption END
         AS primary_energy_consumption
FROM energy_emissions
WHERE (coalesce(regexp_matches(country, '{DEFAULT_PATTERN}', 'i'), false)
       OR coalesce(regexp_matches(iso_code, '{DEFAULT_PATTERN}', 'i'), false))
  AND year >= 1960
"""


def energy_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Total energy, renewable share and emissions per entity and year."""
    return E.energy_kpis(read_table(spark, root, "energy_emissions"))


# One row per (country, year): the greatest co2, null lowest.
_ONE_ROW_SQL = """
WITH c AS (
  SELECT country, year,
         CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS co2,
         CASE WHEN isnan(primary_energy_consumption) THEN NULL ELSE primary_energy_consumption END AS pec,
         CASE WHEN isnan(fossil_share) THEN NULL ELSE fossil_share END AS f,
         CASE WHEN isnan(renewables_share) THEN NULL ELSE renewables_share END AS r,
         CASE WHEN isnan(nuclear_share) THEN NULL ELSE nuclear_share END AS n,
         CASE WHEN isnan(solar_share) THEN NULL ELSE solar_share END AS s
  FROM energy_emissions
), o AS (
  SELECT *, row_number() OVER (PARTITION BY country, year ORDER BY co2 DESC NULLS LAST) AS rn FROM c
)
SELECT * FROM o WHERE rn = 1
"""

ENERGY_KPIS_SQL = f"""
WITH one AS ({_ONE_ROW_SQL})
SELECT country, year, pec AS total_energy, r AS pct_renewables, co2 FROM one
"""


def energy_mix_long(spark: SparkSession, root: str) -> DataFrame:
    """Energy mix per entity and year, rescaled so the three main shares sum to 100."""
    return E.energy_mix_long(read_table(spark, root, "energy_emissions"))


ENERGY_MIX_LONG_SQL = f"""
WITH one AS ({_ONE_ROW_SQL}),
w AS (SELECT country, year, f, r, n, s, f + r + n AS t FROM one)
SELECT country, year, energy, pct FROM (
  SELECT country, year, 'fossil' AS energy, CASE WHEN t <> 0 THEN f * 100 / t END AS pct FROM w
  UNION ALL SELECT country, year, 'renewables', CASE WHEN t <> 0 THEN r * 100 / t END FROM w
  UNION ALL SELECT country, year, 'nuclear', CASE WHEN t <> 0 THEN n * 100 / t END FROM w
  UNION ALL SELECT country, year, 'solar', CASE WHEN t <> 0 THEN s * 100 / t END FROM w
)
"""


def energy_story_payload(spark: SparkSession, root: str, **options) -> DataFrame:
    """Per entity and year, the nested JSON payload of an energy mix chart; ``options`` as in ``story_payload``."""
    return E.story_payload(read_table(spark, root, "energy_emissions"), **options)


def energy_decade_means(spark: SparkSession, root: str) -> DataFrame:
    """Per entity and decade: mean emissions, energy use and rescaled mix.

    Built on one row per (country, year) (greatest co2), so revised years
    count once; means ignore missing values.
    """
    return E.decade_means(read_table(spark, root, "energy_emissions"))


ENERGY_DECADE_MEANS_SQL = f"""
WITH one AS ({_ONE_ROW_SQL}),
w AS (SELECT country, coalesce(CAST(CAST(floor(year / 10) * 10 AS BIGINT) AS VARCHAR) || 's', 'NA') AS decade,
             co2, pec, CASE WHEN f + r + n <> 0 THEN f * 100 / (f + r + n) END AS fossil_pct,
             CASE WHEN f + r + n <> 0 THEN r * 100 / (f + r + n) END AS renewables_pct,
             CASE WHEN f + r + n <> 0 THEN n * 100 / (f + r + n) END AS nuclear_pct
      FROM one)
SELECT country, decade, CAST(count(*) AS BIGINT) AS n_years, avg(co2) AS co2_mean,
       avg(pec) AS primary_energy_mean, avg(fossil_pct) AS fossil_pct_mean,
       avg(renewables_pct) AS renewables_pct_mean, avg(nuclear_pct) AS nuclear_pct_mean
FROM w GROUP BY country, decade
"""
