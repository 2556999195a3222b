"""Indicator panel jobs over the ``indicator_values`` and ``countries`` tables.

Each job takes ``(spark, root)`` where ``root`` is the folder of the tables.
The SQL constants state the same results for DuckDB over the same tables and
serve as independent checks.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators import panel as P
from plover.operators.cleaning import to_panel
from plover.session import scratch_dir
from plover.sources.tables import read_table, require_columns, write_parquet

DEFAULT_INDICATOR = "IX.POV.00000"
DEFAULT_PRESETS = ["G7", "BRICS"]

# Clean panel in DuckDB: stripped year text read as a number, kept when whole.
CLEAN_PANEL_SQL = r"""
WITH t AS (
  SELECT country, indicator, CASE WHEN isnan(value) THEN NULL ELSE value END AS value,
         regexp_replace(year, '^\s+|\s+$', '', 'g') AS ytxt
  FROM indicator_values
), n AS (
  SELECT *, CASE WHEN regexp_full_match(ytxt, '[+-]?(\d+\.?\d*|\.\d+)') THEN TRY_CAST(ytxt AS DOUBLE) END AS ynum
  FROM t
)
SELECT country, CAST(ynum AS INTEGER) AS year, indicator, value
FROM n WHERE ynum IS NOT NULL AND floor(ynum) = ynum
"""


def clean_panel(spark: SparkSession, root: str) -> DataFrame:
    return P.clean_panel(read_table(spark, root, "indicator_values"))


def panel_ingest(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Validate an indicator upload, reshape it to long form and store it.

    The upload may be long (country, year, indicator, value in any case) or
    wide (a ``Country Name`` column and one column per year). The clean panel
    is written as Parquet and returned as read back from storage.
    """
    upload = read_table(spark, root, "indicator_values")
    panel = P.pivot_long(upload)
    path = out_dir or scratch_dir(spark, "panel")
    return write_parquet(panel.select(*P.PANEL_COLUMNS), path)


PANEL_INGEST_SQL = CLEAN_PANEL_SQL


def import_external(external: DataFrame, fallback: Callable[[], DataFrame], country: str, year: str, value: str, indicator: str) -> DataFrame:
    """Map three columns of a foreign table onto the panel, under one indicator name.

    Rows without a whole-numbered year are left out, all others are kept. When
    none is left, the result is ``fallback()``. A column that the table lacks
    raises ``ValueError``.
    """
    require_columns(external, [country, year, value])
    mapped = to_panel(external, country, year, value, indicator)
    return fallback() if mapped.isEmpty() else mapped


def panel_external_import(spark: SparkSession, root: str, country: str = "country", year: str = "year", value: str = "co2",
                          indicator: str = "external_indicator") -> DataFrame:
    """Energy and emissions table as an external indicator; the indicator panel when it has no usable row."""
    return import_external(read_table(spark, root, "energy_emissions"), lambda: panel_ingest(spark, root).select(*P.PANEL_COLUMNS),
                           country, year, value, indicator)


PANEL_EXTERNAL_IMPORT_SQL = """
SELECT country, year, 'external_indicator' AS indicator, CASE WHEN isnan(co2) THEN NULL ELSE co2 END AS value
FROM energy_emissions WHERE year IS NOT NULL
"""


def indicator_series_filter(spark: SparkSession, root: str, indicator: str = DEFAULT_INDICATOR,
                            countries: list[str] | None = None, year_min: int | None = 2000,
                            year_max: int | None = 2020) -> DataFrame:
    """Rows of one indicator for chosen countries and years, sorted for a chart."""
    rows = P.filter_panel(clean_panel(spark, root), indicator, countries, year_min, year_max)
    return (rows.select("country", "year", "value")
                .orderBy("country", "year", F.col("value").asc_nulls_last()))


INDICATOR_SERIES_FILTER_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL})
SELECT country, year, value FROM p
WHERE indicator = '{DEFAULT_INDICATOR}' AND year BETWEEN 2000 AND 2020
ORDER BY country, year, value NULLS LAST
"""


def indicator_latest_values(spark: SparkSession, root: str, indicator: str = DEFAULT_INDICATOR,
                            countries: list[str] | None = None, year_min: int | None = None,
                            year_max: int | None = None) -> DataFrame:
    """Each country's latest year of one indicator and its value."""
    rows = P.filter_panel(clean_panel(spark, root), indicator, countries, year_min, year_max)
    return P.latest_per_country(rows)


INDICATOR_LATEST_VALUES_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL}),
f AS (SELECT * FROM p WHERE indicator = '{DEFAULT_INDICATOR}'),
m AS (SELECT country, max(year) AS year FROM f GROUP BY country)
SELECT m.country, m.year, max(f.value) AS last_year_value
FROM m JOIN f ON f.country = m.country AND f.year = m.year
GROUP BY m.country, m.year
"""


def indicator_top_countries(spark: SparkSession, root: str, indicator: str = DEFAULT_INDICATOR,
                            k: int = 25, year: int | None = None,
                            countries: list[str] | None = None) -> DataFrame:
    """Top ``k`` countries by an indicator's value in one year (default: latest)."""
    return P.top_countries(clean_panel(spark, root), indicator, k, year, countries)


INDICATOR_TOP_COUNTRIES_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL}),
f AS (SELECT * FROM p WHERE indicator = '{DEFAULT_INDICATOR}'),
c AS (SELECT DISTINCT country, value FROM f
      WHERE value IS NOT NULL AND year = (SELECT max(year) FROM f))
SELECT CAST(row_number() OVER (ORDER BY value DESC, country, value) AS INTEGER) AS rank, country, value
FROM c ORDER BY value DESC, country, value LIMIT 25
"""


def panel_domains(spark: SparkSession, root: str) -> DataFrame:
    """Per indicator: sorted countries, their count, first and last year."""
    return P.panel_domains(clean_panel(spark, root))


PANEL_DOMAINS_SQL = f"""
WITH p AS ({CLEAN_PANEL_SQL})
SELECT indicator, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
       CAST(count(DISTINCT country) AS BIGINT) AS n_countries,
       min(year) AS year_min, max(year) AS year_max
FROM p GROUP BY indicator
"""


def preset_members(spark: SparkSession, root: str, presets: list[str] | None = None) -> DataFrame:
    """Members of each group preset (G7, BRICS) that occur in the panel."""
    return P.preset_members(read_table(spark, root, "countries"),
                            read_table(spark, root, "indicator_values"),
                            presets or DEFAULT_PRESETS)


PRESET_MEMBERS_SQL = """
SELECT DISTINCT g.preset, c.iso_code, c.name
FROM countries c, unnest(c.groups) AS g(preset)
WHERE g.preset IN ('G7', 'BRICS')
  AND c.name IN (SELECT country FROM indicator_values)
"""
