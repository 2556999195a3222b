"""Indicator panels: long ``(country, year, indicator, value)`` tables.

Operators clean an uploaded panel, reshape wide uploads, filter series, pick
each country's latest value, rank countries and list selector domains.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.functions.parsing import nan_to_null, parse_year
from plover.operators.ranking import broadcast_if_small
from plover.sources.tables import require_columns

PANEL_COLUMNS = ["country", "year", "indicator", "value"]
WIDE_ID_COLUMN = "Country Name"
_YEAR_HEADER = re.compile(r"^\d+$")


def is_wide(df: DataFrame) -> bool:
    """A wide upload has a ``Country Name`` column and all-digit year headers."""
    return WIDE_ID_COLUMN in df.columns and any(_YEAR_HEADER.match(c) for c in df.columns)


def melt_wide(df: DataFrame) -> DataFrame:
    """Melt a wide year-per-column upload into the long panel.

    Each year column becomes rows ``(country, year, 'value', cell)``; empty
    cells stay as null values and other text columns are dropped.
    """
    years = [c for c in df.columns if _YEAR_HEADER.match(c)]
    cast = df.select(F.col(WIDE_ID_COLUMN).alias("country"),
                     *[nan_to_null(F.col(f"`{y}`").try_cast("double")).alias(y) for y in years])
    long = cast.unpivot("country", years, "year_text", "value")
    return long.select("country", F.col("year_text").cast("int").alias("year"),
                       F.lit("value").alias("indicator"), "value")


def clean_panel(df: DataFrame) -> DataFrame:
    """Typed long panel: parsable years only, NaN values read as null.

    Country and indicator text stay exactly as given; repeated and revised
    rows are all kept.
    """
    return (df.select("country", parse_year("year").alias("year"), "indicator",
                      nan_to_null(F.col("value").try_cast("double")).alias("value"))
              .where(F.col("year").isNotNull()))


def pivot_long(df: DataFrame) -> DataFrame:
    """Any accepted upload as a clean long panel.

    Wide uploads are melted; long uploads must carry country, year, indicator
    and value (names matched ignoring case).
    """
    if is_wide(df):
        return melt_wide(df)
    return clean_panel(require_columns(df, PANEL_COLUMNS, fold_case=True))


def filter_panel(panel: DataFrame, indicator: str, countries: list[str] | None = None,
                 year_min: int | None = None, year_max: int | None = None) -> DataFrame:
    """Rows of one indicator, optional exact country list, inclusive years.

    ``countries=None`` keeps every country; an empty list keeps none.
    """
    cond = F.col("indicator") == F.lit(indicator)
    if countries is not None:
        cond = cond & F.col("country").isin(list(countries)) if countries else F.lit(False)
    if year_min is not None:
        cond = cond & (F.col("year") >= year_min)
    if year_max is not None:
        cond = cond & (F.col("year") <= year_max)
    return panel.where(cond)


def latest_per_country(panel: DataFrame) -> DataFrame:
    """Each country's greatest year and its value (greatest non-null there).

    One aggregation with map-side partial aggregation: ``max_by`` over the
    pair (year, value) picks the latest year and, within it, the largest
    value; null values sort lowest so they are chosen only when all are null.
    """
    return (panel.groupBy("country")
                 .agg(F.max("year").alias("year"),
                      F.max_by("value", F.struct("year", "value")).alias("last_year_value")))


def top_countries(panel: DataFrame, indicator: str, k: int = 25, year: int | None = None,
                  countries: list[str] | None = None) -> DataFrame:
    """The ``k`` largest values of an indicator in one year.

    The default year is the indicator's latest parsed year over the whole
    panel (a scalar subquery, chosen before any country filter). Exact
    repeated rows count once; ties break by country, then value.
    """
    of_indicator = panel.where(F.col("indicator") == F.lit(indicator))
    year_col: Column = F.lit(year) if year is not None else of_indicator.select(F.max("year")).scalar()
    rows = of_indicator.where((F.col("year") == year_col) & F.col("value").isNotNull())
    if countries is not None:
        rows = rows.where(F.col("country").isin(list(countries))) if countries else rows.where(F.lit(False))
    candidates = rows.select("country", "value").distinct()
    order = [F.col("value").desc(), F.col("country").asc(), F.col("value").asc()]
    top = candidates.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      "country", "value")


def panel_domains(panel: DataFrame) -> DataFrame:
    """Per indicator: sorted distinct countries, their count, first and last year."""
    return (panel.groupBy("indicator")
                 .agg(F.sort_array(F.collect_set("country")).alias("countries"),
                      F.min("year").alias("year_min"), F.max("year").alias("year_max"))
                 .select("indicator", "countries", F.size("countries").cast("long").alias("n_countries"),
                         "year_min", "year_max"))


def preset_members(countries: DataFrame, panel: DataFrame, presets: list[str]) -> DataFrame:
    """Gazetteer countries of each preset whose exact name occurs in the panel.

    The gazetteer side (countries exploded by group, filtered to the presets)
    is broadcast after a size check; the panel is scanned once, keeping only
    the country column, and the distinct result is tiny.
    """
    members = (countries.select(F.explode("groups").alias("preset"), "iso_code", "name")
                        .where(F.col("preset").isin(list(presets))))
    present = panel.select(F.col("country").alias("name")).distinct()
    return (present.join(broadcast_if_small(members), "name")
                   .select("preset", "iso_code", "name").distinct())
