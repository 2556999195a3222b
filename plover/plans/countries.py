"""One table per country and year from indicators, energy and outbreaks."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.parsing import nan_to_null, normalize_label, parse_year
from plover.operators.ranking import broadcast_if_small
from plover.session import scratch_dir
from plover.sources.tables import read_table, write_parquet


def country_year_profile(spark: SparkSession, root: str, out_dir: str | None = None) -> DataFrame:
    """Indicators, emissions, energy and outbreak totals of each gazetteer country and year.

    Country names match without regard to case and outer white space. Of
    repeated figures the greatest counts; outbreak reports are summed, equal ones
    once. Writes ``profile`` and, for names that match no country, ``unmatched``
    with the number of rows per source.
    """
    out = out_dir or scratch_dir(spark, "country-profile")
    known = read_table(spark, root, "countries").groupBy(normalize_label("name").alias("_key")).agg(
        F.min_by(F.struct("iso_code", "name", "region"), "iso_code").alias("place"))
    known = broadcast_if_small(known)
    sources = {
        "indicator_values": read_table(spark, root, "indicator_values").select(
            "country", parse_year("year").alias("year"), "indicator", nan_to_null("value").alias("value")),
        "energy_emissions": read_table(spark, root, "energy_emissions").select(
            "country", "year", nan_to_null("co2").alias("co2"), nan_to_null("primary_energy_consumption").alias("primary_energy")),
        "outbreaks": read_table(spark, root, "outbreaks").select("country", "year", "disease", "cases", "deaths"),
    }
    keyed = {name: rows.withColumn("_key", normalize_label("country")) for name, rows in sources.items()}
    unmatched = [rows.join(known, "_key", "left_anti").groupBy("country").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(name).alias("source"), "country", "rows") for name, rows in keyed.items()]
    write_parquet(reduce(DataFrame.unionByName, unmatched), os.path.join(out, "unmatched"))

    placed = {name: rows.join(known, "_key").where(F.col("year").isNotNull()) for name, rows in keyed.items()}
    values = placed["indicator_values"].groupBy("place", "year", "indicator").agg(F.max("value").alias("value"))
    entry = F.when(F.col("value").isNotNull(), F.struct("indicator", "value"))
    parts = [
        values.groupBy("place", "year").agg(F.map_from_entries(F.collect_list(entry)).alias("indicators")),
        placed["energy_emissions"].groupBy("place", "year").agg(F.max("co2").alias("co2"), F.max("primary_energy").alias("primary_energy")),
        placed["outbreaks"].select("place", "year", "disease", "cases", "deaths").distinct()
                           .groupBy("place", "year").agg(F.sum("cases").alias("cases"), F.sum("deaths").alias("deaths")),
    ]
    parts = [p.withColumn("year", F.col("year").cast("int")) for p in parts]
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("place", "year").agg(
        F.first("indicators", ignorenulls=True).alias("indicators"),
        *[F.max(c).alias(c) for c in ("co2", "primary_energy", "cases", "deaths")])
    none = F.map_from_arrays(F.array().cast("array<string>"), F.array().cast("array<double>"))
    return write_parquet(merged.select("place.*", "year", F.coalesce("indicators", none).alias("indicators"),
                                       "co2", "primary_energy", "cases", "deaths"), os.path.join(out, "profile"))


COUNTRY_YEAR_PROFILE_SQL = r"""
WITH k AS (SELECT lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS k, arg_min(iso_code, iso_code) AS iso_code,
                  arg_min(name, iso_code) AS name, arg_min(region, iso_code) AS region FROM countries GROUP BY ALL),
i AS (SELECT k, TRY_CAST(TRY_CAST(trim(year) AS DOUBLE) AS INTEGER) AS year, indicator,
             max(CASE WHEN NOT isnan(value) THEN value END) AS v
      FROM indicator_values JOIN k ON k = lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) GROUP BY ALL),
im AS (SELECT k, year, map_from_entries(coalesce(list((indicator, v)) FILTER (v IS NOT NULL), [])) AS indicators
       FROM i WHERE year IS NOT NULL GROUP BY ALL),
e AS (SELECT k, year, max(CASE WHEN NOT isnan(co2) THEN co2 END) AS co2,
             max(CASE WHEN NOT isnan(primary_energy_consumption) THEN primary_energy_consumption END) AS primary_energy
      FROM energy_emissions JOIN k ON k = lower(regexp_replace(country, '^\s+|\s+$', '', 'g')) GROUP BY ALL),
o AS (SELECT k, year, CAST(sum(cases) AS BIGINT) AS cases, CAST(sum(deaths) AS BIGINT) AS deaths
      FROM (SELECT DISTINCT k, year, disease, cases, deaths
            FROM outbreaks JOIN k ON k = lower(regexp_replace(country, '^\s+|\s+$', '', 'g'))) GROUP BY ALL),
y AS (SELECT k, year FROM im UNION SELECT k, year FROM e UNION SELECT k, year FROM o)
SELECT iso_code, name, region, CAST(y.year AS INTEGER) AS year, coalesce(indicators, MAP {}) AS indicators,
       co2, primary_energy, cases, deaths
FROM y JOIN k USING (k) LEFT JOIN im USING (k, year) LEFT JOIN e USING (k, year) LEFT JOIN o USING (k, year)
"""
