"""Energy and emissions tables: one row per entity and year, wide shares.

Operators pick one row per (country, year), search entities by pattern,
label decades, rescale the energy mix and build the payload of a chart of it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.functions.parsing import nan_to_null
from plover.functions.scalar import decade

METRICS = ["co2", "energy_per_capita", "primary_energy_consumption"]
SHARES = ["fossil_share", "renewables_share", "nuclear_share", "solar_share"]
ENERGIES = ["fossil", "renewables", "nuclear", "solar"]


def ensure_columns(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add absent metric columns as null doubles."""
    missing = [c for c in cols if c not in df.columns]
    return df.withColumns({c: F.lit(None).cast("double") for c in missing}) if missing else df


def clean_energy(df: DataFrame) -> DataFrame:
    """NaN read as null in every metric and share column present."""
    df = ensure_columns(df, METRICS + SHARES)
    return df.withColumns({c: nan_to_null(F.col(c).try_cast("double")) for c in METRICS + SHARES})


def one_row_per_entity_year(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Keep, per (country, year), the row with the greatest co2 (null lowest).

    A single aggregation with partial (map-side) aggregation: ``max_by`` over
    the kept columns as one struct (so they come from the same row) ordered
    by (co2 present, co2). Only ``keep`` (default: all) and co2 are read.
    """
    cols = keep if keep is not None else [c for c in df.columns if c not in ("country", "year")]
    cols = cols + ([] if "co2" in cols else ["co2"])
    order = F.struct(F.col("co2").isNotNull(), F.col("co2"))
    picked = (df.groupBy("country", "year")
                .agg(F.max_by(F.struct(*cols), order).alias("_row")))
    return picked.select("country", "year", "_row.*")


def search_entities(df: DataFrame, pattern: str, min_year: int | None = 1960) -> DataFrame:
    """Rows whose country or code matches a regular expression, ignoring case.

    Matching is Unicode-aware and finds the pattern anywhere; null never
    matches and an empty pattern keeps every row.
    """
    rows = df
    if pattern:
        regex = "(?iu)" + pattern
        rows = rows.where(F.coalesce(F.col("country").rlike(regex), F.lit(False))
                          | F.coalesce(F.col("iso_code").rlike(regex), F.lit(False)))
    if min_year is not None:
        rows = rows.where(F.col("year") >= min_year)
    return rows


def emissions_timeline(df: DataFrame, pattern: str, min_year: int = 1960) -> DataFrame:
    """Matching entities from ``min_year`` with decade labels and metrics."""
    rows = search_entities(clean_energy(df), pattern, min_year)
    return rows.select("country", "iso_code", "year", decade("year").alias("decade"), *METRICS)


def energy_kpis(df: DataFrame) -> DataFrame:
    """Headline figures per entity and year."""
    one = one_row_per_entity_year(clean_energy(df), ["primary_energy_consumption", "renewables_share"])
    return one.select("country", "year",
                      F.col("primary_energy_consumption").alias("total_energy"),
                      F.col("renewables_share").alias("pct_renewables"), "co2")


def mix_pct(share: str | Column) -> Column:
    """Share rescaled so fossil, renewables and nuclear sum to 100.

    Null when a share is missing or the three sum to 0; solar uses the same
    divisor because it is a part of renewables.
    """
    total = F.col("fossil_share") + F.col("renewables_share") + F.col("nuclear_share")
    share_col = F.col(share) if isinstance(share, str) else share
    return F.when(total != 0, share_col * 100 / total)


def energy_mix_long(df: DataFrame) -> DataFrame:
    """Energy mix per entity and year in long form (energy, pct)."""
    one = one_row_per_entity_year(clean_energy(df), SHARES)
    wide = one.select("country", "year", *[mix_pct(f"{e}_share").alias(e) for e in ENERGIES])
    return wide.unpivot(["country", "year"], ENERGIES, "energy", "pct")


def default_series(energies: list[str] = ENERGIES) -> dict[str, tuple[str, str]]:
    """Label and colour of each energy: its name, and hues at equal distances."""
    return {e: (e.capitalize(), f"hsl({360 * i // len(energies)}, 65%, 45%)") for i, e in enumerate(energies)}


def chapter_series(selected: list[str], chapter: str, chapters: dict[str, list[str]]) -> list[str]:
    """The selected energies that the chapter allows, in selection order; if none, all that it allows.

    A chapter that ``chapters`` does not name allows every selected energy.
    """
    allowed = chapters.get(chapter, selected)
    return [e for e in selected if e in allowed] or list(allowed)


def story_payload(df: DataFrame, series: dict[str, tuple[str, str]] | None = None, chapter: str = "", focus: str = "mix",
                  title: str = "Energy mix", unit: str = "%", updated_at: int = 0,
                  chapters: dict[str, list[str]] | None = None) -> DataFrame:
    """One JSON payload per entity and year for a chart of the energy mix.

    ``{year, series: [{key, label, value_pct, color}], kpis: {total_energy,
    pct_renewables, co2}, focus, chapter, meta: {title, unit, updated_at}}``.
    ``series`` names the energies to show, in order, with label and colour;
    ``value_pct`` is the rescaled mix share. Absent figures are null.
    ``chapters`` names the energies that each chapter allows and limits the
    series as in ``chapter_series``; energies that only the chapter adds have
    their default label and colour.
    """
    looks = default_series() | (series or {})
    shown = {e: looks.get(e) for e in chapter_series(list(default_series() if series is None else series), chapter, chapters or {})}
    unknown = [e for e in shown if e not in ENERGIES]
    if unknown:
        raise ValueError(f"unknown energies: {', '.join(unknown)}")
    one = one_row_per_entity_year(clean_energy(df), SHARES + ["primary_energy_consumption"])
    values = F.array(*[F.struct(F.lit(key).alias("key"), F.lit(label).alias("label"), mix_pct(f"{key}_share").alias("value_pct"),
                                F.lit(color).alias("color")) for key, (label, color) in shown.items()])
    kpis = F.struct(F.col("primary_energy_consumption").alias("total_energy"), F.col("renewables_share").alias("pct_renewables"), "co2")
    meta = F.struct(F.lit(title).alias("title"), F.lit(unit).alias("unit"), F.lit(int(updated_at)).cast("long").alias("updated_at"))
    payload = F.struct("year", values.alias("series"), kpis.alias("kpis"), F.lit(focus).alias("focus"),
                       F.lit(chapter).alias("chapter"), meta.alias("meta"))
    return one.select("country", "year", F.to_json(payload, {"ignoreNullFields": "false"}).alias("payload"))


def decade_means(df: DataFrame) -> DataFrame:
    """Mean co2, primary energy and rescaled mix per (country, decade)."""
    one = one_row_per_entity_year(clean_energy(df), SHARES[:3] + ["primary_energy_consumption"])
    return (one.groupBy("country", decade("year").alias("decade"))
               .agg(F.count(F.lit(1)).alias("n_years"), F.avg("co2").alias("co2_mean"),
                    F.avg("primary_energy_consumption").alias("primary_energy_mean"),
                    F.avg(mix_pct("fossil_share")).alias("fossil_pct_mean"),
                    F.avg(mix_pct("renewables_share")).alias("renewables_pct_mean"),
                    F.avg(mix_pct("nuclear_share")).alias("nuclear_pct_mean")))
