"""Cleaning and shaping helpers shared by the jobs.

Unless stated, coercions never fail a job on bad values: unparsable numbers and
dates become null (``try_cast``), and columns that are absent are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.functions.parsing import nan_to_null, parse_year

DATE_CANDIDATES = ["date", "ds", "time", "timestamp"]
VALUE_CANDIDATES = ["y", "sales", "value"]


def to_panel(df: DataFrame, country: str, year: str, value: str, indicator: str) -> DataFrame:
    """Map three columns onto the long panel and add a constant indicator.

    Rows whose year does not parse as a whole number are dropped.
    """
    out = df.select(F.col(country).cast("string").alias("country"),
                    parse_year(F.col(year).cast("string")).alias("year"),
                    F.lit(indicator).alias("indicator"),
                    nan_to_null(F.col(value).try_cast("double")).alias("value"))
    return out.where(F.col("year").isNotNull())


def coerce_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Present columns as doubles; unparsable text and NaN become null."""
    present = [c for c in cols if c in df.columns]
    return df.withColumns({c: nan_to_null(F.col(c).try_cast("double")) for c in present}) if present else df


def coerce_datetime(df: DataFrame, cols: list[str], fmt: str | None = None) -> DataFrame:
    """Present columns as timestamps without zone; unparsable values become null."""
    present = [c for c in cols if c in df.columns]
    if not present:
        return df
    conv = (lambda c: F.try_to_timestamp(F.col(c).cast("string"), F.lit(fmt)).cast("timestamp_ntz")) if fmt \
        else (lambda c: F.col(c).try_cast("timestamp_ntz"))
    return df.withColumns({c: conv(c) for c in present})


def drop_missing(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop rows with a null in ``subset`` (or in any column)."""
    return df.dropna(how="any", subset=subset)


def to_series(df: DataFrame, date_col: str | None = None, value_col: str | None = None) -> DataFrame:
    """A (ds, y) series: guesses the date column (date, ds, time, timestamp,
    else the first) and value column (y, sales, value, else the second),
    ignoring case. Rows without a date or value are dropped; a date that cannot
    be read is an error."""
    lower = {c.lower(): c for c in df.columns}
    d = date_col or next((lower[c] for c in DATE_CANDIDATES if c in lower), df.columns[0])
    v = value_col or next((lower[c] for c in VALUE_CANDIDATES if c in lower), df.columns[1])
    day = F.coalesce(F.col(d).try_cast("date"), F.raise_error(F.concat(F.lit(f"unreadable date in column {d}: "), F.col(d).cast("string"))).cast("date"))
    out = df.select(F.when(F.col(d).isNotNull(), day).alias("ds"), nan_to_null(F.col(v).try_cast("double")).alias("y"))
    return out.dropna()


def sort_table(df: DataFrame, keys: list[str], descending: list[bool] | None = None) -> DataFrame:
    """Multi-key sort with nulls last in both directions."""
    desc = descending or [False] * len(keys)
    return df.orderBy(*[F.col(k).desc_nulls_last() if d else F.col(k).asc_nulls_last() for k, d in zip(keys, desc)])


def preview(df: DataFrame, order: list[str], n: int = 50, tail: bool = False) -> DataFrame:
    """First (or last) ``n`` rows in ``order``: a top-k, not a full sort."""
    cols = [F.col(c).desc() if tail else F.col(c).asc() for c in order]
    top = df.orderBy(*cols).limit(n)
    return top.orderBy(*order) if tail else top
