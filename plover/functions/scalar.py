"""Scalar column expressions shared by several operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decade(year: str | Column) -> Column:
    """``1987`` -> ``'1980s'`` by floor division; null -> ``'NA'``."""
    y = _col(year)
    return F.coalesce(F.concat((F.floor(y / 10) * 10).cast("long").cast("string"), F.lit("s")),
                      F.lit("NA"))


def weekday_monday0(day: str | Column) -> Column:
    """Day of week with Monday = 0 ... Sunday = 6."""
    return F.weekday(_col(day))


def marker_radius(value: str | Column, low: float = 5.0, high: float = 40.0) -> Column:
    """Square root of the value clamped to [low, high]; null counts as 0."""
    v = F.coalesce(_col(value).cast("double"), F.lit(0.0))
    return F.least(F.greatest(F.sqrt(v), F.lit(low)), F.lit(high))


def thousands_label(value: str | Column) -> Column:
    """Value truncated to an integer with commas between thousands ('12,345')."""
    v = F.coalesce(_col(value).cast("double"), F.lit(0.0))
    return F.format_number(F.when(v >= 0, F.floor(v)).otherwise(F.ceil(v)).cast("double"), 0)


def l2_normalize(vec: str | Column, floor: float = 1e-12) -> Column:
    """Vector divided by max(its L2 norm, floor)."""
    v = _col(vec)
    norm = F.sqrt(F.aggregate(v, F.lit(0.0), lambda acc, x: acc + x.cast("double") * x.cast("double")))
    denom = F.greatest(norm, F.lit(floor))
    return F.transform(v, lambda x: x.cast("double") / denom)


def dot(a: str | Column, b: str | Column) -> Column:
    """Dot product of two equal-length arrays."""
    return F.aggregate(F.zip_with(_col(a), _col(b), lambda x, y: x.cast("double") * y.cast("double")),
                       F.lit(0.0), lambda acc, x: acc + x)


def sigmoid(x: str | Column) -> Column:
    """Logistic function."""
    return 1.0 / (1.0 + F.exp(-_col(x)))


def decide(p: str | Column, threshold: float = 0.5) -> Column:
    """1 when the probability is at least the threshold, else 0."""
    return (_col(p) >= threshold).cast("int")


def log_target(y: str | Column) -> Column:
    """log(1 + y), the optional target transform of price models."""
    return F.log1p(_col(y))


def unlog(y: str | Column) -> Column:
    """Inverse of ``log_target``."""
    return F.expm1(_col(y))
