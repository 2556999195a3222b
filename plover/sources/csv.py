"""Header CSV with a declared schema and several missing-value tokens."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

NA_TOKENS = ["NA", "N/A", "null", "NaN", ""]


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (no data scan, no inference)."""
    return spark.read.option("header", True).option("inferSchema", False).csv(path).columns


def load_csv(spark: SparkSession, path: str, schema: T.StructType,
             required: list[str] | None = None, na_tokens: list[str] | None = None) -> DataFrame:
    """Read header CSV into ``schema``; missing tokens become null.

    Every field is read as text (so one bad number cannot null a whole row),
    the missing tokens are mapped to null, and each declared column is cast
    with ``try_cast``. Columns absent from the file are rejected when
    ``required`` lists them, otherwise added as null.
    """
    header = read_csv_header(spark, path)
    missing = [c for c in (required or []) if c not in header]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    raw = (spark.read.option("header", True).option("escape", '"').option("multiLine", False)
                .schema(text_schema).csv(path))
    tokens = na_tokens if na_tokens is not None else NA_TOKENS
    cols = []
    for field in schema.fields:
        if field.name in header:
            text = F.col(field.name)
            cleaned = F.when(~text.isin(tokens), text)
            cols.append((cleaned if isinstance(field.dataType, T.StringType)
                         else cleaned.try_cast(field.dataType)).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return raw.select(*cols)
