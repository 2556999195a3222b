"""Reading and writing the tables the jobs work on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one Parquet table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(root, name))


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite",
                  partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet and return the written table, read back.

    Reading the written files back cuts the lineage: later stages start from
    stored data rather than recomputing the plan, and survive executor loss.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write ``df`` as header CSV (quotes escaped by doubling); return the path.

    Values keep their leading and trailing white space.
    """
    (df.write.mode(mode)
       .option("header", True)
       .option("escape", '"')
       .option("nullValue", "")
       .option("ignoreLeadingWhiteSpace", False)
       .option("ignoreTrailingWhiteSpace", False)
       .csv(path))
    return path


def require_columns(df: DataFrame, required: list[str], fold_case: bool = False) -> DataFrame:
    """Reject a table that lacks one of ``required``.

    With ``fold_case`` column names are matched ignoring case and the matched
    columns are renamed to the spelling given in ``required``.
    """
    if fold_case:
        by_lower = {c.lower(): c for c in df.columns}
        missing = [c for c in required if c.lower() not in by_lower]
        if missing:
            raise ValueError(f"missing required column(s): {', '.join(missing)}")
        renames = {by_lower[c.lower()]: c for c in required if by_lower[c.lower()] != c}
        return df.withColumnsRenamed(renames) if renames else df
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")
    return df


def read_any(spark: SparkSession, path: str) -> DataFrame:
    """JSON when the name ends in ``.json`` (an array of records or one record
    per line), else header CSV; types are read as text and coerced later."""
    if path.lower().endswith(".json"):
        return spark.read.option("multiLine", True).json(path)
    return spark.read.option("header", True).option("escape", '"').csv(path)


def first_non_empty(*sources: DataFrame) -> DataFrame | None:
    """The first source that has at least one row (each checked with ``isEmpty``)."""
    for df in sources:
        if df is not None and not df.isEmpty():
            return df
    return None
