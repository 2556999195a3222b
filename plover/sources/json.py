"""Tables uploaded as JSON, row by row or column by column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RECORDS, COLUMNS = "records", "columns"


def read_json_upload(spark: SparkSession, paths: str | list[str], required: list[str], optional: list[str] = ()) -> DataFrame:
    """Rows of JSON files as text columns named as in ``required`` and ``optional``.

    A file is either a list of row objects or an object that maps each column
    name to an object from row position to value; which one shows in its first
    character. Folders are read with all files below them. Column names match
    ignoring case, and other columns are left out. ``form`` says how a row was
    written. A file that is not JSON of either form, or that has rows but lacks
    a required column, raises ``ValueError``.

    One task parses a file, so deliver large tables as many files.
    """
    files = (spark.read.text(paths, wholetext=True, recursiveFileLookup=True)
                  .select(F.col("_metadata.file_path").alias("file"), F.regexp_replace("value", r"^[\s\x{FEFF}]+", "").alias("body")))
    parsed = files.select(
        "file",
        F.when(F.startswith("body", F.lit("[")), F.from_json("body", "array<map<string,string>>")).alias("records"),
        F.when(F.startswith("body", F.lit("{")), F.from_json("body", "map<string,map<string,string>>")).alias("columns"))
    _check(parsed, required)
    wanted = [*required, *optional]
    by_row = parsed.select(F.explode("records").alias("row")).select(
        F.lit(RECORDS).alias("form"), *[_value(F.col("row"), c).alias(c) for c in wanted])
    cells = (parsed.select("file", F.explode("columns").alias("name", "values"))
                   .select("file", F.lower("name").alias("name"), F.explode("values").alias("position", "value")))
    by_column = (cells.groupBy("file", "position").agg(*[F.max(F.when(F.col("name") == c.lower(), F.col("value"))).alias(c) for c in wanted])
                      .select(F.lit(COLUMNS).alias("form"), *wanted))
    return by_row.unionByName(by_column)


def _value(row: Column, name: str) -> Column:
    """The value under a name in any case, or null."""
    return F.get(F.map_values(F.map_filter(row, lambda key, _: F.lower(key) == name.lower())), F.lit(0))


def _check(parsed: DataFrame, required: list[str]) -> None:
    names = F.coalesce(F.map_keys("columns"), F.flatten(F.transform("records", lambda row: F.map_keys(row))))
    missing = F.array_except(F.array(*[F.lit(c.lower()) for c in required]), F.transform(names, lambda n: F.lower(n)))
    unusable = F.col("records").isNull() & F.col("columns").isNull()
    bad = parsed.select("file", unusable.alias("unusable"), missing.alias("missing")).where(
        F.col("unusable") | ((F.size("missing") > 0) & (F.coalesce(F.size("records"), F.lit(1)) != 0))).first()
    if bad:
        raise ValueError(f"{bad.file}: neither a JSON list of rows nor an object of columns" if bad.unusable
                         else f"{bad.file}: missing required column(s): {', '.join(bad.missing)}")
