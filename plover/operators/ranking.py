"""Global row numbers and dense ids without a single-task window.

``row_number() OVER (ORDER BY ...)`` with no ``PARTITION BY`` moves every row
into one task. These helpers get the same numbers at scale: rows are
range-partitioned on the ordering keys, sorted inside each partition, numbered
locally with ``monotonically_increasing_id`` (partition id in the high bits,
position in the low 33 bits), and shifted by the row count of all earlier
partitions. The offset table has one row per partition, so broadcasting it is
always safe.

The numbered rows are materialised once with a reliable ``checkpoint`` before
the per-partition counts are taken: a range shuffle samples its bounds with a
seed tied to its input, so two separately planned copies of it (one pruned to
the counting columns) could disagree. Reading positions and offsets from the
same stored rows keeps them consistent and survives executor loss.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.session import ensure_checkpoint_dir

_LOW_BITS = (1 << 33) - 1


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """Mark ``df`` for broadcast only when it has at most ``max_rows`` rows.

    The check runs a bounded ``limit`` count, so it reads at most
    ``max_rows + 1`` rows. Larger sides are left to a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def with_row_number(df: DataFrame, order: list[str | Column], out_col: str,
                    num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = 0-based position of each row in ``order``.

    ``order`` must be a total order (break ties with a unique column), so the
    numbering is deterministic and a recomputed partition gets the same ids.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    ranged = ranged.withColumn("_pid", F.shiftright(F.col("_mid"), 33))
    counts = ranged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out_col, (F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + F.col("_off")).cast("long"))
                  .drop("_mid", "_pid", "_off"))


def dense_index(df: DataFrame, key: str, out_col: str) -> DataFrame:
    """Distinct non-null values of ``key`` with their 0-based rank in binary order."""
    keys = df.select(key).where(F.col(key).isNotNull()).distinct()
    return with_row_number(keys, [F.col(key)], out_col)


def with_running_sum(df: DataFrame, order: list[str | Column], value_col: str, out_col: str,
                     num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = sum of ``value_col`` over all rows strictly before each row in ``order``.

    Same scheme as ``with_row_number``: range partitions in order, a
    checkpoint, per-partition totals turned into offsets (one row per
    partition), and a running sum inside each partition. ``order`` must be
    a total order.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    parts = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order)
                .sortWithinPartitions(*order)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True)
                .withColumn("_pid", F.shiftright(F.col("_mid"), 33)))
    totals = ranged.groupBy("_pid").agg(F.sum(value_col).alias("_t"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_pid", F.coalesce(F.sum("_t").over(before), F.lit(0)).alias("_off"))
    local = Window.partitionBy("_pid").orderBy("_mid").rowsBetween(Window.unboundedPreceding, -1)
    return (ranged.join(F.broadcast(offsets), "_pid")
                  .withColumn(out_col, F.coalesce(F.sum(value_col).over(local), F.lit(0)) + F.col("_off"))
                  .drop("_mid", "_pid", "_off"))


def table_fingerprint(df: DataFrame) -> str:
    """Content key of a table: row count and the sum of row hashes (one scan)."""
    import hashlib

    row = df.agg(F.count(F.lit(1)).alias("n"),
                 F.sum(F.xxhash64(*[F.col(c) for c in df.columns]).cast("decimal(38,0)")).alias("h")).collect()[0]
    return hashlib.sha256(f"{row.n}:{row.h}".encode()).hexdigest()[:24]
