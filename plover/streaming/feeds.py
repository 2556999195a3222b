"""Incremental jobs over growing feeds with Structured Streaming.

Each job reads a folder of Parquet files as a stream and keeps its state
(deduplication keys, running aggregates) in the checkpointed state store.

Aggregating jobs upsert: every micro-batch merges its changed keys with the
table as the batch before left it. Two folders take turns, so a batch replayed
after a restart reads the same earlier table and overwrites only its own
result. With the checkpointed offsets and state this gives exactly-once results
across restarts, one row per key, and never more than two copies of the table.
A merge rewrites the table, so large tables want few, large batches.

Scoring only adds rows. Each batch has its own folder ``batch_id=<n>``, which a
replay overwrites.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions.parsing import parse_day


def _add_batches(table_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(table_dir, f"batch_id={batch_id}"))
    return write


def merge_batches(table_dir: str, keys: list[str]):
    """Writer that upserts each batch by ``keys`` into the table below ``table_dir``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        values = [c for c in batch.columns if c not in keys]
        rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if batch_id > 0:
            before = batch.sparkSession.read.parquet(os.path.join(table_dir, f"turn={(batch_id - 1) % 2}"))
            rows = before.unionByName(rows)
        merged = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
        (merged.select(*keys, *[F.col("_v")[v].alias(v) for v in values], F.lit(batch_id).cast("long").alias("batch_id"))
               .write.mode("overwrite").parquet(os.path.join(table_dir, f"turn={batch_id % 2}")))
    return write


def _run(stream: DataFrame, write, checkpoint: str, mode: str) -> None:
    query = (stream.writeStream.outputMode(mode)
                   .foreachBatch(write)
                   .option("checkpointLocation", checkpoint)
                   .trigger(availableNow=True)
                   .start())
    query.awaitTermination()


def stored_rows(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """All rows stored below ``table_dir``; an empty table before the first batch."""
    try:
        return spark.read.parquet(table_dir)
    except AnalysisException:
        return spark.createDataFrame([], T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())]))


def current_table(spark: SparkSession, table_dir: str, schema: T.StructType) -> DataFrame:
    """The upserted table as the latest batch left it."""
    rows = stored_rows(spark, table_dir, schema)
    latest = rows.agg(F.max("batch_id")).first()[0]
    return rows.where(F.col("batch_id") == F.lit(latest)).select(*schema.names)


def feed(spark: SparkSession, source_dir: str, schema: T.StructType, pattern: str = "*.parquet",
         files_per_batch: int | None = None) -> DataFrame:
    """Stream over the Parquet files of ``source_dir`` whose names match ``pattern``."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


DAILY_SCHEMA = T.StructType([T.StructField("day", T.DateType()), T.StructField("admissions", T.LongType())])


def admissions_daily(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Daily admission counts, each admission_id counted once, kept up to date.

    Deduplication keeps the seen admission ids in the state store (RocksDB
    by default in ``get_session``, spread over the shuffle partitions).
    """
    days = (source.dropDuplicates(["admission_id"])
                  .select(parse_day("admit_date").alias("day"))
                  .where(F.col("day").isNotNull())
                  .groupBy("day").agg(F.count(F.lit(1)).alias("admissions")))
    _run(days, merge_batches(table_dir, ["day"]), checkpoint, "update")
    return current_table(spark, table_dir, DAILY_SCHEMA)


PAIR_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("events", T.LongType()), T.StructField("first_event_ts", T.TimestampNTZType()),
    T.StructField("last_event_ts", T.TimestampNTZType()), T.StructField("positive", T.BooleanType())])


def interaction_pairs(spark: SparkSession, source: DataFrame, table_dir: str, checkpoint: str) -> DataFrame:
    """Per user–item summaries of the event feed, whatever order its files arrive in.

    Exact copies of an event count once. The events seen stay in the state
    store (on disk with RocksDB, spread over the shuffle partitions) without a
    watermark, which would drop every event of a file that arrives late.
    """
    pairs = source.dropDuplicates(["user_id", "item_id", "value", "event_ts", "ingest_ts"]).groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.max(F.coalesce(F.col("value") > 0, F.lit(False))).alias("positive"))
    _run(pairs, merge_batches(table_dir, ["user_id", "item_id"]), checkpoint, "update")
    return current_table(spark, table_dir, PAIR_SCHEMA)


SCORE_SCHEMA = T.StructType([T.StructField("msg_id", T.LongType()), T.StructField("predicted", T.StringType()),
                             T.StructField("probabilities", T.MapType(T.StringType(), T.DoubleType()))])


def message_scores(spark: SparkSession, source: DataFrame, model: PipelineModel, scorer, table_dir: str,
                   checkpoint: str) -> DataFrame:
    """Score each incoming message once with a persisted pipeline model."""
    _run(scorer(model, source), _add_batches(table_dir), checkpoint, "append")
    versions = stored_rows(spark, table_dir, SCORE_SCHEMA)
    picked = versions.groupBy("msg_id").agg(F.max_by(F.struct("predicted", "probabilities"), "batch_id").alias("_v"))
    return picked.select("msg_id", "_v.predicted", "_v.probabilities")
