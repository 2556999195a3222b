"""Streaming jobs: the admissions feed, the interaction feed, message scoring.

Each job takes the folder holding the feed's Parquet files and a work folder
for its checkpoint and output table; calling it again with the same work
folder resumes from the checkpoint.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from plover.plans import messages
from plover.session import scratch_dir
from plover.streaming import feeds

ADMISSIONS_FEED = T.StructType([
    T.StructField("admission_id", T.LongType()), T.StructField("patient_id", T.LongType()),
    T.StructField("age", T.LongType()), T.StructField("sex", T.StringType()),
    T.StructField("diagnosis", T.StringType()), T.StructField("department", T.StringType()),
    T.StructField("comorbidity_index", T.LongType()), T.StructField("prior_admissions", T.LongType()),
    T.StructField("length_of_stay", T.LongType()), T.StructField("admit_date", T.StringType()),
    T.StructField("discharge_date", T.StringType()), T.StructField("readmitted_within_30d", T.IntegerType()),
    T.StructField("time_to_event", T.DoubleType()), T.StructField("event_observed", T.IntegerType())])
INTERACTIONS_FEED = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("item_id", T.StringType()),
    T.StructField("value", T.DoubleType()), T.StructField("event_ts", T.TimestampNTZType()),
    T.StructField("ingest_ts", T.TimestampNTZType())])
MESSAGES_FEED = T.StructType([
    T.StructField("msg_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("label", T.StringType()), T.StructField("received_at", T.TimestampNTZType())])


def admissions_daily_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                            pattern: str = "admissions*.parquet", files_per_batch: int | None = None) -> DataFrame:
    """Daily admission counts maintained from the admissions feed."""
    work = work_dir or scratch_dir(spark, "admissions-stream")
    source = feeds.feed(spark, root, ADMISSIONS_FEED, pattern, files_per_batch)
    return feeds.admissions_daily(spark, source, os.path.join(work, "table"), os.path.join(work, "checkpoint"))


def interaction_pairs_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                             pattern: str = "interactions*.parquet",
                             files_per_batch: int | None = None) -> DataFrame:
    """Per user–item interaction summaries maintained from the event feed."""
    work = work_dir or scratch_dir(spark, "interactions-stream")
    source = feeds.feed(spark, root, INTERACTIONS_FEED, pattern, files_per_batch)
    return feeds.interaction_pairs(spark, source, os.path.join(work, "table"), os.path.join(work, "checkpoint"))


def message_scoring_stream(spark: SparkSession, root: str, work_dir: str | None = None,
                           model_path: str | None = None, pattern: str = "messages*.parquet",
                           files_per_batch: int | None = None) -> DataFrame:
    """Score incoming messages with the persisted best spam model.

    Without ``model_path`` the best model stored for the labelled messages
    of ``root`` is used, trained and stored first if there is none yet.
    """
    work = work_dir or scratch_dir(spark, "message-stream")
    if model_path is None:
        model_path = messages.stored_best_model(spark, root)
    model = messages.load_spam_model(model_path)
    source = feeds.feed(spark, root, MESSAGES_FEED, pattern, files_per_batch)
    return feeds.message_scores(spark, source, model, messages.score_messages,
                                os.path.join(work, "table"), os.path.join(work, "checkpoint"))
