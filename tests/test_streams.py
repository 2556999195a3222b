"""Streaming jobs: stop and restart at any point gives the batch result."""

from __future__ import annotations

import os

from pyspark.sql import Window
from pyspark.sql import functions as F

from plover.plans import streams
from plover.streaming import feeds
from tests.oracle import rows


def _split_feed(spark, src, name, dest, parts, order):
    """Write a table as ``parts`` files, in ``order``, named so a glob finds them."""
    df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
    tiles = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(*order)))
    paths = []
    for p in range(1, parts + 1):
        path = os.path.join(dest, f"stage{p}")
        tiles.where(F.col("_part") == p).drop("_part").coalesce(1).write.mode("overwrite").parquet(path)
        part = [f for f in os.listdir(path) if f.endswith(".parquet")][0]
        paths.append((os.path.join(path, part), f"{name}-{p:03d}.parquet"))
    return paths


def _release(paths, feed_dir, upto):
    os.makedirs(feed_dir, exist_ok=True)
    for src, name in paths[:upto]:
        target = os.path.join(feed_dir, name)
        if not os.path.exists(target):
            os.link(src, target)


def test_replayed_batch_changes_nothing(spark, tmp_path):
    table, schema = str(tmp_path), "day string, admissions long"
    write = feeds.merge_batches(table, ["day"])
    assert feeds.current_table(spark, table, spark.createDataFrame([], schema).schema).isEmpty()
    batches = [[("a", 1), ("b", 2)], [("b", 3), ("c", None)], [("a", 4)]]
    for number in (0, 0, 1, 1, 2, 2):
        write(spark.createDataFrame(batches[number], schema), number)
    got = feeds.current_table(spark, table, spark.createDataFrame([], schema).schema)
    assert sorted(map(tuple, got.collect())) == [("a", 4), ("b", 3), ("c", None)]


def test_interaction_stream_restart(spark, odd, tmp_path):
    paths = _split_feed(spark, odd, "interactions", str(tmp_path / "stage"), 3, ["ingest_ts", "user_id", "item_id"])
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _release(paths, feed, 1)
    streams.interaction_pairs_stream(spark, feed, work, files_per_batch=1)
    _release(paths, feed, 3)
    got = streams.interaction_pairs_stream(spark, feed, work, files_per_batch=1)
    ev = spark.read.parquet(os.path.join(odd, "interactions.parquet")).distinct()
    want = ev.groupBy("user_id", "item_id").agg(
        F.count(F.lit(1)).alias("events"), F.min("event_ts").alias("first_event_ts"),
        F.max("event_ts").alias("last_event_ts"),
        F.max(F.coalesce(F.col("value") > 0, F.lit(False))).alias("positive"))
    assert got.count() == want.count()
    diff = got.exceptAll(want.select(*got.columns))
    assert diff.count() == 0


def test_message_stream_once_per_message(spark, odd, tmp_path):
    paths = _split_feed(spark, odd, "messages", str(tmp_path / "stage"), 2, ["received_at", "msg_id"])
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    _release(paths, feed, 1)
    from plover.plans import messages
    messages.train_spam_models(spark, odd, str(tmp_path / "model"))
    model_path = str(tmp_path / "model" / "best_model")
    streams.message_scoring_stream(spark, feed, work, model_path=model_path, files_per_batch=1)
    _release(paths, feed, 2)
    got = streams.message_scoring_stream(spark, feed, work, model_path=model_path, files_per_batch=1)
    versions = spark.read.parquet(os.path.join(work, "table"))
    assert versions.count() == versions.select("msg_id").distinct().count()
    total = spark.read.parquet(os.path.join(odd, "messages.parquet")).count()
    assert got.count() == total
    batch = messages.score_messages(messages.load_spam_model(model_path),
                                    spark.read.parquet(os.path.join(odd, "messages.parquet")))
    assert got.select("msg_id", "predicted").exceptAll(batch.select("msg_id", "predicted")).count() == 0
