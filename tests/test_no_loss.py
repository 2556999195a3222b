"""Values, rows and terms that must not get lost on the way."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
from plover.plans import streams
from plover.plans.messages import heaviest
from plover.sources.tables import write_csv


def test_csv_keeps_white_space(spark, tmp_path):
    ids = [" U1 ", "U1", "a  b"]
    path = write_csv(spark.createDataFrame([(i,) for i in ids], "id string"), str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(path)
    assert sorted(r.id for r in back.collect()) == sorted(ids)


def test_feed_with_files_out_of_order(spark, tmp_path):
    """Files dated day 10, 1 and 5 arrive one per batch, with a restart before the last."""
    feed, work = str(tmp_path / "feed"), str(tmp_path / "work")
    os.makedirs(feed)
    for number, day in enumerate((10, 1, 5)):
        at = dt.datetime(2024, 3, day)
        rows = pd.DataFrame({"user_id": ["u"] * 2, "item_id": ["i"] * 2, "value": [1.0] * 2, "event_ts": [at] * 2, "ingest_ts": [at] * 2})
        rows.astype({"event_ts": "datetime64[us]", "ingest_ts": "datetime64[us]"}).to_parquet(f"{feed}/interactions-{number}.parquet")
        if number:
            got = streams.interaction_pairs_stream(spark, feed, work, files_per_batch=1).collect()
    assert [(r.events, r.first_event_ts.day, r.last_event_ts.day) for r in got] == [(3, 1, 10)]


def test_ties_at_the_cut_go_by_term():
    assert heaviest(np.array([-1.0, -2.0, -1.0, -1.0, 0.0]), ["d", "x", "b", "c", "a"], 3) == [1, 2, 3]
