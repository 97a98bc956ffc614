"""Streaming jobs over several micro-batches equal their batch counterparts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from gridlens.sources.feed import FeedSource
from gridlens.sources.sinks import read_landed, write_batch
from gridlens.streaming import collect as collector
from gridlens.streaming import live


@pytest.fixture(scope="module")
def feed_dir(spark, sf001, tmp_path_factory):
    """The sf0.01 feed split by broker time into four files, one per trigger."""
    out = str(tmp_path_factory.mktemp("feed"))
    feed = spark.read.parquet(os.path.join(sf001, "feed_messages.parquet"))
    bounds = feed.approxQuantile("msg_offset", [0.25, 0.5, 0.75], 0.0)
    edges = [None, *bounds, None]
    for i in range(4):
        part = feed
        if edges[i] is not None:
            part = part.filter(F.col("msg_offset") > edges[i])
        if edges[i + 1] is not None:
            part = part.filter(F.col("msg_offset") <= edges[i + 1])
        part.coalesce(1).write.parquet(f"{out}/segment-{i}")
    return out


def _source(feed_dir):
    return FeedSource(path=feed_dir, glob="*.parquet", max_per_trigger=1,
                      options={"recursiveFileLookup": "true"})


def test_feed_without_notes_gives_an_empty_table(spark, tmp_path):
    assert collector.landed_table(spark, str(tmp_path), "notes").count() == 0


def test_interrupted_attempt_is_not_read(spark, tmp_path):
    table = str(tmp_path / "table")
    write_batch(spark.range(3), table, 0)
    spark.range(5).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(
        f"{table}/batch_id=1/attempt=stopped")
    assert read_landed(spark, table).count() == 3
    write_batch(spark.range(5), table, 1)
    write_batch(spark.range(5), table, 1)
    assert read_landed(spark, table).count() == 8


def test_live_messages_and_buffers_of_odd_readings(spark):
    # Made-up readings: a voltage that is not a number, and a last one without any.
    rows = spark.sql("""select sensor_id, timestamp, timestamp_seconds(timestamp) event_time, voltage,
        50D frequency, 10D current, 'NORMAL' status, timestamp_seconds(timestamp) broker_time,
        0 part_no, cast(timestamp as long) msg_offset
        from values ('A', 1000D, double('NaN')), ('A', 1060D, 230D), (null, 1970D, 231D),
                    ('A', 1960D, null) as t(sensor_id, timestamp, voltage)""")
    messages = [r["message"] for r in live.live_feed_stream(rows).orderBy("interval_start").collect()]
    assert messages[0] == ('{"sensor_id":"A","timestamp":1000.0,"metrics":{"voltage":NaN,'
                           '"frequency":50.0,"current":10.0},"status":"NORMAL"}')
    assert '"voltage":null' in messages[2]
    points = live.rolling_points_stream(rows)
    assert live.rolling_buffer_view(points).count() == 0
    view = live.rolling_buffer_view(points, lookback_ms=911_000).collect()
    assert [(r["sensor_id"], r["point_ms"], r["voltage"]) for r in view] == [("A", 1_060_000, 230.0)]


def test_points_are_dealt_to_more_tasks_as_they_grow(spark, monkeypatch):
    from gridlens.streaming import live
    monkeypatch.setattr(live, "POINTS_PER_TASK", 100)
    cores = spark.sparkContext.defaultParallelism
    assert live.tasks_for(spark.range(50)) == cores
    assert live.tasks_for(spark.range(100 * cores + 1)) == cores + 1
