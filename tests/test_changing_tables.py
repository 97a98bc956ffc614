"""Tables that are added to, upserted and replaced in single steps, and the jobs on them."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from gridlens.plans import rescoring
from gridlens.plans.alerts import list_alerts
from gridlens.sources import sinks, tables


def test_upserted_table_keeps_one_row_a_key(spark, tmp_path):
    table = str(tmp_path / "state")
    for batch in range(5):
        rows = spark.range(batch, batch + 3).withColumn("seen", F.lit(batch))
        for _ in range(2):                              # the second time is a replay
            sinks.upsert_batch(rows, table, batch, ["id"])
    got = sorted((r["id"], r["seen"]) for r in sinks.read_landed(spark, table).collect())
    assert got == [(0, 0), (1, 1), (2, 2), (3, 3), (4, 4), (5, 4), (6, 4)]
    data = [f for _, _, files in os.walk(table) for f in files if f == "_SUCCESS"]
    assert len(data) == 2                               # the current part and the one before


def test_only_parts_with_overlapping_offsets_are_compared(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "records")

    def records(low, high):
        return spark.range(low, high).select(F.lit(0).alias("part_no"), F.col("id").alias("msg_offset"))

    for batch in range(4):
        sinks.write_batch(records(batch * 10, batch * 10 + 10), table, batch)
    batch = records(35, 50)
    new = sinks.unseen(batch, 4, [table])
    assert sorted(r["msg_offset"] for r in new.collect()) == list(range(40, 50))
    assert all("batch_id=3" in f for f in new.inputFiles())
    assert sinks.unseen(batch, 3, [table]).count() == 15    # a replay doesn't see its own rows


def test_rescored_store_has_one_severity_a_reading(spark, data_root, tmp_path):
    base, store = f"{data_root}/sf0.001", str(tmp_path / "store")
    first = rescoring.rescore_metrics(spark, base, store)
    points = sinks.read_landed(spark, store).drop("batch_id")
    ours = points.filter("measurement = 'grid_metrics'")
    tags = ours.select("sensor_id", "point_time", "severity").distinct()
    assert tags.count() == first.count()
    assert tags.exceptAll(first.select(*tags.columns)).count() == 0
    before = tables.metric_points(spark, base)
    others = before.filter("measurement != 'grid_metrics'")
    assert points.filter("measurement != 'grid_metrics'").exceptAll(others).count() == 0
    assert points.count() - ours.count() == others.count() > 0
    kept = "field = 'has_manual_correlation'"
    assert ours.filter(kept).select("sensor_id", "point_time", "value").exceptAll(
        before.filter(kept).select("sensor_id", "point_time", "value")).count() == 0
    again = rescoring.rescore_metrics(spark, base, store)
    assert again.drop("old_severity").exceptAll(first.drop("old_severity")).count() == 0
    assert again.filter("not severity <=> old_severity").count() == 0
