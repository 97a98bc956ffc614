"""Operators on small inputs built here, checked against brute-force answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from gridlens.functions import display
from gridlens.operators import buckets, sequences
from gridlens.operators.cleaning import dedupe_readings

UTC = dt.timezone.utc


def _ts(s):
    return dt.datetime.fromtimestamp(s, UTC)


def test_sliding_windows_match_brute_force_across_chunks(spark):
    rng = np.random.default_rng(3)
    rows = []
    seq = 0
    # Three sensors: sparse, dense, and one with exactly 9, so chunk halos must
    # reach back over several chunks and across empty ones.
    for sensor, n in (("A", 40), ("B", 230), ("C", 9)):
        t = 1_700_000_000.0
        for _ in range(n):
            t += float(rng.choice([0.5, 3.0, 700.0, 5000.0]))
            seq += 1
            rows.append((seq, sensor, t, *rng.normal(size=3)))
    pdf = pd.DataFrame(rows, columns=["seq", "sensor_id", "timestamp", "v_scaled", "f_scaled",
                                      "c_scaled"])
    df = spark.createDataFrame(pdf).withColumn("event_time", F.timestamp_seconds("timestamp"))
    got = sequences.sliding_windows(df, size=10, chunk_seconds=600).toPandas()
    want = {}
    for sensor, g in pdf.sort_values(["sensor_id", "timestamp", "seq"]).groupby("sensor_id"):
        vals = g[["v_scaled", "f_scaled", "c_scaled"]].to_numpy()
        seqs = g["seq"].to_numpy()
        for end in range(9, len(g)):
            want[(sensor, int(seqs[end]))] = (vals[end - 9:end + 1], end + 1, len(g))
    assert len(got) == len(want) == (40 - 9) + (230 - 9)
    for r in got.itertuples():
        vals, pos, total = want[(r.sensor_id, r.end_seq)]
        assert np.allclose(np.array([list(v) for v in r.features]), vals)
        assert r.position == pos and r.sensor_rows == total
    split = sequences.split_windows(spark.createDataFrame(got)).toPandas()
    for sensor, g in split.groupby("sensor_id"):
        w = len(g)
        assert (g["split"] == "train").sum() == int(np.floor(0.9 * w))


def test_dedupe_keeps_last_arrival_and_is_idempotent(spark):
    df = spark.createDataFrame(
        [(1, "S", 10.0, 230.0), (2, "S", 10.0, 231.0), (2, "S", 10.0, 231.0), (3, "S", None, 1.0)],
        "seq long, sensor_id string, timestamp double, voltage double")
    once = dedupe_readings(df)
    assert [r.seq for r in once.collect()] == [2]
    assert once.collect() == dedupe_readings(once).collect()


def test_fill_previous_and_last_value_buckets(spark):
    as_of = "2024-03-31T00:00:00+00:00"
    base = 1711843200 - 300
    pts = []
    for minute, votes in ((1, None), (2, [3, 0]), (4, [2])):
        for i, v in enumerate(votes or []):
            pts.append(("grid_metrics", "S", "NORMAL", _ts(base + minute * 60 + i), "alert_votes",
                        float(v), minute * 10 + i))
    df = spark.createDataFrame(pts, "measurement string, sensor_id string, severity string, "
                                    "point_time timestamp, field string, value double, "
                                    "write_seq long")
    tl = buckets.severity_timeline(df, as_of, 300, 60).orderBy("bucket_start").collect()
    assert [r.alert_votes for r in tl] == [None, None, 0, 0, 2, 2]
    runs = buckets.severity_runs(spark.createDataFrame(tl)).orderBy("run_start").collect()
    assert [(r.label, r.buckets) for r in runs] == [("NORMAL", 2), ("CRITICAL", 2)]


def test_rounding_is_on_the_decimal_value(spark):
    df = spark.createDataFrame([(1.005,), (230.05,), (-2.25,), (float("nan"),)], "x double")
    got = [r[0] for r in df.select(display.with_unit("x", 2, "V")).collect()]
    assert got == ["1.01 V", "230.05 V", "-2.25 V", None]
