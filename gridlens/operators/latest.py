"""Current state per sensor: newest reading, newest metric values, chart bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridlens.functions.display import DEFAULT_STATE, fill_status
from gridlens.functions.rules import classify_severity
from gridlens.functions.times import epoch_to_timestamp, to_epoch_seconds
from gridlens.operators.buckets import grid_field_rows
from gridlens.operators.cleaning import latest_per_key


def latest_snapshot(readings: DataFrame, as_of) -> DataFrame:
    """The newest whole reading per sensor as of a clock time; null status shows OK.

    Copies of a seq are identical, so picking the newest row needs no seq
    dedupe. The rank-1 window is limited per key before the shuffle, which
    keeps a sensor with a huge share of rows from travelling whole.
    """
    end = to_epoch_seconds(as_of)
    rows = readings.filter(F.col("timestamp").isNotNull() & (F.col("timestamp") <= F.lit(end)))
    newest = latest_per_key(rows, ["sensor_id"],
                            [F.col("timestamp").desc(), F.col("seq").desc()])
    return newest.select("sensor_id", "seq",
                         epoch_to_timestamp("timestamp").alias("event_time"),
                         "voltage", "frequency", "current",
                         fill_status("status").alias("status"))


def seed_missing_sensors(snapshot: DataFrame, registry: DataFrame) -> DataFrame:
    """Every registered sensor gets a state; those without a reading get defaults.

    Snapshot sensors missing from the registry are kept. The anti join lets
    adaptive execution broadcast the registry only when its measured size is
    small.
    """
    have = snapshot.select("sensor_id", "event_time", "voltage", "frequency", "current",
                           "status", F.lit(False).alias("is_default"))
    missing = (registry.select("sensor_id").distinct()
               .join(snapshot.select("sensor_id"), "sensor_id", "left_anti"))
    seeded = missing.select(
        "sensor_id", F.lit(None).cast("timestamp").alias("event_time"),
        F.lit(DEFAULT_STATE["voltage"]).alias("voltage"),
        F.lit(DEFAULT_STATE["frequency"]).alias("frequency"),
        F.lit(DEFAULT_STATE["current"]).alias("current"),
        F.lit(DEFAULT_STATE["status"]).alias("status"), F.lit(True).alias("is_default"))
    return have.unionByName(seeded)


def latest_metric_values(points: DataFrame, fields: list[str], as_of,
                         seconds: float = 900) -> DataFrame:
    """Per sensor, each field's value at its latest point_time (ties to the later write).

    Severity tags are merged. That row is also the last write of its own
    (severity, point_time, field), so one aggregation over the raw rows holds.
    """
    rows = grid_field_rows(points, fields, as_of, seconds)
    order = F.struct("point_time", "write_seq")
    return rows.groupBy("sensor_id").agg(
        *[F.max_by(F.col("value"), F.when(F.col("field") == f, order)).alias(f)
          for f in fields])


def current_severity(points: DataFrame, as_of, seconds: float = 900) -> DataFrame:
    latest = latest_metric_values(points, ["alert_votes"], as_of, seconds)
    votes = F.col("alert_votes").cast("int")
    return latest.select("sensor_id", votes.alias("alert_votes"),
                         classify_severity(votes).alias("label"))


def padded_extent(df: DataFrame, time_col: str, value_col: str, group: list[str],
                  pad_share: float = 0.15, flat_pad: float = 5.0,
                  flat_seconds: int = 5) -> DataFrame:
    """Chart bounds: time span and value range padded by ``pad_share`` of the range.

    A zero value range is padded by ``flat_pad``; a zero time span becomes
    ``flat_seconds``.
    """
    agg = df.groupBy(*group).agg(
        F.min(time_col).alias("t_min"), F.max(time_col).alias("_t_max"),
        F.min(value_col).alias("_v_min"), F.max(value_col).alias("_v_max"),
        F.count(F.lit(1)).alias("points"))
    return extent_columns(agg, group, pad_share, flat_pad, flat_seconds)


def extent_columns(agg: DataFrame, group: list[str], pad_share=0.15, flat_pad=5.0,
                   flat_seconds=5, empty_low=None, empty_high=None) -> DataFrame:
    spread = F.col("_v_max") - F.col("_v_min")
    pad = F.when(spread == 0, F.lit(flat_pad)).otherwise(spread * F.lit(pad_share))
    t_max = F.when(F.col("_t_max") == F.col("t_min"),
                   F.col("t_min") + F.expr(f"INTERVAL {int(flat_seconds)} SECONDS")
                   ).otherwise(F.col("_t_max"))
    y_low = F.col("_v_min") - pad
    y_high = F.col("_v_max") + pad
    if empty_low is not None:
        y_low = F.when(F.col("points") == 0, F.lit(float(empty_low))).otherwise(y_low)
        y_high = F.when(F.col("points") == 0, F.lit(float(empty_high))).otherwise(y_high)
    return agg.select(*group, "points", "t_min", t_max.alias("t_max"),
                      y_low.alias("y_low"), y_high.alias("y_high"))


def series_extent(readings: DataFrame) -> DataFrame:
    """Per sensor chart bounds of the readings' event times and voltages."""
    v = F.col("voltage")
    rows = (readings.filter(F.col("timestamp").isNotNull() & v.isNotNull() & ~F.isnan(v))
            .withColumn("event_time", epoch_to_timestamp("timestamp")))
    return padded_extent(rows, "event_time", "voltage", ["sensor_id"]).drop("points")
