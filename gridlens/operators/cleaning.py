"""Row hygiene for readings: copies, quarantine, event time, per-key dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.times import epoch_to_timestamp
from gridlens.schemas import FEATURES, READING_COLUMNS

QUARANTINE_REASONS = ("null_sensor_id", "null_timestamp", "null_metric", "bad_metric")


def distinct_by_seq(readings: DataFrame) -> DataFrame:
    """One row per ``seq``.

    Rows sharing a ``seq`` are copies of one appended batch (identical in every
    column), so a whole-row ``distinct`` removes exactly the copies. It plans
    as a hash aggregate with no buffers and combines on the map side, where a
    keyed ``dropDuplicates`` would sort. Apply filters before this call so
    that they reach the scan and shrink the shuffle.
    """
    return readings.distinct()


def with_event_time(df: DataFrame, seconds: str = "timestamp", name: str = "event_time") -> DataFrame:
    return df.withColumn(name, epoch_to_timestamp(seconds))


def quarantine_reason(features=FEATURES):
    """The first failing check of a reading, or null when it is fit for scoring."""
    any_null = None
    any_bad = None
    for f in features:
        c = F.col(f)
        is_null = c.isNull()
        is_bad = F.isnan(c) | (F.abs(c) == F.lit(float("inf")))
        any_null = is_null if any_null is None else any_null | is_null
        any_bad = is_bad if any_bad is None else any_bad | is_bad
    return (F.when(F.col("sensor_id").isNull(), "null_sensor_id")
            .when(F.col("timestamp").isNull(), "null_timestamp")
            .when(any_null, "null_metric")
            .when(any_bad, "bad_metric"))


def quarantine(readings: DataFrame) -> DataFrame:
    """Readings with ``reason`` (null when good) and ``ok``."""
    return (readings.withColumn("reason", quarantine_reason())
            .withColumn("ok", F.col("reason").isNull()))


def good_readings(readings: DataFrame) -> DataFrame:
    """Rows that pass every quarantine check, with the features cast to double."""
    q = readings.filter(quarantine_reason().isNull())
    return q.select(*[F.col(c).cast("double").alias(c) if c in FEATURES else F.col(c)
                      for c in readings.columns])


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """The first row per ``keys`` under ``order`` (a list of sort columns).

    Planned as a rank-1 window, which Spark limits per key on the map side
    before the shuffle, so a key with many rows does not travel whole.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") == 1).drop("_rank"))


def dedupe_readings(readings: DataFrame, chunk_col: str | None = None) -> DataFrame:
    """One reading per (sensor_id, timestamp), the last arrival (largest seq) winning.

    Rows without a timestamp are dropped. Running it twice changes nothing. ``chunk_col``,
    kept in the result, names a column that follows from the timestamp: rows dealt out by
    it and the sensor stay where they are.
    """
    chunk = [chunk_col] if chunk_col else []
    cols = [c for c in READING_COLUMNS if c in readings.columns] or readings.columns
    return latest_per_key(readings.filter(F.col("timestamp").isNotNull()),
                          ["sensor_id", *chunk, "timestamp"],
                          [F.col("seq").desc()]).select(*cols, *chunk)
