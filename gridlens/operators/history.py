"""History views: newest-first lists, trailing ranges, per-sensor buffers, comparisons."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.times import epoch_millis_floor, millis_to_timestamp, to_epoch_seconds
from gridlens.operators.cleaning import latest_per_key
from gridlens.schemas import METRICS_MEASUREMENT


def filter_time_range(df: DataFrame, as_of, seconds: float, column: str = "timestamp",
                      end_inclusive: bool = False) -> DataFrame:
    """Rows with ``as_of - seconds <= column < as_of`` on epoch seconds (``<=`` if
    end_inclusive). Null and NaN never qualify."""
    end = to_epoch_seconds(as_of)
    c = F.col(column)
    upper = (c <= F.lit(end)) if end_inclusive else (c < F.lit(end))
    return df.filter((c >= F.lit(end - seconds)) & upper & ~F.isnan(c))


def filter_sensors(df: DataFrame, equals: str | None = None, contains: str | None = None,
                   among: list[str] | None = None) -> DataFrame:
    """Exact id, a case-sensitive substring, or a list of ids."""
    c = F.col("sensor_id")
    if equals is not None:
        df = df.filter(c == F.lit(equals))
    if contains is not None:
        df = df.filter(c.contains(contains))
    if among is not None:
        df = df.filter(c.isin(list(among)))
    return df


def newest(df: DataFrame, order: list, limit: int) -> DataFrame:
    """Top-k by ``order``; planned as a per-partition top-k and one small merge."""
    return df.orderBy(*order).limit(limit)


def sensor_history(points: DataFrame, sensor_id: str, as_of, seconds: float = 3600) -> DataFrame:
    """One sensor's voltage, current, frequency per (point_time, severity) from the
    metrics store, the last write of each field, missing fields 0.0, ascending."""
    from gridlens.operators.buckets import range_filter
    from gridlens.operators.points import latest_field
    rows = filter_sensors(points.filter(F.col("measurement") == METRICS_MEASUREMENT),
                          equals=sensor_id)
    rows = range_filter(rows, "point_time", as_of, seconds, end_inclusive=False)
    wide = rows.groupBy("point_time", "severity").agg(
        *[F.coalesce(latest_field(f), F.lit(0.0)).alias(f)
          for f in ("voltage", "current", "frequency")])
    return wide.select(F.col("point_time").alias("time"), "severity", "voltage",
                       "current", "frequency")


def rolling_buffer(readings: DataFrame, as_of, seconds: float = 900, cap: int = 1000) -> DataFrame:
    """Per sensor, the newest ``cap`` points of the range ending at ``as_of``.

    Points are keyed by (sensor_id, epoch millisecond); on equal keys the
    largest seq wins. Both ranks are limited per key before the shuffle.
    """
    end_ms = round(to_epoch_seconds(as_of) * 1000)
    lo_ms = end_ms - round(seconds * 1000)
    ts = F.col("timestamp")
    rows = readings.filter(ts.isNotNull() & F.col("voltage").isNotNull()
                           & (ts >= F.lit(lo_ms / 1000.0 - 1)) & (ts <= F.lit(end_ms / 1000.0 + 1)))
    rows = rows.withColumn("point_ms", epoch_millis_floor("timestamp"))
    rows = rows.filter((F.col("point_ms") >= F.lit(lo_ms)) & (F.col("point_ms") <= F.lit(end_ms)))
    points = latest_per_key(rows, ["sensor_id", "point_ms"], [F.col("seq").desc()])
    w = Window.partitionBy("sensor_id").orderBy(F.col("point_ms").desc())
    return (points.withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= cap)
            .select("sensor_id", "point_ms", "seq", "voltage", "frequency", "current"))


def busiest_sensors(readings: DataFrame, n: int = 3) -> DataFrame:
    """The ``n`` sensors with the most distinct seqs, ties to the smaller id."""
    counts = (readings.select("sensor_id", "seq").dropDuplicates(["seq"])
              .groupBy("sensor_id").agg(F.count(F.lit(1)).alias("readings")))
    return newest(counts, [F.col("readings").desc(), F.col("sensor_id")], n).select("sensor_id")


def of_sensors(readings: DataFrame, sensors: DataFrame) -> DataFrame:
    """The readings of a handful of sensors (a bounded top-n, so it is broadcast).

    Call it before removing copies, so that only these sensors' rows are shuffled.
    """
    return readings.join(F.broadcast(sensors), "sensor_id", "left_semi")


def compare_series(deduped: DataFrame, metric: str = "voltage") -> DataFrame:
    """Stacked (label, epoch_ms, value) points of the sensors' histories."""
    rows = deduped.filter(F.col(metric).isNotNull())
    return rows.select(F.col("sensor_id").alias("label"),
                       epoch_millis_floor("timestamp").alias("epoch_ms"),
                       F.col(metric).alias("value"), "seq")


def compare_series_wide(stacked: DataFrame, labels: list[str]) -> DataFrame:
    """One row per epoch millisecond, a column per label (0.0 where absent).

    ``labels`` is the short, fixed list of compared series; at a shared
    millisecond the larger seq wins.
    """
    aggs = [F.coalesce(F.max_by("value", F.when(F.col("label") == lab, F.col("seq"))),
                       F.lit(0.0)).alias(f"s{i + 1}") for i, lab in enumerate(labels)]
    return (stacked.groupBy("epoch_ms").agg(*aggs)
            .select(millis_to_timestamp("epoch_ms").alias("time"),
                    *[f"s{i + 1}" for i in range(len(labels))]))


def merge_live_history(history: DataFrame, live: DataFrame, cap: int = 500) -> DataFrame:
    """History points plus live points at other instants, the newest ``cap``.

    ``history``: (time, severity, voltage, current, frequency), one sensor;
    at a shared time the first severity wins. ``live``: (time, voltage,
    current, frequency), one row per time.
    """
    hist = latest_per_key(history, ["time"], [F.col("severity").asc()]).select(
        "time", "voltage", "current", "frequency", F.lit("history").alias("source"))
    fresh = live.join(hist.select("time"), "time", "left_anti").select(
        "time", "voltage", "current", "frequency", F.lit("live").alias("source"))
    merged = hist.unionByName(fresh)
    return newest(merged, [F.col("time").desc()], cap)
