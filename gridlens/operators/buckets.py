"""Per-sensor time buckets for dashboard panels: means, last values, flags, fills, runs.

Buckets are epoch aligned and labelled by their start. The panels look at a
range ending at a clock time; the range and bucket size bound the number of
buckets per sensor, so the fill-forward window over one sensor's buckets is
small however many readings the sensor has.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.rules import classify_severity
from gridlens.functions.times import bucket_start, timestamp_literal, to_epoch_seconds
from gridlens.schemas import METRICS_MEASUREMENT


def range_filter(df: DataFrame, column: str, as_of: datetime | str, seconds: float,
                 end_inclusive: bool = True) -> DataFrame:
    """Rows with ``as_of - seconds <= column <= as_of`` (``<`` if not end_inclusive).

    Bounds are literals, so Parquet scans prune on them.
    """
    end = to_epoch_seconds(as_of)
    lo = timestamp_literal_seconds(end - seconds)
    hi = timestamp_literal_seconds(end)
    c = F.col(column)
    return df.filter((c >= lo) & ((c <= hi) if end_inclusive else (c < hi)))


def timestamp_literal_seconds(epoch: float) -> Column:
    return F.timestamp_micros(F.lit(round(epoch * 1_000_000)))


def bucket_spine(sensors: DataFrame, as_of: datetime | str, seconds: float,
                 bucket_seconds: int) -> DataFrame:
    """Every bucket from the one holding ``as_of - seconds`` to the one holding
    ``as_of``, for each sensor row of ``sensors`` (a generator, not a join)."""
    end = to_epoch_seconds(as_of)
    first = int((end - seconds) // bucket_seconds) * bucket_seconds
    last = int(end // bucket_seconds) * bucket_seconds
    spine = F.sequence(timestamp_literal_seconds(first), timestamp_literal_seconds(last),
                       F.expr(f"INTERVAL {int(bucket_seconds)} SECONDS"))
    return sensors.select("sensor_id", F.explode(spine).alias("bucket_start"))


def fill_previous(spine: DataFrame, values: DataFrame, value_cols: list[str]) -> DataFrame:
    """Left-join bucket values onto the spine and carry the last value forward.

    Leading empty buckets stay null. The window covers one sensor's buckets,
    which the range bounds.
    """
    joined = spine.join(values, ["sensor_id", "bucket_start"], "left")
    w = (Window.partitionBy("sensor_id").orderBy("bucket_start")
         .rowsBetween(Window.unboundedPreceding, 0))
    return joined.select("sensor_id", "bucket_start",
                         *[F.last(c, ignorenulls=True).over(w).alias(c) for c in value_cols])


def grid_field_rows(points: DataFrame, fields: list[str], as_of, seconds: float) -> DataFrame:
    pts = points.filter((F.col("measurement") == METRICS_MEASUREMENT)
                        & F.col("field").isin(fields))
    return range_filter(pts, "point_time", as_of, seconds)


def bucket_mean(points: DataFrame, field: str, as_of, seconds: float = 900,
                bucket_seconds: int = 60) -> DataFrame:
    """Mean of a field per sensor and bucket over the range, filled forward.

    Each (sensor, severity, point_time) value counts once, at its last write.
    """
    rows = grid_field_rows(points, [field], as_of, seconds)
    latest = (rows.groupBy("sensor_id", "severity", "point_time")
              .agg(F.max_by("value", "write_seq").alias("value")))
    means = (latest.withColumn("bucket_start", bucket_start("point_time", bucket_seconds))
             .groupBy("sensor_id", "bucket_start").agg(F.avg("value").alias("mean_value")))
    spine = bucket_spine(means.select("sensor_id").distinct(), as_of, seconds, bucket_seconds)
    return fill_previous(spine, means, ["mean_value"])


def severity_timeline(points: DataFrame, as_of, seconds: float = 900,
                      bucket_seconds: int = 60) -> DataFrame:
    """The last alert vote count per sensor and bucket, filled forward, with its label.

    "Last" is the value at the latest point_time, ties to the later write; that
    row is also the last write of its own (severity, point_time), so one
    aggregation over the raw rows suffices.
    """
    rows = grid_field_rows(points, ["alert_votes"], as_of, seconds)
    last = (rows.withColumn("bucket_start", bucket_start("point_time", bucket_seconds))
            .groupBy("sensor_id", "bucket_start")
            .agg(F.max_by("value", F.struct("point_time", "write_seq")).alias("votes")))
    spine = bucket_spine(last.select("sensor_id").distinct(), as_of, seconds, bucket_seconds)
    filled = fill_previous(spine, last, ["votes"])
    votes = F.col("votes").cast("int")
    return filled.select("sensor_id", "bucket_start", votes.alias("alert_votes"),
                         classify_severity(votes).alias("label"))


def bucket_model_flags(points: DataFrame, as_of, seconds: float = 900,
                       bucket_seconds: int = 60,
                       fields=("anomaly_iforest", "anomaly_svm")) -> DataFrame:
    """Whether each detector fired per sensor and bucket; empty buckets omitted."""
    rows = grid_field_rows(points, list(fields), as_of, seconds)
    latest = (rows.groupBy("sensor_id", "severity", "point_time", "field")
              .agg(F.max_by("value", "write_seq").alias("value")))
    return (latest.withColumn("bucket_start", bucket_start("point_time", bucket_seconds))
            .groupBy("sensor_id", "bucket_start")
            .agg(*[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f)
                   for f in fields]))


def severity_runs(timeline: DataFrame, bucket_seconds: int = 60) -> DataFrame:
    """Merge consecutive buckets with the same label into runs per sensor.

    Buckets without a label form no run. The window spans one sensor's
    buckets in the range.
    """
    labelled = timeline.filter(F.col("label").isNotNull())
    w = Window.partitionBy("sensor_id").orderBy("bucket_start")
    changed = (F.lag("label").over(w).isNull()
               | (F.lag("label").over(w) != F.col("label"))).cast("int")
    runs = labelled.withColumn("_new", changed).withColumn(
        "_run", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return (runs.groupBy("sensor_id", "_run")
            .agg(F.first("label").alias("label"),
                 F.min("bucket_start").alias("run_start"),
                 F.max("bucket_start").alias("_last"),
                 F.count(F.lit(1)).alias("buckets"))
            .select("sensor_id", "label", "run_start",
                    (F.col("_last") + F.expr(f"INTERVAL {int(bucket_seconds)} SECONDS"))
                    .alias("run_end"), "buckets"))


def training_baseline(readings: DataFrame, as_of, seconds: float = 7 * 86400,
                      bucket_seconds: int = 60) -> DataFrame:
    """Mean voltage per minute and sensor from the training table over a range.

    Rows sharing a seq count once; re-sent readings count separately. Null
    voltages are ignored and NaN makes the mean NaN.
    """
    from gridlens.operators.cleaning import distinct_by_seq
    end = to_epoch_seconds(as_of)
    ts = F.col("timestamp")
    rows = readings.filter((ts >= F.lit(end - seconds)) & (ts <= F.lit(end)))
    rows = distinct_by_seq(rows.select("seq", "sensor_id", "timestamp", "voltage"))
    bucket = F.timestamp_seconds(F.floor(ts / F.lit(float(bucket_seconds)))
                                 * F.lit(bucket_seconds))
    return (rows.withColumn("bucket_start", bucket)
            .groupBy("bucket_start", "sensor_id")
            .agg(F.avg("voltage").alias("mean_voltage")))


def baseline_summary(baseline: DataFrame) -> DataFrame:
    """Unweighted mean, max and min of each sensor's non-null bucket means."""
    m = F.col("mean_voltage")
    return (baseline.filter(m.isNotNull()).groupBy("sensor_id")
            .agg(F.avg(m).alias("mean_of_buckets"), F.max(m).alias("max_of_buckets"),
                 F.min(m).alias("min_of_buckets"), F.count(m).alias("buckets")))
