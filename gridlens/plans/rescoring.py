"""Scoring the metrics store anew after detectors have been retrained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.times import timestamp_to_epoch
from gridlens.models import lstm
from gridlens.models.bundle import Bundle
from gridlens.models.limits import limit_bundle
from gridlens.models.pipeline import grade, score_frame
from gridlens.models.scaler import apply_scaler
from gridlens.operators.points import latest_field, to_points
from gridlens.operators.sequences import sliding_windows
from gridlens.schemas import FEATURES, METRICS_MEASUREMENT, POINT_FIELDS
from gridlens.session import job_folder, ship_package
from gridlens.sources.sinks import land, read_landed, replace_rows, start_table
from gridlens.sources.tables import table_path

FLAGS = ["anomaly_iforest", "anomaly_svm", "anomaly_lstm"]
RESCORED = ["sensor_id", "point_time", *FEATURES, "old_severity", *FLAGS, "alert_votes", "severity"]


def stored_readings(points: DataFrame) -> DataFrame:
    """One row per sensor and time, whatever severity its points are filed under.

    Each field has its last write; ``old_severity`` is the tag written last.
    """
    return (points.filter(F.col("measurement") == METRICS_MEASUREMENT)
            .groupBy("sensor_id", "point_time")
            .agg(*[latest_field(f).alias(f) for f in (*FEATURES, "has_manual_correlation")],
                 F.max_by("severity", "write_seq").alias("old_severity"),
                 F.max("write_seq").alias("write_seq")))


def rescore(readings: DataFrame, bundle: Bundle) -> DataFrame:
    """Flags, votes and severity of stored readings under ``bundle``.

    A reading without three finite measures keeps its severity and has no flags.
    """
    finite = F.lit(True)
    for f in FEATURES:
        finite &= F.coalesce(~F.isnan(f) & (F.abs(f) < float("inf")), F.lit(False))
    rows = readings.withColumn("seq", F.unix_micros("point_time"))
    good = rows.filter(finite)
    scored = score_frame(good, bundle).withColumn("anomaly_lstm", F.lit(False))
    if bundle.lstm is not None:
        timed = good.withColumn("timestamp", timestamp_to_epoch("point_time"))
        windows = sliding_windows(apply_scaler(timed, bundle.scaler), bundle.window,
                                  time_col="point_time")
        hits = (lstm.reconstruction_error(windows, bundle.lstm)
                .filter(F.col("error") > bundle.threshold)
                .select("sensor_id", F.col("end_seq").alias("seq"), F.lit(True).alias("hit")))
        scored = (scored.drop("anomaly_lstm").join(hits, ["sensor_id", "seq"], "left")
                  .withColumn("anomaly_lstm", F.coalesce("hit", F.lit(False))).drop("hit"))
    graded = grade(scored)
    return graded.unionByName(
        rows.filter(~finite).withColumn("severity", F.col("old_severity")),
        allowMissingColumns=True).drop("seq")


def rescore_metrics(spark: SparkSession, base_dir: str, target: str | None = None,
                    bundle: Bundle | None = None) -> DataFrame:
    """Score all stored readings again and file each under its new severity alone.

    The metrics store in ``target`` begins with the stored points. Its next version takes
    their place in one step: readers see all old severities or all new ones. Points of
    other measurements stay as they are. Plain limits score where no ``bundle`` is given.
    """
    ship_package(spark)
    store = target or f"{job_folder(spark, 'rescored_metrics')}/store"
    start_table(spark, store, table_path(base_dir, "metric_points"))
    points = read_landed(spark, store).drop("batch_id")
    readings = land(stored_readings(points), f"{job_folder(spark, 'stored_readings')}/table")
    found = land(rescore(readings, bundle or limit_bundle()),
                 f"{job_folder(spark, 'rescored')}/table")
    writes = to_points(found.withColumn("event_time", F.col("point_time")), ["write_seq"],
                       POINT_FIELDS).filter("value is not null")
    others = points.filter(F.col("measurement") != METRICS_MEASUREMENT)
    replace_rows(others.unionByName(writes), store)
    return found.select(*RESCORED)


# Expected-result SQL (DuckDB) with plain limits.
RESCORE_METRICS_SQL = """
WITH reading AS (
  SELECT sensor_id, point_time,
    arg_max(value, write_seq) FILTER (field = 'voltage') AS voltage,
    arg_max(value, write_seq) FILTER (field = 'frequency') AS frequency,
    arg_max(value, write_seq) FILTER (field = 'current') AS current,
    arg_max({'tag': severity}, write_seq).tag AS old_severity
  FROM metric_points WHERE measurement = 'grid_metrics' GROUP BY ALL),
good AS (
  SELECT *, (voltage - 230.005) / 9.7 AS v, (frequency - 50.0005) / 0.051 AS f,
    (current - 16.005) / 9.1 AS c
  FROM reading WHERE isfinite(voltage) AND isfinite(frequency) AND isfinite(current)),
window_end AS (
  SELECT *, count(*) OVER w AS n, avg((abs(v) + abs(f) + abs(c)) / 3) OVER w AS error
  FROM good WINDOW w AS (PARTITION BY sensor_id ORDER BY point_time ROWS 9 PRECEDING)),
flag AS (
  SELECT sensor_id, point_time, v >= 2 OR c >= 3 AS anomaly_iforest,
    exp(-0.1 * (v * v + f * f + c * c)) <= 0.5 AS anomaly_svm,
    n = 10 AND error > 0.75 AS anomaly_lstm
  FROM window_end),
voted AS (SELECT *, anomaly_iforest::INT + anomaly_svm::INT + anomaly_lstm::INT AS votes FROM flag)
SELECT sensor_id, point_time, voltage, frequency, current, old_severity, anomaly_iforest,
  anomaly_svm, anomaly_lstm, votes AS alert_votes,
  CASE WHEN votes >= 2 THEN 'CRITICAL' WHEN votes = 1 THEN 'WARNING' WHEN votes = 0 THEN 'NORMAL'
    ELSE old_severity END AS severity
FROM reading LEFT JOIN voted USING (sensor_id, point_time)
"""
