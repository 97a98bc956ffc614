"""Jobs over the training table: display columns, ranges, snapshots, buffers,
comparisons, baselines, rule scoring and note correlation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import display
from gridlens.operators import buckets, history, latest
from gridlens.operators.alerts import select_alerts as alert_rows
from gridlens.operators.cleaning import dedupe_readings as dedupe, distinct_by_seq, with_event_time
from gridlens.operators.correlate import latest_note_asof
from gridlens.operators.points import to_points as long_points
from gridlens.plans import DEFAULT_AS_OF
from gridlens.plans.expected_sql import AS_OF_EPOCH, DISTINCT_READINGS, WS, event_time
from gridlens.plans.ingest import rule_flag_severity
from gridlens.schemas import READING_COLUMNS
from gridlens.sources import tables


def _distinct(spark, base_dir):
    return distinct_by_seq(tables.readings(spark, base_dir))


def voltage_band(spark: SparkSession, base_dir: str, warn: float = 240.0,
                 critical: float = 260.0) -> DataFrame:
    rows = _distinct(spark, base_dir).select("seq", "sensor_id", "voltage")
    return rows.withColumn("band", display.voltage_band("voltage", warn, critical))


def status_class(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _distinct(spark, base_dir).select("seq", "status")
    return rows.withColumn("colour", display.status_class("status"))


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _distinct(spark, base_dir)
    return rows.select("seq", "sensor_id", "timestamp",
                       *[display.fill_measure(c).alias(c) for c in ("voltage", "frequency", "current")],
                       display.fill_status("status").alias("status"))


def filter_time_range(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      hours: float = 24, end_inclusive: bool = False) -> DataFrame:
    rows = history.filter_time_range(tables.readings(spark, base_dir), as_of, hours * 3600,
                                     end_inclusive=end_inclusive)
    return distinct_by_seq(rows).select(*READING_COLUMNS)


def filter_sensors(spark: SparkSession, base_dir: str, contains: str | None = "ALPHA",
                   equals: str | None = None) -> DataFrame:
    rows = history.filter_sensors(tables.readings(spark, base_dir), equals=equals,
                                  contains=contains)
    return distinct_by_seq(rows).select(*READING_COLUMNS)


def dedupe_readings(spark: SparkSession, base_dir: str) -> DataFrame:
    return dedupe(tables.readings(spark, base_dir))


def latest_snapshot(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    return latest.latest_snapshot(tables.readings(spark, base_dir), as_of)


def seed_missing_sensors(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF) -> DataFrame:
    snap = latest.latest_snapshot(tables.readings(spark, base_dir), as_of)
    return latest.seed_missing_sensors(snap, tables.sensor_registry(spark, base_dir))


def series_extent(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest.series_extent(tables.readings(spark, base_dir))


def rolling_buffer(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                   minutes: float = 15, cap: int = 1000) -> DataFrame:
    return history.rolling_buffer(tables.readings(spark, base_dir), as_of, minutes * 60, cap)


def serve_recent_history(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                         hours: float = 24, limit: int = 1000) -> DataFrame:
    """The newest readings of the trailing hours across all sensors (history API)."""
    rows = history.filter_time_range(tables.readings(spark, base_dir), as_of, hours * 3600,
                                     end_inclusive=True)
    rows = distinct_by_seq(rows)
    return history.newest(rows, [F.col("timestamp").desc(), F.col("seq").desc()],
                          limit).select(*READING_COLUMNS)


def compare_series(spark: SparkSession, base_dir: str, sensors: int = 3,
                   metric: str = "voltage") -> DataFrame:
    readings = tables.readings(spark, base_dir)
    chosen = history.busiest_sensors(readings, sensors)
    return history.compare_series(dedupe(history.of_sensors(readings, chosen)), metric).drop("seq")


def compare_series_wide(spark: SparkSession, base_dir: str, sensors: int = 3,
                        metric: str = "voltage") -> DataFrame:
    """Comparison packets. The chosen ids become column labels, so the top-n
    (a handful of rows) is read on the driver."""
    readings = tables.readings(spark, base_dir)
    chosen = history.busiest_sensors(readings, sensors)
    labels = sorted(r.sensor_id for r in chosen.collect())
    stacked = history.compare_series(dedupe(history.of_sensors(readings, chosen)), metric)
    return history.compare_series_wide(stacked, labels)


def training_baseline(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      days: float = 7) -> DataFrame:
    base = buckets.training_baseline(tables.readings(spark, base_dir), as_of, days * 86400)
    return base.orderBy("bucket_start", "sensor_id")


def baseline_summary(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                     days: float = 7) -> DataFrame:
    base = buckets.training_baseline(tables.readings(spark, base_dir), as_of, days * 86400)
    return buckets.baseline_summary(base)


def select_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    return alert_rows(rule_flag_severity(spark, base_dir), keep=["seq"])


def to_points(spark: SparkSession, base_dir: str) -> DataFrame:
    scored = rule_flag_severity(spark, base_dir).withColumn("has_manual_correlation", F.lit(0))
    return long_points(scored, ids=["seq"])


def correlate_operator_logs(spark: SparkSession, base_dir: str,
                            tolerance_minutes: float = 5) -> DataFrame:
    readings = tables.readings(spark, base_dir).filter(F.col("timestamp").isNotNull())
    readings = with_event_time(distinct_by_seq(readings.select("seq", "sensor_id", "timestamp")))
    notes = with_event_time(tables.operator_log(spark, base_dir))
    out = latest_note_asof(readings.select("seq", "sensor_id", "event_time"), notes,
                           tolerance_minutes * 60)
    return out.select("seq", "sensor_id", "event_time", "correlated_log",
                      "has_manual_correlation")


# Expected-result SQL (DuckDB) for the default parameters of the jobs above.

VOLTAGE_BAND_SQL = f"""
SELECT seq, sensor_id, voltage,
  CASE WHEN voltage IS NULL OR isnan(voltage) THEN NULL WHEN voltage >= 260 THEN 'critical'
       WHEN voltage >= 240 THEN 'warning' ELSE 'normal' END AS band
FROM {DISTINCT_READINGS}
"""

STATUS_CLASS_SQL = f"""
SELECT seq, status,
  CASE WHEN upper(trim(status, {WS})) IN ('OK', 'NORMAL') THEN 'green'
       WHEN upper(trim(status, {WS})) = 'WARNING' THEN 'orange'
       WHEN upper(trim(status, {WS})) IN ('CRITICAL', 'ANOMALY') THEN 'red'
       ELSE 'grey' END AS colour
FROM {DISTINCT_READINGS}
"""

FILL_DEFAULTS_SQL = f"""
SELECT seq, sensor_id, timestamp, coalesce(voltage, 0.0) AS voltage,
  coalesce(frequency, 0.0) AS frequency, coalesce(current, 0.0) AS current,
  coalesce(status, 'OK') AS status
FROM {DISTINCT_READINGS}
"""

FILTER_TIME_RANGE_SQL = f"""
SELECT * FROM {DISTINCT_READINGS}
WHERE timestamp >= {AS_OF_EPOCH} - 86400 AND timestamp < {AS_OF_EPOCH}
"""

FILTER_SENSORS_SQL = f"""
SELECT * FROM {DISTINCT_READINGS} WHERE contains(sensor_id, 'ALPHA')
"""

_DEDUPED = """
(SELECT seq, sensor_id, timestamp, voltage, frequency, current, status FROM (
   SELECT *, row_number() OVER (PARTITION BY sensor_id, timestamp ORDER BY seq DESC) AS rn
   FROM readings WHERE timestamp IS NOT NULL) WHERE rn = 1)
"""

DEDUPE_READINGS_SQL = f"SELECT * FROM {_DEDUPED}"

_SNAPSHOT = f"""
(SELECT sensor_id, seq, {event_time('timestamp')} AS event_time, voltage, frequency, current,
   coalesce(status, 'OK') AS status FROM (
   SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY timestamp DESC, seq DESC) AS rn
   FROM readings WHERE timestamp IS NOT NULL AND timestamp <= {AS_OF_EPOCH}) WHERE rn = 1)
"""

LATEST_SNAPSHOT_SQL = f"SELECT * FROM {_SNAPSHOT}"

SEED_MISSING_SENSORS_SQL = f"""
SELECT sensor_id, event_time, voltage, frequency, current, status, false AS is_default
FROM {_SNAPSHOT}
UNION ALL
SELECT sensor_id, NULL::TIMESTAMPTZ, 220.0, 50.0, 5.0, 'OK', true
FROM sensor_registry WHERE sensor_id NOT IN (SELECT sensor_id FROM {_SNAPSHOT})
"""

SERIES_EXTENT_SQL = f"""
WITH r AS (SELECT sensor_id, {event_time('timestamp')} AS t, voltage FROM readings
           WHERE timestamp IS NOT NULL AND voltage IS NOT NULL AND NOT isnan(voltage)),
a AS (SELECT sensor_id, min(t) AS t_min, max(t) AS t_hi, min(voltage) AS lo, max(voltage) AS hi
      FROM r GROUP BY sensor_id)
SELECT sensor_id, t_min,
  CASE WHEN t_hi = t_min THEN t_min + INTERVAL 5 SECOND ELSE t_hi END AS t_max,
  lo - CASE WHEN hi - lo = 0 THEN 5 ELSE (hi - lo) * 0.15 END AS y_low,
  hi + CASE WHEN hi - lo = 0 THEN 5 ELSE (hi - lo) * 0.15 END AS y_high
FROM a
"""

ROLLING_BUFFER_SQL = f"""
WITH p AS (SELECT sensor_id, CAST(floor(timestamp * 1000) AS BIGINT) AS point_ms, seq, voltage,
                  frequency, current
           FROM readings WHERE timestamp IS NOT NULL AND voltage IS NOT NULL
             AND timestamp BETWEEN {AS_OF_EPOCH} - 901 AND {AS_OF_EPOCH} + 1),
k AS (SELECT *, row_number() OVER (PARTITION BY sensor_id, point_ms ORDER BY seq DESC) AS rn
      FROM p WHERE point_ms >= {AS_OF_EPOCH * 1000} - 900000 AND point_ms <= {AS_OF_EPOCH * 1000}),
r AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY point_ms DESC) AS rk
      FROM k WHERE rn = 1)
SELECT sensor_id, point_ms, seq, voltage, frequency, current FROM r WHERE rk <= 1000
"""

SERVE_RECENT_HISTORY_SQL = f"""
SELECT * FROM {DISTINCT_READINGS}
WHERE timestamp >= {AS_OF_EPOCH} - 86400 AND timestamp <= {AS_OF_EPOCH}
ORDER BY timestamp DESC, seq DESC LIMIT 1000
"""

_TOP3 = """
(SELECT sensor_id FROM (SELECT DISTINCT seq, sensor_id FROM readings)
 GROUP BY sensor_id ORDER BY count(*) DESC, sensor_id LIMIT 3)
"""

_STACKED = f"""
(SELECT sensor_id AS label, CAST(floor(timestamp * 1000) AS BIGINT) AS epoch_ms,
        voltage AS value, seq
 FROM {_DEDUPED} WHERE sensor_id IN {_TOP3} AND voltage IS NOT NULL)
"""

COMPARE_SERIES_SQL = f"SELECT label, epoch_ms, value FROM {_STACKED}"

COMPARE_SERIES_WIDE_SQL = f"""
WITH lab AS (SELECT sensor_id, row_number() OVER (ORDER BY sensor_id) AS k FROM {_TOP3}),
s AS (SELECT st.*, lab.k FROM {_STACKED} st JOIN lab ON st.label = lab.sensor_id)
SELECT CASE WHEN epoch_ms BETWEEN -62135596800000 AND 253402300799999
         THEN make_timestamptz(epoch_ms * 1000) END AS time,
  coalesce(arg_max(value, seq) FILTER (WHERE k = 1), 0.0) AS s1,
  coalesce(arg_max(value, seq) FILTER (WHERE k = 2), 0.0) AS s2,
  coalesce(arg_max(value, seq) FILTER (WHERE k = 3), 0.0) AS s3
FROM s GROUP BY epoch_ms
"""

_BASELINE = f"""
(SELECT make_timestamptz(CAST(floor(timestamp / 60) * 60 AS BIGINT) * 1000000) AS bucket_start,
        sensor_id, avg(voltage) AS mean_voltage
 FROM (SELECT DISTINCT * FROM readings
       WHERE timestamp >= {AS_OF_EPOCH} - 604800 AND timestamp <= {AS_OF_EPOCH})
 GROUP BY ALL)
"""

TRAINING_BASELINE_SQL = f"SELECT * FROM {_BASELINE} ORDER BY bucket_start, sensor_id"

BASELINE_SUMMARY_SQL = f"""
SELECT sensor_id, avg(mean_voltage) AS mean_of_buckets, max(mean_voltage) AS max_of_buckets,
  min(mean_voltage) AS min_of_buckets, count(mean_voltage) AS buckets
FROM {_BASELINE} WHERE mean_voltage IS NOT NULL GROUP BY sensor_id
"""

_RULE_SCORED = f"""
(SELECT seq, sensor_id, event_time, voltage, frequency, current, anomaly_iforest, anomaly_svm,
   anomaly_lstm, votes AS alert_votes,
   CASE WHEN votes >= 2 THEN 'CRITICAL' WHEN votes = 1 THEN 'WARNING' ELSE 'NORMAL' END AS severity
 FROM (SELECT *, CAST(anomaly_iforest AS INTEGER) + CAST(anomaly_svm AS INTEGER)
                 + CAST(anomaly_lstm AS INTEGER) AS votes
       FROM (SELECT seq, sensor_id, {event_time('timestamp')} AS event_time, voltage, frequency,
               current,
               coalesce(NOT isnan(voltage) AND voltage >= 240, false)
                 OR coalesce(NOT isnan(current) AND current >= 40, false) AS anomaly_iforest,
               coalesce(upper(trim(status, {WS})) = 'FAULT', false) AS anomaly_svm,
               coalesce(NOT isnan(frequency) AND frequency >= 50.05, false) AS anomaly_lstm
             FROM {DISTINCT_READINGS} WHERE timestamp IS NOT NULL)))
"""

RULE_FLAG_SEVERITY_SQL = f"SELECT * FROM {_RULE_SCORED}"

SELECT_ALERTS_SQL = f"""
SELECT seq, sensor_id, event_time, voltage AS voltage_val, frequency AS freq_val,
  current AS curr_val, severity, '' AS correlated_log
FROM {_RULE_SCORED} WHERE severity <> 'NORMAL'
"""

TO_POINTS_SQL = f"""
SELECT seq, 'grid_metrics' AS measurement, sensor_id, severity, point_time, field, value FROM (
  SELECT seq, sensor_id, severity, event_time AS point_time,
    CAST(voltage AS DOUBLE) AS voltage, CAST(frequency AS DOUBLE) AS frequency,
    CAST(current AS DOUBLE) AS current,
    CAST(CAST(anomaly_iforest AS INTEGER) AS DOUBLE) AS anomaly_iforest,
    CAST(CAST(anomaly_svm AS INTEGER) AS DOUBLE) AS anomaly_svm,
    CAST(CAST(anomaly_lstm AS INTEGER) AS DOUBLE) AS anomaly_lstm,
    CAST(alert_votes AS DOUBLE) AS alert_votes, 0.0::DOUBLE AS has_manual_correlation
  FROM {_RULE_SCORED})
UNPIVOT INCLUDE NULLS (value FOR field IN (voltage, frequency, current, anomaly_iforest,
  anomaly_svm, anomaly_lstm, alert_votes, has_manual_correlation))
"""

CORRELATE_OPERATOR_LOGS_SQL = f"""
WITH re AS (SELECT seq, sensor_id, {event_time('timestamp')} AS event_time
            FROM (SELECT DISTINCT seq, sensor_id, timestamp FROM readings
                  WHERE timestamp IS NOT NULL)),
n AS (SELECT DISTINCT {event_time('timestamp')} AS nt, log_message FROM operator_log
      WHERE timestamp IS NOT NULL AND log_message IS NOT NULL),
m AS (SELECT re.seq, max({{'t': n.nt, 'm': n.log_message}}) AS best
      FROM re JOIN n ON n.nt >= re.event_time - INTERVAL 5 MINUTE AND n.nt <= re.event_time
      GROUP BY re.seq)
SELECT re.seq, re.sensor_id, re.event_time, coalesce(m.best.m, '') AS correlated_log,
  CASE WHEN m.seq IS NULL THEN 0 ELSE 1 END AS has_manual_correlation
FROM re LEFT JOIN m ON re.seq = m.seq
"""
