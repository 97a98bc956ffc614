"""Jobs over the metrics store: dashboard panels, pivots, sensor history and charts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.operators import buckets, history, latest, points
from gridlens.plans import DEFAULT_AS_OF
from gridlens.plans.ingest import parse_sensor_messages
from gridlens.plans.expected_sql import AS_OF_US, ts_us
from gridlens.session import job_folder
from gridlens.sources import tables
from gridlens.sources.sinks import land

HOT_SENSOR = "SUBSTATION_ALPHA_0000001"


def dashboard_latest_metrics(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                             minutes: float = 15) -> DataFrame:
    pts = tables.metric_points(spark, base_dir)
    vals = latest.latest_metric_values(pts, ["voltage", "current"], as_of, minutes * 60)
    return vals.select("sensor_id", F.col("voltage").alias("latest_voltage"),
                       F.col("current").alias("latest_current"))


def dashboard_current_severity(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                               minutes: float = 15) -> DataFrame:
    return latest.current_severity(tables.metric_points(spark, base_dir), as_of, minutes * 60)


def voltage_trend(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                  minutes: float = 15, bucket_seconds: int = 60) -> DataFrame:
    trend = buckets.bucket_mean(tables.metric_points(spark, base_dir), "voltage", as_of,
                                minutes * 60, bucket_seconds)
    return trend.withColumnRenamed("mean_value", "mean_voltage")


def severity_timeline(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                      minutes: float = 15, bucket_seconds: int = 60) -> DataFrame:
    return buckets.severity_timeline(tables.metric_points(spark, base_dir), as_of,
                                     minutes * 60, bucket_seconds)


def model_flag_buckets(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                       minutes: float = 15, bucket_seconds: int = 60) -> DataFrame:
    return buckets.bucket_model_flags(tables.metric_points(spark, base_dir), as_of,
                                      minutes * 60, bucket_seconds)


def severity_runs(spark: SparkSession, base_dir: str, as_of=DEFAULT_AS_OF,
                  minutes: float = 15, bucket_seconds: int = 60) -> DataFrame:
    timeline = severity_timeline(spark, base_dir, as_of, minutes, bucket_seconds)
    return buckets.severity_runs(timeline, bucket_seconds)


def pivot_points(spark: SparkSession, base_dir: str) -> DataFrame:
    return points.pivot_points(tables.metric_points(spark, base_dir))


def metrics_last_write(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The metrics store as its writer promises, landed partitioned by date."""
    last = points.last_writes(tables.metric_points(spark, base_dir))
    path = target or f"{job_folder(spark, 'metrics_last_write')}/table"
    landed = land(last.withColumn("date", F.to_date(F.col("point_time"))), path,
                  partition_by=["date"])
    return landed.select("measurement", "sensor_id", "severity", "point_time", "field",
                         "value", "write_seq")


def sensor_telemetry_history(spark: SparkSession, base_dir: str, sensor_id: str = HOT_SENSOR,
                             as_of=DEFAULT_AS_OF, minutes: float = 60) -> DataFrame:
    hist = history.sensor_history(tables.metric_points(spark, base_dir), sensor_id, as_of,
                                  minutes * 60)
    return hist.orderBy("time", "severity")


def live_points(spark: SparkSession, base_dir: str, sensor_id: str, as_of,
                minutes: float) -> DataFrame:
    """Decoded feed points of one sensor in the range, one per event time."""
    from gridlens.operators.buckets import range_filter
    from gridlens.operators.cleaning import latest_per_key
    msgs = parse_sensor_messages(spark, base_dir)
    rows = msgs.filter((F.col("sensor_id") == sensor_id) & F.col("event_time").isNotNull()
                       & F.col("voltage").isNotNull())
    rows = range_filter(rows, "event_time", as_of, minutes * 60, end_inclusive=False)
    one = latest_per_key(rows, ["event_time"], [F.col("broker_time").desc(),
                                                F.col("part_no").desc(),
                                                F.col("msg_offset").desc()])
    return one.select(F.col("event_time").alias("time"), "voltage",
                      F.coalesce("current", F.lit(0.0)).alias("current"),
                      F.coalesce("frequency", F.lit(0.0)).alias("frequency"))


def merge_live_history(spark: SparkSession, base_dir: str, sensor_id: str = HOT_SENSOR,
                       as_of=DEFAULT_AS_OF, minutes: float = 60, cap: int = 500) -> DataFrame:
    hist = history.sensor_history(tables.metric_points(spark, base_dir), sensor_id, as_of,
                                  minutes * 60)
    live = live_points(spark, base_dir, sensor_id, as_of, minutes)
    return history.merge_live_history(hist, live, cap)


def sensor_detail_chart(spark: SparkSession, base_dir: str, sensor_id: str = HOT_SENSOR,
                        as_of=DEFAULT_AS_OF, minutes: float = 60, cap: int = 500) -> DataFrame:
    """Merged points and their chart bounds in one pass; one row even when empty."""
    merged = merge_live_history(spark, base_dir, sensor_id, as_of, minutes, cap)
    agg = merged.agg(F.min("time").alias("t_min"), F.max("time").alias("_t_max"),
                     F.min("voltage").alias("_v_min"), F.max("voltage").alias("_v_max"),
                     F.count(F.lit(1)).alias("points"))
    return latest.extent_columns(agg, [], empty_low=200.0, empty_high=240.0)


# Expected-result SQL (DuckDB) for the default parameters of the jobs above.

_RANGE_15 = (f"measurement = 'grid_metrics' AND point_time >= {ts_us(AS_OF_US - 900_000_000)} "
             f"AND point_time <= {ts_us(AS_OF_US)}")

DASHBOARD_LATEST_METRICS_SQL = f"""
SELECT sensor_id,
  max({{'t': point_time, 'w': write_seq, 'v': value}}) FILTER (WHERE field = 'voltage').v
    AS latest_voltage,
  max({{'t': point_time, 'w': write_seq, 'v': value}}) FILTER (WHERE field = 'current').v
    AS latest_current
FROM metric_points WHERE {_RANGE_15} AND field IN ('voltage', 'current')
GROUP BY sensor_id
"""

DASHBOARD_CURRENT_SEVERITY_SQL = f"""
SELECT sensor_id, votes AS alert_votes,
  CASE WHEN votes >= 2 THEN 'CRITICAL' WHEN votes = 1 THEN 'WARNING' ELSE 'NORMAL' END AS label
FROM (SELECT sensor_id,
        CAST(max({{'t': point_time, 'w': write_seq, 'v': value}}).v AS INTEGER) AS votes
      FROM metric_points WHERE {_RANGE_15} AND field = 'alert_votes' GROUP BY sensor_id)
"""

_FIRST_BUCKET = (AS_OF_US - 900_000_000) // 60_000_000
_LAST_BUCKET = AS_OF_US // 60_000_000
_BUCKET = "make_timestamptz((epoch_us(point_time) // 60000000) * 60000000)"


def _filled(values: str, value_cols: list[str]) -> str:
    fills = ", ".join(
        f"last_value({c} IGNORE NULLS) OVER (PARTITION BY spine.sensor_id ORDER BY spine.bucket_start "
        f"ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS {c}" for c in value_cols)
    return f"""
(WITH v AS {values},
 spine AS (SELECT s.sensor_id, make_timestamptz(x * 60000000) AS bucket_start
           FROM (SELECT DISTINCT sensor_id FROM v) s,
                range({_FIRST_BUCKET}, {_LAST_BUCKET + 1}) t(x))
 SELECT spine.sensor_id, spine.bucket_start, {fills}
 FROM spine LEFT JOIN v ON spine.sensor_id = v.sensor_id AND spine.bucket_start = v.bucket_start)
"""


VOLTAGE_TREND_SQL = "SELECT * FROM " + _filled(f"""
(SELECT sensor_id, bucket_start, avg(v) AS mean_voltage FROM (
   SELECT sensor_id, {_BUCKET} AS bucket_start, max({{'w': write_seq, 'v': value}}).v AS v
   FROM metric_points WHERE {_RANGE_15} AND field = 'voltage'
   GROUP BY sensor_id, severity, point_time) GROUP BY ALL)
""", ["mean_voltage"])

_TIMELINE = f"""
(SELECT sensor_id, bucket_start, CAST(votes AS INTEGER) AS alert_votes,
   CASE WHEN votes IS NULL THEN NULL WHEN votes >= 2 THEN 'CRITICAL' WHEN votes = 1 THEN 'WARNING'
        ELSE 'NORMAL' END AS label
 FROM {_filled(f"""
(SELECT sensor_id, {_BUCKET} AS bucket_start,
        max({{'t': point_time, 'w': write_seq, 'v': value}}).v AS votes
 FROM metric_points WHERE {_RANGE_15} AND field = 'alert_votes' GROUP BY ALL)
""", ["votes"])})
"""

SEVERITY_TIMELINE_SQL = f"SELECT * FROM {_TIMELINE}"

MODEL_FLAG_BUCKETS_SQL = f"""
SELECT sensor_id, {_BUCKET} AS bucket_start,
  max(v) FILTER (WHERE field = 'anomaly_iforest') AS anomaly_iforest,
  max(v) FILTER (WHERE field = 'anomaly_svm') AS anomaly_svm
FROM (SELECT sensor_id, severity, point_time, field, max({{'w': write_seq, 'v': value}}).v AS v
      FROM metric_points WHERE {_RANGE_15} AND field IN ('anomaly_iforest', 'anomaly_svm')
      GROUP BY ALL)
GROUP BY ALL
"""

SEVERITY_RUNS_SQL = f"""
WITH l AS (SELECT * FROM {_TIMELINE} WHERE label IS NOT NULL),
g AS (SELECT *, row_number() OVER (PARTITION BY sensor_id ORDER BY bucket_start)
              - row_number() OVER (PARTITION BY sensor_id, label ORDER BY bucket_start) AS grp
      FROM l)
SELECT sensor_id, label, min(bucket_start) AS run_start,
  max(bucket_start) + INTERVAL 1 MINUTE AS run_end, count(*) AS buckets
FROM g GROUP BY sensor_id, label, grp
"""

_FIELDS = ["voltage", "frequency", "current", "anomaly_iforest", "anomaly_svm", "anomaly_lstm",
           "alert_votes", "has_manual_correlation"]

PIVOT_POINTS_SQL = "SELECT sensor_id, severity, point_time, " + ", ".join(
    f"max({{'w': write_seq, 'v': value}}) FILTER (WHERE field = '{f}').v AS {f}"
    for f in _FIELDS) + """
FROM metric_points WHERE measurement = 'grid_metrics' GROUP BY sensor_id, severity, point_time
"""

METRICS_LAST_WRITE_SQL = """
SELECT measurement, sensor_id, severity, point_time, field, best.v AS value, best.w AS write_seq
FROM (SELECT measurement, sensor_id, severity, point_time, field,
        max({'w': write_seq, 'v': value}) AS best
      FROM metric_points GROUP BY ALL)
"""

_HISTORY = f"""
(SELECT point_time AS time, severity, """ + ", ".join(
    f"coalesce(max({{'w': write_seq, 'v': value}}) FILTER (WHERE field = '{f}').v, 0.0) AS {f}"
    for f in ("voltage", "current", "frequency")) + f"""
 FROM metric_points
 WHERE measurement = 'grid_metrics' AND sensor_id = '{HOT_SENSOR}'
   AND point_time >= {ts_us(AS_OF_US - 3_600_000_000)} AND point_time < {ts_us(AS_OF_US)}
 GROUP BY point_time, severity)
"""

SENSOR_TELEMETRY_HISTORY_SQL = f"SELECT * FROM {_HISTORY} ORDER BY time, severity"
