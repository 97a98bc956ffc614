"""Jobs over the alert table: listings, dashboard tables, formats, audits, payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions import display
from gridlens.functions.times import clock_text, iso_text, parse_iso
from gridlens.operators import alerts as ops
from gridlens.operators.history import filter_sensors, newest
from gridlens.schemas import ALERT_COLUMNS, MANUAL_LOG
from gridlens.plans.expected_sql import WS, decimal_text, event_time as _et
from gridlens.session import job_folder
from gridlens.sources import tables
from gridlens.sources.sinks import land


def list_alerts(spark: SparkSession, base_dir: str, contains: str | None = None) -> DataFrame:
    """Every stored alert, newest first, with an ISO-8601 time."""
    return listing(filter_sensors(tables.alert_log(spark, base_dir), contains=contains))


def listing(rows: DataFrame) -> DataFrame:
    rows = rows.withColumn("event_time_iso", iso_text("event_time"))
    ordered = rows.orderBy(F.col("event_time").desc_nulls_last(), "sensor_id", "voltage_val",
                           "freq_val", "curr_val", "severity", "correlated_log")
    return ordered.select("sensor_id", "event_time", "event_time_iso", "voltage_val",
                          "freq_val", "curr_val", "severity", "correlated_log")


def recent_anomalies(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    rows = tables.alert_log(spark, base_dir).filter(F.col("sensor_id") != MANUAL_LOG)
    top = newest(rows, [F.col("event_time").desc_nulls_last(), "sensor_id", "severity",
                        "voltage_val", "correlated_log"], limit)
    return top.select(F.col("event_time").alias("time"), F.col("sensor_id").alias("sensor"),
                      "severity", display.round_decimal("voltage_val", 2).alias("voltage"),
                      F.col("correlated_log").alias("operator_note"))


def operator_annotations(spark: SparkSession, base_dir: str, limit: int = 20) -> DataFrame:
    rows = tables.alert_log(spark, base_dir).filter(
        (F.col("sensor_id") == MANUAL_LOG) & F.col("correlated_log").isNotNull()
        & F.col("event_time").isNotNull())
    top = newest(rows, [F.col("event_time").desc(), F.col("correlated_log")], limit)
    return top.select(F.col("event_time").alias("time"), F.col("correlated_log").alias("text"),
                      F.lit("operator").alias("tags"))


def format_times(spark: SparkSession, base_dir: str) -> DataFrame:
    times = (tables.alert_log(spark, base_dir).select("event_time")
             .filter(F.col("event_time").isNotNull()).distinct())
    iso = iso_text("event_time")
    return times.select("event_time", iso.alias("iso"),
                        F.unix_millis("event_time").alias("epoch_ms"),
                        clock_text("event_time").alias("clock"),
                        parse_iso(iso).alias("parsed"))


def format_readout(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = tables.alert_log(spark, base_dir)
    return rows.select("sensor_id", "event_time",
                       display.with_unit("voltage_val", 1, "V").alias("voltage_text"),
                       display.with_unit("curr_val", 1, "A").alias("current_text"),
                       display.with_unit("freq_val", 2, "Hz").alias("frequency_text"))


def severity_class(spark: SparkSession, base_dir: str) -> DataFrame:
    sev = tables.alert_log(spark, base_dir).select("severity").distinct()
    return sev.withColumn("colour", display.severity_class("severity"))


def substation_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Display label per registered id, and the smallest id each label's keyword finds."""
    reg = tables.sensor_registry(spark, base_dir).select("sensor_id")
    up = F.upper(F.col("sensor_id"))
    hits = reg.select("sensor_id", F.explode(F.array(*[
        F.when(up.contains(F.upper(F.lit(label.lower()))), F.lit(label))
        for _, label in display.SUBSTATION_LABELS])).alias("label"))
    keyword_ids = (hits.filter(F.col("label").isNotNull()).groupBy("label")
                   .agg(F.min("sensor_id").alias("keyword_id")))
    labelled = reg.withColumn("label", display.substation_label("sensor_id"))
    return (labelled.join(keyword_ids, "label", "left")
            .select("sensor_id", "label", F.coalesce("keyword_id", F.lit("")).alias("keyword_id")))


def notification_payloads(spark: SparkSession, base_dir: str, outbox: str | None = None,
                          topic: str = ops.ALERT_TOPIC) -> DataFrame:
    """Payloads for every non-note alert, written to an outbox table."""
    payloads = ops.notification_payloads(tables.alert_log(spark, base_dir), topic)
    return land(payloads, outbox or f"{job_folder(spark, 'notification_outbox')}/table")


def logs_as_alerts(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """The alert table with operator notes appended as MANUAL_LOG rows.

    The stored alerts are copied to ``target`` and the note rows appended.
    """
    path = target or f"{job_folder(spark, 'alerts_with_notes')}/table"
    alerts = tables.alert_log(spark, base_dir).select(*ALERT_COLUMNS)
    alerts.write.mode("errorifexists").parquet(path)
    ops.notes_as_alerts(tables.operator_log(spark, base_dir)).write.mode("append").parquet(path)
    return spark.read.parquet(path).select(*ALERT_COLUMNS)


def alert_replay_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.replay_audit(tables.alert_log(spark, base_dir))


# Expected-result SQL (DuckDB) for the default parameters of the jobs above.

_ISO = ("strftime(timezone('UTC', event_time), '%Y-%m-%dT%H:%M:%S.%f') || '+00:00'")

LIST_ALERTS_SQL = f"""
SELECT sensor_id, event_time, CASE WHEN event_time IS NULL THEN NULL ELSE {_ISO} END
    AS event_time_iso, voltage_val, freq_val, curr_val, severity, correlated_log
FROM alert_log
ORDER BY event_time DESC NULLS LAST, sensor_id NULLS FIRST, voltage_val NULLS FIRST,
  freq_val NULLS FIRST, curr_val NULLS FIRST, severity NULLS FIRST, correlated_log NULLS FIRST
"""

RECENT_ANOMALIES_SQL = f"""
SELECT event_time AS time, sensor_id AS sensor, severity,
  {decimal_text('voltage_val', 2)} AS voltage, correlated_log AS operator_note
FROM alert_log WHERE sensor_id <> 'MANUAL_LOG'
ORDER BY event_time DESC NULLS LAST, sensor_id NULLS FIRST, severity NULLS FIRST,
  voltage_val NULLS FIRST, correlated_log NULLS FIRST
LIMIT 20
"""

OPERATOR_ANNOTATIONS_SQL = """
SELECT event_time AS time, correlated_log AS text, 'operator' AS tags
FROM alert_log WHERE sensor_id = 'MANUAL_LOG' AND correlated_log IS NOT NULL
  AND event_time IS NOT NULL
ORDER BY event_time DESC, correlated_log LIMIT 20
"""

FORMAT_TIMES_SQL = f"""
SELECT event_time, {_ISO} AS iso, epoch_ms(event_time) AS epoch_ms,
  strftime(timezone('UTC', event_time), '%H:%M:%S') AS clock,
  strptime({_ISO}, '%Y-%m-%dT%H:%M:%S.%f%z') AS parsed
FROM (SELECT DISTINCT event_time FROM alert_log WHERE event_time IS NOT NULL)
"""

FORMAT_READOUT_SQL = f"""
SELECT sensor_id, event_time,
  CAST({decimal_text('voltage_val', 1)} AS VARCHAR) || ' V' AS voltage_text,
  CAST({decimal_text('curr_val', 1)} AS VARCHAR) || ' A' AS current_text,
  CAST({decimal_text('freq_val', 2)} AS VARCHAR) || ' Hz' AS frequency_text
FROM alert_log
"""

SEVERITY_CLASS_SQL = f"""
SELECT severity,
  CASE WHEN upper(trim(severity, {WS})) IN ('NORMAL', 'INFO') THEN 'green'
       WHEN upper(trim(severity, {WS})) = 'WARNING' THEN 'orange'
       WHEN upper(trim(severity, {WS})) = 'CRITICAL' THEN 'red' ELSE 'blue' END AS colour
FROM (SELECT DISTINCT severity FROM alert_log)
"""

SUBSTATION_LABEL_SQL = """
SELECT sensor_id, label, coalesce(CASE label
    WHEN 'Alpha' THEN (SELECT min(sensor_id) FROM sensor_registry
                       WHERE contains(upper(sensor_id), 'ALPHA'))
    WHEN 'Beta' THEN (SELECT min(sensor_id) FROM sensor_registry
                      WHERE contains(upper(sensor_id), 'BETA'))
    WHEN 'Gamma' THEN (SELECT min(sensor_id) FROM sensor_registry
                       WHERE contains(upper(sensor_id), 'GAMMA')) END, '') AS keyword_id
FROM (SELECT sensor_id,
        CASE WHEN contains(upper(sensor_id), 'ALPHA') THEN 'Alpha'
             WHEN contains(upper(sensor_id), 'BETA') THEN 'Beta'
             WHEN contains(upper(sensor_id), 'GAMMA') THEN 'Gamma' END AS label
      FROM sensor_registry)
"""

NOTIFICATION_PAYLOADS_SQL = f"""
SELECT sensor_id, event_time, severity, 'Critical Anomaly Detected!' AS title,
  'Sensor ' || coalesce(sensor_id, 'null') || ' detected a ' || coalesce(severity, 'null')
    || ' anomaly: ' || CASE WHEN correlated_log IS NOT NULL AND correlated_log <> ''
         THEN correlated_log
         ELSE 'Voltage ' || coalesce(CAST({decimal_text('voltage_val', 2)} AS VARCHAR), 'null')
              || ' V' END AS body,
  'alerts' AS topic
FROM alert_log WHERE sensor_id <> 'MANUAL_LOG'
"""

LOGS_AS_ALERTS_SQL = f"""
SELECT sensor_id, event_time, voltage_val, freq_val, curr_val, severity, correlated_log
FROM alert_log
UNION ALL
SELECT 'MANUAL_LOG', {_et('timestamp')}, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, 'INFO',
  log_message
FROM (SELECT DISTINCT * FROM operator_log WHERE timestamp IS NOT NULL)
"""

ALERT_REPLAY_AUDIT_SQL = """
SELECT sensor_id, event_time, voltage_val, freq_val, curr_val, severity, correlated_log,
  count(*) AS copies
FROM alert_log GROUP BY ALL
"""
