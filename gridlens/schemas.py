"""Schemas of the stored tables and of the broker messages."""

from pyspark.sql import types as T

FEATURES = ("voltage", "frequency", "current")

SENSOR_MESSAGE = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("metrics", T.StructType([
        T.StructField("voltage", T.DoubleType()),
        T.StructField("frequency", T.DoubleType()),
        T.StructField("current", T.DoubleType()),
    ])),
    T.StructField("status", T.StringType()),
])

OPERATOR_NOTE = T.StructType([
    T.StructField("operator_id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("log_message", T.StringType()),
    T.StructField("type", T.StringType()),
])

FEED = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("part_no", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("broker_time", T.TimestampType()),
    T.StructField("payload", T.BinaryType()),
])

READINGS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("timestamp", T.DoubleType()),
    T.StructField("voltage", T.DoubleType()),
    T.StructField("frequency", T.DoubleType()),
    T.StructField("current", T.DoubleType()),
    T.StructField("status", T.StringType()),
])

READING_COLUMNS = [f.name for f in READINGS.fields]

ALERT_COLUMNS = ["sensor_id", "event_time", "voltage_val", "freq_val", "curr_val",
                 "severity", "correlated_log"]

ALERTS = T.StructType([
    T.StructField("sensor_id", T.StringType()),
    T.StructField("event_time", T.TimestampType()),
    T.StructField("voltage_val", T.DoubleType()),
    T.StructField("freq_val", T.DoubleType()),
    T.StructField("curr_val", T.DoubleType()),
    T.StructField("severity", T.StringType()),
    T.StructField("correlated_log", T.StringType()),
])

METRIC_POINTS = T.StructType([
    T.StructField("measurement", T.StringType()),
    T.StructField("sensor_id", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("point_time", T.TimestampType()),
    T.StructField("field", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("write_seq", T.LongType()),
])

# Fields of one scored reading as the metrics store holds them.
POINT_FIELDS = ("voltage", "frequency", "current", "anomaly_iforest", "anomaly_svm",
                "anomaly_lstm", "alert_votes", "has_manual_correlation")

SENSOR_TOPIC = "sensor_stream"
NOTES_TOPIC = "manual_data"
METRICS_MEASUREMENT = "grid_metrics"
MANUAL_LOG = "MANUAL_LOG"
