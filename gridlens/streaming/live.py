"""Live views kept current by streaming aggregates: sensor state, rate-limited feed,
rolling chart buffers, and per-minute metric buckets.

Each is a keyed aggregate in update mode. The sensor state is upserted, one row
a sensor. For the others every micro-batch appends the changed keys, and readers
take the last write per key.
State is bounded: one row per sensor for the live state, and watermarks
evict finished intervals, chart points and buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.functions.display import fill_status
from gridlens.functions.times import epoch_millis_floor
from gridlens.schemas import METRICS_MEASUREMENT
from gridlens.sources.sinks import is_folder, read_landed, upsert_batch, write_batch
from gridlens.streaming.scoring import decoded_sensor_stream
from gridlens.streaming.sinks import read_latest, run_until_done

ARRIVAL = ["broker_time", "part_no", "msg_offset"]
POINTS_PER_TASK = 500_000


def _updates_sink(path: str):
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, path, batch_id)
    return sink


def _run(df: DataFrame, folder: str, mode: str = "update", sink=None) -> None:
    q = (df.writeStream.outputMode(mode)
         .foreachBatch(sink or _updates_sink(f"{folder}/updates"))
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)


def live_sensor_state_stream(decoded: DataFrame) -> DataFrame:
    """Per sensor, the reading with the latest timestamp (ties to the later record)."""
    rows = decoded.filter(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull())
    order = F.struct("timestamp", *ARRIVAL)
    value = F.struct("event_time", "voltage", "frequency", "current", "status")
    return (rows.groupBy("sensor_id").agg(F.max_by(value, order).alias("_r"))
            .select("sensor_id", "_r.event_time", "_r.voltage", "_r.frequency", "_r.current",
                    fill_status("_r.status").alias("status")))


def run_live_sensor_state(spark: SparkSession, source, folder: str) -> DataFrame:
    """Keep ``folder/state`` at one row per sensor, whatever the number of batches."""
    def sink(batch: DataFrame, batch_id: int) -> None:
        upsert_batch(batch, f"{folder}/state", batch_id, ["sensor_id"])

    _run(live_sensor_state_stream(decoded_sensor_stream(spark, source)), folder, sink=sink)
    return read_landed(spark, f"{folder}/state").drop("batch_id")


def live_feed_stream(decoded: DataFrame, every_seconds: int = 2,
                     watermark: str = "10 minutes") -> DataFrame:
    """Per sensor and interval, the latest reading as a JSON message."""
    rows = (decoded.filter(F.col("sensor_id").isNotNull() & F.col("timestamp").isNotNull()
                           & F.col("event_time").isNotNull())
            .withWatermark("event_time", watermark))
    order = F.struct("timestamp", *ARRIVAL)
    value = F.struct("sensor_id", "timestamp", "event_time", "voltage", "frequency", "current",
                     "status")
    agg = (rows.groupBy("sensor_id", F.window("event_time", f"{every_seconds} seconds"))
           .agg(F.max_by(value, order).alias("_r")))
    message = F.to_json(F.struct(
        F.col("_r.sensor_id").alias("sensor_id"), F.col("_r.timestamp").alias("timestamp"),
        F.struct(F.col("_r.voltage").alias("voltage"), F.col("_r.frequency").alias("frequency"),
                 F.col("_r.current").alias("current")).alias("metrics"),
        F.col("_r.status").alias("status")), {"ignoreNullFields": "false"})
    # Measures that are not finite stay bare numbers, as the sensors send them.
    message = F.regexp_replace(
        message, r'("(?:voltage|frequency|current)":)"(NaN|-?Infinity)"', "$1$2")
    return agg.select("sensor_id", F.col("window.start").alias("interval_start"),
                      F.col("_r.event_time").alias("event_time"), message.alias("message"))


def run_live_feed(spark: SparkSession, source, folder: str) -> DataFrame:
    _run(live_feed_stream(decoded_sensor_stream(spark, source)), folder)
    return read_latest(spark, f"{folder}/updates", ["sensor_id", "interval_start"])


def rolling_points_stream(decoded: DataFrame, lookback: str = "15 minutes") -> DataFrame:
    """Chart points keyed by (sensor, epoch ms), the later arrival winning.

    The watermark on the point time evicts a point's state once it falls out
    of the lookback. Readings without a sensor or voltage are no points of a chart, but
    they tell how late it is, so they are kept without a voltage.
    """
    charted = F.col("sensor_id").isNotNull() & F.col("voltage").isNotNull()
    rows = (decoded.filter(F.col("timestamp").isNotNull())
            .withColumn("point_ms", epoch_millis_floor("timestamp"))
            .withColumn("point_time", F.timestamp_millis("point_ms"))
            .withWatermark("point_time", lookback))
    value = F.struct("voltage", "frequency", "current")
    return (rows.groupBy("sensor_id", "point_ms", "point_time")
            .agg(F.max_by(value, F.when(charted, F.struct(*ARRIVAL))).alias("_r"))
            .select("sensor_id", "point_ms", "_r.voltage", "_r.frequency", "_r.current"))


def rolling_buffer_view(points: DataFrame, lookback_ms: int = 900_000, cap: int = 1000) -> DataFrame:
    """The newest ``cap`` points per sensor within the lookback of the newest reading."""
    as_of = points.agg(F.max("point_ms")).first()[0]
    if as_of is None:
        return points.select("sensor_id", "point_ms", "voltage", "frequency", "current")
    rows = points.filter((F.col("point_ms") > F.lit(as_of - lookback_ms))
                         & F.col("voltage").isNotNull())
    from pyspark.sql import Window
    w = Window.partitionBy("sensor_id").orderBy(F.col("point_ms").desc())
    return (rows.withColumn("_rank", F.row_number().over(w)).filter(F.col("_rank") <= cap)
            .select("sensor_id", "point_ms", "voltage", "frequency", "current"))


def run_rolling_buffer(spark: SparkSession, source, folder: str) -> DataFrame:
    _run(rolling_points_stream(decoded_sensor_stream(spark, source)), folder)
    return rolling_buffer_view(read_latest(spark, f"{folder}/updates", ["sensor_id", "point_ms"]))


def tasks_for(points: DataFrame) -> int:
    """How many tasks to deal ``points`` to, so that the memory of one doesn't grow with them.

    Points take a few bytes each when stored and hundreds when sorted, so neither the size
    of the files nor that of a shuffle tells.
    """
    return max(points.sparkSession.sparkContext.defaultParallelism,
               -(-points.count() // POINTS_PER_TASK))


def bucket_batch_function(folder: str, bucket_seconds: int = 60):
    """Incremental per-minute buckets over a stream of metric points.

    A batch appends its points to a date-partitioned log, then recomputes the
    buckets it touched from the log (last write per field first), reading only
    the dates the batch covers.
    """
    from gridlens.functions.times import bucket_start

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        pts = (batch.filter(F.col("measurement") == METRICS_MEASUREMENT)
               .withColumn("bucket_start", bucket_start("point_time", bucket_seconds))
               .withColumn("date", F.to_date("point_time"))
               .repartitionByRange(tasks_for(batch), "date", "sensor_id", "bucket_start")).persist()
        try:
            touched = pts.select("sensor_id", "bucket_start").distinct()
            dates = [r[0] for r in pts.select("date").distinct().collect()]
            if not dates:
                return
            write_batch(pts, f"{folder}/points", batch_id, partition_by=["date"])
            log = read_landed(spark, f"{folder}/points").filter(F.col("date").isin(dates))
            rows = (log.repartition(tasks_for(log), "sensor_id", "bucket_start")
                    .join(touched, ["sensor_id", "bucket_start"], "left_semi"))
            last = (rows.groupBy("sensor_id", "bucket_start", "severity", "point_time", "field")
                    .agg(F.max_by("value", "write_seq").alias("value"),
                         F.max("write_seq").alias("write_seq")))
            f = F.col("field")
            agg = last.groupBy("sensor_id", "bucket_start").agg(
                F.avg(F.when(f == "voltage", F.col("value"))).alias("mean_voltage"),
                F.max_by("value", F.when(f == "alert_votes", F.struct("point_time", "write_seq")))
                .cast("int").alias("last_votes"),
                F.max(F.when(f == "anomaly_iforest", F.col("value") == 1)).alias("any_iforest"),
                F.max(F.when(f == "anomaly_svm", F.col("value") == 1)).alias("any_svm"))
            write_batch(agg, f"{folder}/buckets", batch_id)
        finally:
            pts.unpersist()

    return update


def run_bucket_metrics(spark: SparkSession, points_source: str, folder: str,
                       glob: str | None = None, watermark: str = "10 minutes") -> DataFrame:
    from gridlens.schemas import METRIC_POINTS
    reader = spark.readStream.schema(METRIC_POINTS)
    if glob and is_folder(spark, table := f"{points_source.rstrip('/')}/{glob}"):
        points_source, glob = table, None
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    stream = reader.parquet(points_source).withWatermark("point_time", watermark)
    q = (stream.writeStream.foreachBatch(bucket_batch_function(folder))
         .option("checkpointLocation", f"{folder}/checkpoint").trigger(availableNow=True).start())
    run_until_done(q)
    return read_latest(spark, f"{folder}/buckets", ["sensor_id", "bucket_start"])
