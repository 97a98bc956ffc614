"""Per-sensor sliding windows of consecutive readings, without one task per sensor.

A window ends at every reading and holds that reading and the nine before it
of the same sensor, in (timestamp, seq) order, ignoring time gaps. A plain
``Window.partitionBy("sensor_id")`` would put a sensor's whole history in one
task, and one sensor may hold a third of all rows. Instead:

1. Rows are cut into chunks ``(sensor_id, floor(time / chunk_seconds))`` and dealt out
   by them, once: all that follows works on that layout.
2. Each chunk's row count and its last ``size - 1`` rows form a small table, one row
   a chunk. Looking back over a sensor's chunks gives each chunk's offset in the
   sensor's sequence and the ``size - 1`` rows before its first.
3. A ``rowsBetween(-(size-1), 0)`` frame collects the windows inside a chunk; its first
   windows are completed with the rows from before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

FEATURE_ARRAY = ("v_scaled", "f_scaled", "c_scaled")


LAST_CHUNK = 2 ** 62


def chunk_of(seconds: str, chunk_seconds: int):
    """Chunk number of a time; NaN and +inf sort into the last chunk, -inf the first.

    It is never null, and Spark can tell, so readers of the same chunks share one shuffle.
    """
    t = F.col(seconds)
    finite = ~F.isnan(t) & (F.abs(t) < F.lit(float("inf")))
    return F.coalesce(F.when(finite, F.floor(t / F.lit(float(chunk_seconds))))
                      .when(F.isnan(t) | (t > 0), F.lit(LAST_CHUNK)), F.lit(-LAST_CHUNK))


def sliding_windows(rows: DataFrame, size: int = 10, chunk_seconds: int = 86400,
                    time_col: str = "event_time", features=FEATURE_ARRAY,
                    chunk_col: str | None = None) -> DataFrame:
    """Every run of ``size`` consecutive rows per sensor.

    ``rows`` needs ``sensor_id``, ``seq``, ``timestamp`` (order key),
    ``time_col`` and the feature columns, one row per (sensor_id, timestamp).
    Output: ``sensor_id, end_seq, start_time, end_time, position, sensor_rows,
    features`` where ``position`` is the 1-based index of the last reading in
    its sensor's sequence and ``sensor_rows`` the sensor's row count. Rows that are dealt
    out by sensor and chunk already name the chunk's column in ``chunk_col``.
    """
    back = size - 1
    if chunk_col is None:
        rows = (rows.withColumn("_chunk", chunk_of("timestamp", chunk_seconds))
                .repartition("sensor_id", "_chunk"))
        chunk_col = "_chunk"
    base = rows.select("sensor_id", F.col(chunk_col).alias("_chunk"), "seq", "timestamp", time_col,
                       F.array(*[F.col(c).cast("double") for c in features]).alias("_vec"))

    chunk = Window.partitionBy("sensor_id", "_chunk")
    per_sensor = Window.partitionBy("sensor_id").orderBy("_chunk")
    tails = (base.withColumn("_from_end", F.row_number().over(
                 chunk.orderBy(F.col("timestamp").desc(), F.col("seq").desc())))
             .withColumn("_n", F.count(F.lit(1)).over(chunk))
             .filter(F.col("_from_end") <= back)
             .groupBy("sensor_id", "_chunk")
             .agg(F.first("_n").alias("_n"), F.sort_array(F.collect_list(F.struct(
                 (-F.col("_from_end")).alias("order"), F.col(time_col).alias("time"),
                 F.col("_vec").alias("vec")))).alias("_tail")))
    earlier = F.flatten(F.collect_list("_tail").over(per_sensor.rowsBetween(-back, -1)))
    chunks = (tails.withColumn("_earlier", earlier)
              .withColumn("_offset", F.coalesce(F.sum("_n").over(
                  per_sensor.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
              .withColumn("_total", F.sum("_n").over(Window.partitionBy("sensor_id")))
              .select("sensor_id", "_chunk", "_offset", "_total",
                      F.col("_earlier.vec").alias("_vecs"), F.col("_earlier.time").alias("_times")))

    ordered = chunk.orderBy("timestamp", "seq")
    frame = ordered.rowsBetween(-back, 0)
    framed = (base.withColumn("_window", F.collect_list("_vec").over(frame))
              .withColumn("_start", F.first(time_col).over(frame))
              .withColumn("_local", F.row_number().over(ordered)))
    missing = F.lit(size) - F.col("_local")     # rows that a window takes from before its chunk
    whole = missing <= 0
    done = (framed.join(chunks, ["sensor_id", "_chunk"])
            .filter(whole | (F.size("_vecs") >= missing)))
    return done.select(
        "sensor_id", F.col("seq").alias("end_seq"),
        F.when(whole, F.col("_start")).otherwise(F.try_element_at("_times", -missing))
        .alias("start_time"),
        F.col(time_col).alias("end_time"), (F.col("_offset") + F.col("_local")).alias("position"),
        F.col("_total").alias("sensor_rows"),
        F.when(whole, F.col("_window")).otherwise(F.concat(
            F.slice("_vecs", F.size("_vecs") - missing + 1, missing), "_window")).alias("features"))


def split_windows(windows: DataFrame, size: int = 10, validation: float = 0.1) -> DataFrame:
    """Number each sensor's windows 1..w by end time; the first floor((1-v) w) train.

    A window's number is its end position minus ``size - 1``, and w is the
    sensor's row count minus ``size - 1``, both known from the window rows, so
    no sensor-wide ranking is needed.
    """
    number = F.col("position") - F.lit(size - 1)
    total = F.col("sensor_rows") - F.lit(size - 1)
    cut = F.floor(total * F.lit(1.0 - validation))
    return windows.withColumn("split", F.when(number <= cut, "train").otherwise("validation"))
