"""Silences and bursts in event times.

Events closer than the limit never need their order: all events of one sensor
in a time bin as wide as the limit belong together. Each bin is reduced to its
first and last event before the shuffle, and the windows below run over bins,
so a busy sensor costs as many rows as a quiet one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gridlens.functions.times import bucket_start

DAY = 86_400


def longer_than(start, end, seconds: int):
    return F.unix_micros(end) - F.unix_micros(start) > F.lit(seconds * 1_000_000)


def silences(spans: DataFrame, times: DataFrame, min_seconds: int) -> DataFrame:
    """Stretches of more than ``min_seconds`` without an event.

    ``spans`` has one row per sensor (sensor_id, substation, span_start,
    span_end) and ``times`` its events (sensor_id, at). The join is keyed by
    sensor and day, so a hot sensor's events are spread over the days.
    """
    def day(at):
        return F.unix_seconds(bucket_start(at, DAY))

    span = ["sensor_id", "substation", "span_start", "span_end"]
    spans = spans.filter("span_start < span_end").select(*span)
    days = spans.withColumn("day", F.explode(F.sequence(
        day("span_start"), day("span_end"), F.lit(DAY).cast("long"))))
    seen = (times.withColumn("day", day("at")).join(days, ["sensor_id", "day"])
            .filter("at >= span_start and at < span_end")
            .groupBy(*span, "day", bucket_start("at", min_seconds).alias("bin"))
            .agg(F.min("at").alias("first"), F.max("at").alias("last"))
            .select(*span, "first", "last", F.lit(False).alias("ongoing")))
    ends = spans.select(*span, F.col("span_end").alias("first"),
                        F.lit(None).cast("timestamp").alias("last"), F.lit(True).alias("ongoing"))
    before = F.lag("last").over(Window.partitionBy("sensor_id").orderBy("first"))
    return (seen.union(ends).withColumn("last_reading", before)
            .withColumn("silent_from", F.coalesce("last_reading", "span_start"))
            .filter(longer_than("silent_from", "first", min_seconds))
            .select("sensor_id", "substation", "silent_from", F.col("first").alias("silent_to"),
                    "last_reading", "ongoing"))


def incidents(alerts: DataFrame, gap_seconds: int) -> DataFrame:
    """Runs of a sensor's alerts in which each follows the one before by at most the gap."""
    def largest(column: str):
        return F.max(F.when(~F.isnan(column), F.col(column)))

    bins = (alerts.groupBy("sensor_id", bucket_start("event_time", gap_seconds).alias("bin"))
            .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"),
                 F.count("*").alias("alerts"), F.count_if(F.col("severity") == "CRITICAL").alias("critical"),
                 largest("voltage_val").alias("voltage"), largest("curr_val").alias("current")))
    order = Window.partitionBy("sensor_id").orderBy("bin")
    opens = F.coalesce(longer_than(F.lag("last").over(order), F.col("first"), gap_seconds), F.lit(True))
    return (bins.withColumn("opens", opens.cast("long"))
            .withColumn("incident", F.sum("opens").over(order))
            .groupBy("sensor_id", "incident")
            .agg(F.min("first").alias("started_at"), F.max("last").alias("ended_at"),
                 F.sum("alerts").alias("alerts"), F.sum("critical").alias("critical"),
                 F.max("voltage").alias("peak_voltage"), F.max("current").alias("peak_current"))
            .select("sensor_id", "started_at", "ended_at", "alerts", "critical",
                    F.when(F.col("critical") > 0, "CRITICAL").otherwise("WARNING").alias("severity"),
                    "peak_voltage", "peak_current"))
