"""Landing the feed: sensor records into the training table, notes into a notes table.

Each micro-batch: drop copies of a record, in the batch or landed by an earlier
one, decode, skip the batch if it is empty, write decoded rows and quarantined
records to folders of the batch (once, also on replay), and log the counts.
Offsets live in the checkpoint, so a restart resumes where the last
committed batch ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gridlens.schemas import NOTES_TOPIC, SENSOR_TOPIC
from gridlens.sources.feed import (RECORD_KEY, FeedSource, decode_operator_notes,
                                   decode_sensor_messages, read_feed_stream)
from gridlens.sources.sinks import read_landed, unseen, write_batch
from gridlens.streaming.sinks import run_until_done

TRAINING_COLUMNS = ["part_no", "msg_offset", "sensor_id", "timestamp", "voltage", "frequency",
                    "current", "status"]
NOTE_COLUMNS = ["part_no", "msg_offset", "operator_id", "timestamp", "event_time",
                "log_message", "type"]
SENSOR_TABLE = ("part_no int, msg_offset long, sensor_id string, timestamp double, voltage double, "
                "frequency double, current double, status string")
NOTE_TABLE = ("part_no int, msg_offset long, operator_id string, timestamp double, "
              "event_time timestamp, log_message string, type string")


def _collector(kind: str, table: str, quarantine: str, batch_log: str):
    decode = decode_sensor_messages if kind == "sensor" else decode_operator_notes
    columns = TRAINING_COLUMNS if kind == "sensor" else NOTE_COLUMNS

    def land_batch(batch: DataFrame, batch_id: int) -> None:
        new = unseen(batch, batch_id, [table, quarantine])
        decoded = decode(new.dropDuplicates(RECORD_KEY)).persist()
        try:
            counts = decoded.agg(F.count(F.lit(1)).alias("records"),
                                 F.sum(F.col("parse_ok").cast("long")).alias("landed")).first()
            records = int(counts["records"])
            landed = int(counts["landed"] or 0)
            spark = batch.sparkSession
            log = spark.createDataFrame(
                [(int(batch_id), records, landed, records - landed, records == 0)],
                "batch long, records long, landed long, quarantined long, skipped boolean")
            if records:
                write_batch(decoded.filter("parse_ok").select(*columns), table, batch_id)
                write_batch(decoded.filter(~F.col("parse_ok"))
                            .select(*RECORD_KEY, F.col("reject_reason").alias("reason")),
                            quarantine, batch_id)
            write_batch(log, batch_log, batch_id)
        finally:
            decoded.unpersist()

    return land_batch


def start_collector(spark: SparkSession, source: FeedSource, kind: str, folder: str,
                    available_now: bool = True):
    """Start the landing query for ``kind`` ('sensor' or 'notes') under ``folder``.

    Tables: ``folder/table``, ``folder/quarantine``, ``folder/batches``;
    checkpoint: ``folder/checkpoint``.
    """
    topic = SENSOR_TOPIC if kind == "sensor" else NOTES_TOPIC
    stream = read_feed_stream(spark, source).filter(F.col("topic") == topic)
    writer = (stream.writeStream
              .foreachBatch(_collector(kind, f"{folder}/table", f"{folder}/quarantine",
                                       f"{folder}/batches"))
              .option("checkpointLocation", f"{folder}/checkpoint"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def collect(spark: SparkSession, source: FeedSource, kind: str, folder: str) -> None:
    """Run the landing query over everything available now, then stop."""
    run_until_done(start_collector(spark, source, kind, folder))


def landed_table(spark: SparkSession, folder: str, kind: str = "sensor") -> DataFrame:
    """The rows landed so far; none if the feed held no record of this kind."""
    fields = SENSOR_TABLE if kind == "sensor" else NOTE_TABLE
    columns = TRAINING_COLUMNS if kind == "sensor" else NOTE_COLUMNS
    return read_landed(spark, f"{folder}/table", fields).select(*columns)
