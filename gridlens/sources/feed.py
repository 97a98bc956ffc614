"""The broker feed: stream sources and message decoding.

A feed record has ``topic, part_no, msg_offset, broker_time, payload``. The
same columns come from a Kafka subscription (renamed from Kafka's own) or from
Parquet files landed from the broker, so decoding is shared by batch and
streaming jobs.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gridlens.functions.times import epoch_to_timestamp
from gridlens.schemas import (FEATURES, FEED, NOTES_TOPIC, OPERATOR_NOTE, SENSOR_MESSAGE,
                              SENSOR_TOPIC)
from gridlens.sources.sinks import is_folder

JSON_OPTIONS = {"allowSingleQuotes": "false"}
RECORD_KEY = ["part_no", "msg_offset"]


@dataclass
class FeedSource:
    """Where a streaming job reads the feed from.

    ``format="files"`` reads Parquet files with the feed's columns from
    ``path`` (optionally only names matching ``glob``); ``format="kafka"``
    subscribes to ``topics`` on ``servers``. ``max_per_trigger`` caps a
    micro-batch (files, or Kafka offsets) for back-pressure.
    """

    path: str | None = None
    glob: str | None = None
    format: str = "files"
    servers: str | None = None
    topics: tuple[str, ...] = (SENSOR_TOPIC, NOTES_TOPIC)
    starting_offsets: str = "earliest"
    fail_on_data_loss: bool = True
    max_per_trigger: int | None = None
    options: dict[str, str] = field(default_factory=dict)


def read_feed_stream(spark: SparkSession, source: FeedSource) -> DataFrame:
    """A streaming DataFrame with the feed's five columns."""
    if source.format == "kafka":
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", source.servers)
                  .option("subscribe", ",".join(source.topics))
                  .option("startingOffsets", source.starting_offsets)
                  .option("failOnDataLoss", str(source.fail_on_data_loss).lower()))
        if source.max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", source.max_per_trigger)
        raw = reader.options(**source.options).load()
        return raw.select(
            F.col("topic"), F.col("partition").alias("part_no"),
            F.col("offset").alias("msg_offset"), F.col("timestamp").alias("broker_time"),
            F.col("value").alias("payload"))
    reader = spark.readStream.schema(FEED)
    if source.glob and is_folder(spark, table := f"{source.path.rstrip('/')}/{source.glob}"):
        source = replace(source, path=table, glob=None)
    if source.glob:
        reader = reader.option("pathGlobFilter", source.glob)
    if source.max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", source.max_per_trigger)
    return reader.options(**source.options).parquet(source.path)


def _payload_text(payload: Column) -> Column:
    return payload.cast("string")


def decode_outcome(payload: Column | str = "payload") -> Column:
    """Why a payload holds no text (``empty_payload``, ``not_utf8``), or null when it does."""
    p = F.col(payload) if isinstance(payload, str) else payload
    text = _payload_text(p)
    return (F.when(p.isNull() | (F.length(p) == 0), "empty_payload")
            .when(~F.is_valid_utf8(text), "not_utf8"))


def _variants(schema: T.StructType) -> T.StructType:
    """The schema with a variant for each value, which keeps the value's own JSON type."""
    return T.StructType([
        T.StructField(f.name, _variants(f.dataType) if isinstance(f.dataType, T.StructType)
                      else T.VariantType()) for f in schema.fields])


def _framed(text: Column, schema: T.StructType) -> Column:
    """``text`` parsed as ``value``, and ``end``: true if it is one JSON value and no more.

    The parser stops at the end of the first value. So the text stands in a frame as a
    member and as an only item, and the last member is found only when both end where
    they should.
    """
    framed = F.concat(F.lit('{"value":'), text, F.lit(',"items":['), text, F.lit('],"end":true}'))
    parts = T.StructType([T.StructField("value", _variants(schema)),
                          T.StructField("end", T.BooleanType())])
    return F.from_json(framed, parts, JSON_OPTIONS)


def _text(value: Column) -> Column:
    return F.when(F.schema_of_variant(value) == "STRING", F.try_variant_get(value, "$", "string"))


def _number(value: Column) -> Column:
    return F.when(~F.schema_of_variant(value).isin("STRING", "BOOLEAN"),
                  F.try_variant_get(value, "$", "double"))


def _decode(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Add ``_msg`` (the message's values as variants) and ``reject_reason``.

    Bare ``NaN`` numbers are accepted and kept. The parsed message comes from a generator, so
    that filters and columns above it don't each repeat the parsing.
    """
    text = _payload_text(F.col("payload"))
    opens = F.ltrim(F.translate(text, "\t\r\n", "   ")).startswith("{")
    unreadable = F.coalesce(decode_outcome("payload"), F.when(~opens, "not_json_object"))
    parsed = F.when(unreadable.isNull(), _framed(text, schema))
    rows = df.select("*", F.inline(F.array(F.struct(parsed.alias("_parsed"),
                                                    unreadable.alias("_unreadable")))))
    ended = F.coalesce("_parsed.end", F.lit(False))
    return rows.select(*df.columns, F.col("_parsed.value").alias("_msg"), F.coalesce(
        "_unreadable", F.when(~ended, "not_json_object")).alias("reject_reason"))


def decode_sensor_messages(feed: DataFrame) -> DataFrame:
    """Decode sensor records into flat typed columns with a parse outcome.

    Adds ``parse_ok``, ``reject_reason``, ``sensor_id``, ``timestamp``,
    ``event_time``, ``voltage``, ``frequency``, ``current``, ``status``. A field of
    another JSON type is null; all are null when the record does not decode.
    """
    ok = F.col("reject_reason").isNull()
    timestamp = F.when(ok, _number(F.col("_msg.timestamp")))
    return _decode(feed, SENSOR_MESSAGE).select(
        *[c for c in feed.columns if c != "payload"],
        ok.alias("parse_ok"), "reject_reason",
        F.when(ok, _text(F.col("_msg.sensor_id"))).alias("sensor_id"),
        timestamp.alias("timestamp"), epoch_to_timestamp(timestamp).alias("event_time"),
        *[F.when(ok, _number(F.col(f"_msg.metrics.{f}"))).alias(f) for f in FEATURES],
        F.when(ok, _text(F.col("_msg.status"))).alias("status"))


def decode_operator_notes(feed: DataFrame) -> DataFrame:
    """Decode operator-note records; adds ``parse_ok`` and ``reject_reason``."""
    ok = F.col("reject_reason").isNull()
    timestamp = F.when(ok, _number(F.col("_msg.timestamp")))
    return _decode(feed, OPERATOR_NOTE).select(
        *[c for c in feed.columns if c != "payload"],
        ok.alias("parse_ok"), "reject_reason",
        F.when(ok, _text(F.col("_msg.operator_id"))).alias("operator_id"),
        timestamp.alias("timestamp"), epoch_to_timestamp(timestamp).alias("event_time"),
        F.when(ok, _text(F.col("_msg.log_message"))).alias("log_message"),
        F.when(ok, _text(F.col("_msg.type"))).alias("type"))


def sensor_records(feed: DataFrame) -> DataFrame:
    """Sensor-topic records, each (part_no, msg_offset) once.

    Copies of a record are identical rows, so any one of them may stand.
    """
    return feed.filter(F.col("topic") == SENSOR_TOPIC).dropDuplicates(RECORD_KEY)


def note_records(feed: DataFrame) -> DataFrame:
    return feed.filter(F.col("topic") == NOTES_TOPIC).dropDuplicates(RECORD_KEY)
