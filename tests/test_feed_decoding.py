"""Decoding of broker messages, clause by clause. All payloads are made up for the test."""

from __future__ import annotations

import math

import pytest

from gridlens.schemas import FEED, NOTES_TOPIC, SENSOR_TOPIC
from gridlens.sources.feed import decode_operator_notes, decode_sensor_messages

FIELDS = ("sensor_id", "timestamp", "voltage", "frequency", "current", "status")
NOTHING = (None,) * 6
SENSOR_CASES = [
    (b'{"sensor_id":" a ","timestamp":1.5,"metrics":{"voltage":230,"frequency":50.01,"current":1e1},'
     b'"status":"OK"}', True, (" a ", 1.5, 230.0, 50.01, 10.0, "OK")),
    (b'{"sensor_id":5,"timestamp":"1.5","metrics":{"voltage":"NaN","frequency":true,"current":[1]},'
     b'"status":{"x":1}}', True, NOTHING),
    (b'{"sensor_id":5,"metrics":{"voltage":NaN,"frequency":0.12345678901234567}}', True,
     (None, None, math.nan, 0.12345678901234567, None, None)),
    (b' {"sensor_id":"a","metrics":3,"status":"OK"}\n', True, ("a", None, None, None, None, "OK")),
    (b'{}', True, NOTHING),
    (b'{"sensor_id":"a"} x', False, NOTHING),
    (b'{"sensor_id":"a"}{"sensor_id":"b"}', False, NOTHING),
    (b'{"sensor_id":"a"},{"sensor_id":"b"}', False, NOTHING),
    (b'{"sensor_id":"a"},"b":{}', False, NOTHING),
    (b'{"sensor_id":"a"}}', False, NOTHING),
    (b"{'sensor_id':'a'}", False, NOTHING),
    (b'[{"sensor_id":"a"}]', False, NOTHING),
    (b'{"sensor_id":"a', False, NOTHING),
    (b'{"sensor_id":"\xff"}', False, NOTHING),
    (b'null', False, NOTHING),
    (b'', False, NOTHING),
]


def _feed(spark, topic, payloads):
    rows = [(topic, 0, i, None, bytearray(p)) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, FEED)


def test_sensor_messages(spark):
    decoded = decode_sensor_messages(_feed(spark, SENSOR_TOPIC, [c[0] for c in SENSOR_CASES]))
    for row, (payload, ok, values) in zip(decoded.orderBy("msg_offset").collect(), SENSOR_CASES):
        assert row["parse_ok"] == ok, payload
        for field, value in zip(FIELDS, values):
            assert row[field] == (pytest.approx(value, rel=0, abs=0, nan_ok=True)
                                  if isinstance(value, float) else value), (payload, field)


def test_operator_notes_keep_their_text(spark):
    payloads = ['{"operator_id":"o","timestamp":2,"log_message":" Näh \\n","type":7}'.encode(),
                b'{"log_message":{"a":1}} {}']
    first, second = decode_operator_notes(_feed(spark, NOTES_TOPIC, payloads)) \
        .orderBy("msg_offset").collect()
    assert (first["operator_id"], first["timestamp"], first["log_message"], first["type"]) == \
        ("o", 2.0, " Näh \n", None)
    assert not second["parse_ok"] and second["log_message"] is None
