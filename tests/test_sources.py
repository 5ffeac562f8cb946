"""Feed validation, message decoding and encoding on small made-up rows."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from markbook.sources.messages import decode_load_messages, encode_load_metrics

LANDED = dt.datetime(2026, 3, 5, 8, 0, 0)


def _lines(spark, rows):
    return spark.createDataFrame(
        [(i, feed, f, n, LANDED, line) for i, (feed, f, n, line) in enumerate(rows)],
        "line_id bigint, feed string, file_name string, line_no int, landed_time timestamp_ntz, line string")


def test_message_defaults_and_round_trip(spark):
    raw = spark.createDataFrame([
        (1, LANDED, '{"taskName":"Price logic0","backPressured":true,"backPressurePercentage":61}'),
        (2, LANDED, '{"backPressurePercentage":null,"extra":1}'),
        (3, LANDED, '{"backPressured":false,"taskName":" Price logic1"}'),
    ], "seq bigint, event_time timestamp_ntz, value string")
    decoded = decode_load_messages(raw)
    rows = {r.seq: (r.task_name, r.back_pressured, r.pct) for r in decoded.collect()}
    assert rows == {1: ("Price logic0", True, 61.0), 2: (None, False, 0.0), 3: (" Price logic1", False, 0.0)}
    again = decode_load_messages(encode_load_metrics(decoded).join(raw.select("seq", "event_time"), "seq"))
    assert {r.seq: (r.task_name, r.back_pressured, r.pct) for r in again.collect()} == rows


def test_non_object_message_fails(spark):
    raw = spark.createDataFrame([(1, LANDED, "[1, 2]")], "seq bigint, event_time timestamp_ntz, value string")
    with pytest.raises(PySparkException):
        decode_load_messages(raw).collect()


def test_windows_ignore_session_time_zone(spark):
    """A wall time inside a daylight-saving gap keeps its own second and hour."""
    from markbook.operators.prices import window_start
    df = spark.createDataFrame([(dt.datetime(2026, 3, 8, 2, 30, 15, 500000),)], "ts timestamp_ntz")
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = df.select(window_start("ts", 1).alias("s"), window_start("ts", 3600).alias("h")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert row.s == dt.datetime(2026, 3, 8, 2, 30, 15) and row.h == dt.datetime(2026, 3, 8, 2, 0)
