"""Served tables, routed changes and the control topic. All rows are made up for the tests."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from markbook.sources import sinks


def test_a_table_is_its_newest_complete_snapshot(spark, tmp_path):
    root = str(tmp_path)
    rows = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    for _ in range(2):    # a repeated run leaves the table as it was
        stored = sinks.write_table(rows, root, "t")
        assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, sinks.read_table(spark, root, "t").collect()))
    sinks.write_table(sinks.read_table(spark, root, "t").filter("k = 1"), root, "t")
    (tmp_path / "t" / "snapshot-9-unfinished").mkdir()
    assert [tuple(r) for r in sinks.read_table(spark, root, "t").collect()] == [(1, "a")]
    with pytest.raises(FileNotFoundError):
        sinks.read_table(spark, root, "other")


def test_changes_are_routed_by_kind(spark, tmp_path):
    schema = "kind string, seq long, record_key string"
    rows = [("price", 1, "7"), ("position", 2, "1:7"), ("portfolio", 2, "1")]
    routed = sinks.route_outputs(spark.createDataFrame(rows, schema), str(tmp_path))
    assert sorted(map(tuple, routed.collect())) == sorted(rows)
    assert len(list(tmp_path.glob("changes/snapshot-*/kind=*"))) == 3
    for kind in ("trade", None):
        with pytest.raises(PySparkException):
            sinks.route_outputs(spark.createDataFrame([(kind, 1, "7")], schema), str(tmp_path))


def test_messages_are_added_to_the_topic(spark, tmp_path):
    values = spark.createDataFrame([(1, '{"a":1}'), (2, '{"a":2}')], "seq long, value string")
    topic = str(tmp_path / "topic")
    sinks.publish_messages(values, path=topic)
    sinks.publish_messages(values.filter("seq = 2"), path=topic)
    assert sorted(r.value for r in spark.read.text(topic).collect()) == ['{"a":1}', '{"a":2}', '{"a":2}']
