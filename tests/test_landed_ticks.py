"""Ticks go through the gate and the stale filter as they landed, copies included."""

import datetime as dt

import pytest

from markbook.functions.ordered import Buckets
from markbook.plans.pipeline import Pipeline
from markbook.schemas import INPUTS
from markbook.sources.tables import EVENT_TABLES, EventLog, distinct_events


def at(seconds):
    return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=seconds)


@pytest.fixture(scope="module", params=[Buckets(None), Buckets(3, 1)], ids=["one bucket", "many buckets"])
def log(spark, request):
    """Made-up events: every tick is delivered twice, and the gate is closed from 4 to 6."""
    load = '{"taskName":"Price logic0","backPressured":false,"backPressurePercentage":%d}'
    rows = {name: [] for name in EVENT_TABLES} | {
        "price_ticks": [(seq, at(s), 7, "R7", 2.0, "USD") for seq, s in ((1, 1), (2, 3), (3, 2), (5, 5), (7, 7), (8, 7))] * 2,
        "load_messages": [(seq, at(seq), 0, seq, load % pct) for seq, pct in ((4, 90), (6, 10))]}
    landed = tuple(spark.createDataFrame(rows[name], INPUTS[name]) for name in EVENT_TABLES)
    return Pipeline(EventLog(*map(distinct_events, landed), landed=landed), request.param)


def test_copies_of_a_tick_count_once(log):
    assert sorted(r.seq for r in log.passed_ticks.collect()) == [1, 2, 3, 7, 8]
    assert sorted(r.seq for r in log.accepted_ticks.collect()) == [1, 2, 7]


def test_ticks_are_shuffled_once_and_messages_parsed_once(log):
    plan = log.accepted_ticks._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(seq" not in plan
    assert "from_json" not in plan
