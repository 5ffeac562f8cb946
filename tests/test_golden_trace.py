"""A hand-traced event log that pins ties, the gate threshold, amendments,
deletes with equal times, late positions and stale ticks.

The events are made up for the test. Times are seconds after a base instant;
``seq`` is the arrival order.
"""

import datetime as dt

import pytest

from markbook.functions.ordered import Buckets
from markbook.operators import portfolio, valuation
from markbook.plans.pipeline import Pipeline
from markbook.sources.tables import EventLog, in_event_order

BASE = dt.datetime(2026, 3, 2, 9, 0, 0)


def t(s):
    return BASE + dt.timedelta(seconds=s)


def msg(task, pct):
    return '{"taskName":"%s","backPressured":false,"backPressurePercentage":%s}' % (task, pct)


@pytest.fixture(scope="module")
def trace(spark):
    ticks = [(20, t(20), 7, "R7", 2.0, "USD"), (40, t(20), 7, "R7", 9.0, "USD"),
             (50, t(50), 7, "R7", 3.0, "USD"), (70, t(70), 7, "R7", 8.0, "USD"),
             (140, t(140), 7, "R7", 4.0, "USD"), (150, t(15), 7, "R7", 1.0, "USD")]
    positions = [(10, t(10), 1, 7, 100.0, "USD", 1.0), (30, t(30), 2, 7, -40.0, "USD", 1.25),
                 (100, t(100), 1, 7, 50.0, "USD", 1.0), (110, t(130), 1, 8, 10.0, "USD", 1.0),
                 (130, t(110), 1, 8, 5.0, "USD", 1.0),
                 (130, t(110), 1, 8, 5.0, "USD", 1.0)]
    deletes = [(120, t(130), 1)]
    openings = [(1, t(0), 1), (2, t(0), 2)]
    messages = [(60, t(60), 0, 0, msg("Price logic0", 61)), (80, t(80), 0, 1, msg("Price logic0", 60)),
                (90, t(90), 0, 2, msg("PriceSink0", 99))]
    mk = spark.createDataFrame
    log = EventLog(
        ticks=mk(ticks, "seq bigint, event_time timestamp_ntz, sec_id int, ric string, price double, ccy string"),
        positions=mk(positions, "seq bigint, event_time timestamp_ntz, legal_entity_id int, sec_id int, "
                                "quantity double, ccy string, fx double").dropDuplicates(["seq"]),
        deletes=mk(deletes, "seq bigint, event_time timestamp_ntz, legal_entity_id int"),
        openings=mk(openings, "seq bigint, event_time timestamp_ntz, legal_entity_id int"),
        messages=mk(messages, "seq bigint, event_time timestamp_ntz, msg_partition int, msg_offset bigint, "
                              "value string"))
    return Pipeline(log, Buckets(None))


def test_gate_sheds_only_inside_closure(trace):
    assert sorted(r.seq for r in trace.passed_ticks.collect()) == [20, 40, 50, 140, 150]
    closures = [tuple(r) for r in trace.closures.select("closed_seq", "opened_seq").collect()]
    assert closures == [(60, 80)]


def test_equal_time_and_old_ticks_are_stale(trace):
    assert sorted(r.seq for r in trace.accepted_ticks.collect()) == [20, 50, 140]


def test_late_position_rejected(trace):
    flags = {r.seq: r.rejected for r in trace.flagged_positions.collect()}
    assert flags == {10: False, 30: False, 100: False, 110: False, 130: True}


def test_delete_spares_equal_time(trace):
    cascade = [(r.version_seq, r.deleted_seq) for r in trace.cascade.collect()]
    assert sorted(cascade) == [(100, 120)]


def test_running_totals(trace):
    rows = {(r.legal_entity_id, r.seq): (r.pnl, r.gmv, r.lmv, r.smv) for r in trace.running.collect()}
    assert rows == {
        (1, 10): (0.0, 100.0, 100.0, 0.0),
        (1, 20): (200.0, 100.0, 100.0, 0.0),
        (2, 30): (-100.0, 40.0, 0.0, -40.0),
        (1, 50): (300.0, 100.0, 100.0, 0.0),
        (2, 50): (-150.0, 40.0, 0.0, -40.0),
        (1, 100): (150.0, 50.0, 50.0, 0.0),
        (1, 110): (150.0, 60.0, 60.0, 0.0),
        (1, 120): (0.0, 10.0, 10.0, 0.0),
        (2, 140): (-200.0, 40.0, 0.0, -40.0),
    }


def test_final_totals(trace):
    totals = {r.legal_entity_id: (r.pnl, r.gmv, r.lmv, r.smv) for r in trace.totals.collect()}
    assert totals == {1: (0.0, 10.0, 10.0, 0.0), 2: (-200.0, 40.0, 0.0, -40.0)}


def test_laws(trace):
    for r in trace.totals.collect():
        assert r.gmv == r.lmv - r.smv and r.smv <= 0 <= r.lmv


def test_position_table(trace):
    """A tombstone, a position without a price and one revalued after it arrived."""
    rows = {r.position_key: (r.seq, r.price, r.pnl, r.is_deleted) for r in trace.position_table.collect()}
    assert rows == {"1:7": (120, None, 0.0, True), "1:8": (110, None, 0.0, False), "2:7": (140, 4.0, -200.0, False)}


def test_value_changes_by_cause(trace):
    """A first price counts as a position change; an entity's effects add up to its value now."""
    rows = {r.legal_entity_id: r[2:] for r in portfolio.explain_value_changes(trace.explained_changes).collect()}
    assert rows == {1: (100.0, 50.0, -150.0, 6), 2: (-100.0, -100.0, 0.0, 3)}


def test_position_moves_between_currencies(spark, trace):
    """A position booked again in another currency leaves its old group; a day without changes has no close."""
    def day(n):
        return t(n * 86_400)

    positions = [(1, day(0), 1, 7, 10.0, " usd", 1.0), (3, day(1), 1, 8, -4.0, None, 1.0), (4, day(3), 1, 7, 6.0, "EUR", 2.0)]
    ticks = [(2, day(0), 7, "R7", 5.0, "USD")]
    log = EventLog(ticks=spark.createDataFrame(ticks, trace.log.ticks.schema),
                   positions=spark.createDataFrame(positions, trace.log.positions.schema),
                   deletes=spark.createDataFrame([(5, day(4), 1)], trace.log.deletes.schema),
                   openings=trace.log.openings.limit(0), messages=trace.log.messages.limit(0))
    p = Pipeline(log, Buckets(None))
    rows = portfolio.exposure_by_currency_over_time(p.explained_changes, p.buckets).collect()
    got = sorted(((r.cob_date.day, r.ccy_code, *r[3:]) for r in rows), key=str)
    assert got == [(2, "USD", 1, 50.0, 10.0, 10.0, 0.0),
                   (3, "USD", 1, 50.0, 10.0, 10.0, 0.0), (3, None, 1, 0.0, 4.0, 0.0, -4.0),
                   (5, "EUR", 1, 60.0, 6.0, 6.0, 0.0), (5, None, 1, 0.0, 4.0, 0.0, -4.0)]


def test_book_error_at_the_end_of_a_closure(trace):
    """The shed tick at 70 leaves both holders of security 7 at 3.0 instead of 8.0."""
    got = valuation.gate_valuation_error(trace.marked_ticks, trace.lifetimes, trace.closures, trace.buckets).collect()
    assert [tuple(r) for r in got] == [(60, 80, 1, 2, 2, -250.0, 750.0)]


def test_late_tick_changes_a_restated_close(spark, trace):
    """The price of 4.0 arrived a day late, after a newer one: the recorded first day has no price."""
    day = 86_400
    ticks = [(2, t(day), 7, "R7", 5.0, "USD"), (3, t(60), 7, "R7", 4.0, "USD")]
    log = EventLog(ticks=spark.createDataFrame(ticks, trace.log.ticks.schema),
                   positions=spark.createDataFrame([(1, t(0), 1, 7, 10.0, "USD", 1.0)], trace.log.positions.schema),
                   deletes=trace.log.deletes.limit(0), openings=trace.log.openings.limit(0), messages=trace.log.messages.limit(0))

    def closes(of):
        return sorted((r.cob_date.day, r.pnl) for r in portfolio.daily_close_totals(Pipeline(of, Buckets(None)).running).collect())

    assert closes(log) == [(2, 0.0), (3, 50.0)]
    assert closes(in_event_order(log)) == [(2, 40.0), (3, 50.0)]


def test_event_order_numbers_all_tables_together(spark, trace):
    ordered = in_event_order(trace.log)
    frames = {n: getattr(trace.log, n) for n in ("ticks", "positions", "deletes", "messages")}
    old = sorted((r.event_time, r.seq, n) for n, df in frames.items() for r in df.collect())
    new = sorted((r.seq, r.event_time, n) for n in frames for r in getattr(ordered, n).collect())
    assert [r[0] for r in new] == list(range(1, len(old) + 1))
    assert [(at, n) for _, at, n in new] == [(at, n) for at, _, n in old]
