"""Risk of the live book on hand-worked positions and prices (made up for the test)."""

import datetime as dt

import pytest

from markbook.functions.ordered import Buckets
from markbook.operators import risk

DAY = dt.date(2026, 3, 2)
LIVE = "legal_entity_id int, sec_id int, quantity double, ccy string, fx double"


def test_value_at_risk_ranks_every_day(spark):
    # Security 1 falls by 1, 2, ... 10 a day; security 2 doesn't tick on most days and rises once.
    prices = [100.0]
    for fall in range(1, 11):
        prices.append(prices[-1] - fall)
    closes = [(1, DAY + dt.timedelta(i), p) for i, p in enumerate(prices)] + [(2, DAY, 5.0), (2, DAY + dt.timedelta(4), 8.0)]
    closes = spark.createDataFrame(closes, "sec_id int, day date, close double")
    live = spark.createDataFrame([(1, 1, 2.0, "USD", 1.0), (2, 2, 1.0, "USD", 2.0), (3, 9, 1.0, "USD", 1.0)], LIVE)
    got = {r[0]: tuple(r)[1:] for r in risk.historical_value_at_risk(live, closes).collect()}
    last, first = DAY + dt.timedelta(10), DAY + dt.timedelta(1)
    assert got == {1: (10, 18.0, 19.0, 20.0, last), 2: (10, 0.0, 0.0, 0.0, first), 3: (10, 0.0, 0.0, 0.0, first)}
    assert risk.historical_value_at_risk(live, closes.filter(f"day = '{DAY}'")).count() == 0
    assert risk.historical_value_at_risk(live, closes.limit(0)).count() == 0


def test_daily_close_is_the_newest_tick_and_the_first_of_equal_times(spark):
    noon = dt.datetime(2026, 3, 2, 12)
    rows = [(1, noon, 1, 5.0), (2, noon, 1, 6.0), (3, noon - dt.timedelta(hours=1), 1, 7.0), (1, noon, 1, 5.0)]
    ticks = spark.createDataFrame(rows, "seq bigint, event_time timestamp_ntz, sec_id int, price double")
    assert [tuple(r) for r in risk.daily_closes(ticks).collect()] == [(1, DAY, 5.0)]


def test_conversion_errors_are_split_by_cause(spark):
    live = spark.createDataFrame([
        (1, 1, 10.0, " usd", 1.5),     # old rate of the right currency
        (1, 2, 10.0, "USD", 2.0),      # a dollar rate on a euro price
        (1, 3, 10.0, "USD", 7.0),      # price in a currency without a rate
        (1, 4, 10.0, None, 1.0),       # no currency of its own
        (1, 9, 10.0, "USD", 1.0),      # no price
    ], LIVE)
    prices = spark.createDataFrame([(1, 1.0, "USD"), (2, 1.0, "eur "), (3, 1.0, "XXX"), (4, 1.0, "EUR")],
                                   "sec_id int, price double, ccy string")
    rates = spark.createDataFrame([("USD", 2.0), ("EUR", 3.0)], "ccy string, rate double")
    assert [tuple(r) for r in risk.correct_fx_conversion(live, prices, rates).collect()] == [
        (1, 4, 1, 115.0, 150.0, -10.0, -25.0)]


@pytest.mark.parametrize("buckets", [Buckets(None), Buckets(4, 0)], ids=["one bucket", "many buckets"])
def test_spikes_count_held_and_arriving_positions(spark, buckets):
    noon = dt.datetime(2026, 3, 2, 12)
    # Security 1 jumps to 10 and back; 3, halved exactly, is no spike; security 2 falls to 0; its last tick is none.
    prices = [(1, 1, 3.0), (10, 1, 10.0), (20, 1, 3.0), (22, 1, 1.5), (24, 1, 3.0), (2, 2, 5.0), (4, 2, 0.0), (6, 2, 5.0), (8, 2, 50.0)]
    ticks = spark.createDataFrame([(s, noon, i, p) for s, i, p in prices], "seq bigint, event_time timestamp_ntz, sec_id int, price double")
    lifetimes = spark.createDataFrame([
        (3, 1, 1, 1.0, 2.0, 12),      # held at the spike, replaced while it applies
        (12, 1, 1, 2.0, 2.0, 99),     # arrives while it applies
        (5, 2, 1, -1.0, 1.0, 9),      # gone before
        (21, 3, 1, 1.0, 1.0, 99),     # comes after
        (11, 4, 1, -1.0, 1.0, 13),    # comes and goes while it applies
    ], "seq bigint, legal_entity_id int, sec_id int, quantity double, fx double, valid_to bigint")
    spikes = risk.price_spikes(ticks, buckets)
    got = sorted(tuple(r)[:2] + tuple(r)[3:] for r in risk.price_spike_damage(spikes, lifetimes, buckets).collect())
    assert got == [(4, 2, 0.0, 5.0, 5.0, 6, 0, 0, 0.0, 0.0), (10, 1, 10.0, 3.0, 3.0, 20, 3, 2, 35.0, 49.0)]
