"""Results that need a few totals get them without a row for every reprice."""

import datetime as dt
import random

import pytest

from conftest import canon
from markbook.functions.ordered import Buckets
from markbook.operators import portfolio
from markbook.plans.pipeline import Pipeline
from markbook.schemas import INPUTS
from markbook.sources.tables import EVENT_TABLES, EventLog


@pytest.fixture(scope="module")
def events(spark):
    """A made-up log over four days: three entities, three securities, late and equal times, two deletes."""
    rnd = random.Random(5)

    def at(seq, late=0.0):
        return dt.datetime(2026, 3, 2) + dt.timedelta(minutes=seq * 20 - (rnd.choice([0, 0, 2000]) if late else 0))

    rows = {name: [] for name in EVENT_TABLES}
    for seq in range(1, 280):
        if seq in (120, 200):
            rows["delete_events"].append((seq, at(seq), 1 + seq % 3))
        elif rnd.random() < 0.2:
            rows["position_events"].append((seq, at(seq, late=1), rnd.randint(1, 3), rnd.randint(1, 3), float(rnd.randint(-9, 9)),
                                            rnd.choice(["USD", " eur", None]), 1.5))
        else:
            rows["price_ticks"].append((seq, at(seq, late=1), rnd.randint(1, 2), "R", float(rnd.randint(0, 50)), "USD"))
    return {name: spark.createDataFrame(found, INPUTS[name]) for name, found in rows.items()}


@pytest.fixture(scope="module", params=[Buckets(None), Buckets(100, 1)], ids=["one bucket", "many buckets"])
def log(events, request):
    return Pipeline(EventLog(*(events[name] for name in EVENT_TABLES)), request.param)


def test_condensed_changes_give_the_same_results(log):
    whole = log.explained_changes.localCheckpoint()
    running = log.running_over(whole).localCheckpoint()
    assert log.changes_by_close.count() < whole.count()
    newest = log.condensed_changes(portfolio.newest_moments(log.condensed_changes()))
    pairs = [(portfolio.daily_close_totals(log.running_closes), portfolio.daily_close_totals(running)),
             (portfolio.explain_value_changes(log.changes_by_day), portfolio.explain_value_changes(whole)),
             (portfolio.upsert_if_newer(log.running_over(newest)), portfolio.upsert_if_newer(running)),
             (portfolio.last_running_totals(log.running_over(log.condensed_changes())), portfolio.last_running_totals(running))]
    for got, want in pairs:
        assert canon(got.collect()) == canon(want.collect())
