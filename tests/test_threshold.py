"""The sweep over gate thresholds on a hand-worked log (made up for the test)."""

import datetime as dt

import pytest

from markbook.functions.ordered import Buckets
from markbook.operators import threshold

TIME = dt.datetime(2026, 3, 2)


@pytest.mark.parametrize("buckets", [Buckets(None), Buckets(3, 0)], ids=["one bucket", "many buckets"])
def test_sweep_follows_each_threshold(spark, buckets):
    # Task a reports 2.5 and then 0; task b reports 1 in between; other tasks and nameless ones never count.
    loads = [(2, "Price logic a", 2.5), (4, "Price logic b", 1.0), (6, "Price logic a", 0.0), (7, "Sink", 99.0),
             (8, None, 99.0), (9, "Price logic b", 0.0), (11, "Price logic b", 1.0)]
    decoded = spark.createDataFrame(loads, "seq bigint, task_name string, pct double")
    # Security 1 ticks before, under level 3, under level 1 and after an older one; security 2 under level 3 only.
    ticks = [(1, 1, 0, 10.0), (3, 1, 3, 20.0), (5, 2, 1, 5.0), (8, 1, 2, 15.0), (10, 1, 1, 99.0)]
    ticks = spark.createDataFrame([(s, i, TIME + dt.timedelta(minutes=m), p) for s, i, m, p in ticks],
                                  "seq bigint, sec_id int, event_time timestamp_ntz, price double")
    live = spark.createDataFrame([(1, 1, 2.0, 1.0), (2, 1, -1.0, 1.0), (1, 2, 1.0, 2.0), (1, 3, 1.0, 1.0)],
                                 "legal_entity_id int, sec_id int, quantity double, fx double")
    flips = threshold.gate_flips_by_threshold(decoded, buckets)
    newest = threshold.newest_ticks_by_level(ticks, flips, buckets)
    got = [tuple(r) for r in threshold.sweep_gate_threshold(live, flips, newest).orderBy("threshold").collect()]
    assert got[:4] == [(0, 2, 3, 3, 3 * 79.0 + 10.0), (1, 1, 2, 3, 3 * 5.0 + 10.0), (2, 1, 2, 3, 3 * 5.0 + 10.0), (3, 0, 0, 0, 0.0)]
    assert len(got) == 101 and set(r[1:] for r in got[3:]) == {(0, 0, 0, 0.0)}
