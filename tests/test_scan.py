"""Two-level ordered scans give the same answer as one plain window."""

import datetime as dt
import random

import pytest

from markbook.functions.ordered import Buckets, plan_buckets, scan
from markbook.operators import book


def _rows(n, keys, seed):
    rnd = random.Random(seed)
    seqs = rnd.sample(range(1, 50 * n), n)
    return [(s, rnd.randrange(keys), rnd.choice([None, float(rnd.randrange(-5, 50))])) for s in seqs]


@pytest.mark.parametrize("reverse", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_bucketed_scan_matches_plain_window(spark, reverse, inclusive):
    # One hot key holds most rows, as a skewed key would.
    rows = _rows(400, 3, 7) + [(100_000 + i, 0, float(i % 7)) for i in range(300)]
    df = spark.createDataFrame(rows, "seq bigint, k int, v double")
    specs = [("s", "v", "sum"), ("m", "v", "max"), ("n", "v", "min"), ("l", "v", "last")]
    plain = scan(df, ["k"], "seq", specs, Buckets(None), inclusive=inclusive, reverse=reverse)
    split = scan(df, ["k"], "seq", specs, Buckets(997, 40), inclusive=inclusive, reverse=reverse)
    assert split.columns == plain.columns
    assert sorted(map(tuple, plain.collect())) == sorted(map(tuple, split.collect()))


@pytest.mark.parametrize("first", [0, 5_000_000])
def test_plan_buckets_bounds_rows(spark, first):
    df = spark.range(first, first + 10_000).withColumnRenamed("id", "seq")
    assert plan_buckets([df], rows_per_bucket=20_000).single
    b = plan_buckets([df], rows_per_bucket=1_000)
    sizes = df.groupBy(b.of("seq").alias("b")).count().collect()
    assert len(sizes) >= 10 and max(r["count"] for r in sizes) <= 1_100


def test_cascade_walks_past_late_deletes(spark):
    """A version that survives late deletes falls to the first later delete
    with a strictly later time; one arriving after a new version never does.
    The events are made up for the test."""
    def t(s):
        return dt.datetime(2026, 3, 2) + dt.timedelta(seconds=s)

    versions = spark.createDataFrame(
        [(10, 1, 5, t(500), 1.0, "USD", 1.0, None), (12, 1, 6, t(100), 1.0, "USD", 1.0, 40),
         (40, 1, 6, t(900), 2.0, "USD", 1.0, None), (11, 2, 5, t(50), 1.0, "USD", 1.0, None)],
        "seq bigint, legal_entity_id int, sec_id int, event_time timestamp_ntz, quantity double, "
        "ccy string, fx double, next_seq bigint")
    deletes = spark.createDataFrame(
        [(20, t(300), 1), (25, t(400), 1), (30, t(500), 1), (35, t(600), 1), (50, t(950), 1), (60, t(10), 2)],
        "seq bigint, event_time timestamp_ntz, legal_entity_id int")
    for b in (Buckets(None), Buckets(7, 10)):
        got = {(r.version_seq, r.deleted_seq) for r in book.cascade_deletes(versions, deletes, b).collect()}
        assert got == {(10, 35), (12, 20), (40, 50)}
