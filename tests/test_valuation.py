"""Ticks meet exactly the versions that are live at them, however hot a security is."""

import datetime as dt
import random

import pytest

from markbook.functions.ordered import Buckets
from markbook.operators import valuation

TIME = dt.datetime(2026, 3, 2)


@pytest.fixture(scope="module")
def log(spark):
    """Made-up ticks and versions; security 1 has most ticks, and security 3 has none."""
    rnd = random.Random(3)
    seqs = rnd.sample(range(1000, 3000), 400)
    ticks = [(s, 1 if i < 250 else 2, TIME, float(s)) for i, s in enumerate(seqs[:300])]
    versions = []
    for i, s in enumerate(seqs[300:]):
        end = rnd.choice([s + 1, s + 40, s + 900, valuation.MAX_SEQ])
        while end in seqs:
            end += 1
        versions.append((s, i, rnd.choice([1, 1, 2, 3]), 2.0, "USD", 1.0, end))
    return ticks, versions


@pytest.fixture(params=[Buckets(None), Buckets(300, 1000)], ids=["one bucket", "many buckets"])
def frames(spark, log, request):
    ticks, versions = log
    return (spark.createDataFrame(ticks, "seq bigint, sec_id int, event_time timestamp_ntz, price double"),
            spark.createDataFrame(versions, "seq bigint, legal_entity_id int, sec_id int, quantity double, "
                                            "ccy string, fx double, valid_to bigint"), request.param)


def test_reprices_match_every_live_pair(log, frames):
    ticks, versions = log
    want = sorted((t[0], v[0], 2 * t[3]) for t in ticks for v in versions if t[1] == v[2] and v[0] < t[0] < v[6])
    got = valuation.reprice_on_tick(*frames).select("seq", "version_seq", "pnl").collect()
    assert sorted(map(tuple, got)) == want


def test_fanout_counts_live_versions(log, frames):
    ticks, versions = log
    want = sorted((t[0], sum(t[1] == v[2] and v[0] < t[0] < v[6] for v in versions)) for t in ticks)
    got = valuation.tick_fanout(*frames).select("seq", "positions").collect()
    assert sorted(map(tuple, got)) == want


def test_summed_changelog_has_one_row_per_version(log, frames):
    """Its sums are those of every single change, and its rows don't grow with the ticks."""
    ticks, versions = log
    accepted, lifetimes, buckets = frames
    dead = lifetimes.selectExpr("*", "IF(legal_entity_id % 2 = 0, valid_to, NULL) AS deleted_seq")
    got = valuation.summed_changelog(valuation.price_timeline(accepted, dead, buckets, summed=True)).collect()
    want = []
    for v in versions:
        before = max((t[0] for t in ticks if t[1] == v[2] and t[0] < v[0]), default=0)
        lived = [t[3] for t in ticks if t[1] == v[2] and v[0] < t[0] < v[6]]
        want.append((v[1], False, 1 + len(lived), 2 * (before + sum(lived))))
        want += [(v[1], True, 1, 0.0)] if v[1] % 2 == 0 else []
    assert sorted((r["legal_entity_id"], r["is_deleted"], r["times"], r["pnl"]) for r in got) == sorted(want)


def test_a_long_life_meets_few_blocks(spark):
    """Made-up version that lives for 100,000 ticks of its security, numbers 10 to 100,009."""
    spans = spark.createDataFrame([(1, 1, 1, 1.0, "USD", 1.0, 10, 100_010)], "version_seq bigint, legal_entity_id int, sec_id int, "
                                  "quantity double, ccy string, fx double, first bigint, last bigint")
    blocks = [tuple(r["_block"]) for r in valuation.met_blocks(spans).collect()]
    assert len(blocks) == len(set(blocks)) < 170
    covered = [n for size, at in blocks for n in range(size * at, size * (at + 1)) if 10 <= n < 100_010]
    assert sorted(covered) == list(range(10, 100_010))
