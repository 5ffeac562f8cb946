"""Streams equal the batch jobs, whatever the micro-batch cuts, and survive a
restart from the checkpoint.

The test lands the smallest tables again in chunks cut at the same ``seq``
for every table (one file per chunk), so each trigger takes one cut.
"""

import os
import shutil
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from markbook.operators.prices import window_start

EVENTS = ("price_ticks", "position_events", "delete_events", "portfolio_openings", "load_messages")


def land_in_chunks(src, dest, names, cuts, key="seq"):
    stamp = 1_700_000_000
    for name in names:
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        os.makedirs(os.path.join(dest, f"{name}.parquet"))
        lo = None
        for i, hi in enumerate(list(cuts) + [None]):
            mask = None
            if lo is not None:
                mask = pc.greater(table[key], lo)
            if hi is not None:
                upper = pc.less_equal(table[key], hi)
                mask = upper if mask is None else pc.and_(mask, upper)
            part = table if mask is None else table.filter(mask)
            f = os.path.join(dest, f"{name}.parquet", f"part-{i:05d}.parquet")
            pq.write_table(part, f)
            os.utime(f, (stamp + i, stamp + i))
            lo = hi
    return dest


@pytest.fixture(scope="module")
def landed(data_dir):
    src = os.path.join(data_dir, "sf0.001")
    seqs = sorted(pq.read_table(os.path.join(src, "price_ticks.parquet"))["seq"].to_pylist())
    cuts = [seqs[len(seqs) // 3], seqs[2 * len(seqs) // 3]]
    dest = land_in_chunks(src, tempfile.mkdtemp(prefix="landing-"), EVENTS, cuts)
    return src, dest


def test_window_of_seven_seconds_starts_at_midnight(spark):
    row = spark.sql("SELECT TIMESTAMP_NTZ'2026-03-02 00:00:08' AS event_time").select(
        window_start("event_time", 7).cast("string").alias("w")).first()
    assert row["w"] == "2026-03-02 00:00:07"


def land_apart(src, dest, names, files):
    """Land tables in files that are cut at different points; ``files`` holds how many each table gets."""
    for age, (name, count) in enumerate(zip(names, files)):
        table = pq.read_table(os.path.join(src, f"{name}.parquet"))
        os.makedirs(os.path.join(dest, f"{name}.parquet"))
        size = -(-table.num_rows // count)
        for i in range(count):
            f = os.path.join(dest, f"{name}.parquet", f"part-{i:05d}.parquet")
            pq.write_table(table.slice(i * size, size), f)
            os.utime(f, (1_700_000_000 + age, 1_700_000_000 + age))
    return dest
