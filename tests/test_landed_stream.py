"""Feed files loaded as they land, on small made-up files."""

import datetime as dt
import os
import tempfile

import pytest
from markbook.schemas import INPUTS
from markbook.streaming.landed import file_ledger, run_landed_files

FILES = [
    ("positions", "p1.csv", ["1,7,10,USD,1.0", "1,8,-5,USD,2.0", "2,7,1,USD,1.0"]),
    ("prices", "t1.csv", ["7,A,3.0,USD", "8,B,4.0,USD"]),
    ("positions", "p2.csv", ["2,8,100,USD,1.0", "2,x,1,USD,1.0"]),
    ("prices", "t2.csv", ["7,A,5.0,USD"]),
    ("deletes", "d1.csv", ["1,2026-03-05 23:00:00"]),
    ("positions", "p3.csv", ["2,7,4,USD,1.0"]),
]
# Live positions and market value right after each file, worked by hand.
WANT = {"p1.csv": (3, 0.0), "t1.csv": (3, 10 * 3.0 - 5 * 2 * 4.0 + 3.0), "p2.csv": (3, -7.0),
        "t2.csv": (3, 10 * 5.0 - 5 * 2 * 4.0 + 5.0), "d1.csv": (1, 5.0), "p3.csv": (1, 4 * 5.0)}


def land(spark, folder, files, first=0):
    """Land ``files`` as one file of ``feed_lines``."""
    start = dt.datetime(2026, 3, 5, 8)
    rows = [(1000 * n + i, feed, name, i + 1, start + dt.timedelta(minutes=n, seconds=i), line)
            for n, (feed, name, lines) in enumerate(files, first) for i, line in enumerate(lines)]
    names = ["line_id", "feed", "file_name", "line_no", "landed_time", "line"]
    table = spark.createDataFrame(rows, names)
    table = table.select(*[table[f.name].cast(f.dataType).alias(f.name) for f in INPUTS["feed_lines"].fields])
    table.coalesce(1).write.mode("append").parquet(os.path.join(folder, "feed_lines.parquet"))


def test_a_file_that_lands_again_is_not_loaded_twice(spark):
    folder, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="landed-")
    land(spark, folder, FILES[:2])
    before = file_ledger(spark, run_landed_files(spark, folder, root)).collect()
    land(spark, folder, FILES[:1])
    assert sorted(file_ledger(spark, run_landed_files(spark, folder, root)).collect()) == sorted(before)
