"""Batch plans stay on the JVM and never pair rows blindly."""

import os

import pytest

from markbook.plans import  prices


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_tick_scan_reads_only_needed_columns(spark, data_dir):
    df = prices.tick_rate(spark, os.path.join(data_dir, "sf0.001"))
    plan = _plan(df)
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<seq:bigint,event_time:timestamp_ntz>" in scan
