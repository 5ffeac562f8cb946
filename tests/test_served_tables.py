"""Jobs that keep and serve tables: conditional merges, SQL over the tables, readable lines. Rows in here are made up."""

import datetime as dt
import os
import re
from markbook.operators import portfolio

UPDATES = ("legal_entity_id int, seq long, modification_time timestamp_ntz, pnl double, gmv double, lmv double, smv double")


def update(entity, seq, minute, pnl):
    return entity, seq, dt.datetime(2026, 3, 2, 9, minute), pnl, 1.0, 1.0, 0.0


def test_only_newer_updates_replace_stored_rows(spark):
    stored = [update(1, 10, 5, 1.0), update(2, 11, 5, 2.0), update(3, 12, 5, 3.0)]
    batch = [update(1, 20, 4, 9.0), update(2, 21, 5, 9.0), update(3, 22, 6, 9.0), update(4, 23, 1, 9.0)]
    merged = portfolio.merge_if_newer(spark.createDataFrame(stored, UPDATES), spark.createDataFrame(batch, UPDATES))
    assert sorted(map(tuple, merged.collect())) == [stored[0], stored[1], batch[2], batch[3]]
