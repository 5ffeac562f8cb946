import math
import os
import tempfile

import duckdb
import pytest

from markbook.session import build_session

TABLES = ("price_ticks", "position_events", "delete_events", "portfolio_openings", "load_messages",
          "position_costs", "feed_lines", "job_polls", "job_details", "load_snapshots", "metric_samples")


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    extra = {"spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "8",
             "spark.driver.memory": "8g"}
    s = build_session("markbook-tests", master="local[8]", extra=extra)
    s.sparkContext.setLogLevel("ERROR")
    if not s.conf.get("spark.checkpoint.dir", None) and s.sparkContext.getCheckpointDir() is None:
        s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="markbook-ckpt-"))
    yield s


def duck(path):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return con


class Approx(float):
    """A float that equals another within relative 1e-9 or absolute 1e-6."""

    def __eq__(self, other):
        if other is None or isinstance(other, str):
            return False
        return math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-6)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__


def _norm(v):
    if isinstance(v, float):
        return Approx(v + 0.0)
    return v


def _order(row):
    return tuple((x is None, str(type(x)), (float(f"{x:.6g}") if isinstance(x, float) else x) if x is not None else 0)
                 for x in row)


def canon(rows):
    """Rows as sorted tuples whose floats compare within a small tolerance."""
    return sorted([tuple(_norm(x) for x in r) for r in rows], key=_order)
