"""Jobs over the position book: late positions, versions, deletes, live book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import book
from markbook.plans.pipeline import Pipeline
from markbook.plans.sql import BOOK_CTES, EVENT_CTES, with_ctes
from markbook.sources.tables import read_events


def flag_late_positions(spark: SparkSession, path: str) -> DataFrame:
    """Position events with their entity's delete cutoff and rejection flag."""
    p = Pipeline.load(spark, path)
    return p.flagged_positions.select("seq", "event_time", "legal_entity_id", "sec_id", "quantity",
                                      "cutoff", "rejected")


def position_versions(spark: SparkSession, path: str) -> DataFrame:
    """Accepted versions per key, each linked to the version replacing it."""
    return Pipeline.load(spark, path).versions


def cascade_deletes(spark: SparkSession, path: str) -> DataFrame:
    """Versions tombstoned by entity-wide deletes, with the tombstoning delete."""
    return Pipeline.load(spark, path).cascade


def retire_positions(spark: SparkSession, path: str) -> DataFrame:
    """Tombstone rows that end the repricing of deleted positions."""
    return Pipeline.load(spark, path).tombstones


def live_positions(spark: SparkSession, path: str) -> DataFrame:
    """The live book at the end of the log."""
    return Pipeline.load(spark, path).live


def distinct_lots(spark: SparkSession, path: str) -> DataFrame:
    """One row per distinct position lot with its first event and count."""
    return book.distinct_lots(read_events(spark, path, "position_events"))


def delete_impact(spark: SparkSession, path: str) -> DataFrame:
    """Per delete: positions removed and positions spared as equally new or newer."""
    p = Pipeline.load(spark, path)
    return book.delete_impact(p.versions, p.cascade, p.log.deletes, p.buckets)


_BOOK = (EVENT_CTES, BOOK_CTES)
FLAG_LATE_POSITIONS_SQL = with_ctes(*_BOOK, select="""
SELECT seq, event_time, legal_entity_id, sec_id, quantity, cutoff, rejected FROM flagged""")
POSITION_VERSIONS_SQL = with_ctes(*_BOOK, select="SELECT * FROM versions")
CASCADE_DELETES_SQL = with_ctes(*_BOOK, select="SELECT * FROM cascade")
RETIRE_POSITIONS_SQL = with_ctes(*_BOOK, select="SELECT * FROM tombstones")
LIVE_POSITIONS_SQL = with_ctes(*_BOOK, select="SELECT * FROM live")
DISTINCT_LOTS_SQL = with_ctes(*_BOOK, select="""
SELECT sec_id, legal_entity_id, quantity, ccy, fx, MIN(seq) AS seq, arg_min(event_time, seq) AS event_time,
       COUNT(*) AS occurrences
FROM pos GROUP BY sec_id, legal_entity_id, quantity, ccy, fx""")
DELETE_IMPACT_SQL = with_ctes(*_BOOK, """
ended AS (SELECT v.*, c.deleted_seq FROM versions v LEFT JOIN cascade c ON c.version_seq = v.seq)""",
                              select="""
SELECT d.seq, d.legal_entity_id, d.event_time,
       (SELECT COUNT(*) FROM cascade c WHERE c.deleted_seq = d.seq) AS tombstoned,
       (SELECT COUNT(*) FROM ended e WHERE e.legal_entity_id = d.legal_entity_id AND e.seq < d.seq
          AND (e.next_seq IS NULL OR d.seq < e.next_seq)
          AND (e.deleted_seq IS NULL OR e.deleted_seq > d.seq)
          AND e.event_time >= d.event_time) AS spared
FROM dels d""")
