"""Fixed schemas of the landed inputs and of the engine's own records."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampNTZType)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(n, t, True) for n, t in fields])


PRICE_TICKS = _struct(("seq", LongType()), ("event_time", TimestampNTZType()),
                      ("sec_id", IntegerType()), ("ric", StringType()),
                      ("price", DoubleType()), ("ccy", StringType()))
POSITION_EVENTS = _struct(("seq", LongType()), ("event_time", TimestampNTZType()),
                          ("legal_entity_id", IntegerType()), ("sec_id", IntegerType()),
                          ("quantity", DoubleType()), ("ccy", StringType()), ("fx", DoubleType()))
DELETE_EVENTS = _struct(("seq", LongType()), ("event_time", TimestampNTZType()),
                        ("legal_entity_id", IntegerType()))
PORTFOLIO_OPENINGS = _struct(("seq", LongType()), ("event_time", TimestampNTZType()),
                             ("legal_entity_id", IntegerType()))
LOAD_MESSAGES = _struct(("seq", LongType()), ("event_time", TimestampNTZType()),
                        ("msg_partition", IntegerType()), ("msg_offset", LongType()),
                        ("value", StringType()))
POSITION_COSTS = _struct(("position_seq", LongType()), ("cost_price", DoubleType()))
FEED_LINES = _struct(("line_id", LongType()), ("feed", StringType()), ("file_name", StringType()),
                     ("line_no", IntegerType()), ("landed_time", TimestampNTZType()),
                     ("line", StringType()))
JOB_POLLS = _struct(("poll_id", LongType()), ("polled_at", TimestampNTZType()), ("body", StringType()))
JOB_DETAILS = _struct(("poll_id", LongType()), ("job_id", StringType()), ("body", StringType()))
LOAD_SNAPSHOTS = _struct(("poll_id", LongType()), ("job_id", StringType()), ("vertex_id", StringType()),
                         ("polled_at", TimestampNTZType()), ("body", StringType()))
METRIC_SAMPLES = _struct(("seq", LongType()), ("event_time", TimestampNTZType()), ("name", StringType()),
                         ("kind", StringType()), ("value", DoubleType()))

INPUTS = {
    "price_ticks": PRICE_TICKS,
    "position_events": POSITION_EVENTS,
    "delete_events": DELETE_EVENTS,
    "portfolio_openings": PORTFOLIO_OPENINGS,
    "load_messages": LOAD_MESSAGES,
    "position_costs": POSITION_COSTS,
    "feed_lines": FEED_LINES,
    "job_polls": JOB_POLLS,
    "job_details": JOB_DETAILS,
    "load_snapshots": LOAD_SNAPSHOTS,
    "metric_samples": METRIC_SAMPLES,
}

# Output records of the valuation changelog and the three served tables.
CHANGELOG = _struct(("seq", LongType()), ("legal_entity_id", IntegerType()), ("sec_id", IntegerType()),
                    ("event_time", TimestampNTZType()), ("quantity", DoubleType()), ("ccy", StringType()),
                    ("fx", DoubleType()), ("price", DoubleType()), ("pnl", DoubleType()),
                    ("is_deleted", BooleanType()))
LOAD_METRIC = _struct(("task_name", StringType()), ("back_pressured", BooleanType()),
                      ("pct", DoubleType()))
