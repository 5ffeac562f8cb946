"""Jobs over the load-metric control stream and the price gate."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from markbook.functions.ordered import plan_buckets
from markbook.operators import gate, threshold, valuation
from markbook.plans.pipeline import Pipeline
from markbook.plans.sql import BOOK_CTES, EVENT_CTES, VALUATION_CTES, with_ctes
from markbook.sources.messages import decode_load_messages as decode, encode_load_metrics as encode
from markbook.schemas import LOAD_MESSAGES
from markbook.session import scratch_path
from markbook.sources.sinks import publish_messages, stored_rows, tables_root, write_table
from markbook.sources.tables import distinct_events, read_events
from markbook.streaming.valuation import append_stream, read_table_stream

SWEPT_ROWS = 200_000    # ticks that one task of the threshold sweep puts in order


def decode_load_messages(spark: SparkSession, path: str) -> DataFrame:
    """Typed task-load rows from the control messages, read as a stream of all that have landed."""
    messages = read_table_stream(spark, path, "load_messages", LOAD_MESSAGES)
    return distinct_events(append_stream(decode(messages), scratch_path(spark, "task-load")))


def _decoded(spark: SparkSession, path: str) -> DataFrame:
    return decode(read_events(spark, path, "load_messages"))


def overloaded_tasks(spark: SparkSession, path: str) -> DataFrame:
    """Every message flagged when it reports an overloaded price-logic task."""
    return gate.overloaded_tasks(_decoded(spark, path))


def latest_task_load(spark: SparkSession, path: str) -> DataFrame:
    """The last reported load of every task: the state the gate consults."""
    return gate.latest_task_load(_decoded(spark, path))


def gate_closures(spark: SparkSession, path: str) -> DataFrame:
    """Closed periods of the gate, from closing to reopening message."""
    return Pipeline.load(spark, path).closures


def shed_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Ticks that pass the gate."""
    return Pipeline.load(spark, path).passed_ticks


def gate_valuation_error(spark: SparkSession, path: str) -> DataFrame:
    """How far the whole book was misvalued at the end of each closure of the gate."""
    p = Pipeline.load(spark, path)
    return valuation.gate_valuation_error(p.marked_ticks, p.lifetimes, p.closures, p.buckets)


def sweep_gate_threshold(spark: SparkSession, path: str) -> DataFrame:
    """What each threshold from 0 to 100 would close, shed and leave misvalued."""
    p = Pipeline.load(spark, path)
    flips = stored_rows(threshold.gate_flips_by_threshold(p.decoded, p.buckets), "gate-flips")
    fine = plan_buckets([p.log.landed[0]], rows_per_bucket=SWEPT_ROWS)
    newest = stored_rows(threshold.newest_ticks_by_level(p.log.ticks, flips, fine), "newest-by-level")
    return threshold.sweep_gate_threshold(p.live, flips, newest)


def encode_load_metrics(spark: SparkSession, path: str) -> DataFrame:
    """Send decoded load metrics to the control topic as JSON values, one per message."""
    root = tables_root(spark)
    values = write_table(encode(_decoded(spark, path)), root, "load_values")
    publish_messages(values, path=os.path.join(root, "control_topic"))
    return values


DECODE_LOAD_MESSAGES_SQL = with_ctes(EVENT_CTES, select="SELECT * FROM msgs")

OVERLOADED_TASKS_SQL = with_ctes(EVENT_CTES, select="""
SELECT seq, task_name, pct, COALESCE(starts_with(task_name, 'Price logic') AND pct > 60, false) AS overloaded
FROM msgs""")

LATEST_TASK_LOAD_SQL = with_ctes(EVENT_CTES, select="""
SELECT task_name, seq, event_time, pct, back_pressured,
       COALESCE(starts_with(task_name, 'Price logic') AND pct > 60, false) AS overloaded
FROM msgs WHERE task_name IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY task_name ORDER BY seq DESC) = 1""")

_CLOSURES = """
flips AS (
  SELECT seq, event_time, closed FROM (
    SELECT *, LAG(closed, 1, false) OVER (ORDER BY seq) AS before FROM gate_state)
  WHERE closed <> before),
closures AS (
  SELECT seq AS closed_seq, event_time AS closed_time, opened_seq, opened_time FROM (
    SELECT *, LEAD(seq) OVER (ORDER BY seq) AS opened_seq, LEAD(event_time) OVER (ORDER BY seq) AS opened_time
    FROM flips)
  WHERE closed)"""
GATE_CLOSURES_SQL = with_ctes(EVENT_CTES, _CLOSURES, select="SELECT * FROM closures")
GATE_VALUATION_ERROR_SQL = with_ctes(EVENT_CTES, BOOK_CTES, VALUATION_CTES, _CLOSURES, """
points AS (SELECT closed_seq, opened_seq, COALESCE(opened_seq, 9223372036854775807) AS upto FROM closures),
seen AS (
  SELECT p.closed_seq, m.sec_id, arg_max({'seq': m.seq, 'price': m.price}, (m.event_time, -m.seq)) AS newest,
         arg_max({'seq': m.seq, 'price': m.price}, (m.event_time, -m.seq)) FILTER (WHERE NOT m.shed) AS used
  FROM points p JOIN marked m ON m.seq < p.upto GROUP BY p.closed_seq, m.sec_id),
held AS (
  SELECT p.closed_seq, l.fx, l.quantity, s.newest, s.used,
         s.newest IS NOT NULL AND (s.used IS NULL OR s.used.seq <> s.newest.seq) AS wrong
  FROM points p JOIN lifetimes l ON l.seq < p.upto AND l.valid_to >= p.upto
  LEFT JOIN seen s ON s.closed_seq = p.closed_seq AND s.sec_id = l.sec_id),
errors AS (
  SELECT closed_seq, COUNT(*) AS positions, COUNT(*) FILTER (WHERE wrong) AS misvalued,
         SUM(((COALESCE(used.price, 0.0) - newest.price) * fx) * quantity) FILTER (WHERE wrong) AS net_error,
         SUM(abs(((COALESCE(used.price, 0.0) - newest.price) * fx) * quantity)) FILTER (WHERE wrong) AS gross_error
  FROM held GROUP BY closed_seq)""", select="""
SELECT p.closed_seq, p.opened_seq,
       (SELECT COUNT(*) FROM marked m WHERE m.shed AND m.seq > p.closed_seq AND m.seq < p.upto) AS shed,
       COALESCE(e.positions, 0) AS positions, COALESCE(e.misvalued, 0) AS misvalued,
       COALESCE(e.net_error, 0.0) AS net_error, COALESCE(e.gross_error, 0.0) AS gross_error
FROM points p LEFT JOIN errors e USING (closed_seq)""")

SHED_TICKS_SQL = with_ctes(EVENT_CTES, select="SELECT * FROM passed")

SWEEP_GATE_THRESHOLD_SQL = with_ctes(EVENT_CTES, BOOK_CTES, """
thresholds AS (SELECT CAST(unnest(range(101)) AS INTEGER) AS threshold),
loads AS (
  SELECT threshold, seq, task_name, CAST(COALESCE(starts_with(task_name, 'Price logic') AND pct > threshold, false) AS INTEGER) AS h
  FROM msgs CROSS JOIN thresholds WHERE task_name IS NOT NULL),
states AS (SELECT threshold, seq, SUM(d) OVER (PARTITION BY threshold ORDER BY seq) > 0 AS closed FROM (
  SELECT threshold, seq, h - COALESCE(LAG(h) OVER (PARTITION BY threshold, task_name ORDER BY seq), 0) AS d FROM loads)),
shut AS (SELECT threshold, COUNT(*) AS closures FROM (
  SELECT *, LAG(closed, 1, false) OVER (PARTITION BY threshold ORDER BY seq) AS was FROM states) WHERE closed AND NOT was GROUP BY threshold),
offered AS (
  SELECT t.*, COALESCE(s.closed, false) AS dropped
  FROM (SELECT * FROM ticks CROSS JOIN thresholds) t ASOF LEFT JOIN states s ON t.threshold = s.threshold AND t.seq > s.seq),
lost AS (SELECT threshold, COUNT(*) AS shed FROM offered WHERE dropped GROUP BY threshold),
used AS (
  SELECT threshold, sec_id, arg_max(seq, (event_time, -seq)) AS used_seq, arg_max(price, (event_time, -seq)) AS price
  FROM offered WHERE NOT dropped GROUP BY threshold, sec_id),
newest AS (
  SELECT sec_id, arg_max(seq, (event_time, -seq)) AS newest_seq, arg_max(price, (event_time, -seq)) AS price FROM ticks GROUP BY sec_id),
wrong AS (
  SELECT threshold, COUNT(*) AS misvalued, SUM(abs(((COALESCE(u.price, 0.0) - n.price) * l.fx) * l.quantity)) AS gross_error
  FROM live l JOIN newest n USING (sec_id) CROSS JOIN thresholds LEFT JOIN used u USING (threshold, sec_id)
  WHERE used_seq IS DISTINCT FROM newest_seq GROUP BY threshold)""", select="""
SELECT threshold, COALESCE(closures, 0) AS closures, COALESCE(shed, 0) AS shed, COALESCE(misvalued, 0) AS misvalued,
       COALESCE(gross_error, 0.0) AS gross_error
FROM thresholds LEFT JOIN shut USING (threshold) LEFT JOIN lost USING (threshold) LEFT JOIN wrong USING (threshold)""")
