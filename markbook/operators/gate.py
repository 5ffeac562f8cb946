"""The price load gate: shed ticks while a price-logic task is overloaded.

The gate is closed after a load message when some task's latest message so
far is overloaded. Only arrival order (``seq``) matters.

Plan shape:

* per task, ``hot - previous hot`` is +1, -1 or 0; only non-zero changes can
  move the gate, so the running count of hot tasks is a running sum over
  those changes (:func:`gate_flips`), a skew-safe scan over the messages
  alone;
* consecutive flips pair into closed intervals (:func:`gate_closures`);
* ticks are tested against the intervals without shuffling the ticks: the
  intervals are disjoint, so after cutting the ``seq`` axis into as many
  buckets as there are intervals, each tick meets about one candidate. The
  bucketed intervals are broadcast only when their count is below a checked
  limit; beyond it the ticks are merged with the flips in one ordered scan.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.expressions import OVERLOAD_THRESHOLD, PRICE_TASK_PREFIX, is_overloaded
from markbook.functions.ordered import Buckets, scan

# Largest number of bucketed closed intervals that may be broadcast.
BROADCAST_INTERVAL_LIMIT = 2_000_000


def overloaded_tasks(decoded: DataFrame, prefix: str = PRICE_TASK_PREFIX,
                     threshold: float = OVERLOAD_THRESHOLD) -> DataFrame:
    """Each decoded message with its overload flag."""
    return decoded.select("seq", "task_name", "pct",
                          is_overloaded("task_name", "pct", prefix, threshold).alias("overloaded"))


def latest_task_load(decoded: DataFrame, prefix: str = PRICE_TASK_PREFIX,
                     threshold: float = OVERLOAD_THRESHOLD) -> DataFrame:
    """The last message of every task; partial aggregation keeps a hot task cheap."""
    last = F.max_by(F.struct("seq", "event_time", "pct", "back_pressured"), "seq")
    return (decoded.filter(F.col("task_name").isNotNull())
            .groupBy("task_name").agg(last.alias("m"))
            .select("task_name", "m.seq", "m.event_time", "m.pct", "m.back_pressured",
                    is_overloaded("task_name", "m.pct", prefix, threshold).alias("overloaded")))


def gate_flips(decoded: DataFrame, buckets: Buckets, prefix: str = PRICE_TASK_PREFIX,
               threshold: float = OVERLOAD_THRESHOLD) -> DataFrame:
    """Messages after which the gate changes state: ``seq, event_time, closed``."""
    return _flips(_hot_task_changes(decoded, buckets, prefix, threshold), buckets)


def _hot_task_changes(decoded: DataFrame, buckets: Buckets, prefix: str, threshold: float) -> DataFrame:
    """Messages that make a task overloaded (``delta`` 1) or end its overload (-1)."""
    hot = (decoded.filter(F.col("task_name").isNotNull())
           .select("seq", "event_time", "task_name",
                   is_overloaded("task_name", "pct", prefix, threshold).cast("int").alias("hot")))
    with_prev = scan(hot, ["task_name"], "seq", [("prev_hot", "hot", "last")], buckets)
    return (with_prev
            .withColumn("delta", F.col("hot") - F.coalesce(F.col("prev_hot"), F.lit(0)))
            .filter(F.col("delta") != 0)
            .select("seq", "event_time", "delta"))


def _flips(changes: DataFrame, buckets: Buckets) -> DataFrame:
    """Where the number of overloaded tasks leaves or reaches zero; one row per ``seq`` in ``changes``."""
    counted = scan(changes, [], "seq", [("hot_tasks", "delta", "sum")], buckets, inclusive=True)
    after = F.col("hot_tasks") > 0
    before = (F.col("hot_tasks") - F.col("delta")) > 0
    return counted.filter(after != before).select("seq", "event_time", after.alias("closed"))


def gate_closures(decoded: DataFrame, buckets: Buckets, prefix: str = PRICE_TASK_PREFIX,
                  threshold: float = OVERLOAD_THRESHOLD) -> DataFrame:
    """Closed periods: the closing message and the first message that reopens."""
    return _closures(gate_flips(decoded, buckets, prefix, threshold), buckets)


def _closures(flips: DataFrame, buckets: Buckets) -> DataFrame:
    paired = scan(flips, [], "seq", [("next_seq", "seq", "last"), ("next_time", "event_time", "last")],
                  buckets, reverse=True)
    return paired.filter("closed").select(F.col("seq").alias("closed_seq"),
                                          F.col("event_time").alias("closed_time"),
                                          F.col("next_seq").alias("opened_seq"),
                                          F.col("next_time").alias("opened_time"))


def closures_by_poll(metrics: DataFrame, polls: DataFrame, prefix: str = PRICE_TASK_PREFIX,
                     threshold: float = OVERLOAD_THRESHOLD) -> DataFrame:
    """Closed periods of a gate that is driven by whole polls of telemetry.

    A poll's metrics take effect together: each task counts with its highest
    load in the poll, and the gate is looked at only after all of them. Polls
    follow each other by time, then id. Returns closed_poll_id, closed_at,
    opened_poll_id and opened_at (null while still closed).
    """
    when = F.struct("polled_at", "poll_id")
    loads = metrics.groupBy("poll_id", "task_name").agg(F.max(F.coalesce("pct", F.lit(0.0))).alias("pct"))
    timed = loads.join(polls.select("poll_id", "polled_at"), "poll_id").select(
        when.alias("seq"), F.col("polled_at").alias("event_time"), "task_name", "pct")
    whole = Buckets(None)    # one task's loads, and the few polls that change any, are small next to the telemetry
    changes = _hot_task_changes(timed, whole, prefix, threshold)
    per_poll = changes.groupBy("seq", "event_time").agg(F.sum("delta").alias("delta")).filter("delta <> 0")
    return _closures(_flips(per_poll, whole), whole).select(
        F.col("closed_seq.poll_id").alias("closed_poll_id"), F.col("closed_time").alias("closed_at"),
        F.col("opened_seq.poll_id").alias("opened_poll_id"), F.col("opened_time").alias("opened_at"))


def mark_shed(ticks: DataFrame, closures: DataFrame, buckets: Buckets,
              broadcast_limit: int = BROADCAST_INTERVAL_LIMIT) -> DataFrame:
    """Add ``shed``: the tick arrived strictly inside a closed period."""
    bounds = closures.agg(F.count("*").alias("n"),
                          F.min("closed_seq").alias("lo"),
                          F.max(F.coalesce("opened_seq", "closed_seq")).alias("hi"),
                          F.max(F.when(F.col("opened_seq").isNull(), F.col("closed_seq"))).alias("open_from"),
                          ).first()
    n = bounds["n"]
    if not n:
        return ticks.withColumn("shed", F.lit(False))
    open_from = bounds["open_from"]
    tail = (F.col("seq") > F.lit(open_from)) if open_from is not None else F.lit(False)
    finite = closures.filter(F.col("opened_seq").isNotNull())
    lo, hi = bounds["lo"], bounds["hi"]
    width = max(1, math.ceil((hi - lo + 1) / (4 * n)))

    def bucket(c):
        return F.floor((c - F.lit(lo)) / F.lit(width)).cast("long")

    spans = finite.select(
        F.explode(F.sequence(bucket(F.col("closed_seq")), bucket(F.col("opened_seq")))).alias("_sb"),
        F.col("closed_seq").alias("_lo"), F.col("opened_seq").alias("_hi"))
    span_rows = n + (hi - lo) // width + 1
    if span_rows <= broadcast_limit:
        spans = F.broadcast(spans)
        t = ticks.withColumn("_gb", bucket(F.col("seq")))
        cond = (F.col("_gb") == F.col("_sb")) & (F.col("seq") > F.col("_lo")) & (F.col("seq") < F.col("_hi"))
        joined = t.join(spans, cond, "left")
        return (joined.withColumn("shed", F.col("_lo").isNotNull() | tail)
                .drop("_gb", "_sb", "_lo", "_hi"))
    return _mark_shed_by_scan(ticks, closures, buckets)


def _mark_shed_by_scan(ticks: DataFrame, closures: DataFrame, buckets: Buckets) -> DataFrame:
    """Fallback for very many closures: merge flips and ticks in one ordered scan."""
    flips = (closures.select(F.col("closed_seq").alias("seq"), F.lit(True).alias("_closed"))
             .unionByName(closures.filter(F.col("opened_seq").isNotNull())
                          .select(F.col("opened_seq").alias("seq"), F.lit(False).alias("_closed"))))
    cols = ticks.columns
    merged = (ticks.withColumn("_closed", F.lit(None).cast("boolean")).withColumn("_tick", F.lit(True))
              .unionByName(flips.withColumn("_tick", F.lit(False)), allowMissingColumns=True))
    state = scan(merged, [], "seq", [("_state", "_closed", "last")], buckets)
    return (state.filter("_tick")
            .withColumn("shed", F.coalesce(F.col("_state"), F.lit(False)))
            .select(*cols, "shed"))


def shed_ticks(ticks: DataFrame, closures: DataFrame, buckets: Buckets) -> DataFrame:
    """Ticks that pass the gate, columns unchanged."""
    return mark_shed(ticks, closures, buckets).filter(~F.col("shed")).drop("shed")
