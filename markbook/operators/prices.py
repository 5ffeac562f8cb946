"""Price operators: stale-tick filter, current price, rates and dispositions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.functions.ordered import Buckets, scan

TICK_COLUMNS = ("seq", "event_time", "sec_id", "ric", "price", "ccy")


def mark_stale(passed: DataFrame, buckets: Buckets) -> DataFrame:
    """Add ``stale``: not strictly newer than every earlier passed tick of the security."""
    seen = scan(passed, ["sec_id"], "seq", [("_newest_before", "event_time", "max")], buckets)
    stale = F.col("_newest_before").isNotNull() & (F.col("event_time") <= F.col("_newest_before"))
    return seen.withColumn("stale", stale).drop("_newest_before")


def drop_stale_ticks(passed: DataFrame, buckets: Buckets) -> DataFrame:
    """Passed ticks that are strictly newer than all earlier ones of their security."""
    return mark_stale(passed, buckets).filter(~F.col("stale")).drop("stale")


def latest_price(passed: DataFrame) -> DataFrame:
    """Newest passed tick per security; the first arrival wins among equal times.

    A plain aggregate: partial aggregation collapses a hot security map-side.
    """
    newest = F.max_by(F.struct(*[c for c in TICK_COLUMNS if c != "sec_id"]),
                      F.struct(F.col("event_time"), -F.col("seq")))
    return (passed.groupBy("sec_id").agg(newest.alias("t"))
            .select("sec_id", "t.seq", "t.event_time", "t.ric", "t.price", "t.ccy"))


def last_accepted(accepted: DataFrame) -> DataFrame:
    """The price table: the last accepted tick per security."""
    last = F.max_by(F.struct("seq", "ric", "price", "ccy", "event_time"), "seq")
    return (accepted.groupBy("sec_id").agg(last.alias("t"))
            .select("sec_id", "t.seq", "t.ric", "t.price", "t.ccy",
                    F.col("t.event_time").alias("modification_time")))


def price_table_divergence(passed: DataFrame) -> DataFrame:
    """Securities whose last-arriving passed tick is not the newest one."""
    cols = F.struct("seq", "price", "event_time")
    per_sec = passed.groupBy("sec_id").agg(
        F.max_by(cols, "seq").alias("a"),
        F.max_by(cols, F.struct(F.col("event_time"), -F.col("seq"))).alias("n"))
    return (per_sec.filter(F.col("a.seq") != F.col("n.seq"))
            .select("sec_id",
                    F.col("a.seq").alias("arrival_seq"), F.col("a.price").alias("arrival_price"),
                    F.col("a.event_time").alias("arrival_time"),
                    F.col("n.seq").alias("newest_seq"), F.col("n.price").alias("newest_price"),
                    F.col("n.event_time").alias("newest_time")))


EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def window_start(ts: Column | str, seconds: int) -> Column:
    """Start of the ``seconds``-long window holding ``ts``, aligned from midnight.

    Computed on the wall-clock value with no time zone involved, so the result
    is the same in every session time zone.
    """
    col = F.col(ts) if isinstance(ts, str) else ts
    width = int(seconds * 1_000_000)
    now, day = wall_clock_micros(col), F.unix_date(F.to_date(col)).cast("long") * F.lit(86_400_000_000)
    start = day + F.floor((now - day) / F.lit(width)) * F.lit(width)
    return F.timestamp_add("MICROSECOND", start.cast("long"), F.expr(EPOCH))


def wall_clock_micros(col: Column) -> Column:
    """Microseconds from 1970-01-01 00:00 to a zone-less timestamp, read from
    its date and time fields (no session time zone is applied)."""
    return (F.unix_date(F.to_date(col)).cast("long") * F.lit(86_400_000_000)
            + F.hour(col).cast("long") * F.lit(3_600_000_000)
            + F.minute(col).cast("long") * F.lit(60_000_000)
            + (F.date_part(F.lit("SECOND"), col) * F.lit(1_000_000)).cast("long"))


def tick_rate(ticks: DataFrame, seconds: int = 1) -> DataFrame:
    """Offered ticks per event-time window and the rate per second."""
    return (ticks.groupBy(window_start("event_time", seconds).alias("window_start"))
            .agg(F.count("*").alias("ticks"))
            .withColumn("per_second", F.col("ticks") / F.lit(float(seconds))))


def cap_tick_rate(ticks: DataFrame, limit: int = 60, seconds: int = 1) -> DataFrame:
    """Ticks whose previous window held at most ``limit`` offered ticks.

    The per-window counts have one row per non-empty window, bounded by the
    time span rather than the volume; adaptive execution broadcasts them when
    small and shuffles otherwise.
    """
    counts = tick_rate(ticks, seconds).select(
        (F.col("window_start") + F.expr(f"INTERVAL {int(seconds)} SECONDS")).alias("_next"),
        F.col("ticks").alias("_prev_ticks"))
    own = ticks.withColumn("_w", window_start("event_time", seconds))
    joined = own.join(counts, own["_w"] == counts["_next"], "left")
    return (joined.filter(F.coalesce(F.col("_prev_ticks"), F.lit(0)) <= F.lit(limit))
            .select(*ticks.columns))


def tick_disposition(marked: DataFrame) -> DataFrame:
    """Per security: offered, shed, stale and accepted counts.

    ``marked`` has one row per offered tick with ``shed`` and ``stale`` flags
    (``stale`` null for shed ticks).
    """
    accepted = ~F.col("shed") & ~F.coalesce(F.col("stale"), F.lit(False))
    return marked.groupBy("sec_id").agg(
        F.count("*").alias("offered"),
        F.count_if(F.col("shed")).alias("shed"),
        F.count_if(~F.col("shed") & F.coalesce(F.col("stale"), F.lit(False))).alias("stale"),
        F.count_if(accepted).alias("accepted"),
        F.max(F.when(accepted, F.col("event_time"))).alias("last_accepted_time"))


def shed_by_hour(marked: DataFrame) -> DataFrame:
    """Per event-time hour: offered ticks, shed ticks and the shed share."""
    return (marked.groupBy(window_start("event_time", 3600).alias("hour_start"))
            .agg(F.count("*").alias("offered"), F.count_if(F.col("shed")).alias("shed"))
            .withColumn("shed_share", F.col("shed") / F.col("offered")))
