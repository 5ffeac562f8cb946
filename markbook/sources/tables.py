"""Read the landed event tables with their fixed schemas.

The five event tables share one arrival order, ``seq``. A row delivered twice
carries the same ``seq`` and is one event, so :func:`read_events` keeps one
copy per ``seq``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.schemas import INPUTS
from markbook.session import scratch_path

EVENT_TABLES = ("price_ticks", "position_events", "delete_events", "portfolio_openings", "load_messages")


def table_path(path: str, name: str) -> str:
    return os.path.join(path, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one landed table and conform it to its declared schema."""
    schema = INPUTS[name]
    df = spark.read.parquet(table_path(path, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def distinct_events(df: DataFrame) -> DataFrame:
    """One row per ``seq``: exact re-deliveries collapse into one event."""
    return df.dropDuplicates(["seq"])


def read_events(spark: SparkSession, path: str, name: str) -> DataFrame:
    return distinct_events(read_table(spark, path, name))


ROW_BITS = 33    # monotonically_increasing_id keeps the row number in these bits, the partition above them


def in_event_order(log: EventLog) -> EventLog:
    """The same events as if each had arrived when it happened: ``seq`` is renumbered by event time, then ``seq``.

    Ticks, positions, deletes and load messages are sorted together by range, so
    no task sees more than its range. Numbers follow from each row's place in its
    range and the sizes of the ranges before it. Openings stay as they are.
    """
    spark = log.ticks.sparkSession
    tables = {"ticks": log.ticks, "positions": log.positions, "deletes": log.deletes, "messages": log.messages}
    merged = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True),
                    [df.withColumn("_table", F.lit(name)) for name, df in tables.items()])
    ranged = merged.repartitionByRange("event_time", "seq").sortWithinPartitions("event_time", "seq")
    placed = ranged.withColumn("_place", F.monotonically_increasing_id())
    target = scratch_path(spark, "event-order")
    placed.write.parquet(target)    # places are assigned once, whatever is recomputed later
    placed = spark.read.schema(placed.schema).parquet(target).withColumn("_range", F.shiftright("_place", ROW_BITS))
    sizes = placed.groupBy("_range").agg(F.count("*").alias("size"))    # one row per range
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = F.broadcast(sizes.select("_range", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("_start")))
    number = F.col("_start") + F.col("_place").bitwiseAND(F.lit(2**ROW_BITS - 1)) + 1
    numbered = placed.join(starts, "_range").withColumn("seq", number)
    return EventLog(openings=log.openings, **{
        name: numbered.filter(F.col("_table") == name).select(*df.columns) for name, df in tables.items()})


@dataclass
class EventLog:
    """The five event tables of one landed log, each with one row per event.

    ``landed`` keeps the tables as read (before collapsing re-deliveries);
    sizing decisions use it because it needs no shuffle.
    """

    ticks: DataFrame
    positions: DataFrame
    deletes: DataFrame
    openings: DataFrame
    messages: DataFrame
    landed: tuple[DataFrame, ...] = ()

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "EventLog":
        raw = tuple(read_table(spark, path, name) for name in EVENT_TABLES)
        return cls(*(distinct_events(df) for df in raw), landed=raw)

    def upto(self, max_seq: int) -> "EventLog":
        """The log as it stood after the arrival ``max_seq``."""
        cut = F.col("seq") <= F.lit(max_seq)
        return EventLog(*(f.filter(cut) for f in
                          (self.ticks, self.positions, self.deletes, self.openings, self.messages)),
                        landed=tuple(f.filter(cut) for f in self.landed))
