"""The firm's value, kept current from CSV files as they land.

Every micro-batch holds whole files. A file with a malformed line is kept out of
all tables and its malformed lines go to a quarantine; the rows of the others
continue the event log in arrival order and pass through streamed valuation,
which keeps the price, position and portfolio tables. A ledger holds one row per
file with what the firm held and was worth right after it. It is written last
and under the batch's number, so a batch that is replayed replaces its own rows,
and a file that lands again under the same name is not loaded twice.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from markbook.functions.ordered import plan_buckets, scan
from markbook.operators.portfolio import EXACT, contribution_deltas, with_prior_values
from markbook.schemas import INPUTS
from markbook.sources import feeds
from markbook.streaming.valuation import EVENT_SCHEMAS, StateStore, apply_batch, empty_state, last_batch, read_table_stream

FILE = ["feed", "file_name"]
FEED_TABLES = {"prices": "price_ticks", "positions": "position_events", "deletes": "delete_events"}
LEDGER_SCHEMA = ("feed string, file_name string, landed_time timestamp_ntz, lines bigint, malformed bigint, "
                 f"last_seq bigint, live_positions bigint, market_value {EXACT}")


def landed_log(lines: DataFrame, after: int) -> DataFrame:
    """The rows of all accepted files as tagged events with their file, numbered on from ``after``."""
    fields = {f.name: f for schema in EVENT_SCHEMAS.values() for f in schema.fields}
    nothing = lines.sparkSession.createDataFrame([], StructType([*fields.values()]))
    parts = [feeds.landed_events(lines, feed).withColumn("seq", F.col("seq") + F.lit(after)).withColumn("kind", F.lit(table))
             .withColumn("feed", F.lit(feed)) for feed, table in FEED_TABLES.items()]
    every = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts, nothing)
    return every.select(*fields, "kind", *FILE)


def value_moves(changes: DataFrame, carried: DataFrame, events: DataFrame) -> DataFrame:
    """By how much each file changed the number of live positions and their market value.

    ``changes`` are the position changes that ``events`` caused, ``carried`` the
    last earlier change of every live position.
    """
    buckets = plan_buckets([changes])
    both = carried.withColumn("new", F.lit(False)).unionByName(changes.withColumn("new", F.lit(True)))
    held = F.when(F.col("is_deleted"), 0).otherwise(1)
    known = scan(with_prior_values(both, buckets), ["legal_entity_id", "sec_id"], "seq", [("held", held, "last")], buckets)
    moves = known.select("new", "seq", (held - F.coalesce("held", F.lit(0))).alias("live"),
                         contribution_deltas(known)["pnl"].alias("value")).filter("new")
    return moves.join(events.select("seq", *FILE), "seq").groupBy(*FILE).agg(
        F.sum("live").alias("live"), F.sum("value").alias("value"))


def load_files(spark: SparkSession, batch: DataFrame, store: StateStore, batch_id: int) -> None:
    """Load one micro-batch of whole files; see the module docstring."""
    ledger = store.read_state(spark, "files", batch_id - 1, LEDGER_SCHEMA)
    lines = batch.join(ledger.select(*FILE), FILE, "left_anti")
    before = ledger.agg(F.max("last_seq").alias("seq"), F.max_by("live_positions", "last_seq").alias("live"),
                        F.max_by("market_value", "last_seq").alias("value")).first()
    store.write_output(feeds.quarantine(lines), "rejected_lines", batch_id)
    log = landed_log(lines, before["seq"] or 0)
    store.write_output(log, "events", batch_id)
    events = store.read_batch(spark, "events", batch_id, log.schema)
    apply_batch(spark, events, store, batch_id)

    carried = store.read_state(spark, "last_changes", batch_id - 1, empty_state(spark)["last_changes"].schema)
    moves = value_moves(store.read_batch(spark, "changes", batch_id, carried.schema), carried, events)
    files = lines.groupBy(*FILE).agg(F.min("landed_time").alias("landed_time"), F.count("*").alias("lines"))
    so_far = Window.orderBy("landed_time", "file_name", "feed").rowsBetween(Window.unboundedPreceding, 0)

    def running(column: str, start) -> F.Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0)) + F.lit(start or 0)

    loaded = files.join(feeds.rejected_files(lines), FILE, "left").join(moves, FILE, "left").select(
        *FILE, "landed_time", "lines", F.coalesce("bad_lines", F.lit(0)).alias("malformed"),
        running("lines", before["seq"]).alias("last_seq"), running("live", before["live"]).alias("live_positions"),
        running("value", before["value"]).cast(EXACT).alias("market_value"))
    store.write_state(ledger.unionByName(loaded), "files", batch_id)


def run_landed_files(spark: SparkSession, path: str, root: str, files_per_trigger: int | None = 1) -> StateStore:
    """Load all files of ``feed_lines`` that have landed under ``path`` since the last run with the same ``root``."""
    store = StateStore(root)
    lines = read_table_stream(spark, path, "feed_lines", INPUTS["feed_lines"], files_per_trigger)
    query = (lines.writeStream.foreachBatch(lambda batch, batch_id: load_files(spark, batch, store, batch_id))
             .option("checkpointLocation", os.path.join(root, "checkpoint")).trigger(availableNow=True).start())
    query.awaitTermination()
    return store


def file_ledger(spark: SparkSession, store: StateStore) -> DataFrame:
    """Every landed file, whether it was accepted, and what the firm held and was worth right after it."""
    files = store.read_state(spark, "files", last_batch(store, spark), LEDGER_SCHEMA)
    return files.select(*FILE, "landed_time", "lines", "malformed", (F.col("malformed") == 0).alias("accepted"),
                        "live_positions", F.col("market_value").cast("double").alias("market_value"))
