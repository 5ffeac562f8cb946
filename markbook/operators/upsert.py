"""Keyed upserts over changelogs: the last row per key wins.

A served table is the latest changelog row of each key. ``max_by`` over a
``groupBy`` is a plain aggregate, so partial aggregation keeps one candidate
per key and partition before the shuffle, however hot a key is.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.expressions import market_value, position_key

POSITION_TABLE = ("position_key", "legal_entity_id", "sec_id", "seq", "quantity", "ccy", "fx", "price",
                  "pnl", "is_deleted", "modification_time")


def last_per_key(df: DataFrame, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """The row with the largest ``order`` for each key, all columns kept."""
    rest = [c for c in df.columns if c not in keys]
    return (df.groupBy(*keys).agg(F.max_by(F.struct(*rest), order).alias("_r"))
            .select(*keys, *[F.col(f"_r.{c}").alias(c) for c in rest]))


def upsert_positions(live: DataFrame, tombstones: DataFrame, last_ticks: DataFrame) -> DataFrame:
    """The position table: the last change per entity and security, tombstones kept.

    A live position changed last when it arrived or when its security last
    ticked, whichever came later; either way it is worth the last accepted
    price. Any other key ends with its last tombstone.
    """
    tick = last_ticks.select("sec_id", "price", F.col("seq").alias("_tick"), F.col("modification_time").alias("_time"))
    ticked = F.col("_tick") > F.col("seq")
    values = live.join(tick, "sec_id", "left").select(
        "legal_entity_id", "sec_id", F.when(ticked, F.col("_tick")).otherwise(F.col("seq")).alias("seq"),
        "quantity", "ccy", "fx", "price", market_value("price", "fx", "quantity").alias("pnl"),
        F.lit(False).alias("is_deleted"), F.when(ticked, F.col("_time")).otherwise(F.col("event_time")).alias("event_time"))
    last = last_per_key(values.unionByName(tombstones), ["legal_entity_id", "sec_id"])
    return last.select(position_key().alias("position_key"), "legal_entity_id", "sec_id", "seq",
                       "quantity", "ccy", "fx", "price", "pnl", "is_deleted",
                       F.col("event_time").alias("modification_time"))


def purge_deleted(table: DataFrame) -> DataFrame:
    """Drop keys whose last change is a tombstone (after taking the last row)."""
    return table.filter(~F.col("is_deleted"))


def position_count(table: DataFrame) -> DataFrame:
    """Size of the position table: all keys, tombstoned keys and live keys."""
    return table.agg(F.count("*").alias("positions"), F.count_if("is_deleted").alias("deleted"),
                     F.count_if(~F.col("is_deleted")).alias("live"))


def lookup_key(table: DataFrame, entity: int, security: int) -> DataFrame:
    """The stored row of one key; the filter reaches the scan of a stored table."""
    return table.filter((F.col("legal_entity_id") == F.lit(entity)) & (F.col("sec_id") == F.lit(security)))
