"""The position book: late positions, versions and entity-wide deletes.

* :func:`flag_late_positions` is an as-of lookup of the entity's last delete
  cutoff, done as one ordered scan over positions and deletes together.
* :func:`position_versions` links each accepted version to the next one of
  its key (a reverse scan) and numbers them.
* :func:`cascade_deletes` finds, for each version, the first delete of its
  entity inside the version's lifetime whose time is strictly later. Most
  versions fall to the very next delete, which one as-of scan finds. The rest
  (a version that survived a late delete) walk forward through the entity's
  deletes over aligned blocks of latest delete times: a fixed number of
  equi-joins, about twice ``log2`` of the largest delete count of an entity,
  and no pairwise comparison of versions with deletes.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from markbook.functions.ordered import Buckets, number_rows, scan

VERSION_COLUMNS = ("seq", "legal_entity_id", "sec_id", "event_time", "quantity", "ccy", "fx")


def flag_late_positions(positions: DataFrame, deletes: DataFrame, buckets: Buckets) -> DataFrame:
    """Every position event with its entity's delete cutoff and the rejection flag."""
    probes = positions.withColumn("_cut", F.lit(None).cast("timestamp_ntz")).withColumn("_pos", F.lit(True))
    carriers = deletes.select("seq", "legal_entity_id", F.col("event_time").alias("_cut"),
                              F.lit(False).alias("_pos"))
    merged = probes.unionByName(carriers, allowMissingColumns=True)
    seen = scan(merged, ["legal_entity_id"], "seq", [("cutoff", "_cut", "last")], buckets)
    rejected = F.col("cutoff").isNotNull() & (F.col("event_time") < F.col("cutoff"))
    return (seen.filter("_pos")
            .withColumn("rejected", rejected)
            .drop("_cut", "_pos"))


def accepted_positions(flagged: DataFrame) -> DataFrame:
    return flagged.filter(~F.col("rejected")).drop("cutoff", "rejected")


def position_versions(accepted: DataFrame, buckets: Buckets) -> DataFrame:
    """Accepted versions with ``next_seq`` (the replacing version) and ``version_no``."""
    keys = ["legal_entity_id", "sec_id"]
    linked = scan(accepted.select(*VERSION_COLUMNS), keys, "seq",
                  [("next_seq", "seq", "last")], buckets, reverse=True)
    numbered = number_rows(linked, keys, "seq", "version_no", buckets)
    return numbered.withColumn("version_no", F.col("version_no").cast("int"))


def _first_delete_after(versions: DataFrame, deletes: DataFrame, buckets: Buckets) -> DataFrame:
    """Each version with the first delete of its entity that arrives after it."""
    probes = versions.withColumn("_v", F.lit(True))
    carriers = deletes.select("seq", "legal_entity_id",
                              F.col("seq").alias("_dseq"), F.col("event_time").alias("_dtime"),
                              F.col("_didx"), F.lit(False).alias("_v"))
    merged = probes.unionByName(carriers, allowMissingColumns=True)
    seen = scan(merged, ["legal_entity_id"], "seq",
                [("first_dseq", "_dseq", "last"), ("first_dtime", "_dtime", "last"),
                 ("first_didx", "_didx", "last")], buckets, reverse=True)
    return seen.filter("_v").drop("_v", "_dseq", "_dtime", "_didx")


def cascade_deletes(versions: DataFrame, deletes: DataFrame, buckets: Buckets) -> DataFrame:
    """One row per tombstoned version with the delete that tombstones it."""
    indexed = number_rows(deletes.select("seq", "legal_entity_id", "event_time"),
                          ["legal_entity_id"], "seq", "_didx", buckets)
    v = versions.select("seq", "legal_entity_id", "sec_id", "event_time", "next_seq")
    probed = _first_delete_after(v, indexed, buckets)
    in_life = (F.col("first_dseq").isNotNull()
               & (F.col("next_seq").isNull() | (F.col("first_dseq") < F.col("next_seq"))))
    probed = probed.filter(in_life)
    direct = (probed.filter(F.col("first_dtime") > F.col("event_time"))
              .select(F.col("seq").alias("version_seq"), "legal_entity_id", "sec_id",
                      F.col("first_dseq").alias("deleted_seq"), F.col("first_dtime").alias("delete_time")))
    survivors = probed.filter(F.col("first_dtime") <= F.col("event_time"))
    lifted = _lift_to_later_delete(survivors, indexed)
    return direct.unionByName(lifted)


def _lift_to_later_delete(survivors: DataFrame, indexed: DataFrame) -> DataFrame:
    """For versions that survived their first delete, find the first later
    delete of the entity with a strictly later time, within the lifetime.

    The entity's deletes, numbered ``0 .. n-1`` by arrival, are covered by
    aligned blocks: block ``b`` of level ``k`` spans ``b * 2^k .. (b+1) * 2^k - 1``
    and carries its latest delete time (one aggregate per level, computed
    independently). From the start position the walk climbs: whenever the
    position starts an odd block of the current level, that block is checked
    and skipped whole if no time in it is later than the version's. At the
    first block that does hold a later time, the walk descends, taking the
    left child whenever it holds one. That is ``2 * log2(n) + 1`` equi-joins
    against a table of about ``2n`` rows per entity, and no pairwise
    comparison of versions with deletes.
    """
    most = indexed.groupBy("legal_entity_id").count().agg(F.max("count")).first()[0] or 0
    out_cols = [F.col("seq").alias("version_seq"), "legal_entity_id", "sec_id", "deleted_seq", "delete_time"]
    if most <= 1:
        return (survivors.limit(0).withColumn("deleted_seq", F.col("first_dseq"))
                .withColumn("delete_time", F.col("first_dtime")).select(*out_cols))
    top = max(1, math.ceil(math.log2(most)))
    zero_based = indexed.withColumn("_i", F.col("_didx") - F.lit(1))
    blocks = None
    for k in range(top + 1):
        level = (zero_based.groupBy("legal_entity_id", F.shiftright("_i", k).alias("_blk"))
                 .agg(F.max("event_time").alias("_mx")).withColumn("_lvl", F.lit(k)))
        blocks = level if blocks is None else blocks.unionByName(level)

    def block_max(df: DataFrame, k: int, blk) -> DataFrame:
        lvl = blocks.filter(F.col("_lvl") == k).select("legal_entity_id", F.col("_blk").alias("_probe"),
                                                       F.col("_mx").alias("_m"))
        return df.withColumn("_probe", blk).join(lvl, ["legal_entity_id", "_probe"], "left")

    x = F.col("event_time")
    keep = [c for c in survivors.columns]
    # first_didx is 1-based, so it is the 0-based index of the delete after it.
    walk = survivors.select(*keep, F.col("first_didx").alias("_pos"), F.lit(None).cast("int").alias("_flvl"),
                            F.lit(None).cast("long").alias("_fblk"))
    for k in range(top + 1):
        walk = block_max(walk, k, F.shiftright(F.col("_pos"), k))
        odd = (F.shiftright(F.col("_pos"), k) % 2 == 1) | F.lit(k == top)
        check = F.col("_flvl").isNull() & odd
        hit = check & F.col("_m").isNotNull() & (F.col("_m") > x)
        walk = walk.select(
            *keep,
            F.when(check & ~hit, F.col("_pos") + F.lit(2 ** k)).otherwise(F.col("_pos")).alias("_pos"),
            F.when(hit, F.lit(k)).otherwise(F.col("_flvl")).alias("_flvl"),
            F.when(hit, F.col("_probe")).otherwise(F.col("_fblk")).alias("_fblk"))
    walk = walk.filter(F.col("_flvl").isNotNull())
    for k in range(top - 1, -1, -1):
        walk = block_max(walk, k, F.col("_fblk") * F.lit(2))
        down = F.col("_flvl") > F.lit(k)
        go_left = F.col("_m").isNotNull() & (F.col("_m") > x)
        walk = walk.select(
            *keep, "_pos",
            F.when(down, F.lit(k)).otherwise(F.col("_flvl")).alias("_flvl"),
            F.when(down, F.when(go_left, F.col("_probe")).otherwise(F.col("_probe") + F.lit(1)))
            .otherwise(F.col("_fblk")).alias("_fblk"))
    target = zero_based.select("legal_entity_id", F.col("_i").alias("_fblk"),
                               F.col("seq").alias("deleted_seq"), F.col("event_time").alias("delete_time"))
    found = walk.join(target, ["legal_entity_id", "_fblk"], "inner")
    ok = (F.col("delete_time") > x) & (F.col("next_seq").isNull() | (F.col("deleted_seq") < F.col("next_seq")))
    return found.filter(ok).select(*out_cols)


def retire_positions(versions: DataFrame, cascade: DataFrame) -> DataFrame:
    """Tombstone rows: the version's lot at the delete's seq and time, valued 0."""
    v = versions.select(F.col("seq").alias("version_seq"), "quantity", "ccy", "fx")
    return (cascade.join(v, "version_seq")
            .select(F.col("deleted_seq").alias("seq"), "legal_entity_id", "sec_id",
                    F.col("delete_time").alias("event_time"), "quantity", "ccy", "fx",
                    F.lit(None).cast("double").alias("price"), F.lit(0.0).alias("pnl"),
                    F.lit(True).alias("is_deleted")))


def live_positions(versions: DataFrame, cascade: DataFrame) -> DataFrame:
    """The last version of each key unless a delete tombstoned it."""
    last = versions.filter(F.col("next_seq").isNull())
    dead = cascade.select(F.col("version_seq").alias("seq"))
    return (last.join(dead, "seq", "left_anti")
            .select("legal_entity_id", "sec_id", "seq", "event_time", "quantity", "ccy", "fx"))


def distinct_lots(positions: DataFrame) -> DataFrame:
    """One row per lot (security, entity, quantity, currency, fx), earliest event first."""
    lot = ["sec_id", "legal_entity_id", "quantity", "ccy", "fx"]
    return (positions.groupBy(*lot)
            .agg(F.min_by(F.struct("seq", "event_time"), "seq").alias("e"),
                 F.count("*").alias("occurrences"))
            .select(*lot, "e.seq", "e.event_time", "occurrences"))


def delete_impact(versions: DataFrame, cascade: DataFrame, deletes: DataFrame,
                  buckets: Buckets) -> DataFrame:
    """Per delete: versions it tombstoned and current versions it spared.

    The number of versions alive at a delete is a running sum per entity of
    +1 at each version's start and -1 at its end (its tombstone, counted just
    after the tombstoning delete, or its replacement).
    """
    ends = versions.join(cascade.select(F.col("version_seq").alias("seq"), "deleted_seq"), "seq", "left")
    starts = ends.select("legal_entity_id", "seq", F.lit(0).alias("_sub"), F.lit(1).alias("_d"))
    stops = (ends.filter(F.col("deleted_seq").isNotNull() | F.col("next_seq").isNotNull())
             .select("legal_entity_id", F.coalesce("deleted_seq", "next_seq").alias("seq"),
                     F.when(F.col("deleted_seq").isNotNull(), F.lit(1)).otherwise(F.lit(0)).alias("_sub"),
                     F.lit(-1).alias("_d")))
    probes = deletes.select("legal_entity_id", "seq", F.lit(0).alias("_sub"), F.lit(0).alias("_d"),
                            F.lit(True).alias("_probe"))
    merged = starts.unionByName(stops).withColumn("_probe", F.lit(False)).unionByName(probes)
    alive = (scan(merged, ["legal_entity_id"], ["seq", "_sub"], [("_alive", "_d", "sum")], buckets,
                  inclusive=True)
             .filter("_probe").select("seq", "_alive"))
    killed = cascade.groupBy(F.col("deleted_seq").alias("seq")).agg(F.count("*").alias("tombstoned"))
    return (deletes.select("seq", "legal_entity_id", "event_time")
            .join(alive, "seq", "left").join(killed, "seq", "left")
            .withColumn("tombstoned", F.coalesce("tombstoned", F.lit(0)).cast("long"))
            .withColumn("spared", (F.coalesce("_alive", F.lit(0)) - F.col("tombstoned")).cast("long"))
            .drop("_alive"))
