"""What every possible threshold of the load gate would have done, found in one sweep.

A gate with a higher threshold is closed only while those with lower ones are.
The state of all gates at a time is thus one number, the *level*: how many of the
thresholds 0, 1, 2, ... are closed. A tick that arrives at a level is shed by
exactly that many thresholds, so no tick is looked at once for each of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.expressions import is_overloaded
from markbook.functions.ordered import Buckets, scan

HIGHEST = 100


def gate_flips_by_threshold(decoded: DataFrame, buckets: Buckets, highest: int = HIGHEST) -> DataFrame:
    """Where the gate of each whole threshold up to ``highest`` closes or opens: threshold, seq, closed."""
    over = F.when(is_overloaded(threshold=0.0), F.least(F.ceil("pct"), F.lit(highest + 1))).otherwise(0).cast("int")
    loads = decoded.filter("task_name IS NOT NULL").select("seq", "task_name", over.alias("over"))
    moved = scan(loads, ["task_name"], "seq", [("_before", "over", "last")], buckets)
    before = F.coalesce("_before", F.lit(0))
    crossed = F.sequence(F.least("over", before), F.greatest("over", before) - 1)
    changes = moved.filter(F.col("over") != before).select(
        "seq", F.signum(F.col("over") - before).cast("int").alias("delta"), F.explode(crossed).alias("threshold"))
    hot = scan(changes, ["threshold"], "seq", [("tasks", "delta", "sum")], buckets, inclusive=True)
    closed = F.col("tasks") > 0
    return hot.filter(closed != (F.col("tasks") - F.col("delta") > 0)).select("threshold", "seq", closed.alias("closed"))


def newest_ticks_by_level(ticks: DataFrame, flips: DataFrame, buckets: Buckets) -> DataFrame:
    """For each security and level at which its ticks arrived: how many did (n), and the newest of them.

    All ticks are scanned in one order, so ``buckets`` should split them finely.
    """
    steps = flips.groupBy("seq").agg(F.sum(F.when(F.col("closed"), 1).otherwise(-1)).alias("step"))
    tick = F.struct("event_time", (-F.col("seq")).alias("back"), "price")
    events = ticks.select("seq", "sec_id", tick.alias("tick")).unionByName(steps, allowMissingColumns=True)
    seen = scan(events, [], "seq", [("level", "step", "sum")], buckets).filter("tick IS NOT NULL")
    return seen.groupBy("sec_id", F.col("level").cast("int").alias("level")).agg(
        F.count("*").alias("n"), F.max("tick").alias("newest"))


def sweep_gate_threshold(live: DataFrame, flips: DataFrame, newest: DataFrame, highest: int = HIGHEST) -> DataFrame:
    """For each threshold: closures, ticks shed, live positions not at their newest price, and by how much in all.

    ``newest`` comes from :func:`newest_ticks_by_level`. It has at most one row for
    each security and level, and so have the steps made from it here.
    """
    closures = flips.filter("closed").groupBy("threshold").agg(F.count("*").alias("closures"))
    shed = newest.groupBy("level").agg(F.sum("n").alias("n")).filter("level > 0").select(
        "n", F.explode(F.sequence(F.lit(0), F.col("level") - 1)).alias("threshold")).groupBy("threshold").agg(F.sum("n").alias("shed"))

    # A threshold uses the newest tick of all levels up to it; below a security's lowest level it has none.
    none = newest.select("sec_id").distinct().withColumn("level", F.lit(0))
    levels = newest.select("sec_id", "level", "newest").unionByName(none, allowMissingColumns=True).groupBy("sec_id", "level").agg(
        F.max("newest").alias("newest"))
    by_level = Window.partitionBy("sec_id").orderBy("level")
    steps = levels.select(
        "sec_id", "level", F.max("newest").over(by_level).alias("used"), F.lead("level", 1, highest + 1).over(by_level).alias("until"),
        F.max("newest").over(Window.partitionBy("sec_id")).alias("newest"))
    wrong = steps.filter(~F.col("used.back").eqNullSafe(F.col("newest.back")) & (F.col("level") <= highest))
    held = live.groupBy("sec_id").agg(F.count("*").alias("positions"), F.sum(F.abs(F.col("fx") * F.col("quantity"))).alias("size"))
    gap = F.abs(F.coalesce("used.price", F.lit(0.0)) - F.col("newest.price"))
    errors = wrong.join(held, "sec_id").select(
        "positions", (gap * F.col("size")).alias("error"), F.explode(F.sequence(F.col("level"), F.col("until") - 1)).alias("threshold"))
    errors = errors.groupBy("threshold").agg(F.sum("positions").alias("misvalued"), F.sum("error").alias("gross_error"))

    every = live.sparkSession.range(highest + 1).select(F.col("id").cast("int").alias("threshold"))
    found = every.join(closures, "threshold", "left").join(shed, "threshold", "left").join(errors, "threshold", "left")
    return found.select("threshold", *[F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("closures", "shed", "misvalued")],
                        F.coalesce("gross_error", F.lit(0.0)).alias("gross_error"))
