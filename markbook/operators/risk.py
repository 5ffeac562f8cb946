"""Risk operators: what the live book could lose, and what wrong conversion rates and price spikes cost."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.ordered import Buckets, scan

SPIKE_FACTOR = 2.0
SPIKES_PER_BLOCK = 32


def daily_closes(ticks: DataFrame) -> DataFrame:
    """Each security's price at the end of every day it ticked: the newest tick's, of equal times the first to arrive.

    A plain aggregate, so a hot security collapses before the shuffle; rows delivered twice change nothing.
    """
    price = F.max_by("price", F.struct(F.col("event_time"), -F.col("seq")))
    return ticks.groupBy("sec_id", F.to_date("event_time").alias("day")).agg(price.alias("close"))


def historical_value_at_risk(live: DataFrame, closes: DataFrame, percent: int = 90) -> DataFrame:
    """What each entity's live positions would lose in a day, by the price moves of every past day.

    ``value_at_risk`` is the loss that ``percent`` of the days stay within, and
    ``expected_shortfall`` the mean of the losses from there on. Gains are negative
    losses. A day without a move of any held price is a loss of 0. One row per entity
    with a live position; no row if ``closes`` cover fewer than two days.

    Only the list of days passes through the driver: one date for each calendar day
    with ticks, however many there are of those.
    """
    days = sorted(r["day"] for r in closes.select("day").distinct().collect())[1:]
    by_day = Window.partitionBy("sec_id").orderBy("day")
    drops = closes.withColumn("drop", F.lag("close").over(by_day) - F.col("close")).filter("drop <> 0")
    moved = live.join(drops, "sec_id").select(
        "legal_entity_id", "day", ((F.col("drop") * F.col("fx")) * F.col("quantity")).alias("loss"))
    every_day = F.explode(F.lit(days) if days else F.array().cast("array<date>"))
    unmoved = live.select("legal_entity_id").distinct().select("legal_entity_id", every_day.alias("day"), F.lit(0.0).alias("loss"))
    losses = moved.unionByName(unmoved).groupBy("legal_entity_id", "day").agg(F.sum("loss").alias("loss"))

    rank = -(-percent * len(days) // 100)
    ranked = losses.groupBy("legal_entity_id").agg(    # one entry for each day
        F.sort_array(F.collect_list("loss")).alias("losses"),
        F.max_by("day", F.struct(F.col("loss"), -F.unix_date("day"))).alias("worst_day"))
    beyond = F.slice("losses", rank or 1, len(days) - rank + 1)
    return ranked.select(
        "legal_entity_id", F.size("losses").cast("long").alias("days"), F.get(beyond, F.lit(0)).alias("value_at_risk"),
        (F.aggregate(beyond, F.lit(0.0), lambda total, loss: total + loss) / F.size(beyond)).alias("expected_shortfall"),
        F.element_at("losses", -1).alias("worst_loss"), "worst_day")


def currency(code: Column | str) -> Column:
    """A currency code without surrounding blanks, in upper case."""
    return F.upper(F.trim(code))


def conversion_rates(positions: DataFrame) -> DataFrame:
    """The newest rate that any position event, kept or not, quotes for each currency (ccy, rate)."""
    newest = F.max_by("fx", F.struct(F.col("event_time"), -F.col("seq")))
    return positions.filter("ccy IS NOT NULL").groupBy(currency("ccy").alias("ccy")).agg(newest.alias("rate"))


def correct_fx_conversion(live: DataFrame, prices: DataFrame, rates: DataFrame) -> DataFrame:
    """Each entity's market value as booked, and as it is at the newest rate of the price's currency.

    The gap is ``mismatch_error`` where a position converts at the rate of another
    currency than its price's, and ``stale_error`` where the rate is merely old, or
    the position names no currency. Where the price's currency is null or has no
    rate, the position counts as ``unrated`` and keeps its own. Positions without a
    price are left out.
    """
    # Rates meet one row per security, not one per position, so that no currency gathers the whole book in a task.
    rated = prices.select("sec_id", "price", currency("ccy").alias("price_ccy")).join(
        rates.withColumnRenamed("ccy", "price_ccy"), "price_ccy", "left")
    held = live.join(rated, "sec_id").withColumn("right", F.coalesce("rate", "fx"))
    error = (F.col("price") * (F.col("fx") - F.col("right"))) * F.col("quantity")
    mismatch = F.coalesce(currency("ccy") != F.col("price_ccy"), F.lit(False))

    def total(value: Column) -> Column:
        return F.sum(value) + F.lit(0.0)

    return held.groupBy("legal_entity_id").agg(
        F.count("*").alias("positions"), F.count_if(F.col("rate").isNull()).alias("unrated"),
        total((F.col("price") * F.col("fx")) * F.col("quantity")).alias("booked_value"),
        total((F.col("price") * F.col("right")) * F.col("quantity")).alias("corrected_value"),
        total(F.when(mismatch, error).otherwise(0.0)).alias("mismatch_error"),
        total(F.when(mismatch, 0.0).otherwise(error)).alias("stale_error"))


def price_spikes(accepted_ticks: DataFrame, buckets: Buckets, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Ticks whose price is more than ``factor`` times, or less than that part of, both prices around it.

    ``next_seq`` is the tick that puts the price right. A security's first and last tick are no spikes.
    """
    after = scan(accepted_ticks.withColumn("_tick", F.struct("seq", "price")), ["sec_id"], "seq",
                 [("_next", "_tick", "last")], buckets, reverse=True)
    both = scan(after, ["sec_id"], "seq", [("previous_price", "price", "last")], buckets)
    high, low = F.greatest("previous_price", "_next.price"), F.least("previous_price", "_next.price")
    spike = (F.col("price") > F.lit(factor) * high) | (F.lit(factor) * F.col("price") < low)
    return both.filter(F.col("previous_price").isNotNull() & F.col("_next").isNotNull() & spike).select(
        "seq", "sec_id", "event_time", "price", "previous_price", F.col("_next.price").alias("next_price"),
        F.col("_next.seq").alias("next_seq"))


def price_spike_damage(spikes: DataFrame, lifetimes: DataFrame, buckets: Buckets) -> DataFrame:
    """How far each spike misvalued the book: the positions held at it and those that arrived while it applied.

    A security's spikes follow each other without overlap, so a version meets a run
    of them: from the first that wasn't over when it arrived to the last that began
    before it ended. Spikes are numbered and cut into blocks, and a version meets only
    the blocks of its run, so the compared pairs grow with the valuations counted.
    """
    one = F.lit(1).cast("long")
    version = F.struct("seq", "legal_entity_id", "quantity", "fx")
    events = (spikes.select("sec_id", "seq", F.col("seq").alias("spike"), one.alias("_begun"))
              .unionByName(spikes.select("sec_id", F.col("next_seq").alias("seq"), one.alias("_over")), allowMissingColumns=True)
              .unionByName(lifetimes.select("sec_id", version.alias("version"), F.explode(F.array("seq", "valid_to")).alias("seq")),
                           allowMissingColumns=True))
    seen = scan(events, ["sec_id"], "seq", [("begun", "_begun", "sum"), ("over", "_over", "sum")], buckets)

    def block(number: Column) -> Column:
        return F.floor(number / F.lit(SPIKES_PER_BLOCK)).cast("long")

    numbered = seen.filter("spike IS NOT NULL").select("sec_id", "spike", F.col("begun").alias("number"), block(F.col("begun")).alias("block"))
    runs = seen.filter("version IS NOT NULL").groupBy("sec_id", "version").agg(
        F.min("over").alias("first"), F.max("begun").alias("end")).filter("first < end").select(
        "sec_id", "version.legal_entity_id", "version.fx", "version.quantity", "first", "end",
        F.explode(F.sequence(block(F.col("first")), block(F.col("end") - 1))).alias("block"))
    met = numbered.join(runs, ["sec_id", "block"]).filter("first <= number AND number < end").join(
        spikes.select(F.col("seq").alias("spike"), (F.col("price") - F.col("previous_price")).alias("jump")), "spike")
    error = (F.col("jump") * F.col("fx")) * F.col("quantity")
    damage = met.groupBy("spike", "legal_entity_id").agg(
        F.count("*").alias("n"), F.sum(error).alias("net"), F.sum(F.abs(error)).alias("gross")).groupBy("spike").agg(
        F.sum("n").alias("n"), F.count("*").alias("held"), F.sum("net").alias("net"), F.sum("gross").alias("gross"))
    none, nothing = F.lit(0).cast("long"), F.lit(0.0)
    return spikes.join(damage, spikes["seq"] == damage["spike"], "left").select(
        *[spikes[c] for c in spikes.columns], F.coalesce("n", none).alias("valuations"), F.coalesce("held", none).alias("entities"),
        (F.coalesce("net", nothing) + nothing).alias("net_error"), F.coalesce("gross", nothing).alias("gross_error"))
