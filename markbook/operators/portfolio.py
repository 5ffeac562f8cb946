"""Portfolio operators: totals per legal entity, now and after every change.

* :func:`portfolio_totals` sums the live book per entity (a plain aggregate;
  partial aggregation handles a hot entity) and adds opened entities with
  zero measures through an outer join.
* :func:`portfolio_running_totals` is aggregation with retraction: what a
  position adds after a change minus what it added before is a delta, and the
  totals are a running sum of deltas per entity, a skew-safe ordered scan.
  Every contribution is rounded to billionths and held in whole numbers: the
  sums telescope exactly, so an entity whose positions were all removed returns
  to exactly zero and the result does not depend on the order in which partial
  sums are combined. The scan, which sees every single change, keeps two longs
  for each measure, which add up many times faster than decimals; the sums over
  few groups are ``DECIMAL(36, 9)``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.expressions import exposure_columns
from markbook.functions.ordered import Buckets, scan

MEASURES = ("pnl", "gmv", "lmv", "smv")
EXACT = "decimal(36,9)"
BILLION = 1e9


def open_portfolios(openings: DataFrame) -> DataFrame:
    """One empty portfolio per opened entity, created at its first opening."""
    return (openings.groupBy("legal_entity_id")
            .agg(F.min_by("event_time", "seq").alias("created_on_time"), F.count("*").alias("openings"))
            .select("legal_entity_id", *[F.lit(0.0).alias(m) for m in MEASURES],
                    "created_on_time", "openings"))


def portfolio_totals(values: DataFrame, entities: DataFrame) -> DataFrame:
    """Sum of the live position values per entity, zero for entities holding nothing.

    ``entities`` lists every entity that must appear (opened or trading).
    """
    sums = values.groupBy("legal_entity_id").agg(*[F.sum(m).alias(m) for m in MEASURES])
    ids = entities.select("legal_entity_id").distinct()
    return (ids.join(sums, "legal_entity_id", "full")
            .select("legal_entity_id", *[(F.coalesce(F.col(m), F.lit(0.0)) + F.lit(0.0)).alias(m)
                                         for m in MEASURES]))


def _contribution(pnl: str, quantity: str) -> dict[str, Column]:
    """What a position of this value and quantity adds to each measure, in exact decimals."""
    return {m: c.cast(EXACT) for m, c in {"pnl": F.col(pnl), **exposure_columns(quantity)}.items()}


def with_prior_values(changes: DataFrame, buckets: Buckets) -> DataFrame:
    """A plain changelog with the value and quantity of each position before the change, found in the changelog."""
    held = [F.when(~F.col("is_deleted"), F.col(c)).otherwise(F.lit(0.0)) for c in ("pnl", "quantity")]
    return scan(changes, ["legal_entity_id", "sec_id"], "seq",
                [("prior_pnl", held[0], "last"), ("prior_quantity", held[1], "last")], buckets)


def contribution_deltas(changes: DataFrame) -> dict[str, Column]:
    """By how much each change moves its entity's measures, in exact decimals; a tombstone leaves nothing."""
    now, before = _contribution("pnl", "quantity"), _contribution("prior_pnl", "prior_quantity")
    zero = F.lit(0).cast(EXACT)
    return {m: (F.when(changes["is_deleted"], zero).otherwise(now[m])
                - F.when(changes["prior_quantity"].isNull(), zero).otherwise(before[m])) for m in MEASURES}


def _parts(value: Column) -> tuple[Column, Column]:
    """A value's whole units and the billionths left over, as two longs. A value beyond the range of a long fails the job."""
    whole = value.cast("long")
    return whole, F.rint((value - whole) * F.lit(BILLION)).cast("long")


def _part_deltas() -> dict[str, Column]:
    """By how much a change moves its entity's value, long and short exposure, each in two parts.

    Gross exposure needs no sum of its own: it is the long less the short one.
    """
    def measures(pnl: str, quantity: str) -> dict[str, Column]:
        exposure = exposure_columns(quantity)
        return {"pnl": F.col(pnl), "lmv": exposure["lmv"], "smv": exposure["smv"]}

    zero = F.lit(0).cast("long")
    now, before = measures("pnl", "quantity"), measures("prior_pnl", "prior_quantity")
    return {f"{m}_{part}": F.when(F.col("is_deleted"), zero).otherwise(a) - F.when(F.col("prior_quantity").isNull(), zero).otherwise(b)
            for m in now for part, a, b in zip(("whole", "rest"), _parts(now[m]), _parts(before[m]))}


def portfolio_running_totals(changes: DataFrame, buckets: Buckets) -> DataFrame:
    """One row per entity and changelog ``seq`` with the totals after it.

    ``changes`` has ``prior_pnl`` and ``prior_quantity``. Only a delete changes
    several positions of an entity at once, so only tombstones are summed by ``seq``.
    """
    parts = _part_deltas()
    deltas = changes.select("legal_entity_id", "seq", "event_time", "is_deleted", *[d.alias(n) for n, d in parts.items()])
    deleted = deltas.filter("is_deleted").groupBy("legal_entity_id", "seq").agg(
        F.first("event_time").alias("event_time"), *[F.sum(n).alias(n) for n in parts])
    per_seq = deltas.filter("NOT is_deleted").drop("is_deleted").unionByName(deleted)
    running = scan(per_seq, ["legal_entity_id"], "seq", [(f"_run_{n}", n, "sum") for n in parts], buckets, inclusive=True)

    def total(part: str) -> dict[str, Column]:
        sums = {m: F.col(f"_run_{m}_{part}") for m in ("pnl", "lmv", "smv")}
        return sums | {"gmv": sums["lmv"] - sums["smv"]}

    whole, rest = total("whole"), total("rest")
    return running.select("legal_entity_id", "seq", "event_time", *[
        (whole[m].cast("double") + rest[m] / F.lit(BILLION)).alias(m) for m in MEASURES])


def last_running_totals(running: DataFrame) -> DataFrame:
    """Each entity's last running-totals row."""
    last = F.max_by(F.struct("seq", "event_time", *MEASURES), "seq")
    return (running.groupBy("legal_entity_id").agg(last.alias("r"))
            .select("legal_entity_id", "r.seq", "r.event_time", *[f"r.{m}" for m in MEASURES]))


def _flow(changes: DataFrame, sign) -> DataFrame:
    """Signed sums over a changelog whose rows stand for ``times`` changes each."""
    expo = {m: c * F.col("times") for m, c in exposure_columns("quantity").items()}
    values = {"pnl": F.col("pnl"), **expo}
    return changes.groupBy("legal_entity_id").agg(
        *[F.sum(sign * values[m]).alias(m) for m in MEASURES], F.sum("times").alias("changes"))


def portfolio_signed_flow(changes: DataFrame) -> DataFrame:
    """Adds live rows and subtracts tombstones' own values; never replaces versions."""
    sign = F.when(F.col("is_deleted"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return _flow(changes, sign)


def portfolio_live_flow(changes: DataFrame) -> DataFrame:
    """Sum of every live changelog row after evicting tombstones."""
    return _flow(changes.filter(~F.col("is_deleted")), F.lit(1.0))


def upsert_portfolios(totals: DataFrame, versions: DataFrame, positions: DataFrame, openings: DataFrame) -> DataFrame:
    """The portfolio table: current totals per entity, opened entities included.

    An entity is created by its first opening or accepted position version and
    was last modified by its last opening or the last change in ``positions``,
    the position table.
    """
    last = positions.select("legal_entity_id", "seq", F.col("modification_time").alias("event_time"))
    events = last.unionByName(versions.select(*last.columns)).unionByName(openings.select(*last.columns))
    times = events.groupBy("legal_entity_id").agg(
        F.min_by("event_time", "seq").alias("created_on_time"), F.max_by("event_time", "seq").alias("modification_time"))
    return totals.join(times, "legal_entity_id").select(
        "legal_entity_id", *MEASURES, "created_on_time", "modification_time",
        F.lit(None).cast("timestamp_ntz").alias("cob_load_time"))


def upsert_if_newer(running: DataFrame) -> DataFrame:
    """Keep the update with the latest modification time; ties keep the earliest."""
    pick = F.max_by(F.struct("seq", "event_time", *MEASURES),
                    F.struct(F.col("event_time"), -F.col("seq")))
    return (running.groupBy("legal_entity_id").agg(pick.alias("u"))
            .select("legal_entity_id", "u.seq", F.col("u.event_time").alias("modification_time"),
                    *[f"u.{m}" for m in MEASURES]))


def explain_value_changes(changes: DataFrame) -> DataFrame:
    """Each entity's change in market value per day of event time, split by cause.

    ``changes`` is the explained changelog. Every change moves the value of one
    position from ``prior_pnl`` to ``pnl``; the three effects of an entity over all
    days therefore add up to its market value now.
    """
    moved = contribution_deltas(changes)["pnl"]

    def effect(cause: str) -> Column:
        total = F.coalesce(F.sum(F.when(changes["cause"] == cause, moved)), F.lit(0))
        return (total.cast("double") + F.lit(0.0)).alias(f"{cause}_effect")

    return changes.groupBy("legal_entity_id", F.to_date("event_time").alias("value_date")).agg(
        effect("price"), effect("position"), effect("delete"), F.sum("times").alias("changes"))


def exposure_by_currency_over_time(changes: DataFrame, buckets: Buckets) -> DataFrame:
    """Each entity's closing book by position currency, on every day it changed.

    A change takes a position out of its old currency and puts it into its new
    one, so a position booked again in another currency moves between groups. Each
    of the two sides belongs to the entity's next close by ``seq``. The sides
    are summed per close and currency first; only those sums, a few for each
    day and currency, are then added up from close to close.
    """
    codes = changes.withColumn("code", F.upper(F.trim("ccy"))).withColumn("prior_code", F.upper(F.trim("prior_ccy")))
    held, was_held = ~F.col("is_deleted"), F.col("prior_quantity").isNotNull()
    stays = held & was_held & F.col("code").eqNullSafe(F.col("prior_code"))    # all price moves, the bulk of the changes
    measures = ("positions", *MEASURES)

    def side(rows: DataFrame, code: str, positions: int, moved: dict[str, Column]) -> DataFrame:
        return rows.select("legal_entity_id", "seq", F.col(code).alias("ccy_code"), F.lit(positions).cast("long").alias("positions"),
                           *[c.cast(EXACT).alias(m) for m, c in moved.items()])

    left = {m: -c for m, c in _contribution("prior_pnl", "prior_quantity").items()}
    within = codes.filter(stays)
    moved = (side(within, "code", 0, contribution_deltas(within))
             .unionByName(side(codes.filter(held & ~stays), "code", 1, _contribution("pnl", "quantity")))
             .unionByName(side(codes.filter(was_held & ~stays), "prior_code", -1, left)))
    closes = changes.groupBy("legal_entity_id", F.to_date("event_time").alias("cob_date")).agg(F.max("seq").alias("close"))
    marks = closes.select("legal_entity_id", F.col("close").alias("seq"), F.col("close").alias("mark"))
    dated = scan(moved.withColumn("is_mark", F.lit(False)).unionByName(
        marks.withColumn("is_mark", F.lit(True)), allowMissingColumns=True), ["legal_entity_id"], ["seq", "is_mark"],
        [("close", "mark", "last")], buckets, reverse=True)
    sums = dated.filter("NOT is_mark").groupBy("legal_entity_id", "close", "ccy_code").agg(
        *[F.sum(m).cast("long" if m == "positions" else EXACT).alias(m) for m in measures])
    groups = sums.select("legal_entity_id", "ccy_code").distinct()
    every = closes.join(groups, "legal_entity_id").withColumnRenamed("ccy_code", "code")
    same = ((every["legal_entity_id"] == sums["legal_entity_id"]) & (every["close"] == sums["close"])
            & every["code"].eqNullSafe(sums["ccy_code"]))
    upto = Window.partitionBy("legal_entity_id", "ccy_code").orderBy("close").rowsBetween(Window.unboundedPreceding, 0)
    books = every.join(sums, same, "left").select(
        every["legal_entity_id"], "cob_date", every["close"], F.col("code").alias("ccy_code"), *measures)
    running = books.select("legal_entity_id", "cob_date", "ccy_code", *[F.sum(m).over(upto).alias(m) for m in measures])
    return running.filter("positions > 0").select(
        "legal_entity_id", "cob_date", "ccy_code", "positions",
        *[(F.col(m).cast("double") + F.lit(0.0)).alias(m) for m in MEASURES])


def merge_if_newer(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """The stored portfolios after a batch of updates, both as :func:`upsert_if_newer` returns them.

    An update replaces its entity's row only if it was modified strictly later.
    """
    rows = stored.withColumn("_kept", F.lit(1)).unionByName(updates.withColumn("_kept", F.lit(0)))
    values = [c for c in stored.columns if c != "legal_entity_id"]
    newest = F.max_by(F.struct(*values), F.struct("modification_time", "_kept"))
    return rows.groupBy("legal_entity_id").agg(newest.alias("r")).select("legal_entity_id", *[f"r.{c}" for c in values])


def closing_moments(changes: DataFrame) -> DataFrame:
    """The last change of each entity on every day of event time (legal_entity_id, seq)."""
    return changes.groupBy("legal_entity_id", F.to_date("event_time").alias("cob_date")).agg(F.max("seq").alias("seq")).drop("cob_date")


def newest_moments(changes: DataFrame) -> DataFrame:
    """The change of each entity with the latest event time, the earliest arrival among equal ones (legal_entity_id, seq)."""
    newest = F.max(F.struct(F.col("event_time"), (-F.col("seq")).alias("back")))
    return changes.groupBy("legal_entity_id").agg(newest.alias("m")).select("legal_entity_id", (-F.col("m.back")).alias("seq"))


def daily_close_totals(running: DataFrame) -> DataFrame:
    """Each entity's last totals on each calendar day of event time."""
    last = F.max_by(F.struct("seq", *MEASURES), "seq")
    return (running.groupBy("legal_entity_id", F.to_date("event_time").alias("cob_date"))
            .agg(last.alias("r"))
            .select("legal_entity_id", "cob_date", "r.seq", *[f"r.{m}" for m in MEASURES]))


def _close(a, b):
    diff = F.abs(a - b)
    return (diff <= F.lit(1e-9) * F.greatest(F.abs(a), F.abs(b))) | (diff <= F.lit(1e-6))


def totals_reconciliation(book: DataFrame, running: DataFrame) -> DataFrame:
    """Book totals against the last running totals, entity by entity."""
    last = last_running_totals(running).select(
        "legal_entity_id", *[F.col(m).alias(f"running_{m}") for m in MEASURES])
    joined = (book.select("legal_entity_id", *[F.col(m).alias(f"book_{m}") for m in MEASURES])
              .join(last, "legal_entity_id", "left"))
    for m in MEASURES:
        joined = joined.withColumn(f"running_{m}", F.coalesce(F.col(f"running_{m}"), F.lit(0.0)))
    matches = None
    for m in MEASURES:
        ok = _close(F.col(f"book_{m}"), F.col(f"running_{m}"))
        matches = ok if matches is None else matches & ok
    return joined.withColumn("matches", matches)


def security_exposure(values: DataFrame, prices: DataFrame) -> DataFrame:
    """Holdings of each security across entities, with its current price."""
    held = values.groupBy("sec_id").agg(
        F.count("*").alias("holders"), F.sum("quantity").alias("net_quantity"),
        F.sum("gmv").alias("gross_quantity"), F.sum("lmv").alias("long_quantity"),
        F.sum("smv").alias("short_quantity"), F.sum("pnl").alias("market_value"))
    return held.join(prices.select("sec_id", "price"), "sec_id", "left")


def profit_against_cost(live: DataFrame, prices: DataFrame, costs: DataFrame) -> DataFrame:
    """Market value of each entity's live positions against what these versions of them cost.

    Positions without a price or a cost are counted in ``unvalued`` and left out of the sums.
    """
    cost = costs.select(F.col("position_seq").alias("seq"), "cost_price")
    held = live.join(cost, "seq", "left").join(prices.select("sec_id", "price"), "sec_id", "left")
    valued = F.col("price").isNotNull() & F.col("cost_price").isNotNull()

    def total(price: Column) -> Column:
        return F.coalesce(F.sum(F.when(valued, price * F.col("fx") * F.col("quantity"))), F.lit(0.0)) + F.lit(0.0)

    return held.groupBy("legal_entity_id").agg(
        F.count("*").alias("positions"), F.count_if(~valued).alias("unvalued"),
        total(F.col("price")).alias("market_value"), total(F.col("cost_price")).alias("cost"),
        total(F.col("price") - F.col("cost_price")).alias("profit"))


def entity_currency_exposure(values: DataFrame) -> DataFrame:
    """Live value and exposure per entity and normalised position currency."""
    code = F.upper(F.trim(F.col("ccy")))
    return (values.groupBy("legal_entity_id", code.alias("ccy_code"))
            .agg(F.count("*").alias("positions"), *[F.sum(m).alias(m) for m in MEASURES]))
