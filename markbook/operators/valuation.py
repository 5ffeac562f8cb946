"""Valuation: price positions as they arrive, revalue holders on each tick,
retire deleted positions, and assemble the position changelog.

* :func:`price_positions_asof` is a left as-of lookup of the last accepted
  tick of the security before the version, one ordered scan per security.
* :func:`price_timeline` puts the accepted ticks of a security and both ends of
  its versions in one order, in one scan. Every tick learns its number and the
  price before it, every version the ticks and the prices at its two ends.
* :func:`reprice_on_tick` pairs each accepted tick with the versions of its
  security that are live at it. Numbered ticks are cut into blocks; a version is
  live for a run of numbers and meets only the blocks of that run: wide ones inside
  the run, narrow ones at its ends. The compared pairs thus grow with the rows
  returned, a long life takes few rows to join, and the ticks of a hot security
  spread over many join keys.
* :func:`explained_changelog` adds to each change what the position was worth
  before it and what caused the change. A position's value before a tick is its
  quantity at the security's previous price, so no change has to look for the
  position's previous one in the changelog, the largest table of all.
* :func:`condensed_changelog` is for results that need a few totals and no single
  reprice. A version's reprices between two chosen points move its value from the
  price at the first to the price at the second, so one row stands for all of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from markbook.functions.expressions import exposure_columns, market_value
from markbook.functions.ordered import Buckets, scan

MAX_SEQ = 9_223_372_036_854_775_807
TICKS_PER_BLOCK = 32
TICKS_PER_WIDE_BLOCK = 1024    # a multiple of the above
WEIGHT = "decimal(36,12)"    # exact sums of fx * quantity
CHANGELOG_COLUMNS = ("seq", "legal_entity_id", "sec_id", "event_time", "quantity", "ccy", "fx",
                     "price", "pnl", "is_deleted")
# The position just before a change (null if it wasn't held), the change's cause, and how many changes the row stands for.
PRIOR_COLUMNS = ("prior_pnl", "prior_quantity", "prior_ccy", "cause", "times")


def price_positions_asof(versions: DataFrame, accepted_ticks: DataFrame, buckets: Buckets) -> DataFrame:
    """Each accepted version valued at the last accepted price before it (or 0)."""
    probes = versions.select("seq", "legal_entity_id", "sec_id", "event_time", "quantity", "ccy", "fx",
                             F.lit(None).cast("double").alias("_px"), F.lit(True).alias("_v"))
    carriers = accepted_ticks.select("seq", "sec_id", F.col("price").alias("_px"), F.lit(False).alias("_v"))
    merged = probes.unionByName(carriers, allowMissingColumns=True)
    seen = scan(merged, ["sec_id"], "seq", [("price", "_px", "last")], buckets)
    return (seen.filter("_v")
            .withColumn("pnl", market_value("price", "fx", "quantity"))
            .drop("_px", "_v"))


def version_lifetimes(versions: DataFrame, cascade: DataFrame) -> DataFrame:
    """Versions with ``valid_to``: the tombstone, the replacement or open-ended."""
    dead = cascade.select(F.col("version_seq").alias("seq"), "deleted_seq", "delete_time")
    return (versions.join(dead, "seq", "left")
            .withColumn("valid_to", F.coalesce("deleted_seq", "next_seq", F.lit(MAX_SEQ).cast("long"))))


def with_cuts(lifetimes: DataFrame, moments: DataFrame | None = None) -> DataFrame:
    """Lifetimes with ``cuts``: where the version's reprices are split, just after each moment that falls into its life.

    ``moments`` has ``seq`` and a key that lifetimes have too, a few rows for each
    key. Without it nothing is split.
    """
    if moments is None:
        return lifetimes.withColumn("cuts", F.array().cast("array<bigint>"))
    key = next(c for c in moments.columns if c != "seq")
    found = lifetimes.join(moments.groupBy(key).agg(F.collect_set(F.col("seq") + 1).alias("cuts")), key, "left")
    lived = F.filter("cuts", lambda cut: (cut > F.col("seq")) & (cut < F.col("valid_to")))
    return found.withColumn("cuts", F.coalesce(lived, F.array().cast("array<bigint>")))


def price_timeline(accepted_ticks: DataFrame, lifetimes: DataFrame, buckets: Buckets, summed: bool = False) -> DataFrame:
    """Ticks and version ends by ``seq``, each with the security's ticks before it and the price by then.

    ``version`` holds the version of an end and is null for a tick. With ``summed``,
    ``price_sum`` is the exact sum of all prices before. Versions :func:`with_cuts` are
    also put in at their cuts, and then ``tick_before`` is the last tick before.
    """
    sums = [("price_sum", F.col("price").cast(WEIGHT), "sum")] if summed else []
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    points = F.array("seq", "valid_to")
    if "cuts" in lifetimes.columns:
        points = F.concat(points, "cuts")
        sums.append(("tick_before", F.when(F.col("_tick") == 1, F.struct("seq", "event_time")), "last"))
    whole = F.struct(F.col("seq").alias("version_seq"), *[c for c in lifetimes.columns if c not in ("seq", "sec_id", "cuts")])
    ends = lifetimes.select("sec_id", whole.alias("version"), F.explode(points).alias("seq"), none.alias("_tick"))
    ticks = accepted_ticks.select("sec_id", "seq", "event_time", "price", one.alias("_tick"))
    merged = ticks.unionByName(ends, allowMissingColumns=True)
    # A cut may share its seq with the next tick; it comes first.
    return scan(merged, ["sec_id"], ["seq", "_tick"], [("ticks_before", "_tick", "sum"), ("price_before", "price", "last"), *sums],
                buckets).drop("_tick")


def version_spans(timeline: DataFrame) -> DataFrame:
    """One row per version with its ticks and prices before its start (``first``, ``start_price``) and its end."""
    ends = timeline.filter("version IS NOT NULL").select("sec_id", "seq", "version", "ticks_before", "price_before")
    spans = ends.groupBy("sec_id", F.col("version.version_seq").alias("version_seq")).agg(
        F.first("version").alias("v"), F.min("ticks_before").alias("first"), F.max("ticks_before").alias("last"),
        F.min_by("price_before", "seq").alias("start_price"), F.max_by("price_before", "seq").alias("end_price"))
    return spans.select("sec_id", "v.*", "first", "last", "start_price", "end_price")


def _blocks(size: int, start: Column, end: Column) -> Column:
    """The blocks of ``size`` ticks that hold the numbers from ``start`` to before ``end``."""
    numbers = F.sequence(F.floor(start / size), F.floor((end - 1) / size))
    found = F.transform(numbers, lambda n: F.struct(F.lit(size).alias("size"), n.alias("number")))
    return F.when(start < end, found).otherwise(F.array().cast("array<struct<size: int, number: bigint>>"))


def met_blocks(spans: DataFrame) -> DataFrame:
    """One row per version and block of ticks in its life: wide blocks that lie in it whole, narrow ones for the rest."""
    wide = F.lit(TICKS_PER_WIDE_BLOCK)
    inner, outer = F.ceil(F.col("first") / wide) * wide, F.floor(F.col("last") / wide) * wide
    whole = inner < outer
    blocks = F.concat(_blocks(TICKS_PER_WIDE_BLOCK, inner, outer),
                      _blocks(TICKS_PER_BLOCK, F.col("first"), F.when(whole, inner).otherwise(F.col("last"))),
                      _blocks(TICKS_PER_BLOCK, F.when(whole, outer).otherwise(F.col("last")), F.col("last")))
    return spans.filter("first < last").select("version_seq", "legal_entity_id", "sec_id", "quantity", "ccy", "fx",
                                               "first", "last", F.explode(blocks).alias("_block"))


def repriced(timeline: DataFrame, spans: DataFrame) -> DataFrame:
    """One row per accepted tick and version live at the tick, with the price before it."""
    number = F.col("ticks_before")
    own = F.concat(*[_blocks(size, number, number + 1) for size in (TICKS_PER_BLOCK, TICKS_PER_WIDE_BLOCK)])
    t = timeline.filter("version IS NULL").select("sec_id", "seq", "event_time", "price", "price_before",
                                                  number.alias("_no"), F.explode(own).alias("_block"))

    def keyed(df: DataFrame) -> DataFrame:
        return df.select("*", F.col("_block.size").alias("_size"), F.col("_block.number").alias("_at")).drop("_block")

    # The ticks stand on the right: a join holds the right side's rows of one key, at most a block of them.
    pairs = keyed(met_blocks(spans)).join(keyed(t), ["sec_id", "_size", "_at"]).filter("first <= _no AND _no < last")
    return pairs.select("seq", "version_seq", "legal_entity_id", "sec_id", "event_time", "quantity", "ccy", "fx",
                        "price", market_value("price", "fx", "quantity").alias("pnl"), "price_before")


def reprice_on_tick(accepted_ticks: DataFrame, lifetimes: DataFrame, buckets: Buckets) -> DataFrame:
    """One row per accepted tick and version of its security live at the tick."""
    timeline = price_timeline(accepted_ticks, lifetimes, buckets)
    return repriced(timeline, version_spans(timeline)).drop("price_before")


def last_reprices(accepted_ticks: DataFrame, lifetimes: DataFrame, buckets: Buckets) -> DataFrame:
    """Only the last row of each version that :func:`reprice_on_tick` returns, found without the others."""
    ends = price_timeline(accepted_ticks, with_cuts(lifetimes), buckets).filter("version IS NOT NULL")
    lives = ends.groupBy("sec_id", F.col("version.version_seq").alias("version_seq")).agg(
        F.max_by(F.struct("version", "tick_before", "price_before"), "seq").alias("end"),
        (F.max("ticks_before") - F.min("ticks_before")).alias("ticks")).filter("ticks > 0")
    return lives.select("end.tick_before.seq", "version_seq", "end.version.legal_entity_id", "sec_id", "end.tick_before.event_time",
                        *[f"end.version.{c}" for c in ("quantity", "ccy", "fx")], F.col("end.price_before").alias("price"),
                        market_value("end.price_before", "end.version.fx", "end.version.quantity").alias("pnl"))


def with_replaced(lifetimes: DataFrame, buckets: Buckets) -> DataFrame:
    """Lifetimes with ``replaced``: the version of the same key that was live until this one arrived."""
    earlier = F.struct("quantity", "fx", "ccy", "valid_to")
    found = scan(lifetimes, ["legal_entity_id", "sec_id"], "seq", [("replaced", earlier, "last")], buckets)
    return found.withColumn("replaced", F.when(F.col("replaced.valid_to") == F.col("seq"), F.col("replaced")))


def explained_changelog(timeline: DataFrame) -> DataFrame:
    """The position changelog with the position before each change, and its cause.

    The cause is ``price``, ``position`` or ``delete``. A tick that gives a
    position its first price doesn't move a price; it counts as ``position``.
    ``timeline`` is built from :func:`with_replaced` lifetimes.
    """
    spans = version_spans(timeline)
    return _explained(spans, repriced(timeline, spans).withColumn("times", F.lit(1).cast("long")))


def condensed_changelog(points: DataFrame) -> DataFrame:
    """The explained changelog with one row for all reprices of a version between two of its cuts.

    ``points`` are the version rows of a timeline whose lifetimes have cuts. A row takes
    the place of its last reprice and stands for ``times`` of them, so sums over
    the rows up to a cut equal those over all changes up to it. The rows grow with
    versions and cuts, not with versions times ticks. ``cause`` needs a cut after a
    security's first tick, since the first price is no price move.
    """
    life = Window.partitionBy("sec_id", "version.version_seq").orderBy("seq")
    runs = points.select("sec_id", "version", "tick_before", F.col("price_before").alias("price"),
                         F.lag("price_before").over(life).alias("price_before"),
                         (F.col("ticks_before") - F.lag("ticks_before").over(life)).alias("times")).filter("times > 0")
    moves = runs.select("tick_before.*", "sec_id", *[f"version.{c}" for c in ("legal_entity_id", "quantity", "ccy", "fx")],
                        "price", market_value("price", "version.fx", "version.quantity").alias("pnl"), "price_before", "times")
    return _explained(version_spans(points), moves)


def _explained(spans: DataFrame, reprices: DataFrame) -> DataFrame:
    """Arrivals, reprices and tombstones, each with the position before it."""
    once = F.lit(1).cast("long").alias("times")
    arrivals = spans.select(
        F.col("version_seq").alias("seq"), "legal_entity_id", "sec_id", "event_time", "quantity", "ccy", "fx",
        F.col("start_price").alias("price"), market_value("start_price", "fx", "quantity").alias("pnl"),
        F.lit(False).alias("is_deleted"),
        F.when(F.col("replaced").isNotNull(), market_value("start_price", "replaced.fx", "replaced.quantity")).alias("prior_pnl"),
        F.col("replaced.quantity").alias("prior_quantity"), F.col("replaced.ccy").alias("prior_ccy"), F.lit("position").alias("cause"), once)
    moves = reprices.select(
        "seq", "legal_entity_id", "sec_id", "event_time", "quantity", "ccy", "fx", "price", "pnl",
        F.lit(False).alias("is_deleted"), market_value("price_before", "fx", "quantity").alias("prior_pnl"),
        F.col("quantity").alias("prior_quantity"), F.col("ccy").alias("prior_ccy"),
        F.when(F.col("price_before").isNull(), F.lit("position")).otherwise(F.lit("price")).alias("cause"), "times")
    tombstones = spans.filter("deleted_seq IS NOT NULL").select(
        F.col("deleted_seq").alias("seq"), "legal_entity_id", "sec_id", F.col("delete_time").alias("event_time"),
        "quantity", "ccy", "fx", F.lit(None).cast("double").alias("price"), F.lit(0.0).alias("pnl"),
        F.lit(True).alias("is_deleted"), market_value("end_price", "fx", "quantity").alias("prior_pnl"),
        F.col("quantity").alias("prior_quantity"), F.col("ccy").alias("prior_ccy"), F.lit("delete").alias("cause"), once)
    return arrivals.unionByName(moves).unionByName(tombstones).select(*CHANGELOG_COLUMNS, *PRIOR_COLUMNS)


def ends_of_days(accepted_ticks: DataFrame) -> DataFrame:
    """Each security's first tick and its last on every day of event time.

    Accepted ticks rise in event time, so the ticks between two of these belong to one day.
    """
    days = accepted_ticks.groupBy("sec_id", F.to_date("event_time")).agg(F.min("seq").alias("first"), F.max("seq").alias("last"))
    return days.groupBy("sec_id").agg(F.array_append(F.collect_list("last"), F.min("first")).alias("seqs")).select(
        "sec_id", F.explode("seqs").alias("seq"))


def summed_changelog(timeline: DataFrame) -> DataFrame:
    """The position changelog with one row for all live changes of a version and one for its tombstone.

    A row stands for ``times`` changes with the summed ``pnl``. A version is repriced at
    every tick of its life, so its reprices add up to its size times the sum of those
    prices, the difference of ``price_sum`` between its ends. The rows grow with the
    versions, not with versions times ticks.
    """
    ends = timeline.filter("version IS NOT NULL")
    lives = ends.groupBy("sec_id", F.col("version.version_seq").alias("version_seq")).agg(
        F.first("version").alias("v"), (F.max("ticks_before") - F.min("ticks_before")).alias("ticks"),
        F.min_by("price_before", "seq").alias("start_price"),
        (F.max_by("price_sum", "seq") - F.min_by("price_sum", "seq")).cast("double").alias("prices"))
    whole = lives.select("sec_id", "v.*", "ticks", "start_price", "prices")
    live = whole.select(
        "legal_entity_id", "sec_id", "quantity", F.lit(False).alias("is_deleted"), (F.col("ticks") + 1).alias("times"),
        (market_value("start_price", "fx", "quantity") + market_value("prices", "fx", "quantity")).alias("pnl"))
    dead = whole.filter("deleted_seq IS NOT NULL").select(
        "legal_entity_id", "sec_id", "quantity", F.lit(True).alias("is_deleted"), F.lit(1).cast("long").alias("times"),
        F.lit(0.0).alias("pnl"))
    return live.unionByName(dead)


def changelog(priced_versions: DataFrame, reprices: DataFrame, tombstones: DataFrame) -> DataFrame:
    """The position changelog: arrivals, reprices and tombstones."""
    arrivals = priced_versions.withColumn("is_deleted", F.lit(False)).select(*CHANGELOG_COLUMNS)
    moves = reprices.withColumn("is_deleted", F.lit(False)).select(*CHANGELOG_COLUMNS)
    return arrivals.unionByName(moves).unionByName(tombstones.select(*CHANGELOG_COLUMNS))


def current_position_values(live: DataFrame, prices: DataFrame) -> DataFrame:
    """Live positions at the current price with their exposure split."""
    px = prices.select("sec_id", "price")
    valued = live.join(px, "sec_id", "left")
    return valued.select("legal_entity_id", "sec_id", "quantity", "fx", "price",
                         market_value("price", "fx", "quantity").alias("pnl"),
                         *[c.alias(n) for n, c in exposure_columns("quantity").items()],
                         "ccy")


def gate_valuation_error(marked: DataFrame, lifetimes: DataFrame, closures: DataFrame, buckets: Buckets) -> DataFrame:
    """How wrong the whole book was at the end of each closure of the gate, because ticks were shed.

    ``marked`` are all offered ticks with ``shed``. A security is off while its
    newest offered tick isn't the newest one that passed. All its positions are
    then wrong by the same price, so the error is that price times the summed
    ``fx * quantity`` of its live positions. Every tick and every start or end of
    a version changes the error of one security; these changes are added up
    along ``seq``, and the sums are read where the closures end. The work grows with
    the events, not with events times closures.
    """
    size = F.col("fx") * F.col("quantity")
    weights = {"net": size, "gross": F.abs(size), "live": F.lit(1.0)}

    def edge(at: str, sign: int) -> DataFrame:
        return lifetimes.select("sec_id", F.col(at).alias("seq"), *[
            (F.lit(sign) * w).cast(WEIGHT).alias(f"w_{n}") for n, w in weights.items()])

    tick = F.struct("event_time", (-F.col("seq")).alias("back"), "price")
    ticks = marked.select("sec_id", "seq", "shed", tick.alias("offered"), F.when(~F.col("shed"), tick).alias("passed"))
    edges = edge("seq", 1).unionByName(edge("valid_to", -1).filter(F.col("seq") < F.lit(MAX_SEQ)))
    events = ticks.unionByName(edges, allowMissingColumns=True).select(
        "sec_id", "seq", F.coalesce("shed", F.lit(False)).alias("shed"), "offered", "passed",
        *[F.coalesce(f"w_{n}", F.lit(0)).cast(WEIGHT).alias(f"w_{n}") for n in weights])
    seen = scan(events, ["sec_id"], "seq", [("newest", "offered", "max"), ("used", "passed", "max"),
                                            *[(f"sum_{n}", f"w_{n}", "sum") for n in weights]], buckets)

    def state(newest: Column, used: Column, sums: dict[str, Column]) -> dict[str, Column]:
        off = newest.isNotNull() & ~F.coalesce(used["back"] == newest["back"], F.lit(False))
        gap = F.coalesce(used["price"], F.lit(0.0)) - newest["price"]
        held = {"positions": sums["live"], "misvalued": F.when(off, sums["live"]),
                "net_error": F.when(off, gap * sums["net"]), "gross_error": F.when(off, F.abs(gap) * sums["gross"])}
        return {n: F.coalesce(c, F.lit(0.0)).cast("decimal(36,9)") for n, c in held.items()}

    # Both states are functions of exact sums, so the state after an event is the one before the next event.
    before = state(F.col("newest"), F.col("used"), {n: F.col(f"sum_{n}").cast(WEIGHT).cast("double") for n in weights})
    after = state(F.greatest("newest", "offered"), F.greatest("used", "passed"),
                  {n: (F.col(f"sum_{n}") + F.col(f"w_{n}")).cast(WEIGHT).cast("double") for n in weights})
    moves = seen.select("seq", F.col("shed").cast("long").alias("shed"), *[(after[n] - before[n]).alias(n) for n in after])
    moves = moves.filter(" OR ".join(f"{n} <> 0" for n in ("shed", *after)))

    end = F.coalesce("opened_seq", F.lit(MAX_SEQ).cast("long"))
    probes = closures.select("closed_seq", "opened_seq", F.explode(F.array(F.col("closed_seq"), end)).alias("seq"))
    sums = scan(moves.unionByName(probes, allowMissingColumns=True), [], "seq",
                [(f"all_{n}", n, "sum") for n in ("shed", *after)], buckets)
    last = F.max_by(F.struct(*[f"all_{n}" for n in after]), "seq")
    found = sums.filter("closed_seq IS NOT NULL").groupBy("closed_seq", "opened_seq").agg(
        (F.max("all_shed") - F.min("all_shed")).cast("long").alias("shed"), last.alias("s"))
    return found.select("closed_seq", "opened_seq", "shed", *[
        F.col(f"s.all_{n}").cast("long" if n in ("positions", "misvalued") else "double").alias(n) for n in after])


def tick_fanout(accepted_ticks: DataFrame, lifetimes: DataFrame, buckets: Buckets) -> DataFrame:
    """Positions revalued by each accepted tick: a running count of the security's live versions."""
    starts = lifetimes.select("sec_id", "seq", F.lit(1).cast("long").alias("_change"))
    ends = lifetimes.select("sec_id", F.col("valid_to").alias("seq"), F.lit(-1).cast("long").alias("_change"))
    ticks = accepted_ticks.select("sec_id", "seq", "event_time", F.lit(0).cast("long").alias("_change"))
    counted = scan(ticks.unionByName(starts.unionByName(ends), allowMissingColumns=True), ["sec_id"], "seq",
                   [("positions", "_change", "sum")], buckets)
    return counted.filter("_change = 0").select("seq", "sec_id", "event_time", "positions",
                                                F.col("positions").alias("entities"))
