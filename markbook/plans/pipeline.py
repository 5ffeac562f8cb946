"""The valuation graph over one event log, built once and shared by the jobs.

::

    load messages -> decode -> gate closures --+
    price ticks ------------------------------> shed -> stale filter -> accepted ticks
    positions + deletes -> late flag -> versions -> cascade -> tombstones, live book
    accepted ticks x versions -> arrivals, reprices; + tombstones = changelog
    changelog -> running totals;  live book x latest price -> totals

Every attribute is a lazy DataFrame; Catalyst sees each job as one plan and
reuses identical exchanges inside it. These stages are stored instead:

* the delete cascade, a small result (one row per tombstoned version) that
  feeds the tombstones, the version lifetimes, the live book and the delete
  report. Storing it keeps those plans shallow; without it, the lifting joins
  appear several times in one plan, and PySpark 4.1 was seen to reuse an
  exchange between copies that are not equivalent, dropping rows;
* the decoded load messages and the gate's closures, which every scan along the
  arrival order and every test of the ticks would otherwise compute again;
* the position versions, the accepted ticks and their common timeline, which
  valuation reads several times.

The changelog is not stored: it is by far the largest stage, and one join
makes it from the stored timeline wherever it is needed.

Stored stages are written as Parquet to a fresh folder under the session's
shared checkpoint folder (``spark.checkpoint.dir``) and read back.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.functions.ordered import Buckets, plan_buckets
from markbook.operators import book, gate, portfolio, prices, upsert, valuation
from markbook.session import scratch_path
from markbook.sources.messages import decode_load_messages
from markbook.sources.tables import EventLog, distinct_events


class Pipeline:
    """Lazily built stages of valuation over an :class:`EventLog`."""

    def __init__(self, log: EventLog, buckets: Buckets | None = None):
        self.log = log
        self._buckets = buckets

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Pipeline":
        return cls(EventLog.load(spark, path))

    @property
    def spark(self) -> SparkSession:
        return self.log.ticks.sparkSession

    @cached_property
    def buckets(self) -> Buckets:
        if self._buckets is not None:
            return self._buckets
        lg = self.log
        return plan_buckets(lg.landed or [lg.ticks, lg.positions, lg.deletes, lg.openings, lg.messages])

    def _store(self, df: DataFrame, name: str) -> DataFrame:
        """Compute ``df`` once, write it under the shared checkpoint folder and
        continue from the written files (a plain ``checkpoint()`` would compute
        an uncached frame twice: once for the job, once for the files)."""
        target = scratch_path(self.spark, name)
        df.write.parquet(target)
        return self.spark.read.schema(df.schema).parquet(target)

    # -- load gate ---------------------------------------------------------
    @cached_property
    def decoded(self) -> DataFrame:
        return self._store(decode_load_messages(self.log.messages), "task-load")

    @cached_property
    def closures(self) -> DataFrame:
        return self._store(gate.gate_closures(self.decoded, self.buckets), "closures")

    @cached_property
    def marked_ticks(self) -> DataFrame:
        """Every offered tick with ``shed``."""
        return gate.mark_shed(self.log.ticks, self.closures, self.buckets)

    @cached_property
    def passed_as_landed(self) -> DataFrame:
        """The ticks that pass the gate, among them those delivered twice. The gate needs no shuffle."""
        landed = self.log.landed[0] if self.log.landed else self.log.ticks
        return gate.shed_ticks(landed, self.closures, self.buckets)

    @cached_property
    def passed_ticks(self) -> DataFrame:
        return distinct_events(self.passed_as_landed) if self.log.landed else self.passed_as_landed

    @cached_property
    def staled_ticks(self) -> DataFrame:
        """Passed ticks with ``stale``."""
        return prices.mark_stale(self.passed_ticks, self.buckets)

    @cached_property
    def accepted_ticks(self) -> DataFrame:
        """From the ticks as landed: the second copy of a tick is no newer than the first, so it is stale."""
        return prices.drop_stale_ticks(self.passed_as_landed, self.buckets)

    @cached_property
    def latest_prices(self) -> DataFrame:
        """From the ticks as landed: a tick delivered twice can't change the newest one."""
        return prices.latest_price(self.passed_as_landed)

    # -- position book -----------------------------------------------------
    @cached_property
    def flagged_positions(self) -> DataFrame:
        return book.flag_late_positions(self.log.positions, self.log.deletes, self.buckets)

    @cached_property
    def accepted_positions(self) -> DataFrame:
        return book.accepted_positions(self.flagged_positions)

    @cached_property
    def versions(self) -> DataFrame:
        """The accepted versions, stored: the cascade, the live book and the tombstones all start from them."""
        return self._store(book.position_versions(self.accepted_positions, self.buckets), "versions")

    @cached_property
    def cascade(self) -> DataFrame:
        return self._store(book.cascade_deletes(self.versions, self.log.deletes, self.buckets), "cascade")

    @cached_property
    def tombstones(self) -> DataFrame:
        return book.retire_positions(self.versions, self.cascade)

    @cached_property
    def live(self) -> DataFrame:
        return book.live_positions(self.versions, self.cascade)

    # -- valuation ---------------------------------------------------------
    @cached_property
    def valuing_ticks(self) -> DataFrame:
        """The accepted ticks, stored."""
        return self._store(self.accepted_ticks, "accepted-ticks")

    @property
    def stored_or_accepted_ticks(self) -> DataFrame:
        """The accepted ticks, read from the stored ones if valuation has run."""
        return self.__dict__.get("valuing_ticks", self.accepted_ticks)

    @cached_property
    def priced_versions(self) -> DataFrame:
        return valuation.price_positions_asof(self.versions, self.valuing_ticks, self.buckets)

    @cached_property
    def lifetimes(self) -> DataFrame:
        return valuation.version_lifetimes(self.versions, self.cascade)

    @cached_property
    def timeline(self) -> DataFrame:
        """Accepted ticks and version ends in one order, stored: each tick meets the versions live at it."""
        lifetimes = valuation.with_replaced(self.lifetimes, self.buckets)
        return self._store(valuation.price_timeline(self.valuing_ticks, lifetimes, self.buckets), "timeline")

    @cached_property
    def reprices(self) -> DataFrame:
        return valuation.repriced(self.timeline, valuation.version_spans(self.timeline)).drop("price_before")

    @cached_property
    def explained_changes(self) -> DataFrame:
        """The position changelog with the position before each change and the change's cause."""
        return valuation.explained_changelog(self.timeline)

    @cached_property
    def changes(self) -> DataFrame:
        """The position changelog (arrivals, reprices, tombstones)."""
        return self.explained_changes.select(*valuation.CHANGELOG_COLUMNS)

    def condensed_changes(self, moments: DataFrame | None = None) -> DataFrame:
        """The explained changelog without its single reprices: sums up to each of the ``moments`` stay what they are."""
        lifetimes = valuation.with_cuts(valuation.with_replaced(self.lifetimes, self.buckets), moments)
        points = valuation.price_timeline(self.valuing_ticks, lifetimes, self.buckets).filter("version IS NOT NULL")
        return valuation.condensed_changelog(self._store(
            points.select("sec_id", "seq", "version", "ticks_before", "price_before", "tick_before"), "version-points"))

    @cached_property
    def changes_by_day(self) -> DataFrame:
        """The explained changelog with a version's reprices of one day and cause in one row."""
        return self.condensed_changes(valuation.ends_of_days(self.valuing_ticks))

    @cached_property
    def changes_by_close(self) -> DataFrame:
        """The explained changelog, condensed between the daily closes of each entity."""
        return self.condensed_changes(portfolio.closing_moments(self.changes_by_day))

    @cached_property
    def summed_changes(self) -> DataFrame:
        """The changelog summed per version, for totals that need no single change."""
        return valuation.summed_changelog(
            valuation.price_timeline(self.accepted_ticks, self.lifetimes, self.buckets, summed=True))

    @cached_property
    def position_values(self) -> DataFrame:
        return valuation.current_position_values(self.live, self.latest_prices)

    @cached_property
    def price_table(self) -> DataFrame:
        return prices.last_accepted(self.stored_or_accepted_ticks)

    @cached_property
    def position_table(self) -> DataFrame:
        """The last change of every position, found without the changelog."""
        return upsert.upsert_positions(self.live, self.tombstones, self.price_table)

    # -- portfolios --------------------------------------------------------
    @cached_property
    def entities(self) -> DataFrame:
        """Entities that must appear in portfolio totals: opened or trading."""
        return (self.log.openings.select("legal_entity_id")
                .unionByName(self.accepted_positions.select("legal_entity_id")))

    @cached_property
    def totals(self) -> DataFrame:
        return portfolio.portfolio_totals(self.position_values, self.entities)

    @cached_property
    def portfolio_table(self) -> DataFrame:
        return portfolio.upsert_portfolios(self.totals, self.accepted_positions, self.position_table, self.log.openings)

    @cached_property
    def running(self) -> DataFrame:
        return self.running_over(self.explained_changes)

    def running_over(self, changes: DataFrame) -> DataFrame:
        """Running totals over a changelog, whole or condensed."""
        return portfolio.portfolio_running_totals(changes, self.buckets)

    @cached_property
    def running_closes(self) -> DataFrame:
        """Running totals that are right at each entity's daily closes."""
        return self.running_over(self.changes_by_close)
