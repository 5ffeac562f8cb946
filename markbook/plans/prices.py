"""Jobs over price ticks: acceptance, current prices, rates and accounting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.operators import prices
from markbook.plans.pipeline import Pipeline
from markbook.plans.sql import EVENT_CTES, with_ctes
from markbook.sources.sinks import tables_root, write_table
from markbook.sources.tables import read_events


def drop_stale_ticks(spark: SparkSession, path: str) -> DataFrame:
    """Passed ticks strictly newer than every earlier passed tick of the security."""
    return Pipeline.load(spark, path).accepted_ticks


def latest_price(spark: SparkSession, path: str) -> DataFrame:
    """The price valuation uses now, per security."""
    return Pipeline.load(spark, path).latest_prices


def upsert_prices(spark: SparkSession, path: str) -> DataFrame:
    """Write the price table: the last accepted tick per security."""
    return write_table(Pipeline.load(spark, path).price_table, tables_root(spark), "prices")


def price_table_divergence(spark: SparkSession, path: str) -> DataFrame:
    """Securities where last-arrival-wins and newest-time prices disagree."""
    return prices.price_table_divergence(Pipeline.load(spark, path).passed_ticks)


def tick_rate(spark: SparkSession, path: str, seconds: int = 1) -> DataFrame:
    """Offered ticks per second of event time."""
    return prices.tick_rate(read_events(spark, path, "price_ticks"), seconds)


def cap_tick_rate(spark: SparkSession, path: str, limit: int = 60) -> DataFrame:
    """Ticks passed while the previous second held at most ``limit`` ticks."""
    return prices.cap_tick_rate(read_events(spark, path, "price_ticks"), limit)


def _marked(spark: SparkSession, path: str) -> DataFrame:
    p = Pipeline.load(spark, path)
    stale = p.staled_ticks.select("seq", "stale")
    return p.marked_ticks.join(stale, "seq", "left")


def tick_disposition(spark: SparkSession, path: str) -> DataFrame:
    """Per security: offered, shed, stale and accepted ticks."""
    return prices.tick_disposition(_marked(spark, path))


def shed_by_hour(spark: SparkSession, path: str) -> DataFrame:
    """Per event-time hour: offered and shed ticks."""
    return prices.shed_by_hour(Pipeline.load(spark, path).marked_ticks)


DROP_STALE_TICKS_SQL = with_ctes(EVENT_CTES, select="SELECT * FROM accepted")
LATEST_PRICE_SQL = with_ctes(EVENT_CTES, select="SELECT * FROM latest")
UPSERT_PRICES_SQL = with_ctes(EVENT_CTES, select="""
SELECT sec_id, seq, ric, price, ccy, event_time AS modification_time FROM accepted
QUALIFY row_number() OVER (PARTITION BY sec_id ORDER BY seq DESC) = 1""")
PRICE_TABLE_DIVERGENCE_SQL = with_ctes(EVENT_CTES, """
arrival AS (SELECT * FROM passed QUALIFY row_number() OVER (PARTITION BY sec_id ORDER BY seq DESC) = 1)""",
                                       select="""
SELECT a.sec_id, a.seq AS arrival_seq, a.price AS arrival_price, a.event_time AS arrival_time,
       n.seq AS newest_seq, n.price AS newest_price, n.event_time AS newest_time
FROM arrival a JOIN latest n ON a.sec_id = n.sec_id WHERE a.seq <> n.seq""")
TICK_RATE_SQL = with_ctes(EVENT_CTES, select="""
SELECT time_bucket(INTERVAL 1 SECOND, event_time) AS window_start, COUNT(*) AS ticks,
       COUNT(*) / 1.0 AS per_second
FROM ticks GROUP BY 1""")
CAP_TICK_RATE_SQL = with_ctes(EVENT_CTES, """
rate AS (SELECT time_bucket(INTERVAL 1 SECOND, event_time) AS w, COUNT(*) AS n FROM ticks GROUP BY 1)""",
                              select="""
SELECT t.* FROM ticks t LEFT JOIN rate r ON r.w = time_bucket(INTERVAL 1 SECOND, t.event_time) - INTERVAL 1 SECOND
WHERE COALESCE(r.n, 0) <= 60""")
TICK_DISPOSITION_SQL = with_ctes(EVENT_CTES, select="""
SELECT m.sec_id, COUNT(*) AS offered, COUNT(*) FILTER (WHERE m.shed) AS shed,
       COUNT(*) FILTER (WHERE s.stale) AS stale,
       COUNT(*) FILTER (WHERE NOT m.shed AND NOT s.stale) AS accepted,
       MAX(m.event_time) FILTER (WHERE NOT m.shed AND NOT s.stale) AS last_accepted_time
FROM marked m LEFT JOIN staled s ON s.seq = m.seq GROUP BY m.sec_id""")
SHED_BY_HOUR_SQL = with_ctes(EVENT_CTES, select="""
SELECT time_bucket(INTERVAL 1 HOUR, event_time) AS hour_start, COUNT(*) AS offered,
       COUNT(*) FILTER (WHERE shed) AS shed, COUNT(*) FILTER (WHERE shed) / COUNT(*) AS shed_share
FROM marked GROUP BY 1""")
