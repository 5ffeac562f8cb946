"""Jobs over risk: historical losses, wrong conversion rates and price spikes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from markbook.operators import risk
from markbook.plans.pipeline import Pipeline
from markbook.plans.sql import BOOK_CTES, EVENT_CTES, VALUATION_CTES, with_ctes
from markbook.sources.sinks import stored_rows
from markbook.sources.tables import read_table


def historical_value_at_risk(spark: SparkSession, path: str) -> DataFrame:
    """How much each entity could lose in a day, by today's positions and every past day's price moves."""
    closes = stored_rows(risk.daily_closes(read_table(spark, path, "price_ticks")), "daily-closes")
    return risk.historical_value_at_risk(Pipeline.load(spark, path).live, closes)


def correct_fx_conversion(spark: SparkSession, path: str) -> DataFrame:
    """Each entity's market value with and without old or mismatched conversion rates."""
    rates = risk.conversion_rates(read_table(spark, path, "position_events"))
    p = Pipeline.load(spark, path)
    return risk.correct_fx_conversion(p.live, p.latest_prices, rates)


def price_spike_damage(spark: SparkSession, path: str) -> DataFrame:
    """Prices that jumped away and straight back, as a feed error does, and how far each misvalued the book."""
    p = Pipeline.load(spark, path)
    spikes = stored_rows(risk.price_spikes(p.accepted_ticks, p.buckets), "price-spikes")
    return risk.price_spike_damage(spikes, p.lifetimes, p.buckets)


HISTORICAL_VALUE_AT_RISK_SQL = with_ctes(EVENT_CTES, BOOK_CTES, """
days AS (SELECT DISTINCT CAST(event_time AS DATE) AS day FROM ticks),
closes AS (
  SELECT d.day, t.sec_id, arg_max(t.price, (t.event_time, -t.seq)) AS price
  FROM days d JOIN ticks t ON CAST(t.event_time AS DATE) <= d.day GROUP BY ALL),
losses AS (
  SELECT l.legal_entity_id, d.day,
         SUM(COALESCE(((before.price - after.price) * l.fx) * l.quantity, 0.0)) + 0.0 AS loss
  FROM live l CROSS JOIN (SELECT day, LAG(day) OVER (ORDER BY day) AS eve FROM days) d
  LEFT JOIN closes before ON before.sec_id = l.sec_id AND before.day = d.eve
  LEFT JOIN closes after ON after.sec_id = l.sec_id AND after.day = d.day
  WHERE d.eve IS NOT NULL GROUP BY l.legal_entity_id, d.day),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY legal_entity_id ORDER BY loss) AS place,
         COUNT(*) OVER (PARTITION BY legal_entity_id) AS days FROM losses)""", select="""
SELECT legal_entity_id, days, MIN(loss) FILTER (WHERE place >= (9 * days + 9) // 10) AS value_at_risk,
       AVG(loss) FILTER (WHERE place >= (9 * days + 9) // 10) AS expected_shortfall, MAX(loss) AS worst_loss,
       arg_min(day, (-loss, day)) AS worst_day
FROM ranked GROUP BY legal_entity_id, days""")
CORRECT_FX_CONVERSION_SQL = with_ctes(EVENT_CTES, BOOK_CTES, """
rates AS (
  SELECT upper(trim(ccy)) AS code, arg_max(fx, (event_time, -seq)) AS rate FROM pos WHERE ccy IS NOT NULL GROUP BY code),
held AS (
  SELECT l.*, t.price, r.rate, COALESCE(r.rate, l.fx) AS correct,
         COALESCE(upper(trim(l.ccy)) <> upper(trim(t.ccy)), false) AS mismatch
  FROM live l JOIN latest t USING (sec_id) LEFT JOIN rates r ON r.code = upper(trim(t.ccy)))""", select="""
SELECT legal_entity_id, COUNT(*) AS positions, COUNT(*) FILTER (WHERE rate IS NULL) AS unrated,
       SUM((price * fx) * quantity) AS booked_value, SUM((price * correct) * quantity) AS corrected_value,
       COALESCE(SUM((price * (fx - correct)) * quantity) FILTER (WHERE mismatch), 0.0) AS mismatch_error,
       COALESCE(SUM((price * (fx - correct)) * quantity) FILTER (WHERE NOT mismatch), 0.0) AS stale_error
FROM held GROUP BY legal_entity_id""")
PRICE_SPIKE_DAMAGE_SQL = with_ctes(EVENT_CTES, BOOK_CTES, VALUATION_CTES, """
around AS (
  SELECT *, LAG(price) OVER s AS previous_price, LEAD(price) OVER s AS next_price, LEAD(seq) OVER s AS next_seq
  FROM accepted WINDOW s AS (PARTITION BY sec_id ORDER BY seq)),
spikes AS (
  SELECT * FROM around WHERE previous_price IS NOT NULL AND next_seq IS NOT NULL
     AND (price > 2 * greatest(previous_price, next_price) OR price < least(previous_price, next_price) / 2)),
wrong AS (
  SELECT s.seq AS spike, c.legal_entity_id, ((s.price - previous_price) * c.fx) * c.quantity AS error
  FROM spikes s JOIN changes c ON c.sec_id = s.sec_id AND c.seq >= s.seq AND c.seq < s.next_seq AND NOT c.is_deleted)""", select="""
SELECT seq, sec_id, event_time, price, previous_price, next_price, next_seq, COUNT(spike) AS valuations,
       COUNT(DISTINCT legal_entity_id) AS entities, COALESCE(SUM(error), 0.0) AS net_error,
       COALESCE(SUM(abs(error)), 0.0) AS gross_error
FROM spikes LEFT JOIN wrong ON spike = seq GROUP BY ALL""")
