"""Reference SQL over the landed tables, used as an independent check.

The statements run in DuckDB (and mostly in Spark SQL) over views named after
the landed tables. They state each result directly with window functions and
plain joins, which is fine for test-sized data; the Spark jobs compute the
same results with skew-safe, distributed plans. Each job module composes its
statement from these common table expressions.
"""

# The five event tables with one row per seq, decoded load messages, the gate
# state after each message, and the tick dispositions.
EVENT_CTES = """
ticks AS (SELECT * FROM price_ticks QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
pos AS (SELECT * FROM position_events QUALIFY row_number() OVER (PARTITION BY seq ORDER BY seq) = 1),
dels AS (SELECT * FROM delete_events),
opens AS (SELECT * FROM portfolio_openings),
msgs AS (
  SELECT seq, event_time,
         json_extract_string(value, '$.taskName') AS task_name,
         COALESCE(CAST(json_extract_string(value, '$.backPressured') AS BOOLEAN), false) AS back_pressured,
         COALESCE(CAST(json_extract_string(value, '$.backPressurePercentage') AS DOUBLE), 0.0) AS pct
  FROM load_messages),
hot AS (
  SELECT seq, event_time,
         CAST(COALESCE(starts_with(task_name, 'Price logic') AND pct > 60, false) AS INTEGER) AS h, task_name
  FROM msgs WHERE task_name IS NOT NULL),
gate_state AS (SELECT seq, event_time, SUM(d) OVER (ORDER BY seq) > 0 AS closed FROM (
  SELECT seq, event_time, h - COALESCE(LAG(h) OVER (PARTITION BY task_name ORDER BY seq), 0) AS d FROM hot)),
marked AS (
  SELECT t.*, COALESCE(g.closed, false) AS shed
  FROM ticks t ASOF LEFT JOIN gate_state g ON t.seq > g.seq),
passed AS (SELECT seq, event_time, sec_id, ric, price, ccy FROM marked WHERE NOT shed),
staled AS (
  SELECT *, COALESCE(event_time <= MAX(event_time) OVER (PARTITION BY sec_id ORDER BY seq
         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), false) AS stale
  FROM passed),
accepted AS (SELECT seq, event_time, sec_id, ric, price, ccy FROM staled WHERE NOT stale),
latest AS (
  SELECT sec_id, seq, event_time, ric, price, ccy FROM passed
  QUALIFY row_number() OVER (PARTITION BY sec_id ORDER BY event_time DESC, seq ASC) = 1)
"""

# The position book on top of EVENT_CTES.
BOOK_CTES = """
flagged AS (
  SELECT p.seq, p.event_time, p.legal_entity_id, p.sec_id, p.quantity, p.ccy, p.fx, d.event_time AS cutoff,
         COALESCE(p.event_time < d.event_time, false) AS rejected
  FROM pos p ASOF LEFT JOIN dels d ON p.legal_entity_id = d.legal_entity_id AND p.seq > d.seq),
versions AS (
  SELECT seq, legal_entity_id, sec_id, event_time, quantity, ccy, fx,
         LEAD(seq) OVER (PARTITION BY legal_entity_id, sec_id ORDER BY seq) AS next_seq,
         CAST(row_number() OVER (PARTITION BY legal_entity_id, sec_id ORDER BY seq) AS INTEGER) AS version_no
  FROM flagged WHERE NOT rejected),
cascade AS (
  SELECT v.seq AS version_seq, v.legal_entity_id, v.sec_id,
         MIN(d.seq) AS deleted_seq, arg_min(d.event_time, d.seq) AS delete_time
  FROM versions v JOIN dels d
    ON d.legal_entity_id = v.legal_entity_id AND d.seq > v.seq
   AND (v.next_seq IS NULL OR d.seq < v.next_seq) AND d.event_time > v.event_time
  GROUP BY v.seq, v.legal_entity_id, v.sec_id),
tombstones AS (
  SELECT c.deleted_seq AS seq, c.legal_entity_id, c.sec_id, c.delete_time AS event_time,
         v.quantity, v.ccy, v.fx, CAST(NULL AS DOUBLE) AS price, 0.0 AS pnl, true AS is_deleted
  FROM cascade c JOIN versions v ON v.seq = c.version_seq),
live AS (
  SELECT legal_entity_id, sec_id, seq, event_time, quantity, ccy, fx FROM versions
  WHERE next_seq IS NULL AND seq NOT IN (SELECT version_seq FROM cascade))
"""

# Valuation and totals on top of BOOK_CTES.
VALUATION_CTES = """
priced AS (
  SELECT v.seq, v.legal_entity_id, v.sec_id, v.event_time, v.quantity, v.ccy, v.fx, a.price,
         (COALESCE(a.price, 0.0) * v.fx) * v.quantity + 0.0 AS pnl
  FROM versions v ASOF LEFT JOIN accepted a ON v.sec_id = a.sec_id AND v.seq > a.seq),
lifetimes AS (
  SELECT v.*, COALESCE(c.deleted_seq, v.next_seq, 9223372036854775807) AS valid_to
  FROM versions v LEFT JOIN cascade c ON c.version_seq = v.seq),
reprices AS (
  SELECT a.seq, l.seq AS version_seq, l.legal_entity_id, l.sec_id, a.event_time, l.quantity, l.ccy, l.fx,
         a.price, (a.price * l.fx) * l.quantity + 0.0 AS pnl
  FROM accepted a JOIN lifetimes l ON a.sec_id = l.sec_id AND l.seq < a.seq AND a.seq < l.valid_to),
changes AS (
  SELECT seq, legal_entity_id, sec_id, event_time, quantity, ccy, fx, price, pnl, false AS is_deleted FROM priced
  UNION ALL
  SELECT seq, legal_entity_id, sec_id, event_time, quantity, ccy, fx, price, pnl, false FROM reprices
  UNION ALL
  SELECT seq, legal_entity_id, sec_id, event_time, quantity, ccy, fx, price, pnl, is_deleted FROM tombstones),
vals AS (
  SELECT l.legal_entity_id, l.sec_id, l.quantity, l.fx, p.price, l.ccy,
         (COALESCE(p.price, 0.0) * l.fx) * l.quantity + 0.0 AS pnl,
         abs(l.quantity) + 0.0 AS gmv,
         CASE WHEN l.quantity > 0 THEN l.quantity ELSE 0.0 END AS lmv,
         CASE WHEN l.quantity > 0 THEN 0.0 ELSE l.quantity + 0.0 END AS smv
  FROM live l LEFT JOIN latest p ON p.sec_id = l.sec_id),
entities AS (
  SELECT legal_entity_id FROM opens UNION SELECT legal_entity_id FROM flagged WHERE NOT rejected),
totals AS (
  SELECT e.legal_entity_id, COALESCE(SUM(v.pnl), 0.0) AS pnl, COALESCE(SUM(v.gmv), 0.0) AS gmv,
         COALESCE(SUM(v.lmv), 0.0) AS lmv, COALESCE(SUM(v.smv), 0.0) AS smv
  FROM entities e LEFT JOIN vals v ON v.legal_entity_id = e.legal_entity_id
  GROUP BY e.legal_entity_id),
contrib AS (
  SELECT seq, legal_entity_id, sec_id, event_time,
         CAST(CASE WHEN is_deleted THEN 0.0 ELSE pnl END AS DECIMAL(38, 9)) AS pnl,
         CAST(CASE WHEN is_deleted THEN 0.0 ELSE abs(quantity) END AS DECIMAL(38, 9)) AS gmv,
         CAST(CASE WHEN is_deleted OR quantity <= 0 THEN 0.0 ELSE quantity END AS DECIMAL(38, 9)) AS lmv,
         CAST(CASE WHEN is_deleted OR quantity > 0 THEN 0.0 ELSE quantity END AS DECIMAL(38, 9)) AS smv
  FROM changes),
deltas AS (
  SELECT legal_entity_id, seq, event_time,
         pnl - COALESCE(LAG(pnl) OVER k, 0) AS pnl, gmv - COALESCE(LAG(gmv) OVER k, 0) AS gmv,
         lmv - COALESCE(LAG(lmv) OVER k, 0) AS lmv, smv - COALESCE(LAG(smv) OVER k, 0) AS smv
  FROM contrib WINDOW k AS (PARTITION BY legal_entity_id, sec_id ORDER BY seq)),
per_seq AS (
  SELECT legal_entity_id, seq, MIN(event_time) AS event_time, SUM(pnl) AS pnl, SUM(gmv) AS gmv,
         SUM(lmv) AS lmv, SUM(smv) AS smv
  FROM deltas GROUP BY legal_entity_id, seq),
running AS (
  SELECT legal_entity_id, seq, event_time,
         CAST(SUM(pnl) OVER e AS DOUBLE) AS pnl, CAST(SUM(gmv) OVER e AS DOUBLE) AS gmv,
         CAST(SUM(lmv) OVER e AS DOUBLE) AS lmv, CAST(SUM(smv) OVER e AS DOUBLE) AS smv
  FROM per_seq WINDOW e AS (PARTITION BY legal_entity_id ORDER BY seq))
"""


def with_ctes(*parts: str, select: str) -> str:
    """Join CTE blocks and a final SELECT into one statement."""
    return "WITH " + ",\n".join(p.strip().rstrip(",") for p in parts) + "\n" + select.strip()
