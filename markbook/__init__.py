"""markbook: position valuation and portfolio exposure on Spark.

Positions are valued against the newest price that passed a load gate,
entity-wide deletes tombstone older positions, and portfolio totals
(market value plus gross, long and short exposure) follow every change.
Everything is expressed as DataFrame plans so that it runs unchanged from a
laptop to a large cluster; see the README for the module map.
"""

__all__ = ["session"]
