"""Column expressions for valuation, exposure, keys and the load test.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Load gate defaults: a task whose name starts with this prefix and reports
# more than this percentage of back-pressure is overloaded.
PRICE_TASK_PREFIX = "Price logic"
OVERLOAD_THRESHOLD = 60.0


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def market_value(price: Column | str, fx: Column | str, quantity: Column | str) -> Column:
    """``(price * fx) * quantity`` with a missing price as 0.

    Adding 0.0 turns a negative zero into 0.0, so an unpriced short is 0.0.
    The multiplication order is kept as written for reproducible rounding.
    """
    return (F.coalesce(_c(price), F.lit(0.0)) * _c(fx)) * _c(quantity) + F.lit(0.0)


def gross(quantity: Column | str) -> Column:
    return F.abs(_c(quantity)) + F.lit(0.0)


def long_part(quantity: Column | str) -> Column:
    q = _c(quantity)
    return F.when(q > 0, q).otherwise(F.lit(0.0))


def short_part(quantity: Column | str) -> Column:
    """Quantity when not positive (keeps its sign), else 0."""
    q = _c(quantity)
    return F.when(q > 0, F.lit(0.0)).otherwise(q + F.lit(0.0))


def exposure_columns(quantity: Column | str = "quantity") -> dict[str, Column]:
    return {"gmv": gross(quantity), "lmv": long_part(quantity), "smv": short_part(quantity)}


def position_key(entity: Column | str = "legal_entity_id", security: Column | str = "sec_id") -> Column:
    """``entity:security`` with both ids in decimal."""
    return F.concat_ws(":", _c(entity).cast("string"), _c(security).cast("string"))


def is_overloaded(task_name: Column | str = "task_name", pct: Column | str = "pct",
                  prefix: str = PRICE_TASK_PREFIX, threshold: float = OVERLOAD_THRESHOLD) -> Column:
    """True for a price-logic task strictly above the threshold; case-sensitive, untrimmed."""
    t = _c(task_name)
    return F.coalesce(t.startswith(prefix) & (_c(pct) > F.lit(threshold)), F.lit(False))
