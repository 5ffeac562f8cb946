"""Skew-safe ordered scans: running aggregates along the arrival order.

Most of the engine's semantics are "what had arrived before this row": the
gate state a tick meets, the delete cutoff a position meets, the newest price
seen by a security. In batch these are window functions ordered by ``seq``.
A plain ``Window.partitionBy(key)`` puts every row of a key into one task, and
one security or entity may hold a third of all rows, so each scan here runs in
two levels:

1. rows are split by ``(key, seq bucket)``; each split computes its local
   running aggregate with an ordinary window;
2. each split is summarised to one row; a window over the summaries (one row
   per key and bucket, far fewer than the rows) gives the carry-in from all
   earlier buckets of the key, which is joined back and combined.

The bucket width is derived from the data (:func:`plan_buckets`) so that a
bucket holds a bounded number of rows. When the whole input fits in one
bucket the plain window is used, which is exact and already bounded.

Supported aggregates are associative: ``sum``, ``max``, ``min`` and ``last``
(the last non-null value). ``reverse=True`` scans from the end, which turns
``last`` into "first non-null value after this row".
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ROWS_PER_BUCKET_CONF = "markbook.scan.rowsPerBucket"
DEFAULT_ROWS_PER_BUCKET = 4_000_000


@dataclass(frozen=True)
class Buckets:
    """Split of the ``seq`` axis into ranges of equal width."""

    width: int | None  # None: everything in one bucket
    lo: int = 0  # smallest seq seen when the buckets were planned

    @property
    def single(self) -> bool:
        return self.width is None

    def of(self, col: Column | str) -> Column:
        c = F.col(col) if isinstance(col, str) else col
        if self.width is None:
            return F.lit(0).cast("long")
        return F.floor((c - F.lit(self.lo)) / F.lit(self.width)).cast("long")


def plan_buckets(frames: Iterable[DataFrame], seq: str = "seq",
                 rows_per_bucket: int | None = None) -> Buckets:
    """Choose a bucket width so that a bucket holds about ``rows_per_bucket`` rows.

    Runs one small aggregate (count, min and max of ``seq``) over the inputs;
    the result is three numbers, whatever the input size.
    """
    frames = list(frames)
    if not frames:
        return Buckets(None)
    spark = frames[0].sparkSession
    if rows_per_bucket is None:
        rows_per_bucket = int(spark.conf.get(ROWS_PER_BUCKET_CONF, str(DEFAULT_ROWS_PER_BUCKET)))
    seqs = frames[0].select(F.col(seq).alias("s"))
    for f in frames[1:]:
        seqs = seqs.unionByName(f.select(F.col(seq).alias("s")))
    row = seqs.agg(F.count("s").alias("n"), F.min("s").alias("lo"), F.max("s").alias("hi")).first()
    n, lo, hi = row["n"], row["lo"], row["hi"]
    if not n or n <= rows_per_bucket or lo is None:
        return Buckets(None)
    count = math.ceil(n / rows_per_bucket)
    return Buckets(max(1, math.ceil((hi - lo + 1) / count)), lo)


_LOCAL = {
    "sum": lambda c: F.sum(c),
    "max": lambda c: F.max(c),
    "min": lambda c: F.min(c),
    "last": lambda c: F.last(c, ignorenulls=True),
}


def _bucket_total(op: str, value: Column, order: Column, reverse: bool) -> Column:
    if op in ("sum", "max", "min"):
        return _LOCAL[op](value)
    keyed = F.when(value.isNotNull(), order)
    return F.min_by(value, keyed) if reverse else F.max_by(value, keyed)


def _combine(op: str, carry: Column, local: Column, dtype=None) -> Column:
    if op == "sum":
        if isinstance(dtype, DecimalType):
            # Keep the full scale: two 37-digit operands add without rounding.
            wide = DecimalType(37, dtype.scale)
            return F.coalesce(carry, F.lit(0)).cast(wide) + F.coalesce(local, F.lit(0)).cast(wide)
        return F.coalesce(carry, F.lit(0)) + F.coalesce(local, F.lit(0))
    if op == "max":
        return F.greatest(carry, local)
    if op == "min":
        return F.least(carry, local)
    return F.coalesce(local, carry)


def scan(df: DataFrame, keys: Sequence[str], order: Sequence[str] | str,
         specs: Sequence[tuple[str, Column | str, str]], buckets: Buckets,
         inclusive: bool = False, reverse: bool = False) -> DataFrame:
    """Add running aggregates along ``order`` within each ``keys`` group.

    ``specs`` holds ``(output column, value, op)``. With ``inclusive=False``
    a row sees only the rows strictly before it (after it when ``reverse``).
    The first order column must be ``seq``-like: it decides the bucket.
    """
    order = [order] if isinstance(order, str) else list(order)
    keys = list(keys)
    values = [(out, F.col(v) if isinstance(v, str) else v, op) for out, v, op in specs]
    sort = [F.col(o).desc() for o in order] if reverse else [F.col(o) for o in order]
    frame = (Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    if buckets.single:
        w = Window.partitionBy(*keys).orderBy(*sort).rowsBetween(*frame)
        out = df
        for name, v, op in values:
            agg = _LOCAL[op](v).over(w)
            out = out.withColumn(name, F.coalesce(agg, F.lit(0)) if op == "sum" else agg)
        return out

    b = "_scan_bucket"
    staged = df.withColumn(b, buckets.of(order[0]))
    for i, (name, v, op) in enumerate(values):
        staged = staged.withColumn(f"_scan_v{i}", v)
    w = Window.partitionBy(*keys, b).orderBy(*sort).rowsBetween(*frame)
    local = staged
    for i, (name, v, op) in enumerate(values):
        local = local.withColumn(f"_scan_l{i}", _LOCAL[op](F.col(f"_scan_v{i}")).over(w))

    summary = staged.groupBy(*keys, b).agg(*[
        _bucket_total(op, F.col(f"_scan_v{i}"), F.col(order[0]), reverse).alias(f"_scan_t{i}")
        for i, (_, _, op) in enumerate(values)])
    sw = (Window.partitionBy(*keys)
          .orderBy(F.col(b).desc() if reverse else F.col(b))
          .rowsBetween(Window.unboundedPreceding, -1))
    carry = summary.select(*keys, b, *[
        _LOCAL[op](F.col(f"_scan_t{i}")).over(sw).alias(f"_scan_c{i}")
        for i, (_, _, op) in enumerate(values)])

    joined = local.join(carry, on=[*keys, b], how="left")
    for i, (name, v, op) in enumerate(values):
        dtype = staged.schema[f"_scan_v{i}"].dataType
        joined = joined.withColumn(name, _combine(op, F.col(f"_scan_c{i}"), F.col(f"_scan_l{i}"), dtype))
    names = [name for name, _, _ in values]
    return joined.select(*[c for c in df.columns if c not in names], *names)


def number_rows(df: DataFrame, keys: Sequence[str], order: str, out: str,
                buckets: Buckets) -> DataFrame:
    """1-based position of each row within its key along ``order``."""
    return scan(df.withColumn("_one", F.lit(1).cast("long")), keys, order,
                [(out, "_one", "sum")], buckets, inclusive=True).drop("_one")
