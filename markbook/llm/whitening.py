"""Whitening of embedding vectors with an incrementally updated eigendecomposition.

Every partition keeps the eigenvalues and eigenvectors of its vectors' scatter
matrix and their mean. New rows change both by centred rank-one updates: the new
eigenvalues are the roots of the secular equation, and directions which an update
doesn't touch are deflated, that is left as they are. A slice of rows is first
turned into as many rows as a vector has entries, with the same scatter, so the
number of updates doesn't grow with the rows of a slice. The partitions' spectra
are combined in the same way, each eigenvector of one being a row for the other.

A last pass over all rows projects them on the combined eigenvectors and solves
the small eigenproblem of the projections (Rayleigh-Ritz). This removes the
rounding errors of the updates. Only tables of a vector's width squared reach
the driver, however many rows there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import stored

COMPONENTS = 8
SCALE, SHIFT = 1024, 100_000         # entries become whole numbers: floor(SCALE * entry) + SHIFT
SLICE_ROWS = 4096
SPECTRA_PER_TASK = 16
ROUNDING = float(np.finfo(float).eps)
BISECTIONS = 60
SPECTRUM_SCHEMA = "part long, count long, sums binary, values binary, vectors binary"


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The roots of ``1 + sum(weights / (poles - x)) = 0``, one after each pole, by bisection.

    Returns each root's pole of reference (the nearer one) and its distance from
    it, so that differences between roots and poles keep their leading digits.
    """
    gaps = np.append(np.diff(poles), weights.sum())
    middle = 1 + (weights / (poles - (poles + gaps / 2)[:, None])).sum(axis=1)
    from_left = middle > 0
    from_left[-1] = True
    base = np.where(from_left, np.arange(len(poles)), np.arange(len(poles)) + 1)
    low = np.where(from_left, 0.0, -gaps / 2)
    high = np.where(from_left, gaps / 2, 0.0)
    high[-1] = gaps[-1]
    apart = poles - poles[base][:, None]
    for _ in range(BISECTIONS):
        at = (low + high) / 2
        with np.errstate(divide="ignore"):
            beyond = 1 + (weights / (apart - at[:, None])).sum(axis=1) > 0
        low, high = np.where(beyond, low, at), np.where(beyond, at, high)
    return base, (low + high) / 2


@dataclass
class Spectrum:
    """How vectors spread: their number, exact sums, and the eigendecomposition of their scatter matrix."""

    count: int
    sums: np.ndarray       # int64
    values: np.ndarray     # rising
    vectors: np.ndarray    # one column for each value

    @classmethod
    def empty(cls, width: int) -> Spectrum:
        return cls(0, np.zeros(width, dtype=np.int64), np.zeros(width), np.eye(width))

    def add_direction(self, row: np.ndarray) -> None:
        """Add ``row row'`` to the scatter matrix."""
        weight = self.vectors.T @ row
        level = 8 * ROUNDING * max(self.values[-1], float(weight @ weight))
        if not level:
            return
        for i in np.flatnonzero(np.diff(self.values) <= level):    # equal values: turn the row's part into one of them
            size = math.hypot(weight[i], weight[i + 1])
            if size:
                c, s = weight[i + 1] / size, weight[i] / size
                a, b = self.vectors[:, i].copy(), self.vectors[:, i + 1].copy()
                self.vectors[:, i], self.vectors[:, i + 1] = c * a - s * b, s * a + c * b
                weight[i], weight[i + 1] = 0.0, size
        moved = np.flatnonzero(np.abs(weight) * np.linalg.norm(weight) > level)
        if not len(moved):
            return
        poles, part = self.values[moved], weight[moved]
        base, distance = secular_roots(poles, part**2)
        # Root i less pole j. The weights for which the computed roots are exact give orthogonal vectors.
        less = distance[:, None] + (poles[base][:, None] - poles)
        apart = poles[:, None] - poles
        np.fill_diagonal(apart, 1.0)
        exact = np.copysign(np.sqrt(np.abs(np.prod(less / apart, axis=0))), part)
        with np.errstate(divide="ignore", invalid="ignore"):
            turn = exact / less
        still = ~np.isfinite(turn).all(axis=1)    # a root that rounding puts on its pole keeps its vector
        turn[still] = np.eye(len(moved))[still]
        turn /= np.linalg.norm(turn, axis=1)[:, None]
        self.vectors[:, moved] = self.vectors[:, moved] @ turn.T
        self.values[moved] = poles[base] + distance
        order = np.argsort(self.values, kind="stable")
        self.values, self.vectors = self.values[order], self.vectors[:, order]

    def _add_group(self, count: int, sums: np.ndarray, rows: np.ndarray) -> None:
        """Add vectors given by their number, sums, and rows with the same scatter around their own mean."""
        for row in rows:
            self.add_direction(row)
        if self.count and count:
            between = sums / count - self.sums / self.count
            self.add_direction(between * math.sqrt(self.count * count / (self.count + count)))
        self.count, self.sums = self.count + count, self.sums + sums

    def add_rows(self, rows: np.ndarray) -> None:
        """Add whole-number vectors."""
        sums = rows.sum(axis=0)
        centred = (len(rows) * rows - sums) / len(rows)
        self._add_group(len(rows), sums, np.linalg.qr(centred, mode="r"))

    def add_spectrum(self, other: Spectrum) -> None:
        scaled = other.vectors * np.sqrt(np.maximum(other.values, 0))
        self._add_group(other.count, other.sums, scaled.T[other.values > 0])

    def to_row(self, part: int) -> list:
        return [part, self.count, self.sums.tobytes(), self.values.tobytes(), np.ascontiguousarray(self.vectors).tobytes()]

    @classmethod
    def from_row(cls, row: dict) -> Spectrum:
        values = np.frombuffer(row["values"], dtype=float).copy()
        return cls(int(row["count"]), np.frombuffer(row["sums"], dtype=np.int64).copy(), values,
                   np.frombuffer(row["vectors"], dtype=float).reshape(len(values), -1).copy())


def _whole_numbers(batch: pa.RecordBatch, width: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The ids and vectors of a batch in slices, entries as whole numbers."""
    entries = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(-1, width)
    for first in range(0, batch.num_rows, SLICE_ROWS):
        part = entries[first:first + SLICE_ROWS]
        yield batch.column("vec_id").slice(first, SLICE_ROWS), np.floor(SCALE * part).astype(np.int64) + SHIFT


def _partition_spectrum(width: int):
    def spectrum(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, part = Spectrum.empty(width), None
        for batch in (b for b in batches if b.num_rows):
            part = batch.column("part")[0].as_py()
            for _, rows in _whole_numbers(batch, width):
                found.add_rows(rows)
        if part is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in found.to_row(part)],
                                             names=["part", "count", "sums", "values", "vectors"])
    return spectrum


def _combine(rows: pd.DataFrame) -> pd.DataFrame:
    """One spectrum of several, taken in the order of their partitions."""
    parts = [(r["part"], Spectrum.from_row(r)) for r in rows.sort_values("part").to_dict("records")]
    (first, whole), *others = parts
    for _, other in others:
        whole.add_spectrum(other)
    return pd.DataFrame([whole.to_row(first)], columns=["part", "count", "sums", "values", "vectors"])


def combined_spectrum(vectors: DataFrame, width: int) -> Spectrum:
    """The spectrum of all vectors: one for each partition, then combined some at a time."""
    numbered = vectors.withColumn("part", F.spark_partition_id().cast("long"))
    spectra = stored(numbered.mapInArrow(_partition_spectrum(width), SPECTRUM_SCHEMA), "spectra")
    left, size = spectra.count(), SPECTRA_PER_TASK
    while left > 1:
        group = F.floor(F.col("part") / size)
        spectra = spectra.groupBy(group.alias("combined")).applyInPandas(_combine, SPECTRUM_SCHEMA)
        spectra = stored(spectra, "spectra")
        left, size = spectra.count(), size * SPECTRA_PER_TASK
    return Spectrum.from_row(spectra.first().asDict())


@dataclass
class Whitening:
    """A fitted whitening: subtract the mean, project on the components, divide by their deviations."""

    count: int
    sums: np.ndarray           # int64, over all fitted vectors
    components: np.ndarray     # one unit column for each component, by falling variance
    variances: np.ndarray
    total_variance: float

    def centred(self, rows: np.ndarray) -> np.ndarray:
        return (self.count * rows - self.sums) / self.count

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return self.centred(rows) @ self.components / np.sqrt(self.variances)


def _covariance(vectors: DataFrame, width: int, project, size: int, count: int) -> np.ndarray:
    """The covariance matrix of ``project(rows)`` over all rows; ``project`` gives ``size`` centred columns."""
    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            for _, rows in _whole_numbers(batch, width):
                projected = project(rows)
                total += projected.T @ projected
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size * size)), pa.array(total.ravel())], names=["cell", "total"])

    matrix = np.zeros(size * size)
    for row in vectors.mapInArrow(products, "cell long, total double").groupBy("cell").agg(F.sum("total").alias("total")).collect():
        matrix[row["cell"]] = row["total"] / count
    return matrix.reshape(size, size)


def usable_vectors(table: DataFrame, vector: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector can be whitened (vec_id, vector), and the vectors' width.

    Rows with a null vector or with null or non-finite entries are left out. If
    widths differ, the most frequent one counts (the largest of equally frequent
    ones) and other rows are left out. The width is 0 if nothing is left.
    """
    entry = F.col(vector).cast("array<double>")
    finite = F.forall(entry, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < F.lit(math.inf)))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), entry.alias("vector")).filter(
        entry.isNotNull() & (F.size(entry) > 0) & finite)
    widths = rows.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    width = widths["width"] if widths else 0
    return rows.filter(F.size("vector") == width), width


def fit_whitening(vectors: DataFrame, width: int, components: int = COMPONENTS) -> Whitening:
    """Fit on all rows of :func:`usable_vectors`. Components without variance are left out."""
    start = combined_spectrum(vectors, width)
    basis, _ = np.linalg.qr(start.vectors[:, ::-1])
    whole = Whitening(start.count, start.sums, basis, np.ones(width), 0.0)
    small = _covariance(vectors, width, whole.apply, width, start.count)
    values, turn = np.linalg.eigh((small + small.T) / 2)
    total = float(np.trace(small))
    kept = [i for i in range(width - 1, -1, -1) if values[i] > width * ROUNDING * total][:components]
    return Whitening(start.count, start.sums, basis @ turn[:, kept], values[kept], total)


def _whitener(model: Whitening, width: int):
    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(model.variances)
        for batch in batches:
            for ids, rows in _whole_numbers(batch, width):
                apart = model.count * rows - model.sums
                fits = (apart.astype(float)**2).sum(axis=1) < 2.0**63
                deviation = pa.array((apart**2).sum(axis=1), mask=~fits)
                each = np.repeat(np.arange(len(rows)), size)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(rows))),
                     deviation.take(pa.array(each)), pa.array(model.apply(rows).ravel())],
                    names=["vec_id", "component", "deviation", "whitened"])
    return whiten


def whitened_vectors(table: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """One row per usable vector and component.

    Columns: vec_id, component (from 1, by falling variance), n (fitted vectors),
    deviation (sum over entries of ``(n * x - sum(x)) ** 2``, exact; null if it
    exceeds a long), whitened, explained (the component's share of all variance)
    and identity_error (how far the whitened covariance is from the identity).
    :func:`usable_vectors` says which rows are left out. Repeated rows count each
    time. Without usable vectors, or if all are equal, the result is empty.
    """
    vectors, width = usable_vectors(table, vector)
    schema = "vec_id long, component int, deviation long, whitened double"
    model = fit_whitening(vectors, width, components) if width else None
    if model is None or not len(model.variances):
        empty = table.sparkSession.createDataFrame([], schema)
        return empty.select("vec_id", "component", F.lit(0).cast("long").alias("n"), "deviation", "whitened",
                            F.lit(0.0).alias("explained"), F.lit(0.0).alias("identity_error"))
    size = len(model.variances)
    error = float(np.abs(_covariance(vectors, width, model.apply, size, model.count) - np.eye(size)).max())
    shares = F.array(*[F.lit(float(v / model.total_variance)) for v in model.variances])
    return vectors.mapInArrow(_whitener(model, width), schema).select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
        F.element_at(shares, F.col("component")).alias("explained"), F.lit(error).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, path: str) -> DataFrame:
    """Whiten the whole ``embeddings`` table."""
    return whitened_vectors(spark.read.parquet(f"{path}/embeddings.parquet"))
