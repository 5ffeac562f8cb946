"""Exact duplicate documents, found with counting quotient filters.

Every input partition turns its texts' 64-bit fingerprints into counting
quotient filters: a fingerprint's high bits (the quotient) are kept as
positions, its low bits (the remainder) as sorted values with a counter.
Quotient and remainder give the fingerprint back, so filters of different
partitions merge without loss by merging their sorted remainders. Fingerprints
with a count of one belong to unique texts. Texts whose fingerprint counts
more than once are compared byte for byte.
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

from markbook.llm.storage import documents, stored

REMAINDER_BITS = 40
SLICE_ROWS = 2_000_000


@dataclass
class CountingQuotientFilter:
    """Fingerprints with counters: quotients as run lengths, remainders sorted within each run."""

    quotients: np.ndarray    # uint32, the occupied quotients in order
    runs: np.ndarray         # uint32, how many remainders each occupied quotient has
    remainders: np.ndarray   # uint64 below 2**REMAINDER_BITS
    counts: np.ndarray       # int64, one for each remainder

    @classmethod
    def build(cls, fingerprints: np.ndarray, counts: np.ndarray | None = None) -> CountingQuotientFilter:
        """A filter of fingerprints; equal ones add their counts (one each by default)."""
        order = np.argsort(fingerprints, kind="stable")
        ordered = fingerprints[order]
        weight = np.ones(len(order), dtype=np.int64) if counts is None else counts[order]
        first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(ordered) else order
        sums = np.add.reduceat(weight, first) if len(first) else weight
        quotients, runs = np.unique(ordered[first] >> np.uint64(REMAINDER_BITS), return_counts=True)
        return cls(quotients.astype(np.uint32), runs.astype(np.uint32),
                   ordered[first] & np.uint64(2**REMAINDER_BITS - 1), sums)

    def fingerprints(self) -> np.ndarray:
        high = np.repeat(self.quotients.astype(np.uint64), self.runs)
        return (high << np.uint64(REMAINDER_BITS)) | self.remainders

    def merge(self, other: CountingQuotientFilter) -> CountingQuotientFilter:
        """The filter of both inputs' fingerprints; sorted remainders meet and their counts add up."""
        return self.build(np.concatenate([self.fingerprints(), other.fingerprints()]),
                          np.concatenate([self.counts, other.counts]))

    def to_row(self) -> tuple[bytes, bytes, bytes, bytes]:
        return (self.quotients.tobytes(), self.runs.tobytes(),
                self.remainders.tobytes(), self.counts.astype(np.int64).tobytes())

    @classmethod
    def from_row(cls, quotients: bytes, runs: bytes, remainders: bytes, counts: bytes) -> CountingQuotientFilter:
        return cls(np.frombuffer(quotients, np.uint32), np.frombuffer(runs, np.uint32),
                   np.frombuffer(remainders, np.uint64), np.frombuffer(counts, np.int64))


FILTER_SCHEMA = "slice long, quotients binary, runs binary, remainders binary, counts binary"


def _partition_filters(slice_bits: int):
    """Build one filter for each slice of the quotient range from a partition's fingerprints."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches if b.num_rows]
        if not seen:
            return
        whole = CountingQuotientFilter.build(np.concatenate(seen))
        marks, counts = whole.fingerprints(), whole.counts
        part = (marks >> np.uint64(64 - slice_bits)).astype(np.int64) if slice_bits else np.zeros(len(marks), np.int64)
        edges = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]])
        for lo, hi in zip(edges[:-1], edges[1:]):
            row = CountingQuotientFilter.build(marks[lo:hi], counts[lo:hi]).to_row()
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part[lo])], pa.int64()), *[pa.array([x], pa.binary()) for x in row]],
                names=["slice", "quotients", "runs", "remainders", "counts"])
    return build


def _merge_slice(rows: pd.DataFrame) -> pd.DataFrame:
    """Merge the partitions' filters of one slice and return the fingerprints that count more than once."""
    filters = [CountingQuotientFilter.from_row(*r) for r in
               zip(rows["quotients"], rows["runs"], rows["remainders"], rows["counts"])]
    while len(filters) > 1:
        pairs = [a.merge(b) for a, b in zip(filters[::2], filters[1::2])]
        filters = pairs + filters[len(pairs) * 2:]
    merged = filters[0]
    return pd.DataFrame({"fingerprint": merged.fingerprints()[merged.counts > 1].view(np.int64)})


def repeated_fingerprints(fingerprints: DataFrame, rows: int) -> DataFrame:
    """The values of a one-column table of 64-bit fingerprints that occur more than once.

    ``rows`` (the table's length) sets how finely the quotient range is cut, so
    that the filters merged in one task hold about ``SLICE_ROWS`` fingerprints.
    """
    slice_bits = max(6, math.ceil(math.log2(max(1, rows / SLICE_ROWS))))
    return (fingerprints.mapInArrow(_partition_filters(slice_bits), FILTER_SCHEMA)
            .groupBy("slice").applyInPandas(_merge_slice, "fingerprint long"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical byte for byte.

    Returns one row per input row: doc_id, keep_id (the largest doc_id of the
    group), group_size, kept, text_sha256. A null text counts as the empty
    text. Rows repeated with one doc_id are all returned and all counted. Rows
    without a doc_id take part but are kept only in groups without any id.
    Other columns are ignored; an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long"), text.alias("text"))
    marked = docs.withColumn("fingerprint", F.xxhash64("text"))
    repeated = stored(repeated_fingerprints(marked.select("fingerprint"), docs.count()), "repeated-fingerprints")
    groups = stored(
        marked.join(repeated, "fingerprint", "left_semi")
        .groupBy("fingerprint", "text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("fingerprint", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"), "equal-texts")
    rows = marked.select("doc_id", "fingerprint", F.sha2("text", 256).alias("text_sha256"))
    found = rows.join(groups, ["fingerprint", "text_sha256"], "left")
    keep = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return found.select(
        "doc_id", keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        keep.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def exact_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_duplicates(documents(spark, path))
