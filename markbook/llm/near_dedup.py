"""Near-duplicate documents by MinHash bands, odd sketches and exact set checks.

A document is the set of its word shingles. MinHash samples of each set are
banded into buckets, and folded into a parity bitmap (odd sketch): the number
of differing bits of two sketches estimates how many samples differ, so most
pairs that only look alike in one band are rejected without their sets. A second
bitmap folds in every shingle: it never differs in more bits than the sets do in
shingles, which settles most of the remaining pairs for sure. The rest are
confirmed on the full sets. Documents with equal sets are one class
before any pair is made.

No bucket is ever expanded into all its pairs. In a few rounds, every member of
a bucket meets one member of it, another one each round; linked members form
components. In buckets that then still hold several components, all members
outside the largest one are compared with every member of another component.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import documents, stored
from markbook.llm.words import mix, shingles, slices, words_of

BANDS, ROWS = 32, 5          # a pair at similarity 0.8 shares no band once in 300,000 pairs
SKETCH_BITS = 512
# Sketches of sets at similarity 0.8 differ in about 57 bits; 100 lies over six standard deviations above.
MAX_DIFFERING_BITS = 100
SET_BITS = 1024
ROUNDS = 3

_RANDOM = np.random.default_rng(5)
_MULTIPLIERS = _RANDOM.integers(1, 2**31, BANDS * ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 2**32, BANDS * ROWS, dtype=np.uint32)

SIGNATURE_SCHEMA = ("doc_id long, n_shingles long, set_high long, set_low long, "
                    "bands array<long>, sketch array<long>, parity array<long>")


def distinct_shingles(column: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Each document's sorted distinct shingle hashes, in a row, and their bounds."""
    hashes, bounds = shingles(words_of(column), size)
    sets = [np.unique(hashes[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
    ends = np.concatenate([[0], np.cumsum([len(s) for s in sets], dtype=np.int64)])
    return (np.concatenate(sets) if sets else hashes), ends


def min_hashes(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """MinHash samples of non-empty sets: one row for each sample, one column for each set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.empty((BANDS * ROWS, len(bounds) - 1), dtype=np.uint32)
    for i in range(BANDS * ROWS):
        x = low * _MULTIPLIERS[i] + _OFFSETS[i]
        x ^= x >> np.uint32(15)
        x *= np.uint32(0x2C1B3C6D)
        out[i] = np.minimum.reduceat(x, bounds[:-1])
    return out


def parities(values: np.ndarray, owners: np.ndarray, count: int, bits: int) -> np.ndarray:
    """Fold each owner's values into a bitmap that holds the parity of the values at every bit."""
    cell = (mix(values) >> np.uint64(65 - bits.bit_length())).astype(np.int64) + owners * bits
    parity = (np.bincount(cell.ravel(), minlength=count * bits) & 1).astype(np.uint8)
    return np.packbits(parity.reshape(count, bits), axis=1).view(np.int64)


def odd_sketches(samples: np.ndarray) -> np.ndarray:
    """Each set's MinHash samples, folded into a bitmap."""
    place = np.arange(len(samples), dtype=np.uint64)[:, None] << np.uint64(32)
    return parities(samples.astype(np.uint64) | place, np.arange(samples.shape[1]), samples.shape[1], SKETCH_BITS)


def _lists(values: np.ndarray, rows: np.ndarray, total: int) -> pa.Array:
    """A list column of ``total`` rows with one row of ``values`` at each of ``rows`` and empty lists elsewhere."""
    sizes = np.zeros(total, dtype=np.int32)
    sizes[rows] = values.shape[1]
    return pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)),
                                    pa.array(np.ascontiguousarray(values).ravel()))


def _signatures(size: int):
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, size=500_000)):
            hashes, bounds = distinct_shingles(part.column("text"), size)
            counts = np.diff(bounds)
            full = np.flatnonzero(counts)
            starts = np.append(bounds[:-1][full], bounds[-1])
            keys = np.zeros((2, len(counts)), dtype=np.uint64)
            if len(full):
                samples = min_hashes(hashes, starts)
                bands = np.zeros((BANDS, len(full)), dtype=np.uint64)
                for i, sample in enumerate(samples):
                    bands[i // ROWS] = mix(bands[i // ROWS] * np.uint64(31) + sample + np.uint64(i + 1))
                sketches = odd_sketches(samples)
                whole = parities(hashes, np.repeat(np.arange(len(full)), np.diff(starts)), len(full), SET_BITS)
                keys[0, full] = np.add.reduceat(hashes, starts[:-1])
                keys[1, full] = np.add.reduceat(mix(hashes), starts[:-1])
            else:
                bands, sketches = np.zeros((BANDS, 0), np.uint64), np.zeros((0, SKETCH_BITS // 64), np.int64)
                whole = np.zeros((0, SET_BITS // 64), np.int64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(counts), pa.array(keys[0].view(np.int64)),
                 pa.array(keys[1].view(np.int64)), _lists(bands.T.copy().view(np.int64), full, len(counts)),
                 _lists(sketches, full, len(counts)), _lists(whole, full, len(counts))],
                names=["doc_id", "n_shingles", "set_high", "set_low", "bands", "sketch", "parity"])
    return sign


def _sets(size: int):
    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b)):
            hashes, bounds = distinct_shingles(part.column("text"), size)
            lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(hashes.view(np.int64)))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), lists], names=["node", "members"])
    return collect


def _differing(a: Column, b: Column, bits: int) -> Column:
    """In how many bits two bitmaps differ."""
    return sum((F.bit_count(F.get(a, i).bitwiseXOR(F.get(b, i))) for i in range(bits // 64)), F.lit(0))


def _alike(a: Column, b: Column, percent: int) -> Column:
    """Whether the marks (size, sketch, parity) of two sets leave a link possible."""
    # Sets linked at p percent differ in at most (100 - p) / (100 + p) of their shingles.
    possible = (100 + percent) * _differing(a["parity"], b["parity"], SET_BITS) <= (100 - percent) * (a["size"] + b["size"])
    return possible & (_differing(a["sketch"], b["sketch"], SKETCH_BITS) <= MAX_DIFFERING_BITS)


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of a table of links (a, b): node, component.

    Every node takes the smallest label among its neighbours and itself, then
    the label of that label, until nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("component"))
                    .withColumnRenamed("a", "node"), "labels")
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "component"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near")))
        jump = labels.select(F.col("node").alias("component"), F.col("component").alias("jump"))
        moved = labels.join(near, "node").join(jump, "component", "left").select(
            "node", F.least("component", "near", "jump").alias("component"),
            (F.least("near", "jump") < F.col("component")).alias("moved"))
        moved = stored(moved, "labels")
        labels = moved.select("node", "component")
        if moved.filter("moved").isEmpty():
            return labels


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs of documents whose full shingle sets are similar enough."""
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "candidates")
    sets = stored(docs.join(wanted, "doc_id", "left_semi").mapInArrow(_sets(size), "node long, members array<long>"),
                  "shingle-sets")
    left = sets.select(F.col("node").alias("a"), F.col("members").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("members").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    union = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(left, "a").join(right, "b").filter(100 * shared >= percent * union).select("a", "b")


def _distinct_pairs(a: Column, b: Column) -> list[Column]:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def _links(nodes: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame | None:
    """Links that connect the nodes (node, bands, mark) just as all links between them would."""
    member = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = stored(member.groupBy("bucket").agg(F.min("node").alias("least"), F.max("node").alias("most"))
                    .filter("least < most").select("bucket"), "shared-buckets")
    buckets = stored(member.join(shared, "bucket"), "bucket-members")
    marks = stored(nodes.select("node", "mark").join(
        buckets.select("node").distinct(), "node", "left_semi"), "marks")
    of_a = marks.select(F.col("node").alias("a"), F.col("mark").alias("mark_a"))
    of_b = marks.select(F.col("node").alias("b"), F.col("mark").alias("mark_b"))
    links, held = None, buckets.withColumn("component", F.col("node"))
    for turn in range(ROUNDS + 1):
        if turn < ROUNDS:
            # The centre is the smallest node after flipping bits by bucket and round: another one each time.
            mask = F.xxhash64("bucket", F.lit(turn)) if turn else F.lit(0).cast("long")
            centres = held.groupBy("bucket").agg(F.min(F.col("node").bitwiseXOR(mask)).alias("centre"))
            centres = stored(centres.select("bucket", F.col("centre").bitwiseXOR(mask).alias("centre")), "centres")
            own = held.select("bucket", F.col("node").alias("centre"), F.col("component").alias("other"))
            met = held.join(centres.join(own, ["bucket", "centre"]), "bucket").filter("component != other")
            pairs = met.select(*_distinct_pairs(F.col("node"), F.col("centre"))).distinct()
        else:
            parts = held.groupBy("bucket", "component").agg(F.count("*").alias("n"))
            largest = parts.groupBy("bucket").agg(F.max(F.struct("n", "component"))["component"].alias("largest"))
            rest = held.join(stored(largest, "largest-components"), "bucket").filter("component != largest").select(
                "bucket", F.col("node").alias("stray"), F.col("component").alias("own"))
            near = marks.withColumnRenamed("mark", "near")
            met = (stored(rest, "strays").join(near.withColumnRenamed("node", "stray"), "stray")
                   .join(held.join(marks, "node"), "bucket")
                   .filter((F.col("component") != F.col("own")) & _alike(F.col("near"), F.col("mark"), percent)))
            pairs = met.select(*_distinct_pairs(F.col("node"), F.col("stray"))).distinct()
        close = stored(pairs.join(of_a, "a").join(of_b, "b").filter(_alike(F.col("mark_a"), F.col("mark_b"), percent))
                       .select("a", "b"), "close-pairs")
        new = stored(_confirmed(close, docs, size, percent), "confirmed")
        links = new if links is None else links.union(new)
        if turn == ROUNDS:
            return links
        joined = components(links).withColumnRenamed("component", "joined")
        held = buckets.join(joined, "node", "left").select(
            "bucket", "node", F.coalesce("joined", "node").alias("component"))
        open_ = stored(held.groupBy("bucket").agg(F.min("component").alias("x"), F.max("component").alias("y"))
                       .filter("x < y").select("bucket"), "open-buckets")
        held = stored(held.join(open_, "bucket"), "open-members")
        if open_.isEmpty():
            return links
    return links


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents linked by a shingle-set similarity of ``percent`` or more, directly or through others.

    Returns one row per input row: doc_id, n_shingles, component_id (the
    smallest doc_id of the group) and kept (it is that document). Empty and
    null texts have no shingles and stay alone. Rows with one doc_id count as
    one document, in all its versions. Rows without a doc_id join groups, but
    their own group is null if no member has an id; they are then kept. Other
    columns are ignored; an empty table gives an empty result.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    signed = stored(docs.mapInArrow(_signatures(shingle_words), SIGNATURE_SCHEMA), "signatures")
    set_key = ["set_high", "set_low"]
    classes = stored(signed.filter("n_shingles > 0").groupBy(*set_key).agg(F.min("doc_id").alias("node")), "classes")
    first = classes.filter("node is not null").select(F.col("node").alias("doc_id"), *set_key)
    nodes = signed.join(first, ["doc_id", *set_key], "left_semi").select(
        F.col("doc_id").alias("node"), "bands", F.struct(F.col("n_shingles").alias("size"), "sketch", "parity").alias("mark"))
    joined = components(_links(nodes, docs, shingle_words, percent))
    groups = stored(classes.join(joined, "node", "left").select(
        *set_key, F.coalesce("component", "node").alias("component_id")), "groups")
    found = signed.select("doc_id", "n_shingles", *set_key).join(groups, set_key, "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"),
                        component.eqNullSafe(F.col("doc_id")).alias("kept"))


def near_duplicate_documents(spark: SparkSession, path: str) -> DataFrame:
    """Every document with its group of near duplicates on two-word shingles."""
    return near_duplicates(documents(spark, path), shingle_words=2)
