"""Benchmark items that documents repeat, with a few edits allowed.

An item that occurs in a document with at most ``k`` edits leaves at least one
of its ``k + 1`` pieces unchanged (pigeonhole principle). All pieces of a block
of items are searched at once; around each hit, Myers' bit-parallel algorithm
measures the edit distance between the item and the best matching part of the
document. Texts are compared in lower case with every run of other characters
than letters and digits as one blank.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import documents

ERROR_RATE = 0.05
BLOCK_CHARS = 5_000_000
_OTHER = re.compile(r"[\W_]+")


def normalised(text: str) -> str:
    return _OTHER.sub(" ", text.lower()).strip()


def best_match(item: str, text: str) -> tuple[int, int]:
    """The least edit distance between ``item`` and any part of ``text``, and where that part ends."""
    places: dict[str, int] = defaultdict(int)
    for i, c in enumerate(item):
        places[c] |= 1 << i
    last, full = 1 << (len(item) - 1), (1 << len(item)) - 1
    up, down, score = full, 0, len(item)
    best, end = score, 0
    for j, c in enumerate(text):
        equal = places.get(c, 0)
        level = ((((equal & up) + up) ^ up) | equal | down) & full
        rise, fall = down | (full & ~(level | up)), level & up
        if rise & last:
            score += 1
        elif fall & last:
            score -= 1
        rise, fall = (rise << 1) & full, (fall << 1) & full
        up, down = fall | (full & ~(level | rise)), rise & level
        if score < best:
            best, end = score, j + 1
    return best, end


def pieces(item: str, budget: int) -> Iterator[tuple[int, str]]:
    """Cut ``item`` into ``budget + 1`` pieces of nearly equal length, with their offsets."""
    cuts = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return ((a, item[a:b]) for a, b in zip(cuts[:-1], cuts[1:]))


def find_item(item: str, budget: int, text: str, starts: set[int]) -> tuple[int, int] | None:
    """The first best match of ``item`` in ``text`` with at most ``budget`` edits, as ``best_match`` gives it.

    ``starts`` are the places where the item would begin if a piece found there is
    part of it. Edits move the true start by at most ``budget``. Places whose
    surroundings overlap are measured as one, so that no part of the text is
    measured twice.
    """
    best, low, high = None, 0, -1
    for start in [*sorted(starts), None]:
        if start is not None and start - budget <= high:
            high = start + len(item) + budget
            continue
        if high >= 0:
            distance, stop = best_match(item, text[low:high])
            if distance <= budget and (best is None or distance < best[0]):
                best = (distance, low + stop)
        if start is not None:
            low, high = max(0, start - budget), start + len(item) + budget
    return best


def _searcher(items: list[tuple[object, str]], rate: float):
    """A task's function that finds a block of (item_id, normalised text) in its documents."""
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = defaultdict(list)
        budgets = [int(len(text) * rate) for _, text in items]
        for nr, (_, text) in enumerate(items):
            for offset, piece in pieces(text, budgets[nr]):
                found[piece].append((nr, offset))
        finder = ahocorasick.Automaton()
        for piece, uses in found.items():
            finder.add_word(piece, (len(piece), uses))
        finder.make_automaton()
        for batch in batches:
            rows = []
            for doc_id, raw in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                text, best, starts = normalised(raw), {}, defaultdict(set)
                for end, (length, uses) in finder.iter(text):
                    for nr, offset in uses:
                        if budgets[nr]:
                            starts[nr].add(end + 1 - length - offset)
                        else:    # the piece is the whole item
                            best.setdefault(nr, (0, end + 1))
                for nr, places in starts.items():
                    match = find_item(items[nr][1], budgets[nr], text, places)
                    if match:
                        best[nr] = match
                rows += [(doc_id, nr, distance, stop) for nr, (distance, stop) in best.items()]
            columns = list(zip(*rows)) or [[], [], [], []]
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32()),
                 pa.array(columns[3], pa.int32())], names=["doc_id", "nr", "distance", "end"])
    return search


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[object, str]]]:
    """Read the benchmark in blocks of bounded size; items without letters or digits are left out."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").distinct().toLocalIterator():
        text = normalised(row["text"] or "")
        if text:
            block.append((row["item_id"], text))
            size += len(text)
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, rate: float = ERROR_RATE) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains with at most ``rate`` edits a character.

    Returns doc_id, item_id, distance (edits of the best match) and end (where
    it ends in the normalised text). Null and empty texts, and items without a
    letter or digit, match nothing. Repeated documents give repeated pairs;
    repeated items count once. Other columns are ignored.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    kind = benchmark.schema["item_id"].dataType.simpleString()
    found = spark.createDataFrame([], f"doc_id long, item_id {kind}, distance int, end int")
    for block in _blocks(benchmark):
        hits = docs.mapInArrow(_searcher(block, rate), "doc_id long, nr int, distance int, end int")
        ids = spark.createDataFrame([(nr, item_id) for nr, (item_id, _) in enumerate(block)], f"nr int, item_id {kind}")
        found = found.union(hits.join(F.broadcast(ids), "nr").select("doc_id", "item_id", "distance", "end"))
    return found


def documents_with_benchmark_items(spark: SparkSession, path: str) -> DataFrame:
    """Every leak of a benchmark item into a document."""
    return benchmark_leaks(documents(spark, path), spark.read.parquet(f"{path}/benchmark.parquet"))
