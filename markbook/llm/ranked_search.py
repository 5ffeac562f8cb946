"""The best documents for each query text, by ranked lexical search.

All documents are indexed in shards: for every term of a shard, the documents
that hold it and how often. A search turns each term's list into impacts (what
the term adds to a document's score) and reads the lists from the highest impact
down. Every document met is looked up directly in the query's other lists, which
also tells its position there. Each list's best position is the last one up to
which all are known, by reading or by look-up. No unseen document can score more
than the impacts just below the best positions together, so a search of a shard
ends as soon as that sum is strictly below the k-th score.

Scores are integers, so results don't depend on how documents are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from markbook.llm.storage import documents, stored
from markbook.llm.words import slices, words_of

TOP = 10
LENGTH_PERCENT = 75                  # how much of a score's damping follows the document's length
SHARD_BYTES = 16_000_000
QUERIES_PER_BLOCK = 5_000
QUERY_BYTES_PER_BLOCK = 8_000_000
FIRST_DEPTH = 32                     # positions of each list that are read before the first test of the bound
NO_ID = -2**63                       # stands for a missing doc_id inside the index
INDEX_SCHEMA = "documents long, occurrences long, terms binary, ends binary, held binary, times binary, doc_ids binary, lengths binary"

_BREAKS = np.ones(256, dtype=bool)   # terms are digits, ASCII letters and all characters beyond ASCII
for _first, _last in ((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF)):
    _BREAKS[_first:_last + 1] = False


def _postings(part: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each term of each document of a slice once: term, document and count; and the documents' lengths."""
    words = words_of(part.column("text"), _BREAKS)
    lengths = np.diff(words.bounds)
    held = np.repeat(np.arange(part.num_rows), lengths)
    order = np.argsort(words.hashes, kind="stable")
    terms, held = words.hashes[order], held[order]
    new = np.ones(len(terms), dtype=bool)
    new[1:] = (terms[1:] != terms[:-1]) | (held[1:] != held[:-1])
    first = np.flatnonzero(new)
    return terms[first], held[first], np.diff(np.append(first, len(terms))), lengths


def _shard(parts: list[tuple], doc_ids: list[np.ndarray]) -> pa.RecordBatch:
    """One index row of several slices."""
    before = np.cumsum([0] + [len(ids) for ids in doc_ids])
    terms = np.concatenate([p[0] for p in parts])
    held = np.concatenate([p[1] + n for p, n in zip(parts, before)])
    times, lengths = (np.concatenate([p[i] for p in parts]) for i in (2, 3))
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    last = np.flatnonzero(np.append(terms[1:] != terms[:-1], True)[:len(terms)])
    columns = [terms[last], (last + 1).astype(np.int64), held[order].astype(np.int32), times[order].astype(np.int32),
               np.concatenate(doc_ids).astype(np.int64), lengths.astype(np.int64)]
    return pa.RecordBatch.from_arrays(
        [pa.array([int((lengths > 0).sum())]), pa.array([int(lengths.sum())]), *[pa.array([c.tobytes()]) for c in columns]],
        names=["documents", "occurrences", "terms", "ends", "held", "times", "doc_ids", "lengths"])


def _indexer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts, ids, size = [], [], 0
    for part in (s for b in batches for s in slices(b)):
        parts.append(_postings(part))
        ids.append(part.column("doc_id").to_numpy())
        size += part.column("text").nbytes
        if size >= SHARD_BYTES:
            yield _shard(parts, ids)
            parts, ids, size = [], [], 0
    if parts:
        yield _shard(parts, ids)


def build_index(docs: DataFrame) -> DataFrame:
    """Index whole texts for :func:`search`, one row per shard; null texts have no terms."""
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return stored(rows.mapInArrow(_indexer, INDEX_SCHEMA), "term-index")


@dataclass
class Query:
    """The terms of one query text and how much each weighs, repeats included."""

    number: int
    terms: np.ndarray     # places in the sorted terms of the block
    weights: np.ndarray


def _document_counts(terms: np.ndarray):
    """Counts, for each of the given terms, the documents of a partition that hold it."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(terms), dtype=np.int64)
        for shard_terms, ends in ((np.frombuffer(t.as_buffer(), np.uint64), np.frombuffer(e.as_buffer(), np.int64))
                                  for b in batches for t, e in zip(b.column("terms"), b.column("ends"))):
            _, mine, theirs = np.intersect1d(terms, shard_terms, assume_unique=True, return_indices=True)
            found[mine] += np.diff(ends, prepend=0)[theirs]
        held = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(found[held])], names=["term", "documents"])
    return count


class Shard:
    """The lists of one shard for the terms of a block of queries, in order of document and of impact."""

    def __init__(self, row: dict, terms: np.ndarray, documents: int, occurrences: int) -> None:
        held_terms, ends = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["ends"], np.int64)
        self.doc_ids = np.frombuffer(row["doc_ids"], np.int64)
        _, mine, theirs = np.intersect1d(terms, held_terms, assume_unique=True, return_indices=True)
        starts = np.concatenate([[0], ends])[theirs]
        sizes = ends[theirs] - starts
        self.stops = np.cumsum(sizes)
        self.starts = self.stops - sizes
        self.list_of = np.full(len(terms), -1)
        self.list_of[mine] = np.arange(len(mine))
        at = np.arange(int(sizes.sum())) + np.repeat(starts - self.starts, sizes)
        held = np.frombuffer(row["held"], np.int32)[at].astype(np.int64)
        times = np.frombuffer(row["times"], np.int32)[at].astype(np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        damping = 100 - LENGTH_PERCENT + LENGTH_PERCENT * lengths * documents // max(1, occurrences)
        self.impacts = 1_000_000_000 * times // (1000 * times + 8 * damping[held])
        numbers = np.repeat(np.arange(len(mine)), sizes)
        self.keys = numbers * len(self.doc_ids) + held    # ascending: a place is found by binary search
        order = np.lexsort((-self.impacts, numbers))
        self.by_impact, self.sorted_impacts = held[order], self.impacts[order]
        self.position = np.empty(len(order), dtype=np.int64)
        self.position[order] = np.arange(len(order))
        self.known = np.zeros(len(order), dtype=bool)
        self.met = np.zeros(len(self.doc_ids), dtype=bool)

    def search(self, query: Query, best: Best) -> None:
        """Add the shard's documents that belong to the query's best."""
        lists = self.list_of[query.terms]
        weights, lists = query.weights[lists >= 0], lists[lists >= 0]
        weights, lists = weights[weights > 0], lists[weights > 0]
        if not len(lists):
            return
        starts, stops = self.starts[lists], self.stops[lists]
        first_unknown, read, depth, touched, met = starts.copy(), starts.copy(), FIRST_DEPTH, [], []
        while True:
            to = np.minimum(read + depth, stops)
            docs = np.unique(np.concatenate([self.by_impact[a:b] for a, b in zip(read, to)]))
            docs = docs[~self.met[docs]]
            self.met[docs] = True
            met.append(docs)
            keys = (lists[:, None] * len(self.doc_ids) + docs).ravel()
            place = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
            hit = self.keys[place] == keys
            gains = np.where(hit, self.impacts[place], 0).reshape(len(lists), -1) * weights[:, None]
            best.add(gains.sum(axis=0), self.doc_ids[docs])
            positions = self.position[place[hit]]
            self.known[positions] = True
            touched.append(positions)
            read, depth, bound = to, depth * 2, 0
            for i, (at, stop) in enumerate(zip(first_unknown.tolist(), stops.tolist())):
                ahead = self.known[at:stop]
                step = int(ahead.argmin()) if len(ahead) else 0
                at = stop if len(ahead) and ahead[step] else at + step
                first_unknown[i] = at
                if at < stop:
                    bound += int(weights[i]) * int(self.sorted_impacts[at])
            if bound == 0 or bound < best.least:
                break
        self.known[np.concatenate(touched)] = False
        self.met[np.concatenate(met)] = False


class Best:
    """The k highest scores so far; of equal scores, the smallest doc_ids."""

    def __init__(self, k: int) -> None:
        self.k, self.least = k, 0
        self.scores, self.doc_ids = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def add(self, scores: np.ndarray, doc_ids: np.ndarray) -> None:
        held = scores >= max(1, self.least)
        scores = np.concatenate([self.scores, scores[held]])
        doc_ids = np.concatenate([self.doc_ids, doc_ids[held]])
        order = np.lexsort((doc_ids, -scores))[:self.k]
        self.scores, self.doc_ids = scores[order], doc_ids[order]
        self.least = int(self.scores[-1]) if len(order) == self.k else 0


def _searcher(queries: list[Query], terms: np.ndarray, documents: int, occurrences: int, k: int):
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {q.number: Best(k) for q in queries}
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch.column(name)[i].as_buffer() for name in batch.schema.names}
                shard = Shard(row, terms, documents, occurrences)
                for query in queries:
                    shard.search(query, best[query.number])
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat([n for n in best], [len(b.scores) for b in best.values()]).astype(np.int64)),
             *[pa.array(np.concatenate([np.zeros(0, np.int64), *[getattr(b, c) for b in best.values()]]))
               for c in ("doc_ids", "scores")]], names=["query", "doc_id", "score"])
    return find


def _search_block(index: DataFrame, texts: list[str], documents: int, occurrences: int, k: int) -> DataFrame:
    """The best documents of each of the given texts: query (its place in the list), doc_id, score."""
    words = words_of(pa.array(texts, pa.string()), _BREAKS)
    terms, places = np.unique(words.hashes, return_inverse=True)
    counts = np.zeros(len(terms), dtype=np.int64)
    parts = index.select("terms", "ends").mapInArrow(_document_counts(terms), "term long, documents long")
    for row in parts.groupBy("term").agg(F.sum("documents").alias("documents")).collect():
        counts[row["term"]] = row["documents"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in counts.tolist()], dtype=np.int64)
    queries = []
    for number, (a, b) in enumerate(zip(words.bounds[:-1], words.bounds[1:])):
        held, repeats = np.unique(places[a:b], return_counts=True)
        queries.append(Query(number, held, weights[held] * repeats))
    lists = index.select("terms", "ends", "held", "times", "doc_ids", "lengths")
    return lists.mapInArrow(_searcher(queries, terms, documents, occurrences, k), "query long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = TOP) -> DataFrame:
    """Each query's ``k`` highest-scoring documents: item_id, rank (from 1), doc_id, score.

    ``queries`` has the columns item_id and text. Rows repeated with one item_id
    and text count once; different texts with one item_id are ranked apart. Only
    documents with a score above 0 are returned; equal scores rank by ascending
    doc_id. Null or empty texts, and empty tables, find nothing. Queries are read
    in blocks of bounded size; each block takes one pass over the index.
    """
    spark = index.sparkSession
    asked = queries.select(F.col("item_id"), F.col("text").cast("string").alias("text")).filter("text IS NOT NULL").distinct()
    size = asked.agg(F.count("*").alias("rows"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    totals = index.agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("documents", "occurrences")]).first()
    blocks = max(1, math.ceil(size["rows"] / QUERIES_PER_BLOCK), math.ceil(size["bytes"] / QUERY_BYTES_PER_BLOCK))
    number = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    found = []
    for block in range(blocks):
        rows = asked.filter(number == block).collect()
        names = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)],
                                      f"query long, item_id {asked.schema['item_id'].dataType.simpleString()}")
        hits = _search_block(index, [r["text"] for r in rows], totals["documents"], totals["occurrences"], k)
        found.append(hits.join(F.broadcast(names), "query").withColumn("block", F.lit(block)))
    order = Window.partitionBy("block", "query").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), "score")


def best_documents_for_benchmark(spark: SparkSession, path: str) -> DataFrame:
    """The documents most like each benchmark item, over the whole ``documents`` table."""
    return search(build_index(documents(spark, path)), spark.read.parquet(f"{path}/benchmark.parquet"))
