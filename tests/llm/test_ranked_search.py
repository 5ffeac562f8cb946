"""Ranked search against scoring every document for every query; all texts are made up for the test."""

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from markbook.llm import ranked_search

TERM = re.compile("[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}
DOCS = "doc_id long, text string, score string, query string"
QUERIES = "item_id long, text string, doc_id string"


def bag(text):
    return Counter(TERM.findall((text or "").translate(LOWER)))


def brute_force(docs, queries, k=10):
    bags = [(i, bag(text)) for i, text, *_ in docs]
    documents, terms = sum(1 for _, b in bags if b), sum(sum(b.values()) for _, b in bags)
    held = Counter(t for _, b in bags for t in b)
    out = []
    for item, text in sorted({(q[0], q[1]) for q in queries if q[1] is not None}, key=str):
        scores = []
        for i, b in bags:
            damping = 25 + 75 * sum(b.values()) * documents // max(1, terms)
            score = sum(n * math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1)))
                        * (1_000_000_000 * b[t] // (1000 * b[t] + 8 * damping)) for t, n in bag(text).items() if b[t])
            if score:
                scores.append((-score, i))
        out += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def corpus(seed, n):
    """Documents of frequent and rare words; every fifth is a copy, so that scores tie."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)] + ["Über", "漢字", "it's", "A1"]
    texts = [" ".join(words[min(int(rng.expovariate(0.03)), len(words) - 1)] for _ in range(rng.randrange(1, 60))) for _ in range(n)]
    for i in range(0, n, 5):
        texts[i] = texts[1]
    return texts


def test_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "SHARD_BYTES", 20_000)
    monkeypatch.setattr(ranked_search, "FIRST_DEPTH", 2)
    texts = corpus(1, 1500) + [None, "", " .,- ", "w1 " * 50_000]
    docs = [(i * 3, t, "s", "q") for i, t in enumerate(texts)]
    queries = [(i, t, "d") for i, t in enumerate(corpus(2, 40))] + [(40, None, "d"), (41, "", "d"), (42, "unheard", "d"), (0, corpus(2, 40)[0], "d")]
    monkeypatch.setattr(ranked_search, "QUERIES_PER_BLOCK", 15)
    index = ranked_search.build_index(spark.createDataFrame(docs, DOCS).repartition(3))
    got = ranked_search.search(index, spark.createDataFrame(queries, QUERIES))
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect())) == brute_force(docs, queries)


def test_stops_before_the_end():
    """A document with all rare terms ends the search while most of the frequent term's list is unread."""
    texts = ["common rare scarce"] * 12 + ["common filler"] * 5000
    part = pa.record_batch([pa.array(range(len(texts))), pa.array(texts)], names=["doc_id", "text"])
    index = next(ranked_search._indexer(iter([part])))
    row = {name: index.column(name)[0].as_py() for name in index.schema.names}
    words = ranked_search.words_of(pa.array(["common rare scarce"]), ranked_search._BREAKS)
    terms = np.sort(words.hashes)
    shard = ranked_search.Shard(row, terms, len(texts), 2 * len(texts))
    read = []
    best = ranked_search.Best(10)
    add = best.add
    best.add = lambda scores, ids: (read.append(len(ids)), add(scores, ids))
    weight = dict(zip(words.hashes.tolist(), (1, 6000, 6000)))
    shard.search(ranked_search.Query(0, np.arange(3), np.array([weight[t] for t in terms.tolist()])), best)
    assert best.doc_ids.tolist() == list(range(10)) and sum(read) < 200


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "one two", "s", "q"), (1, "one two", "s", "q"), (None, "two two", "s", "q")], DOCS)
    queries = spark.createDataFrame([(5, "two", "d"), (None, "one", "d")], QUERIES)
    rows = ranked_search.search(ranked_search.build_index(docs), queries).collect()
    found = sorted(((r.item_id, r["rank"], r.doc_id) for r in rows), key=str)
    assert [f for f in found if f[0] is None] == [(None, 1, 1), (None, 2, 1)]
    assert sorted(f[1] for f in found if f[0] == 5) == [1, 2, 3]
    assert ranked_search.search(ranked_search.build_index(docs.limit(0)), queries).count() == 0
    assert ranked_search.search(ranked_search.build_index(docs), queries.limit(0)).count() == 0
