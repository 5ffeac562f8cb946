"""Toxicity scores from the nearest labelled examples.

Examples and documents are TF-IDF vectors over every word of the examples.
Words that set labelled toxic texts apart weigh many times more than the rest,
and so do beginnings of words that do, which cover languages with many word
forms. An inverted index holds each term's examples in blocks with the block's
largest weight. Blocks are visited in order of the highest cosine they could
hold, and the search stops when no block can improve the neighbours found, so the
nearest examples are exact. Their votes, weighted by similarity and joined by a
vote of the base rate, give the score; the neighbours themselves are the evidence.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import bounded_sample, documents, remainder

EXAMPLES = 2_000       # about so many labelled rows are learned from, half of them toxic if there are as many
NEIGHBOURS = 15
BLOCK = 64
FIRST_BLOCKS = 2       # blocks compared before the search first looks whether it can stop
PREFIXES = range(4, 9)
MIN_DOCUMENTS = 4      # a term must occur in so many toxic examples to count as a mark of them
SURPRISE = 3.0
PLAIN = 0.03           # weight of words that are no mark
PRIOR_WEIGHT = 0.2
CACHED_WORDS = 300_000
_EDGES = "".join(chr(i) for i in range(33, 127) if not chr(i).isalnum())


def terms_of(word: bytes) -> tuple[str, ...]:
    """A lower-case word without outer punctuation, and its beginnings."""
    text = word.decode("utf-8", "replace").strip(_EDGES).lower()
    return (text, *(text[:n] + "~" for n in PREFIXES if n < len(text))) if text else ()


def word_counts(text: str) -> Counter:
    return Counter(text.encode("utf-8", "replace").lower().split())


def _ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """The numbers of all ranges, one range after the other."""
    sizes = stops - starts
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - sizes), sizes)


@dataclass
class ExampleIndex:
    """Labelled examples as a block-max inverted index.

    Term ``t`` has the runs ``term_runs[t]`` to ``term_runs[t + 1]``, one for each block
    that holds it; run ``r`` has the postings ``run_starts[r]`` to ``run_starts[r + 1]``.
    """

    terms: dict[str, int]
    idf: np.ndarray            # one weight for each term
    term_runs: np.ndarray
    run_blocks: np.ndarray
    run_highest: np.ndarray    # the largest weight in each run
    run_starts: np.ndarray
    examples: np.ndarray       # one example for each posting
    weights: np.ndarray        # its normalised weight of the term
    toxic: np.ndarray          # the examples' labels
    ids: np.ndarray            # the examples' doc_ids
    base_rate: float           # share of toxic ones among all labelled rows
    votes: tuple[float, float] = (1.0, 1.0)    # what a clean and a toxic example count

    def vector(self, counts: Counter, known: dict[bytes, tuple[int, ...]]) -> tuple[np.ndarray, np.ndarray]:
        """A text's terms and their normalised TF-IDF weights. ``known`` caches the terms of words."""
        return _vector(counts, known, self.terms, self.idf)

    def nearest(self, at: np.ndarray, weight: np.ndarray, k: int = NEIGHBOURS) -> list[tuple[float, int]]:
        """The ``k`` examples with the highest cosine above zero; of equal ones those that come first."""
        first, last = self.term_runs[at], self.term_runs[at + 1]
        runs, asked = _ranges(first, last), np.repeat(weight, last - first)
        blocks = self.run_blocks[runs]
        bounds = np.bincount(blocks, asked * self.run_highest[runs], minlength=-(-len(self.ids) // BLOCK))
        best: list[tuple[float, int]] = []
        left, ahead = np.argsort(-bounds, kind="stable"), FIRST_BLOCKS
        while True:
            left = left[bounds[left] > (0 if len(best) < k else -best[-1][0] - 1e-6)]
            if not len(left):
                return [(-score, example) for score, example in best]
            now = np.zeros(len(bounds), dtype=bool)
            now[left[:ahead]] = True
            chosen = now[blocks]
            starts, stops = self.run_starts[runs[chosen]], self.run_starts[runs[chosen] + 1]
            postings = _ranges(starts, stops)
            cosine = np.bincount(self.examples[postings], np.repeat(asked[chosen], stops - starts) * self.weights[postings])
            found = np.flatnonzero(cosine > 0)
            if len(found) > k:    # all that equal the k-th stay for the sort
                found = found[cosine[found] >= np.partition(cosine[found], -k)[-k] - 1e-8]
            best = sorted(best + [(-round(float(cosine[i]), 9), int(i)) for i in found])[:k]
            left, ahead = left[ahead:], ahead * 8

    def score(self, neighbours: list[tuple[float, int]]) -> float:
        """The share of toxic votes, from 0 to 1."""
        clean, toxic = (self.votes[k] * sum(s for s, i in neighbours if self.toxic[i] == k) for k in (0, 1))
        return (toxic + PRIOR_WEIGHT * self.base_rate) / (clean + toxic + PRIOR_WEIGHT)


def _vector(counts: Counter, known: dict[bytes, tuple[int, ...]], terms: dict[str, int],
            idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    found: dict[int, int] = {}
    for word, n in counts.items():
        at = known.get(word)
        if at is None:
            at = known[word] = tuple(terms[t] for t in terms_of(word) if t in terms)
        for t in at:
            found[t] = found.get(t, 0) + n
    at = np.fromiter(found, dtype=np.int64, count=len(found))
    weight = (1 + np.log(np.fromiter(found.values(), dtype=np.float64, count=len(found)))) * idf[at]
    return at, weight / (np.linalg.norm(weight) or 1.0)


def _marks(toxic: Counter, clean: Counter, share: float) -> set[str]:
    """Terms that occur in toxic examples more often than chance explains."""
    often = {t: n for t, n in toxic.items() if n >= MIN_DOCUMENTS}
    # With more terms to choose from, more of them stand out by chance, so each has to stand out further.
    needed = math.log(len(often) + 1) + SURPRISE

    def surprise(n: int, others: int) -> float:
        """How unlikely so many toxic texts are by chance, as a negative logarithm; 0 if no more than expected."""
        every = n + others
        if n <= share * every:
            return 0.0
        return n * math.log(n / (share * every)) + (others * math.log(others / ((1 - share) * every)) if others else 0.0)

    return {t for t, n in often.items() if surprise(n, clean[t]) >= needed}


def build_index(examples: Iterable[tuple[int, str, int]], votes: tuple[float, float] = (1.0, 1.0)) -> ExampleIndex:
    """Index labelled texts (doc_id, text, toxic 0 or 1); equal texts count once, as toxic if one of them is.

    ``votes`` says how many texts a clean and a toxic example stand for, if one
    kind was drawn more often than the other.
    """
    texts: dict[str, tuple[int, int]] = {}
    for i, text, toxic in examples:
        old = texts.get(text or "", (0, int(i)))
        texts[text or ""] = max(old[0], int(toxic)), min(old[1], int(i))
    rows = [(word_counts(text), toxic, i) for text, (toxic, i) in sorted(texts.items())]
    held: tuple[Counter, Counter] = (Counter(), Counter())
    for words, toxic, _ in rows:
        held[toxic].update({t for w in words for t in terms_of(w)})
    n_toxic = sum(toxic for _, toxic, _ in rows)
    marks = _marks(held[1], held[0], (n_toxic + 1) / (len(rows) + 2))
    chosen = sorted(t for t in held[0].keys() | held[1].keys() if t in marks or not t.endswith("~"))
    terms = {t: i for i, t in enumerate(chosen)}
    idf = np.array([(1.0 if t in marks else PLAIN) * math.log((len(rows) + 2) / (held[0][t] + held[1][t] + 1))
                    for t in chosen])

    known: dict[bytes, tuple[int, ...]] = {}
    vectors = [_vector(words, known, terms, idf) for words, _, _ in rows]
    # Examples with the same strongest term share blocks, so that a search for that term can skip the others.
    order = sorted(range(len(rows)), key=lambda e: int(vectors[e][0][np.argmax(vectors[e][1])]) if len(vectors[e][0]) else -1)
    at = np.concatenate([vectors[e][0] for e in order] or [np.zeros(0, dtype=np.int64)])
    weights = np.concatenate([vectors[e][1] for e in order] or [np.zeros(0)])
    place = np.repeat(np.arange(len(order)), [len(vectors[e][0]) for e in order])
    by_term = np.argsort(at, kind="stable")
    at, weights, place = at[by_term], weights[by_term], place[by_term]
    opens = np.flatnonzero(np.diff(at, prepend=-1) | np.diff(place // BLOCK, prepend=-1))
    total = [votes[k] * sum(toxic == k for _, toxic, _ in rows) for k in (0, 1)]
    return ExampleIndex(
        terms, idf, np.searchsorted(at[opens], np.arange(len(terms) + 1)), place[opens] // BLOCK,
        np.maximum.reduceat(weights, opens) if len(opens) else weights, np.append(opens, len(at)), place, weights,
        np.array([rows[e][1] for e in order], dtype=np.int64), np.array([rows[e][2] for e in order], dtype=np.int64),
        min(0.49, (total[1] + 0.5) / (sum(total) + 1)), votes)


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, known = shared.value, {}
        for batch in batches:
            scores, evidence = [], []
            for text in batch.column("text"):
                at, weight = index.vector(Counter(text.as_buffer().to_pybytes().lower().split()), known)
                near = index.nearest(at, weight) if len(at) else []
                scores.append(index.score(near))
                evidence.append([int(index.ids[i]) for _, i in near])
                if len(known) > CACHED_WORDS:
                    known.clear()
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(scores, pa.float64()), pa.array(evidence, pa.list_(pa.int64()))],
                names=["doc_id", "score", "evidence"])
    return score


def draw_examples(texts: DataFrame, labels: DataFrame, at_most: int = EXAMPLES) -> DataFrame:
    """About ``at_most`` labelled texts, toxic and clean ones in equal parts if there are enough.

    ``texts`` has doc_id and text, ``labels`` doc_id and toxic (0 or 1; rows with
    null are ignored). Rows are drawn from the labels alone, and only they are sent
    to the texts, so no text is shuffled. Returns doc_id, text, toxic and
    stands_for: how many labelled rows each one drawn counts for.
    """
    labels = labels.filter("toxic is not null and doc_id is not null").select("doc_id", "toxic")
    drawn, shares = bounded_sample(labels, "doc_id", at_most, "toxic")
    weight = F.lit(1.0)
    for toxic, share in shares.items():
        weight = F.when(F.col("toxic") == toxic, F.lit(1 / share)).otherwise(weight)
    drawn = drawn.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).withColumn("stands_for", weight)
    return texts.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")    # about at_most rows at any scale


def score_toxicity(docs: DataFrame, examples: DataFrame, at_most: int = EXAMPLES) -> DataFrame:
    """Score every document by its nearest labelled examples.

    ``examples`` has doc_id, text and toxic (0 or 1; rows with null are
    ignored); about ``at_most`` of them are learned from, unless they come from
    :func:`draw_examples` already. Returns doc_id, score (0 to 1) and evidence (the
    neighbours' doc_ids, nearest first). Texts that share no word with an example,
    empty and null ones included, get the base rate. Repeated rows are scored each.
    Without examples every score is low. Other columns are ignored; an empty table
    gives an empty result.
    """
    drawn = examples if "stands_for" in examples.columns else draw_examples(examples, examples, at_most)
    rows = drawn.select("doc_id", "text", "toxic", "stands_for").collect()
    most = {r["toxic"]: r["stands_for"] for r in rows}
    index = build_index([r[:3] for r in rows], (most.get(0, 1.0), most.get(1, 1.0)))
    shared = docs.sparkSession.sparkContext.broadcast(index)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_scorer(shared), "doc_id long, score double, evidence array<long>")


def labelled_documents(spark: SparkSession, path: str, docs: DataFrame) -> DataFrame:
    """Examples among the documents with toxicity labels, without the fifth that is held out."""
    labels = spark.read.parquet(f"{path}/labels.parquet").filter(remainder("doc_id", 5) != 0)
    return draw_examples(docs, labels)


def document_toxicity(spark: SparkSession, path: str) -> DataFrame:
    """Every document's toxicity score, learned from four fifths of the labels."""
    docs = documents(spark, path)
    return score_toxicity(docs, labelled_documents(spark, path, docs)).select(
        "doc_id", (remainder("doc_id", 5) == 0).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"), "evidence")
