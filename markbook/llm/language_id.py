"""Language identification by rank-order profiles of character n-grams.

A profile ranks the most frequent n-grams of one to three characters; blanks
stand for everything between words. A document's own profile is compared with
each language's by the out-of-place distance: the sum over the document's
n-grams of how far their ranks lie apart, with the profile's length for those
that the language's profile lacks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import bounded_sample, documents, remainder

LEARNED_DOCUMENTS = 6_000    # dealt evenly over the languages; rare ones are learned whole
PROFILE = 300
UNDETERMINED = "und"
_LETTERS = np.fromiter((chr(i).isalpha() for i in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of a text, as numbers, and how often each occurs; none without letters."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
    letter = _LETTERS[codes]
    if not letter.any():
        return np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)
    codes, letter = np.concatenate([[0], codes, [0]]).astype(np.uint64), np.concatenate([[False], letter, [False]])
    codes[~letter] = 0
    kept = letter.copy()
    kept[0] = True
    kept[1:] |= letter[:-1]
    codes = codes[kept]
    one = codes[codes > 0]
    two = codes[:-1] << np.uint64(21) | codes[1:]
    three = codes[:-2] << np.uint64(42) | two[1:]
    return np.unique(np.concatenate([one, two, three]), return_counts=True)


def ranked(grams: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; of equal ones the smaller number."""
    return grams[np.lexsort((grams, -counts))[:PROFILE]]


@dataclass
class Profiles:
    """Every language's ranks, over the n-grams that any profile holds."""

    languages: list[str]
    grams: np.ndarray    # sorted
    ranks: np.ndarray    # languages x n-grams, PROFILE where a profile lacks one

    @classmethod
    def learn(cls, rows: Iterable[tuple[str, str]]) -> Profiles:
        """Profiles of (language, text) rows."""
        found: dict[str, dict[int, int]] = defaultdict(lambda: defaultdict(int))
        for language, text in rows:
            for gram, n in zip(*(x.tolist() for x in ngram_counts(text or ""))):
                found[language][gram] += n
        languages = sorted(x for x in found if found[x])
        tops = [ranked(np.array(list(found[x]), dtype=np.uint64), np.array(list(found[x].values()))) for x in languages]
        grams = np.unique(np.concatenate([np.zeros(0, dtype=np.uint64), *tops]))
        ranks = np.full((len(languages), len(grams)), PROFILE)
        for i, top in enumerate(tops):
            ranks[i, np.searchsorted(grams, top)] = np.arange(len(top))
        return cls(languages, grams, ranks)

    def predict(self, text: str) -> tuple[str, float]:
        """The nearest language and how near it is, from 0 to 1."""
        top = ranked(*ngram_counts(text))
        if not len(top) or not self.languages:
            return UNDETERMINED, 0.0
        at = np.minimum(np.searchsorted(self.grams, top), len(self.grams) - 1)
        known = np.flatnonzero(self.grams[at] == top)
        apart = np.abs(self.ranks[:, at[known]] - known)
        apart[self.ranks[:, at[known]] == PROFILE] = PROFILE
        distance = apart.sum(axis=1) + PROFILE * (len(top) - len(known))
        best = int(distance.argmin())
        return self.languages[best], float(1 - distance[best] / (PROFILE * len(top)))


def _predictor(shared):
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(text.as_py()) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([x[0] for x in found], pa.string()),
                 pa.array([x[1] for x in found], pa.float64())], names=["doc_id", "lang_pred", "score"])
    return predict


def identify_languages(docs: DataFrame, examples: DataFrame, at_most: int = LEARNED_DOCUMENTS) -> DataFrame:
    """Predict the language of every document from profiles of ``examples`` (doc_id, text, lang).

    About ``at_most`` examples are learned from, an equal part for each language
    that has so many; rows without a language are ignored. Returns doc_id, lang_pred and score (0 to 1, higher is nearer).
    Texts that are null or have no letter get ``und`` and 0, as all do without
    examples. Equally near languages go to the first by name. Repeated rows are
    predicted each. Other columns are ignored; an empty table gives an empty
    result.
    """
    known = examples.filter("lang is not null").select("doc_id", "lang", "text")
    rows = bounded_sample(known, "doc_id", at_most, "lang")[0].select("lang", "text").toLocalIterator()
    shared = docs.sparkSession.sparkContext.broadcast(Profiles.learn(rows))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_predictor(shared), "doc_id long, lang_pred string, score double")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """Every document's predicted language, learned from three quarters of the documents."""
    docs = documents(spark, path)
    found = identify_languages(docs, docs.filter(remainder("doc_id", 4) != 2))
    return found.select("doc_id", (remainder("doc_id", 4) == 2).alias("held_out"), "lang_pred", "score")
