"""Log-likelihood of whole documents under a gated recurrent language model.

The output is factored: a recurrent network predicts the class of the next
word, and corpus counts give the word within its class. Frequent words are
classes of their own; the others are classed by their ending. Words that the
corpus lacks share one place in each class, so the probabilities of all words
add up to one.

Word counts cover every training document, and so does the network (a GRU in
numpy): the documents are dealt over a few rounds of truncated backpropagation,
which runs in every partition at once; after each round the partitions' weights
are averaged.
Scoring carries the network's state from window to window through each
document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from markbook.llm.storage import documents, remainder, stored
from markbook.llm.words import Words, slices, words_of

HIDDEN = 24
WORD_CLASSES, ENDING_CLASSES = 64, 62     # besides one class for the end and one for other endings
FREQUENT = 100_000                        # words whose counts travel to every task
ROUNDS = 3                                # each training document trains the network in one of them
LANES, WINDOW = 32, 16
SCORED_ROWS = 16_384                      # outputs held at a time while scoring
END = np.uint64(0)                        # the hash that stands for the end of a document
COUNTED_WORDS = 4_000_000


def endings(words: Words) -> np.ndarray:
    """The last two bytes of every word, in lower case, as one number."""
    lower = np.arange(256, dtype=np.int64)
    lower[65:91] += 32
    last = lower[words.data[words.stops - 1]]
    return np.where(words.stops - words.starts > 1, lower[words.data[np.maximum(words.stops - 2, 0)]] << 8, 0) + last


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's distinct words with their endings and counts, in a few blocks."""
    def block(held: list[Words]) -> pa.RecordBatch:
        hashes, first, n = np.unique(np.concatenate([w.hashes for w in held]), return_index=True, return_counts=True)
        ends = np.concatenate([endings(w) for w in held])[first]
        return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), pa.array(ends), pa.array(n)],
                                          names=["word", "ending", "n"])

    held, documents_seen = [], 0
    for part in (s for b in batches for s in slices(b)):
        held.append(words_of(part.column("text")))
        documents_seen += part.num_rows
        if sum(len(w.hashes) for w in held) > COUNTED_WORDS:
            yield block(held)
            held = []
    if held:
        yield block(held)
    if documents_seen:
        yield pa.RecordBatch.from_arrays([pa.array([int(END)]), pa.array([0]), pa.array([documents_seen])],
                                         names=["word", "ending", "n"])


@dataclass
class Vocabulary:
    """Classes of words, and the counts of the frequent ones."""

    words: np.ndarray          # sorted hashes of the words that are classes of their own
    word_class: np.ndarray
    ending_class: np.ndarray   # a class for each ending
    mass: np.ndarray           # for each class, its words' counts plus one each, and one for unseen words
    frequent: np.ndarray       # sorted hashes of frequent words
    frequent_counts: np.ndarray

    def classes(self, words: Words) -> np.ndarray:
        at = np.minimum(np.searchsorted(self.words, words.hashes), len(self.words) - 1)
        return np.where(self.words[at] == words.hashes, self.word_class[at],
                        self.ending_class[endings(words)]).astype(np.int64)


def learn_vocabulary(counts: DataFrame) -> Vocabulary:
    """Class the words of a table of counts (word, ending, n)."""
    top = counts.filter(F.col("word") != int(END)).orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas()
    words = top["word"].to_numpy().view(np.uint64)
    alone = np.sort(np.concatenate([[END], words[:WORD_CLASSES]]))
    word_class = np.zeros(len(alone), dtype=np.int64)
    word_class[alone != END] = np.arange(1, len(alone))
    by_ending = counts.filter(~F.col("word").isin([int(x) for x in alone.view(np.int64)])).groupBy("ending").agg(
        F.sum(F.col("n") + 1).alias("mass")).orderBy(F.desc("mass"), "ending").toPandas()
    other = len(alone)
    ending_class = np.full(65536, other)
    chosen = by_ending["ending"].to_numpy()[:ENDING_CLASSES]
    ending_class[chosen] = other + 1 + np.arange(len(chosen))
    mass = np.ones(other + 1 + len(chosen))
    np.add.at(mass, ending_class[by_ending["ending"].to_numpy()], by_ending["mass"].to_numpy())
    ends = counts.filter(F.col("word") == int(END)).agg(F.sum("n")).first()[0] or 0
    n = dict(zip(words.tolist(), top["n"].tolist())) | {int(END): ends}
    mass[word_class] += [n[int(w)] + 1 for w in alone]
    order = np.argsort(words)
    return Vocabulary(alone, word_class, ending_class, mass, words[order], top["n"].to_numpy()[order])


class RecurrentModel:
    """A GRU over word classes with a softmax over the next class. Class 0 ends a document."""

    def __init__(self, mass: np.ndarray) -> None:
        rng, classes = np.random.default_rng(3), len(mass)
        self.inputs = rng.normal(0, 0.3, (classes, 3 * HIDDEN)).astype(np.float32)
        self.state = rng.normal(0, 0.2, (HIDDEN, 3 * HIDDEN)).astype(np.float32)
        self.output = rng.normal(0, 0.1, (HIDDEN, classes)).astype(np.float32)
        self.bias = np.log(mass / mass.sum()).astype(np.float32)

    def weights(self) -> list[np.ndarray]:
        return [self.inputs, self.state, self.output, self.bias]

    def flat(self) -> np.ndarray:
        return np.concatenate([w.ravel() for w in self.weights()])

    def load(self, flat: np.ndarray) -> None:
        at = 0
        for w in self.weights():
            w[...] = flat[at:at + w.size].reshape(w.shape)
            at += w.size

    def step(self, h: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The state after reading the classes ``last``, and what the backward pass needs."""
        given, own = self.inputs[last], h @ self.state
        gates = 0.5 + 0.5 * np.tanh(0.5 * (given[:, :2 * HIDDEN] + own[:, :2 * HIDDEN]))
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(given[:, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
        return new + keep * (h - new), (h, last, keep, reset, new, own[:, 2 * HIDDEN:])

    def log_probabilities(self, states: np.ndarray, classes: np.ndarray) -> np.ndarray:
        """Natural logarithms of the probabilities of ``classes`` after ``states``."""
        scores = states @ self.output + self.bias
        scores -= scores.max(axis=1, keepdims=True)
        right = scores[np.arange(len(scores)), classes]
        return right - np.log(np.exp(scores, out=scores).sum(axis=1))

    def gradients(self, h: np.ndarray, last: np.ndarray, following: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
        """Backpropagation through one window (classes by step and lane): the last state and the gradients."""
        held, states, going = [], [], (last > 0).astype(np.float32)[:, :, None]
        for x, on in zip(last, going):
            h, kept = self.step(h * on, x)
            held.append(kept)
            states.append(h)
        every, target, rows = np.concatenate(states), following.ravel(), np.arange(following.size)
        scores = every @ self.output
        scores += self.bias
        scores -= scores.max(axis=1, keepdims=True)
        np.exp(scores, out=scores)
        scores /= scores.sum(axis=1, keepdims=True) * len(target)
        scores[rows, target] -= np.float32(1 / len(target))
        d_output, d_bias = every.T @ scores, scores.sum(axis=0)
        back = (scores @ self.output.T).reshape(*last.shape, HIDDEN)
        before, keep, reset, new, own = (np.stack([kept[i] for kept in held]) for i in (0, 2, 3, 4, 5))
        by_new = (1 - keep) * (1 - new * new)
        # What a change of the state does to the three gates' inputs from the state before.
        slopes = np.stack([(before - new) * keep * (1 - keep), by_new * own * reset * (1 - reset), by_new * reset], axis=2)
        d_own, onward = np.empty_like(slopes), self.state.T.copy()
        carried = np.zeros_like(h)
        for t in range(len(last) - 1, -1, -1):
            back[t] += carried
            np.multiply(back[t][:, None], slopes[t], out=d_own[t])
            carried = (back[t] * keep[t] + d_own[t].reshape(-1, 3 * HIDDEN) @ onward) * going[t]
        d_state = before.reshape(-1, HIDDEN).T @ d_own.reshape(-1, 3 * HIDDEN)
        d_own[:, :, 2] = back * by_new
        read = np.zeros_like(scores)
        read[rows, last.ravel()] = 1
        return h, [read.T @ d_own.reshape(-1, 3 * HIDDEN), d_state, d_output, d_bias]

    def train(self, classes: np.ndarray, rate: float = 0.01) -> None:
        """One pass of truncated backpropagation over a row of documents, each ended by class 0.

        The row is cut into lanes of one length; its first words fill up the last lane.
        """
        lanes = max(1, min(LANES, len(classes) // (4 * WINDOW)))
        length = -(-len(classes) // lanes)
        following = np.resize(classes, (lanes, length)).T
        last = np.vstack([np.zeros((1, lanes), dtype=classes.dtype), following[:-1]])
        h = np.zeros((lanes, HIDDEN), dtype=np.float32)
        mean = [np.zeros_like(w) for w in self.weights()]
        square = [np.zeros_like(w) for w in self.weights()]
        for i, t in enumerate(range(0, length, WINDOW), 1):
            h, found = self.gradients(h, last[t:t + WINDOW], following[t:t + WINDOW])
            for w, g, m, s in zip(self.weights(), found, mean, square):
                m += 0.1 * (g - m)
                s += 0.01 * (g * g - s)
                w -= rate * (m / (1 - 0.9**i)) / (np.sqrt(s / (1 - 0.99**i)) + 1e-6)

    def document_scores(self, classes: np.ndarray, bounds: np.ndarray, scale: np.ndarray) -> np.ndarray:
        """Each document's sum of log10 P(class) minus ``scale`` of the class, over all its words."""
        sizes = np.diff(bounds)
        order = np.argsort(-sizes, kind="stable")
        starts, left = bounds[:-1][order], sizes[order]
        total, h = np.zeros(len(sizes)), np.zeros((len(sizes), HIDDEN), dtype=np.float32)
        last = np.zeros(len(sizes), dtype=np.int64)
        states, target, owner, held = [], [], [], 0

        def settle() -> None:
            seen = np.concatenate(target)
            gained = self.log_probabilities(np.concatenate(states), seen) / np.log(10) - scale[seen]
            total[:] += np.bincount(np.concatenate(owner), weights=gained, minlength=len(total))

        everyone = np.arange(len(sizes))
        active = int(np.searchsorted(-left, 0, "left"))
        for t in range(int(left[0]) if len(left) else 0):
            while active and left[active - 1] <= t:
                active -= 1
            h, _ = self.step(h[:active], last[:active])
            last = classes[starts[:active] + t]
            states.append(h)
            target.append(last)
            owner.append(everyone[:active])
            held += active
            if held >= SCORED_ROWS:
                settle()
                states, target, owner, held = [], [], [], 0
        if held:
            settle()
        out = np.empty_like(total)
        out[order] = total
        return out


def _with_ends(values: np.ndarray, bounds: np.ndarray, end: int) -> tuple[np.ndarray, np.ndarray]:
    """Add ``end`` after each document's values."""
    return np.insert(values, bounds[1:], end), bounds + np.arange(len(bounds))


def _trainer(vocabulary, flat: np.ndarray):
    def train(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for part in (s for b in batches for s in slices(b)):
            words = words_of(part.column("text"))
            found.append(_with_ends(vocabulary.value.classes(words), words.bounds, 0)[0].astype(np.uint8))
        if found:
            model, classes = RecurrentModel(vocabulary.value.mass), np.concatenate(found)
            model.load(flat)
            model.train(classes)
            yield _weighted(model.flat() * np.float64(len(classes)), len(classes))
    return train


def _weighted(total: np.ndarray, size: int) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([total.tobytes()], pa.binary()), pa.array([size], pa.int64())],
                                      names=["total", "size"])


def _add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sum several partitions' weights, so that few rows reach the driver."""
    total, size = None, 0
    for row in (r for b in batches for r in b.to_pylist()):
        found = np.frombuffer(row["total"])
        total, size = found if total is None else total + found, size + row["size"]
    if total is not None:
        yield _weighted(total, size)


def train_model(docs: DataFrame, vocabulary, mass: np.ndarray) -> RecurrentModel:
    """Train in all partitions at once and average, once in each round; every document has its turn."""
    model, turn = RecurrentModel(mass), F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS))
    for k in range(ROUNDS):
        sums = (docs.filter(turn == k).select("text").mapInArrow(_trainer(vocabulary, model.flat()), "total binary, size long")
                .repartition(8).mapInArrow(_add_up, "total binary, size long").collect())
        if sums:
            model.load(sum(np.frombuffer(r["total"]) for r in sums) / sum(r["size"] for r in sums))
    return model


SCORED_SCHEMA = ("row long, doc_id long, n_tokens long, frequent_known long, frequent_score double, "
                 "model_score double, rare array<long>")


def _scorer(vocabulary, flat: np.ndarray):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary.value
        model, row = RecurrentModel(known.mass), TaskContext.get().partitionId() << 40
        model.load(flat)
        value, scale = np.log10(known.frequent_counts + 1.0), np.log10(known.mass)
        for part in (s for b in batches for s in slices(b, size=12_000_000)):
            classes, sizes, sums, hits, rare, rare_sizes = [], [], [], [], [], []
            for piece in slices(part):
                words = words_of(piece.column("text"))
                classes.append(_with_ends(known.classes(words), words.bounds, 0)[0].astype(np.uint8))
                sizes.append(np.diff(words.bounds))
                at = np.minimum(np.searchsorted(known.frequent, words.hashes), max(0, len(known.frequent) - 1))
                held = known.frequent[at] == words.hashes if len(known.frequent) else np.zeros(len(at), dtype=bool)
                owner = np.repeat(np.arange(piece.num_rows), sizes[-1])
                sums.append(np.bincount(owner[held], weights=value[at[held]],
                                        minlength=piece.num_rows).astype(np.float64))
                hits.append(np.bincount(owner[held], minlength=piece.num_rows))
                rare.append(words.hashes[~held])
                rare_sizes.append(sizes[-1] - hits[-1])
            n_words = np.concatenate(sizes)
            bounds = np.concatenate([[0], np.cumsum(n_words + 1)])
            rare_bounds = np.concatenate([[0], np.cumsum(np.concatenate(rare_sizes))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + part.num_rows)), part.column("doc_id"), pa.array(n_words + 1),
                 pa.array(np.concatenate(hits).astype(np.int64)), pa.array(np.concatenate(sums)),
                 pa.array(model.document_scores(np.concatenate(classes), bounds, scale)),
                 pa.ListArray.from_arrays(pa.array(rare_bounds.astype(np.int32)), pa.array(np.concatenate(rare).view(np.int64)))],
                names=["row", "doc_id", "n_tokens", "frequent_known", "frequent_score", "model_score", "rare"])
            row += part.num_rows
    return score


def score_documents(docs: DataFrame, training: DataFrame) -> DataFrame:
    """Score every document under a model of the ``training`` documents (both doc_id, text).

    Returns one row per input row: doc_id, n_tokens (words and one end),
    n_known (those that training has), train_tokens, base_score (log10
    probability by smoothed word counts alone) and score (by the model). A null
    text counts as empty and scores its end alone. Repeated rows are scored
    each. Without training documents every word is unknown. Other columns are
    ignored; an empty table gives an empty result.
    """
    def texts(df: DataFrame) -> DataFrame:
        return df.select(F.col("doc_id").cast("long").alias("doc_id"),
                         F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))

    docs, training = texts(docs), texts(training)
    counts = stored(training.select("text").mapInArrow(_count_words, "word long, ending long, n long")
                    .groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")), "word-counts")
    totals = counts.agg(F.sum("n").alias("tokens"), F.count("*").alias("words"),
                        F.sum(F.when(F.col("word") == int(END), F.col("n"))).alias("ends")).first()
    tokens, ends = totals["tokens"] or 0, totals["ends"] or 0
    learned = learn_vocabulary(counts)
    vocabulary = docs.sparkSession.sparkContext.broadcast(learned)
    model = train_model(training, vocabulary, learned.mass)
    scored = stored(docs.mapInArrow(_scorer(vocabulary, model.flat()), SCORED_SCHEMA), "scored")
    rare = (scored.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word")
            .groupBy("row").agg(F.count("*").alias("rare_known"), F.sum(F.log10(F.col("n") + 1)).alias("rare_score")))
    weight = (F.col("frequent_score") + F.coalesce("rare_score", F.lit(0.0)) + F.log10(F.lit(ends + 1.0)))
    return scored.drop("rare").join(rare, "row", "left").select(
        "doc_id", "n_tokens",
        (F.col("frequent_known") + F.coalesce("rare_known", F.lit(0)) + (1 if ends else 0)).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (weight - F.col("n_tokens") * F.log10(F.lit(tokens + totals["words"] + 1.0))).alias("base_score"),
        (weight + F.col("model_score")).alias("score"))


def document_likelihoods(spark: SparkSession, path: str) -> DataFrame:
    """Every document's log-likelihood, learned from six sevenths of the documents."""
    docs = documents(spark, path)
    held_out = remainder("doc_id", 7) == 2
    return score_documents(docs, docs.filter(~held_out)).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
