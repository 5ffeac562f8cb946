"""Byte-pair encoding and decoding of whole texts.

A word's encoding is the one sequence of tokens in which merging would stop:
no merge across the border of two neighbours comes before the merges that built
them. The encoder looks for that sequence directly instead of replaying merges.
An Aho-Corasick automaton gives the longest token at every byte. A word takes
it if it is compatible with the token before it, else the next shorter one; with
none left, the word steps back by one token. A place that was left in this way
is never entered again, because each prefix of a word has only one encoding. The
work thus grows with the length of the word, however long it is.

All different words of a slice of texts advance together, one token a step.
Decoding copies the tokens' bytes from one string by a table of offsets.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from markbook.llm.storage import documents
from markbook.llm.words import mix, run_hashes, slices, text_bytes

NONE = -1
NEVER = np.iinfo(np.int64).max
WORD_BREAK = 256                     # a code after the 256 byte values
LAST_CLASSED = 0x32400               # letters, numbers and blanks all lie below this code point
LETTER, NUMBER, BLANK = 1, 2, 3
PAIR_SLOTS = 2**20
REMEMBERED_WORDS = 500_000
SLICE_BYTES = 1_000_000


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies.

    Bytes that print in Latin-1 stand for themselves; the others take the
    characters from 256 on, in order.
    """
    printing = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printing]
    return {chr(b): b for b in printing} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(maxsize=1)
def character_classes() -> np.ndarray:
    """Letter, number or blank for each code point, as the tokenizers library sees them."""
    classes = np.zeros(0x110000, dtype=np.uint8)
    points = np.array([c for c in range(LAST_CLASSED) if not 0xD800 <= c < 0xE000])
    text = "".join(map(chr, points))
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (BLANK, r"\s+")):
        others = np.zeros(len(points), dtype=bool)    # what is left when the matches are removed
        for _, (start, stop) in Split(Regex(pattern), behavior="removed").pre_tokenize_str(text):
            others[start:stop] = True
        classes[points[~others]] = kind
    return classes


class BytePairCodec:
    """Encoder and decoder for a byte-level BPE vocabulary in the tokenizers library's file format.

    The file must hold a BPE model without normaliser, whose byte-level splitter
    uses its standard pattern and adds no blank in front.
    """

    def __init__(self, file: str) -> None:
        with open(file, encoding="utf-8") as f:
            spec = json.load(f)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"], split.get("type"), split.get("add_prefix_space")) != ("BPE", "ByteLevel", False) or spec["normalizer"]:
            raise ValueError(f"{file} is not a plain byte-level BPE vocabulary")
        value = byte_characters()
        added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        texts = {i: bytes(value[c] for c in word) for word, i in model["vocab"].items() if word not in added}
        self.added = added
        self._offsets(texts | {i: word.encode() for word, i in added.items()})
        self._merges(model["vocab"], [m if isinstance(m, list) else m.split(" ") for m in model["merges"]])
        self._automaton(texts)
        self.pairs = np.full(PAIR_SLOTS, NONE, dtype=np.int64)
        self.fits = np.zeros(PAIR_SLOTS, dtype=bool)
        self._forget()

    def _offsets(self, texts: dict[int, bytes]) -> None:
        """The decoder's table: where each token's bytes start in one long string, and how many there are."""
        ordered = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.size = np.array([len(t) for t in ordered], dtype=np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.bytes = np.frombuffer(b"".join(ordered), dtype=np.uint8)

    def _merges(self, vocab: dict[str, int], merges: list[list[str]]) -> None:
        """Each token's two parts and the rank of the merge that makes it, and the ranks of all pairs."""
        n = len(self.size)
        self.left, self.right = np.full(n, NONE), np.full(n, NONE)
        self.rank = np.full(n, NONE)
        parts = np.array([(vocab[a], vocab[b], vocab[a + b]) for a, b in merges], dtype=np.int64).reshape(-1, 3)
        made = parts[:, 2]
        if len(np.unique(made)) < len(made):
            raise ValueError("a token is made by more than one merge")
        self.left[made], self.right[made], self.rank[made] = parts[:, 0], parts[:, 1], np.arange(len(made))
        keys = parts[:, 0] * n + parts[:, 1]
        order = np.argsort(keys)
        self.merge_keys, self.merge_ranks = np.append(keys[order], NEVER), np.append(order, NEVER)

    def _automaton(self, texts: dict[int, bytes]) -> None:
        """The automaton over all tokens that merging can reach, and each one's longest shorter prefix."""
        ids = np.array(sorted(texts), dtype=np.int64)
        merged = ids[self.rank[ids] >= 0]
        reached = np.ones(len(self.size), dtype=bool)
        reached[merged] = self._compatible(self.left[merged], self.right[merged], self.rank[merged])
        for i in merged[np.argsort(self.rank[merged])]:    # a token is reached only if its parts are
            reached[i] &= reached[self.left[i]] & reached[self.right[i]]
        known = {texts[i]: i for i in ids.tolist() if reached[i]}
        if any(bytes([b]) not in known for b in range(256)):
            raise ValueError("the vocabulary lacks a token for some byte")
        self.shorter = np.full(len(self.size), NONE)
        self.automaton = ahocorasick.Automaton()
        for word, i in known.items():
            self.automaton.add_word(word.decode("latin-1"), i.to_bytes(4, "little"))
            self.shorter[i] = next((known[word[:k]] for k in range(len(word) - 1, 0, -1) if word[:k] in known), NONE)
        self.automaton.make_automaton()

    def _pair_rank(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        keys = a * len(self.size) + b
        at = np.searchsorted(self.merge_keys, keys)
        return np.where(self.merge_keys[at] == keys, self.merge_ranks[at], NEVER)

    def _compatible(self, a: np.ndarray, b: np.ndarray, below: np.ndarray | int = NEVER) -> np.ndarray:
        """Whether merging leaves the border between the tokens ``a`` and ``b`` alone, up to the rank ``below``.

        The pieces at the border are followed back in time. The later of the two
        last merges is undone, and the pieces before it must not have merged with
        each other first. Of equal merges the left one comes first.
        """
        a, b = a.copy(), b.copy()
        until_a = np.broadcast_to(below, a.shape).astype(np.int64)    # a is merged into a longer piece at this rank
        until_b = until_a.copy()
        fits, open_ = np.ones(len(a), dtype=bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            rank = self._pair_rank(x, y)
            clash = (rank < until_a[open_]) & ((rank < until_b[open_]) | ((rank == until_b[open_]) & (rank < NEVER)))
            fits[open_[clash]] = False
            rank_x, rank_y = self.rank[x], self.rank[y]
            going = ~clash & ((rank_x >= 0) | (rank_y >= 0))
            undo_a = going & (rank_x > rank_y)
            undo_b = going & ~undo_a
            at = open_[undo_a]
            until_a[at], a[at] = rank_x[undo_a], self.right[x[undo_a]]
            at = open_[undo_b]
            until_b[at], b[at] = rank_y[undo_b], self.left[y[undo_b]]
            open_ = open_[going]
        return fits

    def compatible(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether two tokens can stand side by side, looked up in a table that fills as pairs occur."""
        keys = a * len(self.size) + b
        slots = (mix(keys.view(np.uint64)) % np.uint64(PAIR_SLOTS)).view(np.int64)
        fits, new = self.fits[slots], self.pairs[slots] != keys
        if new.any():
            fits[new] = self._compatible(a[new], b[new])
            self.fits[slots[new]], self.pairs[slots[new]] = fits[new], keys[new]
        return fits

    def encode_words(self, data: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of the words ``data[start:stop]`` in a row, and how many each word has."""
        sizes = stops - starts
        ends = np.cumsum(sizes + 1) - 1    # every word is followed by a break, at its end
        begins = ends - sizes
        codes = np.full(len(sizes) + int(sizes.sum()), WORD_BREAK, dtype="<u4")
        at = np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)
        codes[at] = data[at + np.repeat(starts - begins, sizes)]
        matches = self.automaton.iter(codes.tobytes().decode("utf-32-le"))
        token = np.frombuffer(b"".join(map(itemgetter(1), matches)), dtype="<i4").astype(np.int64)
        # Matches come by their last byte, and the byte's own token is the last of them.
        size = self.size[token]
        last = at[np.cumsum(size == 1) - (size == 1)]
        longest = np.full(len(codes), NONE)
        longest[last - size + 1] = token    # later matches from the same byte are longer

        came = np.full(len(codes), NONE)    # the token that ends before each place
        left_for_good = np.zeros(len(codes), dtype=bool)
        word = np.flatnonzero(sizes)
        place, option = begins[word], longest[begins[word]]
        while len(word):
            none = option == NONE
            to = np.where(none, place, place + self.size[option])
            take = ~none & ~left_for_good[to]
            joined = take & (place > begins[word])
            take[joined] = self.compatible(came[place[joined]], option[joined])
            came[to[take]] = option[take]
            left_for_good[place[none]] = True
            back = came[place[none]]
            place[none] -= self.size[back]
            option = np.where(take, longest[to], self.shorter[option])
            option[none] = self.shorter[back]
            place = np.where(take, to, place)
            going = place < ends[word]
            word, place, option = word[going], place[going], option[going]

        path = np.zeros(len(codes), dtype=bool)
        place, first = ends[sizes > 0], begins[sizes > 0]
        while len(place):
            path[place] = True
            place = place - self.size[came[place]]
            place, first = place[place > first], first[place > first]
        marks = np.concatenate([[0], np.cumsum(path)])
        return came[path], marks[ends + 1] - marks[begins]

    def _remembered(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray,
                    stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids that hold the encodings of all given words, and where each word's are; only unseen words are encoded."""
        if len(self.known) > REMEMBERED_WORDS:
            self._forget()
        keys = hashes.tolist()
        new = np.array([k not in self.known for k in keys], dtype=bool)
        ids, counts = self.encode_words(data, starts[new], stops[new])
        self.known.update(zip(hashes[new].tolist(), range(len(self.known_at), len(self.known_at) + len(counts))))
        self.known_at = np.concatenate([self.known_at, len(self.known_ids) + np.cumsum(counts) - counts])
        self.known_counts = np.concatenate([self.known_counts, counts])
        self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32)])
        word = np.fromiter(map(self.known.__getitem__, keys), dtype=np.int64, count=len(keys))
        return self.known_ids, self.known_at[word], self.known_counts[word]

    def _forget(self) -> None:
        self.known: dict[int, int] = {}    # the number of each word by its hash
        self.known_ids = np.zeros(0, dtype=np.int32)
        self.known_at, self.known_counts = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)

    def _word_starts(self, points: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        """Marks the first character of every word; ``firsts`` are the places where a text starts.

        Words are runs of letters, of numbers or of other characters with one
        space before them, English endings such as 's, and blanks. The last of
        several blanks before a word stands alone, or belongs to the word if it is a space.
        """
        n, kind = len(points), character_classes()[points]
        begin = np.zeros(n + 1, dtype=bool)
        begin[firsts] = begin[n] = True
        fresh = begin.copy()
        starts = begin.copy()
        starts[1:n] |= kind[1:] != kind[:-1]
        after = np.flatnonzero((kind[:-1] == BLANK) & (kind[1:] != BLANK) & ~fresh[1:n]) + 1
        starts[after - 1] = True
        starts[after] = points[after - 1] != ord(" ")

        mark = np.flatnonzero(starts[:n] & (points == ord("'")))
        padded = np.concatenate([points, [0, 0, 0]])
        one, two = padded[mark + 1], padded[mark + 2]
        alone = ~fresh[np.minimum(mark + 1, n)]
        short = alone & np.isin(one, [ord(c) for c in "stmd"])
        pair = np.zeros(len(mark), dtype=bool)
        for a, b in ("re", "ve", "ll"):
            pair |= (one == ord(a)) & (two == ord(b))
        pair &= alone & ~fresh[np.minimum(mark + 2, n)]
        starts[mark[short | pair] + 1] = False
        starts[mark[short] + 2] = True
        starts[mark[pair] + 3] = True
        return starts[:n]

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a column without nulls in a row, and each text's bounds in them."""
        data, bounds = text_bytes(column)
        if not len(data):
            return np.zeros(0, dtype=np.int64), np.zeros(len(column) + 1, dtype=np.int64)
        lead = np.flatnonzero((data & 0xC0) != 0x80)    # first byte of every character
        points = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype="<u4").astype(np.int64)
        special = self._added_tokens(column, bounds)
        edges = np.unique(np.concatenate([bounds[:-1][np.diff(bounds) > 0], special[:, 0], special[:, 1]]))
        firsts = np.searchsorted(lead, edges[edges < len(data)])
        starts = lead[self._word_starts(points, firsts)]
        stops = np.append(starts[1:], len(data))
        if len(special):
            inside = np.searchsorted(special[:, 0], starts, "right") - 1
            held = (inside >= 0) & (starts < special[inside, 1]) & (starts > special[inside, 0])
            starts = starts[~held]
            stops = np.append(starts[1:], len(data))
        hashes = run_hashes(mix(data.astype(np.uint64) + np.uint64(1)), starts, stops)
        words, first, same = np.unique(hashes, return_index=True, return_inverse=True)
        ids, at, counts = self._remembered(words, data, starts[first], stops[first])
        if len(special):
            whole = same[np.searchsorted(starts, special[:, 0])]
            ids = np.append(ids, special[:, 2])
            at[whole], counts[whole] = len(ids) - len(special) + np.arange(len(special)), 1
        sizes = counts[same]
        ends = np.cumsum(sizes)
        flat = ids[np.arange(int(ends[-1])) + np.repeat(at[same] - (ends - sizes), sizes)]
        return flat, np.concatenate([[0], ends])[np.searchsorted(starts, bounds)]

    def _added_tokens(self, column: pa.Array, bounds: np.ndarray) -> np.ndarray:
        """First byte, end and id of each added token that a text spells out."""
        found = []
        if self.added:
            pattern = re.compile(b"|".join(re.escape(t.encode()) for t in sorted(self.added, key=len, reverse=True)))
            for text, start in zip(column, bounds[:-1].tolist()):
                found += [(start + m.start(), start + m.end(), self.added[m[0].decode()])
                          for m in pattern.finditer(text.as_buffer())]
        return np.array(found, dtype=np.int64).reshape(-1, 3)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of a sequence of ids, in UTF-8; bytes that are none become replacement characters."""
        sizes = self.size[ids]
        ends = np.cumsum(sizes)
        if not len(ids):
            return b""
        found = self.bytes[np.arange(int(ends[-1])) + np.repeat(self.start[ids] - (ends - sizes), sizes)]
        return found.tobytes().decode("utf-8", errors="replace").encode()


@lru_cache(maxsize=1)
def codec(file: str) -> BytePairCodec:
    """One codec for all tasks of a worker process."""
    return BytePairCodec(file)


def _encoder(file: str):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, size=SLICE_BYTES)):
            ids, bounds = codec(file).encode(part.column("text"))
            data = ids.astype("<u4").tobytes()
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(np.diff(bounds)),
                 pa.array([data[4 * a:4 * b] for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())],
                names=["doc_id", "n_tokens", "ids"])
    return encode


def encode_documents(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Each document's token ids: doc_id, n_tokens and ids, a string of little-endian unsigned 32-bit numbers.

    Ids equal those of the tokenizers library for the same file, without special
    tokens around the text; an added token that a text spells out gets its own id.
    A null text counts as empty and has no ids. Repeated rows are each encoded.
    Other columns are ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.mapInArrow(_encoder(tokenizer_file), "doc_id long, n_tokens long, ids binary")


def _decoder(file: str):
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (s for b in batches for s in slices(b, "ids", SLICE_BYTES)):
            texts = [codec(file).decode(np.frombuffer(x.as_buffer(), dtype="<u4")) for x in part.column("ids")]
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary()).cast(pa.string())],
                                             names=[*part.schema.names, "text"])
    return decode


def decode_documents(encoded: DataFrame, tokenizer_file: str) -> DataFrame:
    """The rows of :func:`encode_documents` with their ``text`` again, special tokens included."""
    rows = encoded.select("doc_id", "n_tokens", "ids")
    return rows.mapInArrow(_decoder(tokenizer_file), "doc_id long, n_tokens long, ids binary, text string")


def byte_tokenizer() -> str:
    """The byte-level tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_round_trips(spark: SparkSession, path: str, tokenizer_file: str | None = None) -> DataFrame:
    """Encode and decode every document; return digests of its ids and of the decoded text."""
    file = tokenizer_file or byte_tokenizer()
    decoded = decode_documents(encode_documents(documents(spark, path), file), file)
    return decoded.select("doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"),
                          F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"))
