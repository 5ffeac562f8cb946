"""Token ids in files of directly addressable codes.

A shard holds the ids of many documents. Each id is cut into chunks of
``CHUNK_BITS`` bits, lowest first. Level 0 stores the lowest chunk of every id
and a bitmap that marks the ids which continue; level 1 stores the next chunk
of those, and so on. A directory gives the number of marks before every word of
the bitmap, so the place of an id in the next level, and with it any single id,
is found without decoding its neighbours.

Files are Parquet with one shard in a row. They are written by Spark's own
committer, so any shared storage works and a lost executor's files don't count.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from markbook.llm.storage import documents, stored
from markbook.llm.words import slices
from markbook.session import scratch_path

CHUNK_BITS = 8
DIRECTORY_BITS = 512
CACHED_WORDS = 800_000
PUNCTUATION = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"    # without the apostrophe, which can belong to a word
SHARD_SCHEMA = ("file long, shard long, doc_ids array<long>, n_tokens array<long>, total long, "
                "chunks array<binary>, continues array<binary>")


@dataclass
class Level:
    """One chunk of every id that reaches this level."""

    chunks: np.ndarray       # uint8
    continues: np.ndarray    # packed bits, one for each chunk
    ranks: np.ndarray = field(init=False)    # marks before each DIRECTORY_BITS bits

    def __post_init__(self) -> None:
        step = DIRECTORY_BITS // 8
        marks = np.bitwise_count(self.continues).astype(np.int64)
        sums = np.add.reduceat(marks, np.arange(0, len(marks), step)) if len(marks) else marks
        self.ranks = np.concatenate([[0], np.cumsum(sums)])

    def marked(self, i: int) -> bool:
        return bool(self.continues[i >> 3] >> (7 - (i & 7)) & 1)

    def rank(self, i: int) -> int:
        """How many chunks before the i-th continue."""
        block = i // DIRECTORY_BITS
        first, byte = block * DIRECTORY_BITS // 8, i >> 3
        whole = int(np.bitwise_count(self.continues[first:byte]).sum())
        part = int(self.continues[byte]) >> (8 - (i & 7)) if i & 7 else 0
        return int(self.ranks[block]) + whole + part.bit_count()


@dataclass
class DirectCodes:
    """A sequence of ids in which every id can be read alone."""

    levels: list[Level]

    @classmethod
    def encode(cls, ids: np.ndarray) -> DirectCodes:
        levels, rest = [], np.asarray(ids, dtype=np.uint32)
        while len(rest) or not levels:
            above = rest >> np.uint32(CHUNK_BITS)
            levels.append(Level((rest & np.uint32(2**CHUNK_BITS - 1)).astype(np.uint8), np.packbits(above > 0)))
            rest = above[above > 0]
        return cls(levels)

    def __len__(self) -> int:
        return len(self.levels[0].chunks)

    def __getitem__(self, i: int) -> int:
        value = 0
        for n, level in enumerate(self.levels):
            value |= int(level.chunks[i]) << (CHUNK_BITS * n)
            if not level.marked(i):
                break
            i = level.rank(i)
        return value

    def decode(self) -> np.ndarray:
        """All ids at once."""
        values = np.zeros(0, dtype=np.uint32)
        for level in reversed(self.levels):
            out = level.chunks.astype(np.uint32)
            out[np.unpackbits(level.continues, count=len(out)).view(bool)] |= values << np.uint32(CHUNK_BITS)
            values = out
        return values


class CachedTokenizer:
    """A tokenizer for which blanks and line breaks only separate words; remembers the ids of words.

    Punctuation after a word must be a piece of its own, as it is for tokenizers
    that split letters from other characters. Each word is then encoded once,
    whatever follows it.
    """

    def __init__(self, file: str) -> None:
        self.tokenizer = Tokenizer.from_file(file)
        self.known: dict[str, bytes] = {}    # words as they stand in texts
        self.parts: dict[str, bytes] = {}    # words without punctuation, and punctuation

    @staticmethod
    def _cut(word: str) -> tuple[str, ...]:
        """A word of letters and the punctuation after it, or the word as it is."""
        stem = word.rstrip(PUNCTUATION)
        return (stem, word[len(stem):]) if len(stem) < len(word) and stem.isalpha() else (word,)

    def encode(self, texts: list[str]) -> list[bytes]:
        """Each text's ids as little-endian 32-bit numbers, without special tokens."""
        split = [text.replace("\n", " ").split(" ") for text in texts]
        for cache in (self.known, self.parts):
            if len(cache) > CACHED_WORDS:
                cache.clear()
        known, parts = self.known, self.parts
        cut = {word: self._cut(word) for words in split for word in words if word not in known}
        new = list({part for pieces in cut.values() for part in pieces if part not in parts})
        for part, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
            parts[part] = struct.pack(f"<{len(found.ids)}I", *found.ids)
        known.update((word, b"".join([parts[part] for part in pieces])) for word, pieces in cut.items())
        return [b"".join([known[word] for word in words]) for words in split]


@lru_cache(maxsize=1)
def cached_tokenizer(file: str) -> CachedTokenizer:
    """One tokenizer for all tasks of a worker process, so that later tasks find the words of earlier ones."""
    return CachedTokenizer(file)


def _encoder(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end, shard = cached_tokenizer(tokenizer_file), np.array([end_id], dtype="<u4").tobytes(), 0
        for part in (s for b in batches for s in slices(b)):
            found = [ids + end for ids in tokenizer.encode(part.column("text").to_pylist())]
            codes = DirectCodes.encode(np.frombuffer(b"".join(found), dtype="<u4"))
            sizes = [len(ids) // 4 for ids in found]
            yield pa.RecordBatch.from_arrays(
                [part.column("file").slice(0, 1), pa.array([shard], pa.int64()),
                 pa.array([part.column("doc_id").to_pylist()], pa.list_(pa.int64())),
                 pa.array([sizes], pa.list_(pa.int64())), pa.array([sum(sizes)], pa.int64()),
                 pa.array([[x.chunks.tobytes() for x in codes.levels]], pa.list_(pa.binary())),
                 pa.array([[x.continues.tobytes() for x in codes.levels]], pa.list_(pa.binary()))],
                names=["file", "shard", "doc_ids", "n_tokens", "total", "chunks", "continues"])
            shard += 1
    return encode


def write_token_files(docs: DataFrame, out: str, tokenizer_file: str, end_id: int = 1) -> None:
    """Encode every document and write the ids, in ascending order of doc_id, to files under ``out``.

    ``end_id`` follows each document. A null text counts as empty and gives the
    end id alone. Rows without a doc_id come first; repeated rows are each
    written. Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    ordered = texts.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = ordered.select(F.spark_partition_id().cast("long").alias("file"), "doc_id", "text")
    files.mapInArrow(_encoder(tokenizer_file, end_id), SHARD_SCHEMA).write.parquet(out)


def shard_codes(chunks: list[bytes], continues: list[bytes]) -> DirectCodes:
    """The ids of one stored shard."""
    return DirectCodes([Level(np.frombuffer(a, np.uint8), np.frombuffer(b, np.uint8)) for a, b in zip(chunks, continues)])


def _reader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for row in (r for b in batches for r in b.to_pylist()):
        ids = shard_codes(row["chunks"], row["continues"]).decode().astype("<u4", copy=False)
        ends = np.cumsum(row["n_tokens"], dtype=np.int64)
        starts = ends - np.array(row["n_tokens"], dtype=np.int64)
        yield pa.RecordBatch.from_arrays(
            [pa.array(row["doc_ids"], pa.int64()), pa.array(starts + row["before"]), pa.array(ends - starts),
             pa.array([zlib.crc32(ids[a:b].tobytes()) for a, b in zip(starts, ends)], pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def read_token_files(spark: SparkSession, out: str) -> DataFrame:
    """Read the files back: each document's place among all ids, its number of ids and their checksum."""
    shards = spark.read.parquet(out)
    # One row for each shard, without its ids: a small table even for a very large corpus.
    sizes = shards.select("file", "shard", "total")
    per_file = sizes.groupBy("file").agg(F.sum("total").alias("size"))
    ahead = per_file.select("file", (F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("ahead"))
    within = F.sum("total").over(Window.partitionBy("file").orderBy("shard")) - F.col("total")
    before = stored(sizes.withColumn("within", within).join(ahead, "file").select(
        "file", "shard", (F.col("ahead") + F.col("within")).alias("before")), "shard-starts")
    return shards.join(before, ["file", "shard"]).select("doc_ids", "n_tokens", "chunks", "continues", "before").mapInArrow(
        _reader, "doc_id long, start long, n_tokens long, ids_crc32 long")


def word_tokenizer() -> str:
    """The lower-case word tokenizer in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def document_tokens(spark: SparkSession, path: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's token ids and return what the files hold."""
    out = scratch_path(spark, "token-files")
    write_token_files(documents(spark, path), out, tokenizer_file or word_tokenizer())
    return read_token_files(spark, out)
