"""The codec against the tokenizers library; all texts are made up for the test."""

import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from markbook.llm import bpe_codec

PIECES = ["a", "s", "t", "ll", "re", "'", "'s", "'re", "'ll", "'S", " ", "  ", "\n", "\t", "1", "23", "²", "!", "--", "é", "漢", "字",
          "\U0001f600", "<|endoftext|>", "<|endoftext", "|>", "the", "ing", " the", "aaaa", "\x1c", "　", "́", "A", "ñ"]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(bpe_codec.byte_tokenizer())


def encoded(texts):
    ids, bounds = bpe_codec.codec(bpe_codec.byte_tokenizer()).encode(pa.array(texts, pa.string()))
    return [ids[a:b].tolist() for a, b in zip(bounds[:-1], bounds[1:])]


def expected(library, texts):
    return [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]


def test_mixed_texts(library):
    rng = random.Random(5)
    texts = ["".join(rng.choice(PIECES) for _ in range(rng.randrange(30))) for _ in range(5000)]
    assert encoded(texts) == expected(library, texts)


def test_words_that_need_steps_back(library):
    """Random letters often make the longest token a wrong start."""
    rng = random.Random(6)
    texts = ["".join(rng.choice("aeinorst") for _ in range(rng.randrange(1, 40))) for _ in range(5000)]
    assert encoded(texts) == expected(library, texts)


def test_very_long_words_and_texts(library):
    rng = random.Random(7)
    texts = ["a" * 20_000, "ab" * 9000, " " * 5000, "=-" * 7000, "".join(rng.choice("abcdefgh") for _ in range(30_000)),
             " ".join(rng.choice(PIECES) for _ in range(400_000))]
    assert encoded(texts) == expected(library, texts)


def test_decoding_any_ids(library):
    """Cut characters decode to replacement characters, as the library has it."""
    rng = random.Random(8)
    rows = [[rng.randrange(50257) for _ in range(8)] for _ in range(2000)] + [[]]
    codec = bpe_codec.codec(bpe_codec.byte_tokenizer())
    assert [codec.decode(np.array(r, dtype=np.int64)).decode() for r in rows] == [
        library.decode(r, skip_special_tokens=False) for r in rows]


def test_documents(spark, library, tmp_path):
    texts = [None, "", "It's one <|endoftext|> text.", "  \n\t ", "ß é 漢字", "It's one <|endoftext|> text."]
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)] + [(2, texts[2], None, None), (None, "no id", "x", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, n_tokens int")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = sorted(map(tuple, bpe_codec.document_round_trips(spark, str(tmp_path)).collect()), key=str)
    want = []
    for i, text, *_ in rows:
        ids = np.array(expected(library, [text or ""])[0], dtype="<u4")
        want.append((i, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    assert got == sorted(want, key=str)
    decoded = bpe_codec.decode_documents(bpe_codec.encode_documents(docs, bpe_codec.byte_tokenizer()), bpe_codec.byte_tokenizer())
    assert {(r.doc_id, r.text) for r in decoded.collect()} == {(i, t or "") for i, t, *_ in rows}
    assert bpe_codec.encode_documents(docs.limit(0), bpe_codec.byte_tokenizer()).count() == 0


def test_other_vocabularies_are_refused():
    with pytest.raises(ValueError):
        bpe_codec.BytePairCodec(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
