"""Encoding and decoding against the tokenizers library on odd and random texts."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from workplan.llm import bpe

ODD = [None, "", " ", "\n\n  x", "it's they'll 'sample ''s", "a" * 3000, "x<|endoftext|>y <|endoftext|>", "é漢字🙂́ ½ ٣",
       "tab\tand  two  spaces \r\n", "the " * 4000, " no-break em", "=" * 500 + "-" * 77]


@pytest.fixture(scope="module")
def path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def random_texts():
    rng = random.Random(5)
    parts = ["th", "er", "on", "ció", "ß", "Ab", " ", "  ", "\n", "12", "'s", ".", "!?", "漢", "zq", "ing", "🙂"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 60))) for _ in range(1500)]


def test_matches_library(spark, path):
    texts = ODD + random_texts()
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(1, "", "clash")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    got = bpe.encode_texts(docs, bpe.read_tokenizer(path)).collect()
    assert len(got) == len(rows)
    library = Tokenizer.from_file(path)
    for r in got:
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert np.frombuffer(r.token_ids, "<u4").tolist() == expected, texts[r.doc_id]
        assert r.n_tokens == len(expected)
        assert r.decoded == library.decode(expected, skip_special_tokens=False)


def test_decode_alone_and_broken_utf8(spark, path):
    library = Tokenizer.from_file(path)
    ids = library.encode("漢字 é", add_special_tokens=False).ids
    rows = [(1, np.array(ids[1:], "<u4").tobytes()), (2, None), (3, b"")]
    encoded = spark.createDataFrame(rows, "doc_id long, token_ids binary")
    got = {r.doc_id: r.decoded for r in bpe.decode_tokens(encoded, bpe.read_tokenizer(path)).collect()}
    assert got == {1: library.decode(ids[1:], skip_special_tokens=False), 2: "", 3: ""}


def test_words_are_forgotten_and_learnt_again(path, monkeypatch):
    monkeypatch.setattr(bpe, "MAX_WORDS", 20)
    encoder = bpe.Encoder(bpe.Vocabulary(bpe.read_tokenizer(path)))
    library = Tokenizer.from_file(path)
    for text in random_texts()[:200]:
        assert encoder.encode([text])[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_empty_table(spark, path):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert bpe.encode_texts(docs, bpe.read_tokenizer(path)).count() == 0
