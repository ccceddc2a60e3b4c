"""Counts against the unigram model of the tokenizers library, ties included."""

import random
import tracemalloc

from tokenizers import Tokenizer, models, pre_tokenizers

from workplan.llm.token_counts import Counter, read_pieces, token_counts


def library(pieces, byte_tokens):
    vocab = [("<unk>", 0.0 if not pieces else min(s for _, s in pieces)), *pieces]
    if byte_tokens:
        vocab += [(f"<0x{b:02X}>", min(s for _, s in pieces)) for b in range(256)]
    t = Tokenizer(models.Unigram(vocab, unk_id=0, byte_fallback=byte_tokens))
    t.pre_tokenizer = pre_tokenizers.Metaspace(replacement="▁", prepend_scheme="always", split=True)
    return t


def random_texts(parts, n, seed):
    rng = random.Random(seed)
    return ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(n)]


def test_ties_and_unknown_characters():
    pieces = [("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("ba", -2.0), ("aba", -3.0), ("▁a", -3.0), ("bb", -1.5)]
    for byte_tokens in (True, False):
        counter, exact = Counter(pieces, byte_tokens), library(pieces, byte_tokens)
        for text in random_texts(["a", "b", " ", "é", "漢", "\n"], 3000, 3):
            assert counter.count_text(text) == len(exact.encode(text, add_special_tokens=False).ids), repr(text)


def test_table(spark):
    pieces = read_pieces()
    exact = library(pieces, True)
    texts = random_texts(["the", " ", "ing", "ción", "zq", "\n", "  ", "12", "漢", ". ", "er"], 400, 8) + ["x" * 20_000, " ", ""]
    rows = [(i, t, "s") for i, t in enumerate(texts)] + [(0, texts[0], "s"), (None, None, "s")]
    got = token_counts(spark.createDataFrame(rows, "doc_id long, text string, n_tokens string"), pieces).collect()
    assert len(got) == len(rows)
    for r in got:
        text = "" if r.doc_id is None else texts[r.doc_id]
        assert (r.n_tokens, r.n_chars) == (len(exact.encode(text, add_special_tokens=False).ids), len(text)), repr(text)
    assert token_counts(spark.createDataFrame([], "doc_id long, text string"), pieces).count() == 0


def test_memory_stays_near_the_size_of_the_text():
    counter = Counter([("a", -1.0), ("aa", -1.5), ("b", -1.0)])
    text = "aab" * 400_000
    tracemalloc.start()
    try:
        assert counter.count(text) == 800_000
        assert tracemalloc.get_traced_memory()[1] < 5 * len(text)
    finally:
        tracemalloc.stop()
