"""The base score by its definition, a proper distribution, and held-out texts."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from workplan.llm import language_model as lm


def corpus():
    """Invented texts in which each word mostly decides the next."""
    rng = random.Random(4)
    after = {w: rng.choices(range(200), k=3) for w in range(230)}
    rows = []
    for i in range(400):
        word, words = rng.randrange(200), []
        for _ in range(rng.randint(0, 80)):
            words.append(f"W{word}")
            word = rng.choice(after[word]) if rng.random() < 0.9 else rng.randrange(230)
        rows.append((i, " ".join(words), "x"))
    return [*rows, rows[0], (900, None, "x"), (901, "", None), (None, "new words\tonly", "x")]


def test_scores(spark):
    rows = corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string, score string")
    got = lm.score_texts(docs, F.col("doc_id") % 5 != 0, class_tokens=3000).collect()
    assert len(got) == len(rows)
    tokens = [(i, [*(t or "").lower().split(), None]) for i, t, _ in rows]
    counts = Counter(t for i, ts in tokens if i is not None and i % 5 for t in ts)
    below = counts.total() + len(counts) + 1
    text_of = dict(tokens)
    for r in got:
        ts = text_of[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(ts), sum(t in counts for t in ts), counts.total())
        assert math.isclose(r.base_score, sum(math.log10((counts[t] + 1) / below) for t in ts), rel_tol=1e-9)
        assert r.score < 0
    held = [r for r in got if r.doc_id is not None and r.doc_id % 5 == 0]
    unigram = sum(r.base_score for r in held)
    assert sum(r.score for r in held) > 0.8 * unigram, "the word before must help"
    assert len({(r.doc_id, r.score) for r in got}) == len(rows) - 1


def test_probabilities_sum_to_one():
    rng = np.random.default_rng(1)
    words, contexts = 40, 6
    word, where = (x.ravel() for x in np.meshgrid(np.arange(words), np.arange(contexts)))
    count = rng.poisson(1.5, len(word)) * rng.integers(0, 2, len(word)) * (word < words - 1)
    count[where == 2] = 0
    chance = lm.class_probabilities(word, where, count, words, 0)
    known = np.bincount(word, count, words) > 0
    unseen = chance[word == words - 1]
    total = np.bincount(where, chance * known[word], contexts) + unseen
    assert np.allclose(total, 1.0)


def test_nothing_to_learn_from_and_empty(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    assert all(r.n_known == 0 and r.score == 0 for r in lm.score_texts(docs, F.lit(False)).collect())
    assert lm.score_texts(docs.limit(0), F.lit(True)).count() == 0


def test_more_documents_than_a_block_can_number(spark):
    docs = spark.range(70_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), F.col("id") % 7).alias("text"))
    found = lm.score_texts(docs, F.lit(True)).agg(F.count("*").alias("n"), F.sum("n_tokens").alias("tokens"), F.min("n_known").alias("known")).first()
    assert (found.n, found.tokens, found.known) == (70_000, 140_000, 2)


def test_each_previous_word_is_its_own_context(spark):
    # Invented texts: 3000 words, each always followed by one of its own.
    texts = [(i, " ".join(f"a{i} b{i}" for _ in range(5))) for i in range(3000)]
    docs = spark.createDataFrame([*texts, (3000, "a1 b2 a1 b2 a1 b2 a1 b2 a1 b2")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in lm.score_texts(docs, F.col("doc_id") < 3000, class_tokens=10_000).collect()}
    assert sum(score[i] for i in range(3000)) / 3000 > -9, "a word seen only before one other predicts it"
    assert score[3000] < score[1] - 10


def test_documents_of_a_frequent_word_do_not_gather(spark):
    docs = spark.range(0, 3000, 1, 1).select("id", F.lit(True).alias("learn"), F.lit("the the").alias("text"))
    dealt = docs.mapInArrow(lm.deal(1), "class long, block long, ids array<long>, " + ", ".join(f"{c} binary" for c in lm.DEALT[3:]))
    size = sum((F.coalesce(F.length(c), F.lit(0)) for c in lm.DEALT[3:]), F.lit(0))
    assert dealt.where("ids is null").agg(F.sum(size)).first()[0] < 200


def test_blocks_beyond_memory_add_up(monkeypatch):
    monkeypatch.setattr(lm, "HELD_PAIRS", 5)
    monkeypatch.setattr(lm, "HELD_BYTES", 10)
    held, a = lm.PairCounts(), np.arange(1, 9, dtype=np.uint64)
    for block in range(20):
        held.add(block, a.tobytes(), np.ones(8, np.uint32).tobytes(), a[::-1].astype(np.uint32).tobytes(), np.full(8, block, np.uint32).tobytes())
    keys, word, context, learnt = held.total()
    assert sorted(word) == sorted(context) == list(a) and set(learnt) == {190} and all(word + context == 9)
    assert [(b, sorted(k) == list(keys)) for b, _, k in held.read_blocks()] == [(b, True) for b in range(20)]


@pytest.mark.parametrize("customers, base, others", [(50, 0.02, 700), (500, 0.02, 700), (3000, 0.2, 700), (5, 0.3, 3), (40, 0.5, 2), (300, 0.001, 20_000)])
def test_tables_follow_the_seating_distribution(customers, base, others):
    """One word in a restaurant with others, each at a table of its own, against summing over all seatings."""
    discount, copies = 0.75, 100
    chance, tables = np.zeros(customers + 2), np.arange(customers + 2)
    chance[1] = 1
    for k in range(1, customers):  # the next customer sits at an old table or opens one
        opens = chance * (lm.STRENGTH + discount * (others + tables)) * base
        chance = chance * np.maximum(k - discount * tables, 0) + np.append(0, opens[:-1])
        chance /= chance.sum()
    seated = np.tile(np.append([customers], np.ones(others, int)), copies)
    room = lm.Restaurants(seated, np.repeat(np.arange(copies), others + 1), np.random.default_rng(1))
    room.discount, found = discount, []
    for _ in range(30):
        room.sweep(np.full(len(seated), base))
        found.append(room.tables[room.several].mean())
    assert math.isclose(np.mean(found[5:]), (chance * tables).sum(), rel_tol=0.1)
