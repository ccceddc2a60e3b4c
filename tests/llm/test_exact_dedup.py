"""Duplicate groups against plain grouping, and tries that must spill."""

import hashlib
import random
from collections import defaultdict

from workplan.llm.exact_dedup import PatriciaTrie, better, drop_exact_duplicates, exact_duplicates

ROWS = [
    (5, "a b", "x"), (3, "ab", "x"), (9, "a\tb ", "x"), (2, "a  b", "x"), (7, None, "x"), (8, "  ", "x"), (1, "", None),
    (4, "abc", "x"), (4, "abc", "x"), (4, "other", "x"), (None, "a b", "x"), (None, "a b", "y"), (11, "é" * 50_000, "x"),
    (12, "é" * 50_000 + "\n", "x"),
]


def expected(rows):
    groups = defaultdict(list)
    for i, t, _ in rows:
        t = t or ""
        groups["".join(c for c in t if c not in " \t\n\v\f\r")].append((-len(t), i is None, i or 0, i))
    return {hashlib.sha256(k.encode()).hexdigest(): (min(g)[3], len(g)) for k, g in groups.items()}


def test_groups(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string").repartition(3)
    got = exact_duplicates(docs).collect()
    assert len(got) == len(ROWS)
    groups = expected(ROWS)
    assert {r.text_sha256: (r.keep_id, r.group_size) for r in got} == groups
    kept = [r for r in got if r.kept]
    assert len(kept) == len(groups) and all(r.doc_id == r.keep_id for r in kept)


def test_filter_keeps_columns_and_one_row_per_group(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, kept string")
    left = drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert left.count() == len(expected(ROWS))


def test_empty_table(spark):
    assert exact_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_trie_spills_subtrees_and_stays_exact():
    rng = random.Random(1)
    texts = ["".join(rng.choices("ab", k=rng.randint(0, 9))).encode() * 3 for _ in range(4000)]
    trie, plain = PatriciaTrie(limit=3000), {}
    for i, t in enumerate(texts):
        best = (len(t), i, 1)
        trie.insert(t, best)
        plain[t] = better(plain[t], best) if t in plain else best
    assert trie.spilled
    found = list(trie.items())
    assert len(found) == len(plain) and dict(found) == plain


def test_trie_spills_texts_with_a_long_common_start():
    rng = random.Random(2)
    texts = [b"common start " * 400 + rng.randbytes(500) for _ in range(200)] + [b"common start " * 400, b"common"]
    trie = PatriciaTrie(limit=10_000)
    for i, t in enumerate(texts):
        trie.insert(t, (len(t), i, 1))
    assert trie.spilled
    assert dict(trie.items()) == {t: (len(t), i, 1) for i, t in enumerate(texts)}
