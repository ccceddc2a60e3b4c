"""Prefix tries against counting every prefix, on conversations made up for the test."""

import hashlib
import random

from workplan.llm.prefix_trie import prefix_trie

KIND = "conv_id long, turns array<struct<role:string,text:string>>, depth string"


def expected(rows):
    members, ends = {}, {}
    for conv, turns, _ in rows:
        own = tuple((r or "", t or "") for r, t in turns or [])
        for d in range(len(own) + 1):
            members.setdefault(own[:d], []).append(conv)
        ends.setdefault(own, []).append(conv)
    inner = {p[:-1] for p in members if p}
    out = []
    for p, convs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        saved = sum((len(members[q]) - 1) * len(q[-1][1].encode()) for q in below if q)
        out.append((min(convs), len(p), min(members[p[:-1]]) if p else None, len(convs), sum(q[:-1] == p for q in members if q),
                    sum(q not in inner for q in below), saved, hashlib.sha256(",".join(map(str, sorted(ends.get(p, [])))).encode()).hexdigest()))
    return sorted(out, key=str)


def test_trie(spark):
    rng = random.Random(4)
    rows = [(i, [(rng.choice("ua"), rng.choice(["é", "b", "", None])) for _ in range(rng.choice([0, 1, 2, 3, 5, 9, 17]))], "x") for i in range(150)]
    rows += [(1000 + i, rows[5][1], "x") for i in range(40)] + [(-3, None, "x"), (7, rows[7][1], "x"), (2000, [(None, "long ")] * 70, None)]
    got = prefix_trie(spark.createDataFrame(rows, KIND).repartition(4)).collect()
    assert sorted(map(tuple, got), key=str) == expected(rows)


def test_empty_table_and_only_turnless(spark):
    assert prefix_trie(spark.createDataFrame([], KIND)).count() == 0
    assert [tuple(r)[:7] for r in prefix_trie(spark.createDataFrame([(4, [], "")], KIND)).collect()] == [(4, 0, None, 1, 0, 1, 0)]
