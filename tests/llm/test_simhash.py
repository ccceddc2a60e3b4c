"""Fingerprints by their definition; components against all pairs."""

import random

import numpy as np
import xxhash

from workplan.llm import simhash


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for c in "\t\n\v\f\r":
        words = words.replace(c, " ")
    words = [w for w in words.split(" ") if w]
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_components(items, max_bits):
    label = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            if (items[i] ^ items[j]).bit_count() <= max_bits and label[i] != label[j]:
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return label


def test_components(spark):
    rng = random.Random(2)
    base = ["".join(rng.choices("abcdefg", k=5)) for _ in range(120)]
    texts = [None, "", "  \n", "Ab", "ab", "é É x", "one two three four", "one  two\tthree four"]
    for _ in range(12):
        words = rng.choices(base, k=rng.randint(40, 400))
        for _ in range(rng.randint(1, 12)):
            words = list(words)
            words[rng.randrange(len(words))] = rng.choice(base)
            texts.append(" ".join(words))
    rows = [(1000 - i, t, "x") for i, t in enumerate(texts)] + [(1000, None, "x"), (None, "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component string")
    got = simhash.near_duplicates(docs).collect()
    assert len(got) == len(rows)
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    label = slow_components(prints, 4)
    low = {}
    for (i, _, _), g in zip(rows, label):
        low[g] = min(low.get(g, 10**9), 10**9 if i is None else i)
    expected = sorted((str(i), f"{p:016x}", low[g]) for (i, _, _), p, g in zip(rows, prints, label))
    assert sorted((str(r.doc_id), r.fingerprint, r.component_id) for r in got) == expected
    left = simhash.drop_near_duplicates(docs)
    assert left.columns == docs.columns
    assert sorted(r.doc_id for r in left.collect()) == sorted(low.values())


def test_dense_groups_lose_no_link(spark, monkeypatch):
    """Thousands of fingerprints around few centres, with groups cut again and again."""
    monkeypatch.setattr(simhash, "DIRECT", 60)
    rng = np.random.default_rng(4)
    centres = rng.integers(0, 2**63, 3).tolist()
    items = sorted({c ^ sum(1 << int(b) for b in rng.choice(64, rng.integers(0, 7), replace=False)) for c in centres for _ in range(60)})
    links = [x for x in simhash.link_group(np.array(items, np.uint64), 4, list(range(64)))]
    place, label = {p: i for i, p in enumerate(items)}, list(range(len(items)))
    for a, b in np.concatenate(links).tolist():
        assert (a ^ b).bit_count() <= 4
        old, new = label[place[a]], label[place[b]]
        label = [new if x == old else x for x in label]
    slow = slow_components(items, 4)
    assert len(set(zip(label, slow))) == len(set(slow)) == len(set(label))


def test_empty_table(spark):
    assert simhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0
