"""Repeated strings against looking at every string in turn, on texts made up for the test."""

import random

import numpy as np
import pytest

from workplan.llm.repeated_text import Hasher, anchored_runs, remove_repeated


def expected(rows, length):
    seen, out = set(), {}
    for i, text in sorted(set(rows), key=lambda r: (r[0] is not None, r[0] or 0)):
        text = (text or "").encode()
        gone = bytearray(len(text))
        for a in range(len(text) - length + 1):
            if text[a:a + length] in seen:
                gone[a:a + length] = b"\1" * length
            seen.add(text[a:a + length])
        edges = [k for k in range(len(text) + 1) if (gone[k - 1] if k else 0) != (gone[k] if k < len(text) else 0)]
        out[i] = (list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(text, gone) if not g))
    return out


def corpus(rng):
    """Noise with shared passages, copies, near copies and monotonous stretches."""
    def noise(n):
        return "".join(rng.choices("abcdé \n", k=n))
    passages = [noise(n) for n in (30, 60, 61, 62, 90, 300)] + ["-" * 400, "ab" * 150]
    texts = [noise(rng.randint(0, 80)).join(["", *rng.choices(passages, k=rng.randint(0, 3)), ""]) for _ in range(120)]
    texts += [texts[3]] * 5 + [t[:100] + "#" + t[101:] for t in texts[:20]] + ["", None, "x" * 59, "x" * 60, "x" * 61]
    rows = list(zip(rng.sample(range(1000), len(texts)), texts)) + [(None, passages[5] + "!")]
    return rows + rows[:3]


@pytest.mark.parametrize("hot, sorted_bytes", [(20_000, 4_000_000), (2, 100)])
def test_same_as_looking_at_every_string(spark, hot, sorted_bytes):
    rows = corpus(random.Random(hot))
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(3)
    got = remove_repeated(docs, length=60, hot=hot, sorted_bytes=sorted_bytes).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: ([tuple(s) for s in r.removed], bytes(r.kept)) for r in got} == expected(rows, 60)


def test_runs_cover_each_string_once_however_the_text_is_cut():
    texts = [(t or "").encode() for _, t in corpus(random.Random(5))]
    text, ends = np.frombuffer(b"".join(texts), np.uint8), np.cumsum(list(map(len, texts)))
    for segment in (7, 128, 1 << 18):
        starts = [s + k for start, n, _, _ in anchored_runs(text, ends, 60, Hasher(segment + 60)) for s, m in zip(start, n) for k in range(m)]
        assert starts == [b - len(t) + k for t, b in zip(texts, ends) for k in range(len(t) - 59)]


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
