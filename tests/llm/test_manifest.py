"""Manifests against trees built one node at a time."""

import hashlib

import pytest
from pyspark.sql import functions as F

from workplan.llm import manifest

# Made up for the test: groups of one, of a few and of many rows, odd values and repeated rows.
ROWS = [(i, "big", f"text {i}", i) for i in range(0, 300, 2)] + [
    (7, None, "é" * 3000, 1), (1, "one", None, None), (5, "few", "", 1), (4, "few", "-", 1), (4, "few", "-", 1), (None, "few", "0:", None)]


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def climb(nodes, fanout):
    """The top of a list of nodes, and the siblings of each."""
    under, proofs = [[i] for i in range(len(nodes))], [[] for _ in nodes]
    while len(nodes) > 1:
        runs = range(0, len(nodes), fanout)
        for a in runs:
            for k in range(a, min(a + fanout, len(nodes))):
                for i in under[k]:
                    proofs[i].append("".join(nodes[a:k] + nodes[k + 1:a + fanout]))
        nodes, under = [h(*nodes[a:a + fanout]) for a in runs], [sum(under[a:a + fanout], []) for a in runs]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for r in rows:
        groups.setdefault(r[1], []).append((r[0] is not None, r[0] or 0, leaf(r)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [climb([x[2] for x in sorted(groups[g])], fanout) for g in order]
    root, above = climb([t[0] for t in trees], fanout)
    return sorted((x[2], t[0], root, h(*p, *up)) for g, t, up in zip(order, trees, above) for x, p in zip(sorted(groups[g]), t[1]))


@pytest.mark.parametrize("fanout, leaves", [(2, 8), (3, 9), (2, 1024)])
def test_tree_and_proofs(spark, monkeypatch, fanout, leaves):
    monkeypatch.setattr(manifest, "LEAVES", leaves)
    docs = spark.createDataFrame(ROWS, "doc_id long, lang string, text string, n long").repartition(4)
    found = manifest.with_proofs(docs.withColumn("leaf", manifest.row_digest(*docs.columns)), "lang", "doc_id", "leaf", fanout)
    got = found.select("*", manifest.proof_digest(F.col("proof")).alias("p"), manifest.fold(F.col("leaf"), F.col("proof")).alias("back"),
                       manifest.fold(manifest.row_digest("doc_id", "lang", "text", F.lit(-1)), F.col("proof")).alias("forged")).collect()
    assert sorted((r.leaf, r.subroot, r.root, r.p) for r in got) == expected(ROWS, fanout)
    assert all(r.back == r.root != r.forged for r in got)


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, lang string, leaf string")
    assert manifest.with_proofs(none, "lang", "doc_id", "leaf").count() == 0
