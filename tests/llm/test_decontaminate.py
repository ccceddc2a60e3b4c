"""Containment against brute force, on invented items hidden in longer documents."""

import random
import re

from workplan.llm import decontaminate as d
from workplan.llm import rows as table_rows


def words(text):
    return re.findall(r"[\u4e00-\u9fff]|[^\W_\u4e00-\u9fff]+", (text or "").lower())


def shingles(text, width=5):
    found = words(text)
    return {tuple(found[i:i + width]) for i in range(len(found) - width + 1)} if width else set()


def tables(spark):
    rng = random.Random(9)
    vocabulary = ["".join(rng.choices("abcdeé", k=4)) for _ in range(300)]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.randint(5, 60)))) for i in range(30)]
    docs = []
    for n in range(150):
        words = rng.choices(vocabulary, k=rng.randint(0, 400))
        for _ in range(rng.randint(0, 2)):
            part = rng.choice(items)[1].split()
            for _ in range(rng.choice([0, 0, 1, 2, 4])):
                part[rng.randrange(len(part))] = rng.choice(vocabulary)
            at = rng.randint(0, len(words))
            words[at:at] = part
        docs.append((n, ", ".join(words).title(), "x"))
    # A short item and one in a script without spaces, each inside a long document.
    short, unspaced = "Too short, here", "若一个三角形的两边长为三和四那么第三边的长是多少"
    items += [(90, None), (91, short), (0, items[0][1]), (None, items[1][1]), (92, unspaced), (93, "?!")]
    docs += [(700, f"{docs[7][1]} {short.lower()} {docs[8][1]}", "x"), (701, f"中文{docs[9][1]}问题{unspaced}。答案", "x"), (702, unspaced[:12], "x")]
    docs += [(900, None, "x"), (901, "", "x"), docs[0], (None, docs[1][1], None), (3, "a clean text with the id of another", "x")]
    return (docs, items, spark.createDataFrame(docs, "doc_id long, text string, item_id string"),
            spark.createDataFrame(items, "item_id long, text string"))


def test_matches_brute_force(spark, monkeypatch):
    docs, items, doc_table, item_table = tables(spark)
    expected = set()
    for i, text, _ in docs:
        for k, item in items:
            width = min(5, len(words(item)))
            own, wanted = shingles(text, width), shingles(item, width)
            if wanted and 10 * len(own & wanted) >= 8 * len(wanted):
                expected.add((i, k, round(len(own & wanted) / len(wanted), 6)))
    assert len(expected) > 50 and {(700, 91, 1.0), (701, 92, 1.0)} <= expected
    for limit in (table_rows.BROADCAST_ROWS, 0):
        monkeypatch.setattr(table_rows, "BROADCAST_ROWS", limit)
        got = [(r.doc_id, r.item_id, round(r.containment, 6)) for r in d.contained_items(doc_table, item_table).collect()]
        assert len(got) == len(set(got)) and set(got) == expected
    left = d.drop_contaminated(doc_table, item_table)
    bad = {i for i, _, _ in expected}
    assert left.columns == doc_table.columns
    assert sorted(str(r.doc_id) for r in left.collect()) == sorted(
        str(i) for i, t, _ in docs if i not in bad or (i == 3 and t.startswith("a clean")))


def test_empty_tables(spark):
    _, _, docs, items = tables(spark)
    assert d.contained_items(docs.limit(0), items).count() == 0
    assert d.contained_items(docs, items.limit(0)).count() == 0
