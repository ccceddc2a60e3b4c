"""Held-out accuracy on invented languages, and texts that have no language."""

import random

from workplan.llm import language

PARTS = {"aa": "ka lo mi ten sur", "bb": "zü grö ach tzel wim", "cc": "ción que lla ños dor"}


def sentence(rng, lang, n=30):
    parts = PARTS[lang].split()
    return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy_and_odd_texts(spark):
    rng = random.Random(7)
    rows = [(i, sentence(rng, lang), lang, "x") for i, lang in enumerate(rng.choices(list(PARTS), k=300))]
    # Made-up noise: texts without a label, labels without a text.
    odd = [(900, None, "aa", "x"), (901, "", None, "x"), (902, "123 %% ..", "bb", "x"), (903, "漢字", None, "x")]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")
    model = language.train(docs.where("doc_id % 3 <> 0"))
    assert model.languages == ["aa", "bb", "cc"]
    found = docs.withColumn("p", language.language_of(docs, model)).collect()
    held = [r for r in found if r.doc_id % 3 == 0 and r.doc_id < 900]
    assert sum(r.p.lang_pred == r.lang for r in held) >= 0.98 * len(held)
    assert {r.doc_id: r.p.lang_pred for r in found if r.doc_id in (900, 901, 902)} == dict.fromkeys((900, 901, 902), "und")
    assert all(0 <= r.p.score <= 1 for r in found)
    kept = language.keep_identified(docs, model)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(range(300))


def test_copies_of_a_text_count_once(spark):
    rng = random.Random(5)
    few = [(sentence(rng, "aa", 30), "aa") for _ in range(20)]
    docs = spark.createDataFrame(few * 100 + [(sentence(rng, "bb", 30), "bb") for _ in range(20)], "text string, lang string")
    model, once = (language.train(d, sample_docs=20) for d in (docs, docs.distinct()))
    assert all(model.predict(text)[0] == "aa" for text, _ in few)
    assert all((a == b).all() for a, b in zip(model.planes, once.planes))


def test_long_text_counts_whole(monkeypatch):
    text = sentence(random.Random(1), "aa", 3000)
    whole = sum(len(g) for g in language.grams(text))
    monkeypatch.setattr(language, "SLICE", 1000)
    assert sum(len(g) for g in language.grams(text)) == whole


def test_nothing_learnt(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = language.train(empty)
    assert model.predict("some text") == ("und", 0.0)
    assert empty.withColumn("p", language.language_of(empty, model)).count() == 0
