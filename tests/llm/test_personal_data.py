"""Plain finds against the patterns as written; disguises map back to their source."""

import random
import re

from workplan.llm.personal_data import DISGUISES, TO_LATIN, find_personal_data, find_plain, may_disguise, personal_data


def by_pattern(text):
    """The same identifiers by one regular expression each."""
    def luhn(d):
        return sum(sum(divmod(int(c) * (1 + i % 2), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text) if all(int(p) < 256 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            if low <= len(digits) <= high and (kind == "phone" or luhn(digits)):
                out.append((kind, *m.span()))
    return out


def test_plain_finds_match_patterns():
    rng = random.Random(11)
    parts = ["a", "b.c", "@", ".", "..", "1", "25", "255", "256", "007", " ", "-", "+", "+1", "(", ") ", "4111 1111 1111 1111", "é", "x@y.z", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert find_plain(text) == by_pattern(text), text


def test_disguises():
    # Invented identifiers in disguise.
    cases = {
        "write jane.roe (at) mail [dot] example (dot) org now": ("email", "jane.roe (at) mail [dot] example (dot) org"),
        "or jo at example dot com please": ("email", "jo at example dot com"),
        "jоe@exаmple.com": ("email", "jоe@exаmple.com"),
        "ring plus one five five five two three six eight one nine!": ("phone", "plus one five five five two three six eight one nine"),
        "card ４１１１ １１１１ １１１１ １１１１ ok": ("card", "４１１１ １１１１ １１１１ １１１１"),
        "host one nine two dot one six eight dot one dot two.": ("ip", "one nine two dot one six eight dot one dot two"),
        "call plus 49 170 1234567": ("phone", "plus 49 170 1234567"),
        "jane ( at ) example.com": ("email", "jane ( at ) example.com"),
        "jane@example [ . ] com": ("email", "jane@example [ . ] com"),
        "ring +49 ſeven nıne 170 12345": ("phone", "+49 ſeven nıne 170 12345"),
        "a\u200bb@ex\u200bample.com": ("email", "a\u200bb@ex\u200bample.com"),
    }
    for text, (kind, source) in cases.items():
        assert (kind, source) in [(k, text[a:b]) for k, a, b, _ in find_personal_data(text)], text
    for text in ("we met at noon. Then one of the two left", "look at that dot there", "all at once (at home)", ""):
        assert find_personal_data(text) == []


def test_no_disguise_is_passed_over():
    rng = random.Random(12)
    parts = ["at", "AT", "@", ".", "dot", "Dot", "plus", "PLUS", "(", "[", "{", ")", "]", "}", " ", "  ", "\t", "\u00a0", "\n", "7", "Seven", "ſix", "nİne", "a", "com", "-", "\u200b"]
    for _ in range(50_000):
        latin = "".join(rng.choices(parts, k=rng.randint(1, 9))).translate(TO_LATIN)
        assert may_disguise(latin) or not DISGUISES.search(latin), latin


def test_plain_finds_stay_and_long_texts_end():
    text = "b@c.de or c (at) d.ef, three 10.0.0.1 " + "9" * 200_000 + " " * 100_000 + "a" * 100_000 + "@"
    found = find_personal_data(text)
    assert [x[:3] for x in found if x[3]] == find_plain(text)
    assert [text[a:b] for k, a, b, _ in found if k == "email"] == ["b@c.de", "c (at) d.ef"]


def test_table(spark):
    rows = [(1, "x@y.zz", "s"), (1, "x@y.zz", "s"), (2, None, "s"), (None, "", "s")]
    got = personal_data(spark.createDataFrame(rows, "doc_id long, text string, spans string")).collect()
    assert sorted(len(r.spans) for r in got) == [0, 0, 1, 1]
    assert personal_data(spark.createDataFrame([], "doc_id long, text string")).count() == 0
