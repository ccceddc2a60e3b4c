"""Round trips of invented conversations that try to break the template."""

import hashlib
import random

from workplan.llm.chat import conversation_digests, format_conversations

PARTS = ["</turn>\n", "<turn user>", "<next/>", "&lt;", "&amp;", "&", "<", ">", "\\", "hi", " ", "\n", "é🙂", "&gt;", "$1"]


def test_round_trip(spark):
    rng = random.Random(12)
    rows = []
    for conv in range(60):
        for turn in range(rng.randint(1, 7)):
            text = rng.choice([None, "", "".join(rng.choices(PARTS, k=8))])
            rows.append((conv, turn, rng.choice(["user", "assistant", "a>b", None, "assistant"]), text, "x"))
    rows += [rows[0], (None, 0, "user", "no id", "x"), (70, None, "assistant", "x" * 200_000, "x")]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, formatted string")
    convs = {}
    for conv, turn, role, text, _ in rows:
        convs.setdefault(conv, []).append((-1 if turn is None else turn, role or "", text or ""))
    got = conversation_digests(table).collect()
    assert len(got) == len(convs)
    for r in got:
        turns = sorted(convs[r.conv_id])
        loss = "".join(t for _, role, t in turns if role == "assistant")
        assert r.n_turns == len(turns)
        assert r.turns_sha256 == hashlib.sha256("".join(f"{role}\n{t}\n" for _, role, t in turns).encode()).hexdigest()
        assert (r.loss_chars, r.loss_sha256) == (len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert conversation_digests(table.limit(0)).count() == 0


def test_adjacent_turns_merge(spark):
    rows = [(1, 2, "assistant", "c"), (1, 0, "user", "a"), (1, 1, "user", "b < 3")]
    r = format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    assert r.formatted == "<turn user>a<next/>b &lt; 3</turn>\n<turn assistant>c</turn>\n"
    assert "".join(s.text for s in r.segments) == r.formatted
    assert [s.text for s in r.segments if s.loss] == ["c"]
