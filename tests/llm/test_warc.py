"""Archives read back whole; the same pages give the same files."""

import base64
import hashlib
import random

from workplan.llm import warc

SCHEMA = "page_id long, url string, html string, digest string"


def pages():
    rng = random.Random(6)
    rows = [(i * 7 - 50, f"http://h{i}.example/a b?é={i}", "".join(rng.choices(["<p>", "é", "\r\n\r\n", "x" * 99], k=rng.randint(0, 60))), "x")
            for i in range(300)]
    same = [(1000 + i, None, rng.choice(["same", "", None, "y" * 5000]), "x") for i in range(60)]
    return rows + same + [same[-1], same[-1], (None, "u", "same", "x"), (None, "u", "alone", "x"), (2**62, "u", "far", "x"), (-(2**62), "u", "far", "x")]


def test_round_trip_and_revisits(spark, tmp_path):
    rows = pages()
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, SCHEMA).repartition(4)
    manifest = warc.write_archive(table, str(tmp_path / "a"), shard_bytes=60_000, file_bytes=3000).collect()
    assert len(manifest) > 5 and sum(r.records for r in manifest) == len(rows)
    found = warc.read_archive(spark, str(tmp_path / "a")).collect()
    assert len(found) == len(rows)
    payloads = [(i, (h or "").encode()) for i, _, h, _ in rows]
    first = {}
    for i, p in payloads:
        first[p] = min(first.get(p, 2**63), 2**63 if i is None else i)
    responses = {}
    for r in found:
        if r.record_type == "response":
            payload = bytes(r.payload)
            assert payload not in responses, "one response for each payload"
            responses[payload] = r.page_id
            assert r.refers_to is None and r.payload_bytes == len(payload)
            assert r.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
    assert responses == {p: None if i == 2**63 else i for p, i in first.items()}
    digests = {base64.b32encode(hashlib.sha1(p).digest()).decode(): (len(p), i) for p, i in responses.items()}
    assert all((r.payload_bytes, r.refers_to) == digests[r.payload_digest] for r in found if r.record_type == "revisit")

    again = warc.write_archive(table.repartition(3), str(tmp_path / "b"), shard_bytes=60_000, file_bytes=3000).collect()
    assert sorted(again) == sorted(manifest)


def test_empty_table(spark, tmp_path):
    assert warc.write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path / "a")).count() == 0
    assert warc.read_archive(spark, str(tmp_path / "a")).count() == 0


def test_shards_are_even_whatever_the_ids(spark, tmp_path):
    """One far-off id and many pages without id change nothing about the size of shards."""
    rows = [(None if i % 3 == 0 else i, "u", f"{i:04d}" * 250, "x") for i in range(600)] + [(2**62, "u", "far", "x")]
    manifest = warc.write_archive(spark.createDataFrame(rows, SCHEMA), str(tmp_path / "a"), shard_bytes=20_000).collect()
    assert 30 <= len(manifest) <= 32 and max(r.records for r in manifest) <= 22
