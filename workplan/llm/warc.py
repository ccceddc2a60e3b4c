"""Web pages as WARC archives: deterministic sharded writing, and reading back.

Records are sorted by page id and payload digest and cut into shards of equal
size at boundaries that follow from the table alone, so the same pages always
give the same files. Each shard is written record by record as gzip members, and a
new file starts when the current one reaches its compressed size. Headers,
record ids and digests are made anew from the payload. A file is written under
a temporary name and renamed when complete, and only files in the manifest,
which Spark commits last, belong to the archive; a retried or lost task leaves
nothing that a reader sees.

A page whose payload (at least ``min_revisit_bytes`` long) equals that of a
page with a smaller id is a ``revisit`` record without payload; all others are
``response`` records. A null html is an empty payload and a null url an empty
one. Rows that repeat a page id and payload are one response and revisits of
it. Pages without id come first and revisit a page with an id if one has the
same payload. An empty table gives an archive without files. Only the three
named columns are read, so other columns may have any name.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import uuid
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from workplan.llm.rows import small
from workplan.sinks.files import filesystem

SHARD_BYTES = 64_000_000  # payload of one shard, about
FILE_BYTES = 32_000_000  # compressed size at which a file is closed
EPOCH = "1970-01-01T00:00:00Z"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MANIFEST = "name string, records long, bytes long, sha256 string"


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def record_id(page_id: int | None, digest: str, copy: int = 0) -> str:
    """The same id for the same page, payload and copy, wherever it is written."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id} {digest} {copy}')}>"


def record(page_id: int | None, url: str, payload: bytes, refers_to: tuple[int | None] | None, copy: int, date: str) -> bytes:
    """One WARC record; ``refers_to`` holds the id of the page that has the payload, for a revisit."""
    digest = base32_sha1(payload)
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    fields = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": record_id(page_id, digest, copy),
              "WARC-Date": date, "WARC-Target-URI": quote(url, safe="%/:=&?~#+!$,;'@()*[]"), "WARC-Payload-Digest": f"sha1:{digest}"}
    if page_id is not None:
        fields["Page-ID"] = str(page_id)
    if refers_to:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": record_id(refers_to[0], digest)}
        if refers_to[0] is not None:
            fields["Refers-To-Page-ID"] = str(refers_to[0])
    else:
        block += payload
    fields |= {"WARC-Block-Digest": f"sha1:{base32_sha1(block)}", "Content-Type": "application/http; msgtype=response",
               "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


class ShardWriter:
    """Files of one shard, each complete before it gets its name."""

    def __init__(self, folder: str, shard: int, file_bytes: int) -> None:
        self.fs, self.base = filesystem(folder)
        self.fs.create_dir(self.base, recursive=True)
        self.shard, self.file_bytes, self.number, self.out = shard, file_bytes, 0, None

    def write(self, data: bytes) -> Iterator[tuple]:
        """Add a record; gives the manifest row of a file that this completes."""
        if self.out is None:
            self.name = f"pages-{self.shard:06d}-{self.number:04d}.warc.gz"
            self.temporary = f"{self.base}/.{self.name}.{uuid.uuid4().hex}.tmp"
            self.out, self.size, self.records, self.digest = self.fs.open_output_stream(self.temporary, compression=None), 0, 0, hashlib.sha256()
        packed = gzip.compress(data, 6, mtime=0)
        self.out.write(packed)
        self.digest.update(packed)
        self.size, self.records = self.size + len(packed), self.records + 1
        if self.size >= self.file_bytes:
            yield from self.close()

    def close(self) -> Iterator[tuple]:
        if self.out is not None:
            self.out.close()
            self.fs.move(self.temporary, f"{self.base}/{self.name}")
            yield self.name, self.records, self.size, self.digest.hexdigest()
            self.out, self.number = None, self.number + 1


def sort_key():
    """Text that sorts like (page id, digest), pages without id first."""
    number = F.lpad(F.hex(F.expr("page_id ^ shiftleft(1L, 63)")), 16, "0")
    return F.concat(F.when(F.col("page_id").isNull(), F.lit("0" * 17)).otherwise(F.concat(F.lit("1"), number)), F.substring(F.hex("digest"), 1, 16))


def shard_starts(sized: DataFrame, shard_bytes: int) -> np.ndarray:
    """The first sort key of every shard: where the bytes of all pages before reach the next ``shard_bytes``.

    The running sum is taken within sorted partitions and moved on by the
    bytes of the partitions before, so the result depends on the table only.
    Only one key for each shard comes to the driver.
    """
    keyed = sized.select(sort_key().alias("key"), "bytes")
    placed = keyed.repartitionByRange("key").sortWithinPartitions("key").withColumn("at", F.monotonically_increasing_id())
    placed = placed.checkpoint().withColumn("part", F.shiftright("at", 33))
    parts = placed.groupBy("part").agg(F.sum("bytes").alias("held"))
    parts = parts.select("part", (F.sum("held").over(Window.orderBy("part")) - F.col("held")).alias("before"))
    upto = F.sum("bytes").over(Window.partitionBy("part").orderBy("at"))
    begins = placed.withColumn("upto", upto).join(F.broadcast(parts), "part").select("key", (F.col("before") + F.col("upto") - F.col("bytes")).alias("begin"))
    starts = begins.groupBy(F.expr(f"begin div {shard_bytes}")).agg(F.min("key").alias("key")).select("key").distinct()
    return np.sort(np.array([r.key for r in starts.collect()], "S33"))


def shard_of(starts: np.ndarray):
    """A column with the shard of each page."""

    @F.pandas_udf("int")
    def find(keys: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(starts, keys.to_numpy().astype("S33"), side="right") - 1)

    return find(sort_key())


def write_archive(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                  min_revisit_bytes: int = 0, shard_bytes: int = SHARD_BYTES, file_bytes: int = FILE_BYTES, date: str = EPOCH) -> DataFrame:
    """Write every page to WARC files in ``folder``, a new folder; returns the manifest."""
    spark = pages.sparkSession
    read = pages.select(F.col(id_col).cast("long").alias("page_id"), F.coalesce(F.col(url_col), F.lit("")).alias("url"),
                        F.encode(F.coalesce(F.col(html_col), F.lit("")), "UTF-8").alias("payload"))
    read = read.withColumns({"digest": F.unhex(F.sha1("payload")), "bytes": F.octet_length("payload").cast("long")})
    sized = read.select("page_id", "digest", "bytes").checkpoint()
    starts = shard_starts(sized, shard_bytes)
    repeated = sized.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest").agg(
        F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1").select("digest", "first", F.lit(True).alias("repeated"))
    marked = read.join(small(repeated), "digest", "left").withColumn("shard", shard_of(starts))
    dealt = marked.repartitionById(max(1, len(starts)), "shard").sortWithinPartitions("shard", "page_id", "digest", "url")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        writer, before, copy = None, None, 0
        for batch in batches:
            done = []
            for shard, page_id, url, payload, digest, first, repeated in zip(*(c for c in batch.columns)):
                shard, page_id, digest, first = shard.as_py(), page_id.as_py(), digest.as_py(), first.as_py()
                if writer is None or writer.shard != shard:
                    done += writer.close() if writer else []
                    writer = ShardWriter(folder, shard, file_bytes)
                copy = copy + 1 if before == (page_id, digest) else 0
                before = (page_id, digest)
                refers_to = (first,) if repeated.as_py() and (first != page_id or copy) else None
                done += writer.write(record(page_id, url.as_py(), payload.as_py(), refers_to, copy, date))
            if done:
                yield rows(done)
        if writer and (done := list(writer.close())):
            yield rows(done)

    def rows(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], names=["name", "records", "bytes", "sha256"])

    columns = dealt.select("shard", "page_id", "url", "payload", "digest", "first", "repeated")
    columns.mapInArrow(write, MANIFEST).write.json(f"{folder}/manifest")
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(MANIFEST).json(f"{folder}/manifest")


def parse_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of each record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:80]!r}")
        lines = itertools.takewhile(bytes.strip, iter(stream.readline, b""))
        fields = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines)
        block = stream.read(int(fields["Content-Length"]))
        if stream.read(4) != b"\r\n\r\n" or f"sha1:{base32_sha1(block)}" != fields["WARC-Block-Digest"]:
            raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
        yield fields, block


def read_archive(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record: ``page_id``, ``url``, ``record_type``, ``payload_bytes``, ``payload_digest``, ``refers_to``, ``payload``.

    Bytes and digest are those of the full payload, for revisits too; their ``payload`` is null.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = filesystem(folder)
        for name in itertools.chain.from_iterable(b.column(0).to_pylist() for b in batches):
            held, size = [], 0
            with fs.open_input_stream(f"{base}/{name}", compression=None) as packed, gzip.GzipFile(fileobj=packed) as stream:
                for fields, block in parse_records(stream):
                    head, _, payload = block.partition(b"\r\n\r\n")
                    length = int(head.rpartition(b"Content-Length: ")[2])
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    response = fields["WARC-Type"] == "response"
                    if response and (len(payload), base32_sha1(payload)) != (length, digest):
                        raise ValueError(f"damaged payload of {fields['WARC-Record-ID']}")
                    ids = [int(fields[k]) if k in fields else None for k in ("Page-ID", "Refers-To-Page-ID")]
                    held.append((ids[0], fields["WARC-Target-URI"], fields["WARC-Type"], length, digest, ids[1],
                                 payload if response and with_payload else None))
                    size += len(block)
                    if size > 4_000_000:
                        yield rows(held)
                        held, size = [], 0
            if held:
                yield rows(held)

    def rows(held: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    names = ["page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "payload"]
    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    files = read_manifest(spark, folder).select("name")
    schema = "page_id long, url string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"
    return files.repartition(max(1, files.count())).mapInArrow(run, schema)
