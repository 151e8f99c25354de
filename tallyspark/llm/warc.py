"""Web archives written and read as Spark tables of bounded chunks.

A payload becomes rows of (record, chunk number, bytes), each with the digest of
everything up to its end, so the last chunk carries the digest of the whole
payload and no step after the page itself holds more than one chunk. A chunk is
written as one WARC record: a payload of several chunks is segmented, its first
record numbered 1 and followed by ``continuation`` records. Of equal payloads one
is stored as a response and the others refer to it as revisits.

Archives are plain text files to Spark with the blank line after a record as line
separator, so they are written and read through any file system that Spark knows,
gzip-compressed per file.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.scratch import Scratch

CHUNK_BYTES = 1 << 20
RECORD_END = b"\r\n\r\n"
CHUNKS = "record_id string, record_type string, refers_to string, target_uri string, chunk_no long, " \
    "last boolean, payload binary, payload_bytes long, payload_digest string"
_CHUNK_SCHEMA = pa.schema(
    [
        ("record_id", pa.string()),
        ("record_type", pa.string()),
        ("refers_to", pa.string()),
        ("target_uri", pa.string()),
        ("chunk_no", pa.int64()),
        ("last", pa.bool_()),
        ("payload", pa.binary()),
        ("payload_bytes", pa.int64()),
        ("payload_digest", pa.string()),
    ]
)


def base32_digest(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def _chunk_batches(rows: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
    """Record batches of about one chunk's bytes."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += len(row[6]) + 300
        if size >= CHUNK_BYTES:
            yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), _CHUNK_SCHEMA)], schema=_CHUNK_SCHEMA)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t.type) for c, t in zip(zip(*held), _CHUNK_SCHEMA)], schema=_CHUNK_SCHEMA)


def _cut_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for i in range(len(batch)):
                record, uri, refers_to, payload = (batch.column(c)[i] for c in ("record_id", "uri", "refers_to", "payload"))
                body = memoryview(payload.as_buffer() or b"")
                digest, kind = hashlib.sha1(), "response" if refers_to.as_py() is None else "revisit"
                for number, start in enumerate(range(0, len(body) or 1, CHUNK_BYTES), 1):
                    part = body[start : start + CHUNK_BYTES]
                    digest.update(part)
                    end = start + len(part)
                    stored = b"" if kind == "revisit" else bytes(part)
                    if kind == "response" or end == len(body):
                        yield (
                            record.as_py(), kind, refers_to.as_py(), uri.as_py(), number if kind == "response" else 1,
                            end == len(body), stored, end, base32_digest(digest.digest()),
                        )

    return _chunk_batches(rows())


def payload_chunks(pages: DataFrame) -> DataFrame:
    """Cut the payloads of ``pages`` (record_id, uri, payload) into the chunk table.

    Of several equal payloads the one with the smallest record number is a
    response; the others are revisits, whose single chunk is empty and carries the
    length and digest of the payload it refers to. A null payload is empty.
    """
    scratch = Scratch(pages.sparkSession, "warc")
    body = F.coalesce("payload", F.lit(b""))
    keyed = pages.select("record_id", F.sha2(body, 256).alias("digest"), F.octet_length(body).alias("bytes"))
    groups = keyed.groupBy("digest", "bytes").agg(F.min("record_id").alias("first"), F.count("*").alias("copies"))
    repeated = scratch.save(groups.where("copies > 1").select("digest", "first"))
    revisits = keyed.join(repeated, "digest").where("record_id != first").select(
        "record_id", "digest", F.col("first").alias("refers_to")
    )
    revisits = scratch.save(revisits.distinct())
    # A record number may repeat with another payload, which is no revisit.
    joined = pages.withColumn("digest", F.sha2(body, 256)).join(revisits, ["record_id", "digest"], "left").select(
        F.col("record_id").cast("string"), "uri", F.col("refers_to").cast("string"), F.col("payload")
    )
    return joined.mapInArrow(_cut_payloads, CHUNKS)


def _urn(record: str) -> str:
    return f"<urn:record:{record}>"


def _to_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        records = []
        for row in batch.to_pylist():
            first, payload = row["chunk_no"] == 1, row["payload"]
            part = "" if first else f":{row['chunk_no']}"
            kind = row["record_type"] if first else "continuation"
            head = [
                "WARC/1.1",
                f"WARC-Type: {kind}",
                f"WARC-Record-ID: {_urn(row['record_id'] + part)}",
                "WARC-Date: 1970-01-01T00:00:00Z",
                f"Content-Length: {len(payload)}",
                f"WARC-Block-Digest: sha1:{base32_digest(hashlib.sha1(payload).digest())}",
            ]
            uri = row["target_uri"]
            if uri is not None:
                head.append(f"WARC-Target-URI: {uri}".replace("\r", "%0D").replace("\n", "%0A"))
            if kind == "revisit":
                head += [
                    "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                    f"WARC-Refers-To: {_urn(row['refers_to'])}",
                ]
            if not first or not row["last"]:
                head.append(f"WARC-Segment-Number: {row['chunk_no']}")
            if not first:
                head.append(f"WARC-Segment-Origin-ID: {_urn(row['record_id'])}")
            if row["last"]:
                head.append(f"WARC-Payload-Digest: sha1:{row['payload_digest']}")
                head.append(f"{'X-Payload-Length' if first else 'WARC-Segment-Total-Length'}: {row['payload_bytes']}")
            records.append("\r\n".join(head).encode() + RECORD_END + payload)
        yield pa.record_batch([pa.array(records, pa.binary())], names=["record"])


def write_archives(chunks: DataFrame, path: str) -> None:
    """Write the chunk table as gzip-compressed WARC files, one for each partition."""
    records = chunks.mapInArrow(_to_records, "record binary")
    # The cast keeps the bytes as they are; chunks may end inside a character.
    text = records.select(F.col("record").cast("string").alias("value"))
    text.write.text(path, compression="gzip", lineSep=RECORD_END.decode())


class _Records:
    """Splits a stream of pieces into records, holding one piece at a time."""

    def __init__(self) -> None:
        self.fields: dict[str, str] | None = None
        self.left = 0
        self.block: list[bytes] = []

    def feed(self, line: bytes) -> Iterator[tuple[dict[str, str], bytes]]:
        """Take the next piece between separators; yield the records that it completes."""
        if self.fields is None:
            if not line.strip():
                return
            name, *rest = line.lstrip(b"\r\n").decode("utf-8", "replace").split("\r\n")
            if not name.startswith("WARC/"):
                raise ValueError(f"not a WARC record: {name[:40]!r}")
            self.fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in rest)}
            self.left, self.block = int(self.fields["content-length"]), []
            if self.left:
                return
            line = b""
        taken = line[: self.left]
        self.block.append(taken)
        self.left -= len(taken)
        if self.left:  # the separator was part of the block
            inner = RECORD_END[: self.left]
            self.block.append(inner)
            self.left -= len(inner)
        if not self.left:
            fields, self.fields = self.fields, None
            yield fields, b"".join(self.block)


def _from_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        parser, digest, length = _Records(), hashlib.sha1(), 0
        for batch in batches:
            for line in batch.column("value"):
                for fields, block in parser.feed(line.as_buffer().to_pybytes()):
                    number = int(fields.get("warc-segment-number", 1))
                    if number == 1:
                        digest, length = hashlib.sha1(), 0
                    digest.update(block)
                    length += len(block)
                    record = fields.get("warc-segment-origin-id") or fields["warc-record-id"]
                    refers_to = fields.get("warc-refers-to")
                    last = number == 1 and "warc-segment-number" not in fields or "warc-segment-total-length" in fields
                    revisit = fields["warc-type"] == "revisit"
                    yield (
                        record.removeprefix("<urn:record:").removesuffix(">"),
                        "response" if fields["warc-type"] == "continuation" else fields["warc-type"],
                        refers_to and refers_to.removeprefix("<urn:record:").removesuffix(">"),
                        fields.get("warc-target-uri"),
                        number,
                        last,
                        block,
                        int(fields.get("x-payload-length", 0)) if revisit else length,
                        fields["warc-payload-digest"].removeprefix("sha1:") if revisit else base32_digest(digest.digest()),
                    )
        if parser.fields is not None:
            raise ValueError(f"archive ends inside record {parser.fields.get('warc-record-id')}")

    return _chunk_batches(rows())


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read gzip-compressed WARC files back as the chunk table.

    Lengths and digests of responses are computed anew from the stored bytes, up to
    the end of each chunk. The segments of a record follow each other in one file.
    A file that is cut short or is no archive raises an error.
    """
    lines = spark.read.text(path, lineSep=RECORD_END.decode()).select(F.col("value").cast("binary").alias("value"))
    return lines.mapInArrow(_from_records, CHUNKS)


def archived_payloads(spark: SparkSession, path: str) -> DataFrame:
    """One row per record: the length and digest of its whole payload, its type and what it refers to."""
    return read_archives(spark, path).where("last").select(
        "record_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
