"""Lines that many documents repeat, dropped from all documents but one.

A first pass reduces every long line to a digest. Two Bloom filters are filled with
the digests: one with those seen once, one with those seen again. A digest missing
from the second filter is certainly unique, so only the suspects are shuffled, as
digests with their document's id, to count the documents exactly and to choose the
one that keeps the line. A last pass over the texts drops the lines.

Filters are filled in parts and merged segment by segment: a bit that two parts have
both seen once has been seen twice. They never hold more than ``MOST_SEGMENTS``
segments. In a corpus too large for that more unique lines are suspected and shuffled,
and the result stays the same.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import Scratch
from tallyspark.llm.wordhash import text_slices

#: A digest is two 64-bit numbers, and each of them sets one bit of a filter.
HASHES = 2
DIGEST_BYTES = 8 * HASHES
BITS_PER_LINE = 16
SEGMENT_BITS = 1 << 20
#: 32 MB of filter, the most that is broadcast.
MOST_SEGMENTS = 256
#: Digests whose filter bits are sent on together.
_CHUNK = 1 << 21
_BLANK = b" \t\n\v\f\r"


def line_key(line: bytes) -> bytes:
    """A UTF-8 line without blanks at its ends and with A-Z lower-cased."""
    return line.strip(_BLANK).lower()


def _digest(line: bytes, min_chars: int) -> bytes | None:
    """Digest of the line's key, or nothing for keys shorter than ``min_chars`` code points."""
    key = line_key(line)
    if len(key) < min_chars or (not key.isascii() and len(key.decode()) < min_chars):
        return None
    return hashlib.blake2b(key, digest_size=DIGEST_BYTES).digest()


def _lines(text: str | None) -> list[bytes]:
    return (text or "").encode().split(b"\n")


def _line_digests(min_chars: int):
    """Rows (id, digests of the distinct long lines of the text, one after another)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            held = []
            for text in part.column("text").to_pylist():
                distinct = dict.fromkeys(_digest(line, min_chars) for line in _lines(text))
                distinct.pop(None, None)
                held.append(b"".join(distinct))
            yield pa.record_batch([part.column("id"), pa.array(held, pa.binary())], names=["id", "digests"])

    return run


def _bits(halves: np.ndarray, segments: int) -> np.ndarray:
    """Filter bits of digests, given and returned as a row of two numbers each."""
    return (halves % np.uint64(segments * SEGMENT_BITS)).astype(np.int64)


def _partial_filters(segments: int):
    """Rows (segment, bits set once, bits set again) over some of the digests each."""

    def rows(held: list[bytes]) -> pa.RecordBatch:
        halves = np.frombuffer(b"".join(held), np.uint64).reshape(-1, HASHES)
        halves = halves[np.argsort(halves[:, 0])]
        same = halves[1:, 0] == halves[:-1, 0]
        repeated = np.append(same, False) | np.append(False, same)
        once, again = (np.unique(_bits(x, segments)) for x in (halves, halves[repeated]))
        numbers = np.unique(once // SEGMENT_BITS)
        columns = [pa.array(numbers.astype(np.int32))]
        for bits in (once, again):
            starts = np.searchsorted(bits, np.append(numbers, segments) * SEGMENT_BITS).astype(np.int32)
            columns.append(pa.ListArray.from_arrays(pa.array(starts), pa.array((bits % SEGMENT_BITS).astype(np.int32))))
        return pa.record_batch(columns, names=["segment", "once", "again"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for digests in batch.column("digests"):
                held.append(digests.as_buffer().to_pybytes())
                size += len(held[-1])
                if size >= _CHUNK * DIGEST_BYTES:
                    yield rows(held)
                    held, size = [], 0
        if size:
            yield rows(held)

    return run


def _merged_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The second filter's segments, merged from all parts of the task's segments."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for segment, new, repeated in zip(*(batch.column(c) for c in ("segment", "once", "again")), strict=True):
            once, again = filters.setdefault(segment.as_py(), tuple(np.zeros((2, SEGMENT_BITS), bool)))
            bits = new.values.to_numpy()
            again[bits[once[bits]]] = True
            again[repeated.values.to_numpy()] = True
            once[bits] = True
    yield pa.record_batch(
        [
            pa.array(filters, pa.int32()),
            pa.array([np.packbits(again, bitorder="little").tobytes() for _, again in filters.values()], pa.binary()),
        ],
        names=["segment", "bits"],
    )


def _suspects(seen_again, segments: int):
    """Rows (digest, id) of the digests that the second filter holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = seen_again.value
        for batch in batches:
            column = batch.column("digests")
            digests = b"".join(x.as_buffer().to_pybytes() for x in column)
            owner = np.repeat(np.arange(len(batch)), [len(x.as_buffer()) // DIGEST_BYTES for x in column])
            bits = _bits(np.frombuffer(digests, np.uint64).reshape(-1, HASHES), segments)
            hit = np.flatnonzero((table[bits >> 3] >> (bits & 7).astype(np.uint8) & 1).all(axis=1))
            found = np.frombuffer(digests, f"V{DIGEST_BYTES}")[hit].tobytes()
            fixed = pa.Array.from_buffers(pa.binary(DIGEST_BYTES), len(hit), [None, pa.py_buffer(found)])
            yield pa.record_batch([fixed.cast(pa.binary()), batch.column("id").take(pa.array(owner[hit]))], names=["digest", "id"])

    return run


def _suspected_lines(digests: DataFrame, scratch: Scratch) -> DataFrame:
    """The digests that more than one document may hold, with the documents' ids."""
    total = digests.agg(F.coalesce(F.sum(F.octet_length("digests")), F.lit(0))).first()[0] // DIGEST_BYTES
    segments = int(min(MOST_SEGMENTS, max(1, -(-total * BITS_PER_LINE // SEGMENT_BITS))))
    parts = digests.select("digests").mapInArrow(
        _partial_filters(segments), "segment int, once array<int>, again array<int>"
    )
    merged = parts.repartitionById(segments, F.col("segment")).mapInArrow(_merged_filters, "segment int, bits binary")
    table = np.zeros((segments, SEGMENT_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():
        table[row.segment] = np.frombuffer(row.bits, np.uint8)
    seen_again = scratch.spark.sparkContext.broadcast(table.ravel())
    id_type = digests.schema["id"].dataType.simpleString()
    return digests.mapInArrow(_suspects(seen_again, segments), f"digest binary, id {id_type}")


def _kept_lines(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            counts, dropped, texts = [], [], []
            for text, digests in zip(part.column("text").to_pylist(), part.column("dropped").to_pylist(), strict=True):
                lines = kept = _lines(text)
                if digests:
                    gone = set(digests)
                    kept = [line for line in lines if _digest(line, min_chars) not in gone]
                counts.append(len(lines))
                dropped.append(len(lines) - len(kept))
                texts.append(b"\n".join(kept))
            yield pa.record_batch(
                [part.column("id"), pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()),
                 pa.array(texts, pa.binary()).cast(pa.string())],
                names=["id", "n_lines", "n_dropped", "kept_text"],
            )

    return run


def drop_repeated_lines(
    documents: DataFrame, min_chars: int = 40, min_documents: int = 5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Drop long lines that at least ``min_documents`` documents hold from all but the one with the largest id.

    Lines end at ``\\n``. They are compared without blanks at their ends and with A-Z
    lower-cased; those of fewer than ``min_chars`` code points always stay. Returns one
    row per input row: the id, ``n_lines`` (before dropping), ``n_dropped`` and
    ``kept_text``, the other lines joined by ``\\n``. A null or empty text is one empty
    line. Repeats within one document count once, and rows that repeat an id are one
    document. Rows without an id keep all lines and count for none. Other columns are
    ignored, and an empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "repeated-lines")
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    digests = scratch.save(
        texts.where("id IS NOT NULL").mapInArrow(_line_digests(min_chars), f"id {id_type}, digests binary")
    )
    suspects = scratch.save(_suspected_lines(digests, scratch).distinct())
    repeated = suspects.groupBy("digest").agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
    repeated = scratch.save(repeated.where(F.col("documents") >= min_documents).select("digest", "keeper"))
    dropped = suspects.join(repeated, "digest").where("id != keeper")
    dropped = scratch.save(dropped.groupBy("id").agg(F.collect_list("digest").alias("dropped")))
    # What is dropped grows with the texts, so it is never broadcast, not even where it is still small.
    kept = texts.join(dropped.hint("merge"), "id", "left").select("id", "text", "dropped").mapInArrow(
        _kept_lines(min_chars), f"id {id_type}, n_lines long, n_dropped long, kept_text string"
    )
    return kept.withColumnRenamed("id", id_col)
