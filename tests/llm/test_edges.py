"""Every corpus operator on nulls, empty and very long texts, ties, repeats, empty tables and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.llm import quality, toxicity
from tallyspark.llm.bpe import encode_documents
from tallyspark.llm.decontamination import contamination, remove_contaminated
from tallyspark.llm.fingerprints import fingerprint_documents
from tallyspark.llm.language_model import score_texts
from tallyspark.llm.near_duplicates import near_duplicate_groups
from tallyspark.llm.sharding import assign_shards
from tallyspark.llm.url_filters import filter_urls
from tallyspark.llm.warc import archived_payloads, payload_chunks, write_archives

BYTES = {bytes([b]): b for b in range(256)} | {b"ab": 256}
#: Names that operators use for their own columns.
CLASH = "doc_id long, text string, id string, score string, component string, node string, start string, row string"
ROWS = [
    (1, "one two three four five six", *"abcdef"),
    (1, "one two three four five six", *"abcdef"),
    (2, "one two three four five six", *"abcdef"),
    (3, None, *"abcdef"),
    (4, "", *"abcdef"),
    (5, " \t\n", *"abcdef"),
    (None, "one two three four five six", *"abcdef"),
    (None, None, *[None] * 6),
    (6, "word " * 60_000, *"abcdef"),
    (7, "x" * 200_000, *"abcdef"),
    (8, "é ab　ab 🙂", *"abcdef"),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ROWS, CLASH)


def _labels(spark, rows=((1, 1), (2, 0), (6, 0), (7, 1))):
    return spark.createDataFrame([(i, y, y) for i, y in rows], "doc_id long, quality int, toxic int")


def _benchmark(spark, texts=("three four five", None, "")):
    return spark.createDataFrame(list(enumerate(texts)), "item_id long, text string")


OPERATORS = {
    "near_duplicates": lambda s, d: near_duplicate_groups(d),
    "bpe": lambda s, d: encode_documents(d, BYTES, decode=True),
    "quality": lambda s, d: quality.score_quality(d, quality.train(d, _labels(s))),
    "quality_unlabelled": lambda s, d: quality.score_quality(d, quality.train(d, _labels(s, ()))),
    "toxicity": lambda s, d: toxicity.score_toxicity(d, toxicity.train(d, _labels(s))),
    "toxicity_one_class": lambda s, d: toxicity.score_toxicity(d, toxicity.train(d, _labels(s, [(1, 0)]))),
    "language_model": lambda s, d: score_texts(d, F.col("doc_id") != 6),
    "sharding": lambda s, d: assign_shards(d, 3),
    "decontamination": lambda s, d: contamination(d, _benchmark(s)),
    "fingerprints": lambda s, d: fingerprint_documents(d),
    "url_filters": lambda s, d: filter_urls(d, [("block", "com", "/")], "text"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_every_input_row(spark, odd, name):
    ids = sorted(str(r.doc_id) for r in OPERATORS[name](spark, odd).collect())
    assert ids == sorted(str(row[0]) for row in ROWS)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_empty_result(spark, odd, name):
    assert OPERATORS[name](spark, odd.limit(0)).count() == 0


def test_groups_of_odd_rows(spark, odd):
    found = {(r.doc_id, r.component_id, r.kept) for r in near_duplicate_groups(odd).collect()}
    assert {(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (None, None, True)} <= found


def test_contamination_of_odd_rows(spark, odd):
    found = {r.doc_id: (r.n_words, r.n_hit, r.contaminated) for r in contamination(odd, _benchmark(spark)).collect()}
    assert found[2] == (6, 3, True) and found[3] == (0, 0, False) and not found[None][2]
    assert {r.doc_id for r in remove_contaminated(odd, _benchmark(spark)).collect()} == {None, 3, 4, 5, 6, 7, 8}
    assert contamination(odd, _benchmark(spark, ())).where("contaminated").count() == 0


def test_repeated_record_keeps_its_other_payload(spark):
    rows = [(3, "u", b"X"), (5, "u", b"X"), (5, "u", b"Y")]
    pages = spark.createDataFrame(rows, "record_id long, uri string, payload binary")
    found = {(r.record_id, r.refers_to, bytes(r.payload)) for r in payload_chunks(pages).collect()}
    assert found == {("3", None, b"X"), ("5", "3", b""), ("5", None, b"Y")}


def test_archives_of_odd_payloads(spark, tmp_path):
    # Payloads made up to contain the archive's own separators, and one of several chunks.
    payloads = [None, b"", b"a\r\n\r\n", b"\r\n\r\n\r\nWARC/1.1\r\n\r\n", b"\xff\x00" * 1_200_000, b"a\r\n\r\n", b"\r\n"]
    rows = [(i, "http://x/\r\n" if i else None, p) for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "record_id long, uri string, payload binary")
    write_archives(payload_chunks(pages), str(tmp_path / "w"))
    found = {int(r.record_id): r for r in archived_payloads(spark, str(tmp_path / "w")).collect()}
    assert [found[i].payload_bytes for i in range(7)] == [len(p or b"") for p in payloads]
    assert {i: r.refers_to for i, r in found.items() if r.record_type == "revisit"} == {1: "0", 5: "2"}
    assert found[1].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"
    none = payload_chunks(pages.limit(0))
    write_archives(none, str(tmp_path / "none"))
    assert archived_payloads(spark, str(tmp_path / "none")).count() == 0
