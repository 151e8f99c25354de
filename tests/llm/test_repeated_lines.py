"""Dropping lines that many documents repeat, against a plain count of all lines."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import repeated_lines
from tallyspark.llm.repeated_lines import drop_repeated_lines

BLANKS = " \t\n\v\f\r"


def _expected(rows, min_chars, min_documents):
    holders = defaultdict(set)

    def key(line):
        return "".join(c.lower() if c.isascii() else c for c in line.strip(BLANKS))

    for doc, text in rows:
        for line in (text or "").split("\n"):
            if doc is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(doc)
    result = []
    for doc, text in rows:
        lines = (text or "").split("\n")
        kept = [
            line for line in lines
            if doc is None or len(holders[key(line)]) < min_documents or doc == max(holders[key(line)])
        ]
        result.append((doc, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(result, key=str)


def _found(spark, rows, *limits, parts=4):
    documents = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, digest string").repartition(parts)
    return sorted((tuple(r) for r in drop_repeated_lines(documents, *limits).collect()), key=str)


def test_matches_a_plain_count(spark):
    pick = random.Random(2)
    lines = [f"Line {i} " + "é" * pick.randrange(12) for i in range(60)]
    rows = []
    for doc in range(120):
        chosen = [pick.choice(lines[: pick.choice([3, 20, 60])]) for _ in range(pick.randrange(9))]
        rows.append((doc, "\n".join(pick.choice(["", " ", "\t"]) + pick.choice([x, x.upper()]) + pick.choice(["", "\r"]) for x in chosen)))
    assert _found(spark, rows, 10, 4) == _expected(rows, 10, 4)


def test_odd_rows(spark):
    line = "the same long line"
    rows = [(1, None), (2, ""), (3, "\n\n"), (None, line), (None, None), (4, f"{line}\n{line}"), (4, f" {line}"),
            (5, f"short\n{line}\r\nend"), (6, f"{line}\n{line}"), (7, "x" * 300_000), (8, (line + "\n") * 20_000)]
    found = _found(spark, rows, 10, 4)
    assert found == _expected(rows, 10, 4)
    assert (6, 2, 2, "") in found and (None, 1, 0, line) in found
    assert _found(spark, rows, 10, 5) == _expected(rows, 10, 5)  # four documents hold the line
    assert drop_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("bits", [64, 1 << 16])
def test_filters_miss_no_repeat(monkeypatch, bits):
    monkeypatch.setattr(repeated_lines, "SEGMENT_BITS", bits)
    monkeypatch.setattr(repeated_lines, "_CHUNK", 50)
    pick = random.Random(1)
    lines = [pick.randrange(400) for _ in range(600)]
    digests = [hashlib.blake2b(str(i).encode(), digest_size=16).digest() for i in lines]
    parts = [pa.record_batch([pa.array(digests[i : i + 60])], names=["digests"]) for i in range(0, 600, 60)]
    partial = list(repeated_lines._partial_filters(3)(iter(parts)))
    assert len(partial) > 1
    merged = next(repeated_lines._merged_filters(iter(partial)))
    table = np.zeros((3, bits // 8), np.uint8)
    for segment, held in zip(*(c.to_pylist() for c in merged.columns), strict=True):
        table[segment] = np.frombuffer(held, np.uint8)
    rows = pa.record_batch([pa.array(range(600)), pa.array(digests)], names=["id", "digests"])
    found = next(repeated_lines._suspects(SimpleNamespace(value=table.ravel()), 3)(iter([rows])))
    suspects = {lines[i] for i in found.column("id").to_pylist()}
    repeats = {line for line, n in Counter(lines).items() if n > 1}
    assert repeats <= suspects and (bits == 64 or len(suspects - repeats) < 10)
