"""Vector compression against a plain search of all codebook entries."""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pytest

from tallyspark.llm.vector_codes import ENTRIES, ROUNDS, SCALE, build_tree, compress_vectors, nearest_entries

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


def _expected(rows):
    kept = [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]
    parts = np.floor(np.array([r[1] for r in kept]) * SCALE).astype(int).reshape(len(kept), 8, -1)
    first = sorted(range(len(kept)), key=lambda i: kept[i][0])[:ENTRIES]
    books = parts[first].swapaxes(0, 1).copy()
    for turn in range(ROUNDS + 1):
        gaps = ((parts[:, :, None] - books) ** 2).sum(axis=3)
        codes, errors = gaps.argmin(axis=2), gaps.min(axis=2).sum(axis=1)
        for part in range(8) if turn < ROUNDS else ():
            for entry in set(codes[:, part]):
                mine = parts[codes[:, part] == entry, part]
                books[part, entry] = mine.sum(axis=0) // len(mine)
    by_label = defaultdict(int)
    for row, error in zip(kept, errors, strict=True):
        by_label[row[2]] += int(error)
    return {r[0]: (bytes(c.tolist()), int(e), by_label[r[2]]) for r, c, e in zip(kept, codes, errors, strict=True)}, books


def _check(spark, rows):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA).repartition(3)
    coded, books = compress_vectors(table)
    expected, expected_books = _expected(rows)
    assert {r.vec_id: (bytes(r.code), r.error, r.label_error) for r in coded.collect()} == expected
    assert (books == expected_books).all()


def test_matches_a_plain_search(spark):
    pick = np.random.default_rng(4)
    rows = [(int(i), pick.normal(0, 0.2, 24).round(2).tolist(), int(i) % 3 or None) for i in pick.permutation(300)]
    rows += [(1000 + i, rows[0][1], 7) for i in range(50)]
    rows += [(2000, None, 1), (2001, [float("nan")] * 24, 1), (2002, [None] * 24, 1), (2003, [float("inf")] * 24, 1)]
    _check(spark, rows)


def test_few_equal_and_missing_vectors(spark):
    _check(spark, [(i, [0.5] * 8, None) for i in range(5)])
    none = spark.createDataFrame([(1, None, 1, "", "")], SCHEMA)
    assert compress_vectors(none)[0].count() == 0
    with pytest.raises(ValueError, match="equal parts"):
        compress_vectors(spark.createDataFrame([(1, [1.0] * 9, 1, "", "")], SCHEMA))


def test_tree_keeps_ties_and_skips_subtrees():
    pick = np.random.default_rng(8)
    for size, reach in ((1, 5), (16, 3), (200, 12), (500, 4000)):
        entries, queries = pick.integers(-reach, reach, (size, 4)), pick.integers(-reach, reach, (700, 4))
        gaps = ((queries[:, None] - entries) ** 2).sum(axis=2)
        found, squares = nearest_entries(build_tree(entries), entries, queries)
        assert (found == gaps.argmin(axis=1)).all() and (squares == gaps.min(axis=1)).all()
