"""Saved key<TAB>count lines: splitting, validity and merging."""

from __future__ import annotations

from tallyspark import operators as op
from tests.helpers import rows

# made-up stored lines covering every kind of bad count line
LINES = [
    (1, 0, "a\t1"),
    (1, 4, "b\t2\t3"),
    (1, 10, "notab"),
    (1, 16, "\t0"),
    (1, 19, '"q\t4'),
    (1, 24, "c\t007\r"),
    (1, 31, "d\t+5"),
    (1, 36, "e\t 5"),
    (1, 41, "f\t1.0"),
    (1, 47, "g\t9223372036854775808"),
    (1, 70, ""),
    (1, 71, None),
    (2, 0, "a\t10"),
    (2, 5, "x\r\r"),
    (2, 9, "h\t"),
]


def _lines(spark):
    return spark.createDataFrame(LINES, "file_id BIGINT, offset BIGINT, line STRING")


def test_pairs(spark):
    got = rows(op.count_pairs(_lines(spark)), "key", "value")
    assert got[:6] == [("a", "1"), ("b", "2\t3"), ("notab", ""), ("", "0"), ('"q', "4"), ("c", "007")]
    assert ("x\r", "") in got
    assert len(got) == len(LINES) - 1


def test_valid_and_bad_lines(spark):
    valid = sorted(rows(op.valid_pairs(_lines(spark))))
    assert valid == sorted([('"q', 4), ("", 0), ("a", 1), ("a", 10), ("c", 7)])
    bad = sorted(r[1] for r in rows(op.bad_lines(_lines(spark), keep=("file_id", "offset")), "file_id", "offset"))
    assert bad == sorted([4, 10, 31, 36, 41, 47, 70, 71, 5, 9])


def test_merge_and_normalize(spark):
    valid = op.valid_pairs(_lines(spark))
    assert sorted(rows(op.merge_counts(valid))) == sorted([('"q', 4), ("", 0), ("a", 11), ("c", 7)])
    assert sorted(r[0] for r in rows(op.normalized_lines(valid))) == sorted(["a\t1", "\t0", '"q\t4', "c\t7", "a\t10"])
