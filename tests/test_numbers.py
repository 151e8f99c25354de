"""Number parsing and numeric aggregates on small hand-made inputs with known answers."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.numbers import integer_value, real_value
from tests.helpers import rows, text_frame

# Made-up number lines. Each case: texts, largest (default, floor 0), average (per occurrence, per
# distinct spelling), distinct count (values, spellings) and parity sets.
NUMBER_CASES = {
    "plain": (["3 10 1", "2"], (10, 10), (4.0, 4.0), (4, 4), {"even": [2, 10], "odd": [1, 3]}),
    "repeats": (["2 2 2", "5"], (5, 5), (2.75, 5.5), (2, 2), {"even": [2], "odd": [5]}),
    "negative": (["-3 -8 -1"], (-1, 0), (-4.0, -4.0), (3, 3), {"even": [-8], "odd": [-3, -1]}),
    "split": (["1 9", "4 7"], (9, 9), (5.25, 5.25), (4, 4), {"even": [4], "odd": [1, 7, 9]}),
    "spelling": (["7 +7 007 7", "-0"], (7, 7), (5.6, 7.0), (2, 4), {"even": [0], "odd": [7]}),
    "one_class": (["2 4"], (4, 4), (3.0, 3.0), (2, 2), {"even": [2, 4]}),
    "wide": (["2147483648 1"], (2147483648, 2147483648), (1073741824.5, 1073741824.5), (2, 2),
             {"even": [2147483648], "odd": [1]}),
    "empty": ([], (None, 0), (None, None), (0, 0), {}),
}


def _integers(spark, texts):
    tokens = op.tokenize(text_frame(spark, texts))
    return tokens.withColumn("n", integer_value("token")).where(F.col("n").isNotNull())


@pytest.mark.parametrize("case", sorted(NUMBER_CASES))
def test_number_cases(spark, case):
    texts, largest, average, uniques, sets = NUMBER_CASES[case]
    ints = _integers(spark, texts)
    assert rows(op.largest(ints))[0][0] == largest[0]
    assert rows(op.largest(ints, floor=0))[0][0] == largest[1]
    assert rows(op.average(ints, "n"))[0][0] == average[0]
    freq = op.word_count(op.tokenize(text_frame(spark, texts))).withColumn("x", real_value("token"))
    assert rows(op.average(freq, "x", weight="freq"))[0][0] == average[0]
    assert rows(op.average(freq, "x", weight="freq", per_distinct=True))[0][0] == average[1]
    assert rows(op.count_distinct(ints, "n"))[0][0] == uniques[0]
    assert rows(op.count_distinct(ints, "token"))[0][0] == uniques[1]
    assert dict(rows(op.parity_groups(ints))) == sets


def test_parity_lists_keep_repeats(spark):
    ints = _integers(spark, ["2 2 2", "5", "007 7"])
    assert dict(rows(op.parity_groups(ints, distinct=False))) == {"even": [2, 2, 2], "odd": [5, 7, 7]}


def test_parity_counts(spark):
    ints = _integers(spark, ["2 2 -3", "0 -8 7 7"])
    assert sorted(rows(op.parity_counts(ints))) == [("even", 4, 3), ("odd", 3, 2)]


def test_integer_grammar(spark):
    # made-up spellings covering the accepted and rejected forms
    tokens = ["7", "+7", "-007", "-0", "9223372036854775807", "-9223372036854775808",
              "9223372036854775808", "1.5", "1e3", "x", "+", "-", "0x1F", "1,000", "١", "7\x0b"]
    df = spark.createDataFrame([(t,) for t in tokens], "token STRING")
    got = dict(rows(df.select("token", integer_value("token"))))
    assert got == {
        "7": 7, "+7": 7, "-007": -7, "-0": 0, "9223372036854775807": 9223372036854775807,
        "-9223372036854775808": -9223372036854775808, "9223372036854775808": None, "1.5": None,
        "1e3": None, "x": None, "+": None, "-": None, "0x1F": None, "1,000": None, "١": None,
        "7\x0b": None,
    }


def test_real_grammar(spark):
    # made-up spellings covering the accepted and rejected forms
    tokens = ["1.5", "2.", ".5", "-1e3", "+2E-2", "7", "1e400", "inf", "NaN", "Infinity", ".", "e5", "1e", "1.5f",
              "0x1p3", "1,5"]
    df = spark.createDataFrame([(t,) for t in tokens], "token STRING")
    got = dict(rows(df.select("token", real_value("token"))))
    assert got == {
        "1.5": 1.5, "2.": 2.0, ".5": 0.5, "-1e3": -1000.0, "+2E-2": 0.02, "7": 7.0, "1e400": None, "inf": None,
        "NaN": None, "Infinity": None, ".": None, "e5": None, "1e": None, "1.5f": None, "0x1p3": None, "1,5": None,
    }


@pytest.mark.parametrize("texts,strict_parser", [(["1 x 3"], "int"), (["1.5 0.5"], "int"), (["1 n/a"], "real")])
def test_strict_parsing_fails_naming_the_token(spark, texts, strict_parser):
    tokens = op.tokenize(text_frame(spark, texts))
    parsed = op.parse_integers(tokens) if strict_parser == "int" else op.parse_reals(tokens)
    with pytest.raises(PySparkException) as failure:
        parsed.collect()
    bad = {"int": {"x", "1.5", "0.5"}, "real": {"n/a"}}[strict_parser]
    assert any(token in str(failure.value) for token in bad)


def test_strict_parsing_passes_good_tokens(spark):
    tokens = op.tokenize(text_frame(spark, ["1.5 2. -3e1"]))
    assert [r[0] for r in rows(op.parse_reals(tokens), "x")] == [1.5, 2.0, -30.0]


def test_weighted_totals(spark):
    freq = spark.createDataFrame([(2.0, 3), (5.0, 1), (None, 4)], "x DOUBLE, freq BIGINT")
    assert rows(op.weighted_totals(freq)) == [(11.0, 2, 4)]
    empty = spark.createDataFrame([], "x DOUBLE, freq BIGINT")
    assert rows(op.weighted_totals(empty)) == [(None, 0, 0)]


def test_spelling_variants(spark):
    ints = _integers(spark, ["7 +7 007 7 8", "-0 0 9"])
    assert sorted(rows(op.spelling_variants(ints))) == [(0, ["-0", "0"]), (7, ["+7", "007", "7"])]


def test_mean_is_independent_of_partitioning(spark):
    texts = [" ".join(str((i * 37 + j) % 101 - 50) for j in range(20)) for i in range(50)]
    one = _integers(spark, texts).coalesce(1)
    seven = _integers(spark, texts).repartition(7)
    for df in (one, seven):
        assert rows(op.largest(df))[0][0] == 50
    assert rows(op.average(one, "n")) == rows(op.average(seven, "n"))
    assert rows(op.count_distinct(one, "n")) == rows(op.count_distinct(seven, "n"))
