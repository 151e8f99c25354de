"""Properties checked on generated inputs against brute-force Python versions."""

from __future__ import annotations

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.numbers import integer_value
from tallyspark.sources import kv_scan, kv_sink
from tests.helpers import rows, text_frame

SEPARATORS = " \t\n\r\f"
# Characters chosen to stress the tokenizer: separators, characters that look
# like blanks but are not separators, case and punctuation variants, non-ASCII.
# The two spellings of \u00e9 are precomposed and decomposed.
PIECES = list(SEPARATORS) + ["\x0b", "\xa0", "a", "A", "b", ",", "\u00e9", "e\u0301", "\U0001F600", "\uff5e", "1", "-"]

text = st.lists(st.sampled_from(PIECES), max_size=12).map("".join)
texts = st.lists(st.one_of(st.none(), text), max_size=8)
numbers = st.lists(st.integers(min_value=-50, max_value=50), max_size=20)
SETTINGS = dict(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _tokens(values):
    out = []
    for text in values:
        if text is None:
            continue
        token = ""
        for ch in text:
            if ch in SEPARATORS:
                if token:
                    out.append(token)
                token = ""
            else:
                token += ch
        if token:
            out.append(token)
    return out


@settings(**SETTINGS)
@given(texts)
def test_counts_match_brute_force(spark, values):
    expected = Counter(_tokens(values))
    counts = op.word_count(op.tokenize(text_frame(spark, values)))
    assert dict(rows(counts)) == dict(expected)
    best = rows(op.top_word(counts))
    if expected:
        top = max(expected.values())
        assert best == [(min((t for t, n in expected.items() if n == top), key=lambda t: t.encode()), top)]
    else:
        assert best == []


@settings(**SETTINGS)
@given(numbers)
def test_parity_lists_partition_the_input(spark, values):
    df = spark.createDataFrame([(str(v),) for v in values], "token STRING").withColumn("n", integer_value("token"))
    lists = dict(rows(op.parity_groups(df, distinct=False)))
    assert sorted(lists.get("even", []) + lists.get("odd", [])) == sorted(values)
    assert all(v % 2 == 0 for v in lists.get("even", [])) and all(v % 2 for v in lists.get("odd", []))
    sets = dict(rows(op.parity_groups(df)))
    assert sorted(sets.get("even", []) + sets.get("odd", [])) == sorted(set(values))


@settings(**SETTINGS)
@given(numbers)
def test_weighted_mean_equals_plain_mean(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "x DOUBLE")
    freq = df.groupBy("x").agg(F.count(F.lit(1)).alias("freq"))
    plain = rows(op.average(df, "x"))[0][0]
    weighted = rows(op.average(freq, "x", weight="freq"))[0][0]
    if values:
        assert abs(plain - weighted) < 1e-9 and abs(plain - sum(values) / len(values)) < 1e-9
    else:
        assert plain is None and weighted is None


@settings(**SETTINGS)
@given(st.lists(st.tuples(st.text(alphabet="ab \xa0\u00e9\"", max_size=5),
                          st.text(alphabet="1\tx ", max_size=5)), max_size=6))
def test_sink_then_scan_round_trips(spark, tmp_path_factory, pairs):
    out = str(tmp_path_factory.mktemp("kv") / "out")
    df = spark.createDataFrame(pairs, "key STRING, value STRING")
    kv_sink(df, out)
    assert sorted(rows(kv_scan(spark, out))) == sorted(pairs)


@settings(**SETTINGS)
@given(texts, st.sampled_from(["a", "A", "a,", "\u00e9", "e\u0301", "\U0001F600", "a b", ""]))
def test_search_matches_brute_force(spark, values, word):
    expected = Counter(_tokens(values))[word]
    got = rows(op.word_search(op.tokenize(text_frame(spark, values)), word))
    assert got == ([(word, expected)] if expected else [])


def _lines(text):
    out, line, i = [], "", 0
    while i < len(text):
        ch = text[i]
        if ch in "\r\n":
            out.append(line)
            line = ""
            if ch == "\r" and i + 1 < len(text) and text[i + 1] == "\n":
                i += 1
        else:
            line += ch
        i += 1
    if line or not text or text[-1] not in "\r\n":
        out.append(line)
    return out


@settings(**SETTINGS)
@given(st.lists(st.one_of(st.none(), st.lists(st.sampled_from(["a", "b", "\r", "\n", "\r\n", " "]), max_size=8).map("".join)), max_size=6))
def test_line_splitting_matches_brute_force(spark, values):
    expected = [(i, piece + 1, line) for i, v in enumerate(values) if v is not None for piece, line in enumerate(_lines(v))]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, text STRING")
    got = rows(op.split_lines(df, keep=("id",)))
    assert sorted(got) == sorted(expected)
