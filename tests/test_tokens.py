"""Tokenizing, counting and ordering on small hand-made inputs with known answers."""

from __future__ import annotations

import re
from collections import Counter
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tallyspark import operators as op
from tests.helpers import rows, text_frame

# Made-up lines with known answers.
WORD_CASES = {
    # case and punctuation variants are distinct tokens
    "basic": (["Hello world Hello", "hello Hello, world\tHello"],
              {"Hello": 3, "Hello,": 1, "hello": 1, "world": 2}, ("Hello", 3), ("Hello", 3)),
    # a three-way tie goes to the smallest UTF-8 bytes ("Z" before "a")
    "tie": (["b a Z", "Z a b"], {"Z": 2, "a": 2, "b": 2}, ("Z", 2), None),
    # only space, tab, LF, CR and FF separate; vertical tab and no-break space do not
    "space": (["  a\tb\fa  ", "", "e\x0bf g\xa0h"], {"a": 2, "b": 1, "e\x0bf": 1, "g\xa0h": 1}, ("a", 2), None),
    # U+FF5E sorts before U+1F600 in UTF-8 (not in UTF-16)
    "unicode": (["\U0001F600 \U0000FF5E"], {"\U0000FF5E": 1, "\U0001F600": 1}, ("\U0000FF5E", 1), None),
    "null": ([None, "Hello"], {"Hello": 1}, ("Hello", 1), ("Hello", 1)),
    "empty": ([], {}, None, None),
}


@pytest.mark.parametrize("case", sorted(WORD_CASES))
def test_word_cases(spark, case):
    texts, counts, top, search = WORD_CASES[case]
    tokens = op.tokenize(text_frame(spark, texts))
    assert dict(rows(op.word_count(tokens))) == counts
    assert rows(op.top_word(op.word_count(tokens))) == ([top] if top else [])
    assert rows(op.word_search(tokens, "Hello")) == ([search] if search else [])


def test_positions_count_only_tokens(spark):
    df = spark.createDataFrame([(1, "  x  y\tz "), (2, None), (3, "")], "id INT, text STRING")
    got = rows(op.tokenize(df, keep=("id",), with_pos=True))
    assert got == [(1, 1, "x"), (1, 2, "y"), (1, 3, "z")]


def test_search_never_matches_phrases_or_blanks(spark):
    tokens = op.tokenize(text_frame(spark, ["a b", " a "]))
    assert rows(op.word_search(tokens, "a b")) == []
    assert rows(op.word_search(tokens, " a")) == []
    assert rows(op.word_search(tokens, "")) == []
    assert rows(op.word_search(tokens, "a")) == [("a", 2)]


def test_line_splitting(spark):
    df = text_frame(spark, ["a\r\nb\rc\n\nd", "tail\n", "", "\r\n", None])
    got = rows(op.split_lines(df), "piece", "line")
    assert got == [(1, "a"), (2, "b"), (3, "c"), (4, ""), (5, "d"), (1, "tail"), (1, ""), (1, "")]


def test_sort_by_key_uses_bytes(spark):
    df = spark.createDataFrame([(k,) for k in ["a", "9", "Z", "10", "-1"]], "token STRING")
    assert [r[0] for r in rows(op.sort_by_key(df))] == ["-1", "10", "9", "Z", "a"]


def test_top_k_ranks_without_gaps(spark):
    counts = spark.createDataFrame([("b", 5), ("a", 5), ("c", 3), ("d", 1)], "token STRING, freq BIGINT")
    assert rows(op.top_k(counts, 3)) == [(1, "a", 5), (2, "b", 5), (3, "c", 3)]
    assert rows(op.top_k(counts, 10)) == [(1, "a", 5), (2, "b", 5), (3, "c", 3), (4, "d", 1)]


def test_top_k_per_group_matches_brute_force(spark):
    data = [(g, f"t{i % 13}") for g in ("x", "y", None) for i in range(200) if (i * 7 + len(str(g))) % 5]
    tokens = spark.createDataFrame(data, "g STRING, token STRING")
    got = rows(op.top_k(op.word_count(tokens, by=("g",)), 4, by=("g",)))
    expected = []
    for g in ("x", "y", None):
        c = Counter(t for gg, t in data if gg == g)
        ranked = sorted(c.items(), key=lambda kv: (-kv[1], kv[0].encode()))[:4]
        expected += [(g, i + 1, t, n) for i, (t, n) in enumerate(ranked)]
    assert sorted(got, key=str) == sorted(expected, key=str)


def test_top_word_by_group(spark):
    counts = spark.createDataFrame(
        [(1, "b", 2), (1, "a", 2), (1, "c", 1), (2, "z", 7)], "file_id BIGINT, token STRING, freq BIGINT"
    )
    assert sorted(rows(op.top_word(counts, by=("file_id",)))) == [(1, "a", 2), (2, "z", 7)]


def test_ordinal_is_global_and_gap_free(spark):
    words = [f"w{i:04d}" for i in range(500)] + ["Z", "a", "é", "10", "9"]
    df = spark.createDataFrame([(w, 1) for w in words], "token STRING, freq BIGINT").repartition(7)
    got = rows(op.with_ordinal(df, "token"), "ordinal", "token")
    expected = sorted(words, key=lambda w: w.encode())
    assert sorted(got) == [(i + 1, w) for i, w in enumerate(expected)]


def test_count_distinct_and_distinct_tokens(spark):
    tokens = op.tokenize(text_frame(spark, ["The the THE the,", "the"]))
    assert rows(op.count_distinct(tokens)) == [(4,)]
    assert sorted(rows(op.distinct_tokens(tokens))) == [("THE",), ("The",), ("the",), ("the,",)]
    assert rows(op.count_distinct(op.tokenize(text_frame(spark, [])))) == [(0,)]


def test_frequencies_sum_to_token_count(spark):
    texts = ["a b  c", "a\ta", None, "b\r\nc c"]
    tokens = op.tokenize(text_frame(spark, texts))
    total = op.word_count(tokens).agg(F.sum("freq")).first()[0]
    assert total == tokens.count() == 8


def test_results_do_not_depend_on_partitioning(spark):
    # made-up lines with ties and repeated words
    texts = [" ".join(f"w{(i * j) % 17}" for j in range(1, 30)) for i in range(60)] + ["Z a", "a Z"]
    one = op.tokenize(text_frame(spark, texts).coalesce(1))
    seven = op.tokenize(text_frame(spark, texts).repartition(7))
    assert sorted(rows(op.word_count(one))) == sorted(rows(op.word_count(seven)))
    assert rows(op.top_word(op.word_count(one))) == rows(op.top_word(op.word_count(seven)))
    assert rows(op.top_k(op.word_count(one), 5)) == rows(op.top_k(op.word_count(seven), 5))
    assert rows(op.count_distinct(one)) == rows(op.count_distinct(seven))


def test_word_pairs_keep_odd_tokens_apart(spark):
    # made-up lines: only space, tab, LF, CR and FF part two words
    texts = [None, "", " ", "one", "a a a", "a\tb\n\fb", "a b", "\u00a0 \x0b", "x\u00a0y  z", "b \u00a0b", "É é", "a  a", "a b"]
    expected = Counter()
    for text in texts:
        expected.update(pairwise(re.findall("[^ \t\n\r\f]+", text or "")))
    got = rows(op.word_pair_counts(text_frame(spark, texts)))
    assert len(got) == len(expected) and {(a, b): n for a, b, n in got} == expected
