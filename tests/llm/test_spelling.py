"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random

import pytest

from tallyspark.llm import spelling
from tallyspark.llm.spelling import count_words, group_spellings


def _near(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    long, short = sorted((a, b), key=len, reverse=True)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def _expected(counts, min_chars):
    counts = {w: n for w, n in counts.items() if len(w) >= min_chars and n >= 2}
    near = {w: [x for x in counts if _near(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word):
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


@pytest.mark.parametrize(("block", "min_chars"), [(1024, 7), (16, 7), (1024, 1)])
def test_matches_all_pairs(spark, monkeypatch, block, min_chars):
    monkeypatch.setattr(spelling, "BLOCK", block)
    pick = random.Random(min_chars)
    words = {"".join(pick.choices("abé", k=pick.randint(1, 9))) for _ in range(500)}
    counts = {w: pick.choice([1, 2, 3, 30, 400, 5000]) for w in words} | {"x" * 3000: 2, "x" * 3001: 20, "x" * 3002: 200}
    table = spark.createDataFrame([(w, n, "k") for w, n in counts.items()], "word string, n long, key string")
    found = {tuple(r) for r in group_spellings(table, min_chars=min_chars).collect()}
    assert found == _expected(counts, min_chars)


def test_words_are_counted_and_odd_rows_left_out(spark):
    texts = [None, "", "Äpfel äpfel", "Don't  DON", "漢字 x1x"]
    counted = {tuple(r) for r in count_words(spark.createDataFrame([(t, 1) for t in texts], "text string, n int")).collect()}
    assert counted == {("Äpfel", 1), ("äpfel", 1), ("don", 2), ("t", 1), ("x", 2)}
    odd = spark.createDataFrame([(None, 5), ("alonealone", None), ("something", 3)], "word string, n long")
    assert [tuple(r) for r in group_spellings(odd).collect()] == [("something", None, "something", 3, 0, None)]
    assert group_spellings(odd.limit(0)).count() == 0
