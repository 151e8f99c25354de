"""Approximate operators stay within their stated error bounds."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.plans import jobs, numbers, words
from tests.helpers import rows


def test_distinct_estimates_on_tables(spark, sf001):
    exact = rows(words.count_distinct_tokens(spark, sf001))[0][0]
    estimate = rows(words.approx_distinct_tokens(spark, sf001))[0][0]
    assert abs(estimate - exact) <= max(0.02 * exact, 2)
    exact_n = rows(jobs.unique_numbers(spark, sf001))[0][0]
    estimate_n = rows(numbers.approx_distinct_numbers(spark, sf001))[0][0]
    assert abs(estimate_n - exact_n) <= max(0.02 * exact_n, 2)


def test_distinct_estimates_per_file(spark, sf001):
    exact = dict(rows(op.count_distinct(words.line_tokens(spark, sf001, keep=("file_id",)), by=("file_id",))))
    estimate = dict(rows(words.approx_distinct_tokens_by_file(spark, sf001)))
    assert exact.keys() == estimate.keys()
    for file_id, d in exact.items():
        assert abs(estimate[file_id] - d) <= (2 if d < 40 else 0.05 * d)


def test_distinct_estimate_of_small_and_empty_inputs(spark):
    small = spark.createDataFrame([(f"t{i % 37}",) for i in range(500)], "token STRING")
    assert rows(op.approx_distinct(small, "token", 0.02)) == [(37,)]
    empty = spark.createDataFrame([], "token STRING")
    assert rows(op.approx_distinct(empty, "token", 0.02)) == [(0,)]


def test_heavy_hitters_guarantees(spark, sf001):
    share = 0.001
    tokens = words.line_tokens(spark, sf001)
    exact = dict(rows(op.word_count(tokens)))
    n = sum(exact.values())
    reported = dict(rows(op.heavy_hitters(tokens, "token", share)))
    for token, f in exact.items():
        if f > share * n:
            assert token in reported
    for token, est in reported.items():
        assert exact[token] >= share * n / 2
        assert exact[token] - share * n / 10 <= est <= exact[token]


def test_heavy_hitters_with_tiny_share_of_skewed_input(spark):
    # one key holds a third of all rows; many keys are rare
    data = [("hot",)] * 3000 + [(f"k{i % 700}",) for i in range(6000)]
    df = spark.createDataFrame(data, "token STRING").repartition(5)
    share = 0.01
    exact = Counter(t for (t,) in data)
    reported = dict(rows(op.heavy_hitters(df, "token", share)))
    assert "hot" in reported and exact["hot"] - 90 <= reported["hot"] <= exact["hot"]
    assert all(exact[t] >= share * len(data) / 2 for t in reported)


def test_count_min_never_undercounts(spark, sf001):
    tokens = words.line_tokens(spark, sf001)
    n = tokens.count()
    exact = dict(rows(op.word_count(tokens)))
    terms = spark.read.parquet(f"{sf001}/search_terms.parquet")
    estimates = dict(rows(words.approx_term_frequency(spark, sf001)))
    distinct_terms = {r[0] for r in terms.where(F.col("term").isNotNull()).select("term").distinct().collect()}
    assert set(estimates) == distinct_terms
    for term, est in estimates.items():
        f = exact.get(term, 0)
        assert f <= est <= f + 0.001 * n
