"""Vocabulary sketches against exact counts, and running totals over groups of very unequal size."""

from __future__ import annotations

import random
from collections import Counter
from datetime import datetime, timedelta
from itertools import accumulate, combinations

from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.times import utc_day
from tallyspark.plans import trends, words
from tallyspark.sources.tables import corpus_files
from tests.helpers import rows


def test_vocabulary_overlap_is_within_five_percent(spark, sf001):
    days = corpus_files(spark, sf001).where("written_at IS NOT NULL").select("file_id", utc_day("written_at").alias("day"))
    held = words.line_tokens(spark, sf001, keep=("file_id",)).join(days, "file_id")
    exact = {r.day: set(r.tokens) for r in held.groupBy("day").agg(F.collect_set("token").alias("tokens")).collect()}
    found = {(r.day, r.other_day): (r.n_either, r.n_shared) for r in trends.vocabulary_overlap(spark, sf001).collect()}
    assert set(found) == set(combinations(sorted(exact), 2))
    for (a, b), (either, shared) in found.items():
        union = len(exact[a] | exact[b])
        assert abs(either - union) <= 0.05 * union and abs(shared - len(exact[a] & exact[b])) <= 0.05 * union


def test_running_totals(spark):
    pick = random.Random(3)
    data = [("big" if i % 10 else f"g{i}", i, pick.randrange(9)) for i in range(2000)]
    table = spark.createDataFrame(data, "g string, at long, n long").repartition(7)
    expected = []
    for group in {g for g, _, _ in data}:
        own = sorted((at, n) for g, at, n in data if g == group)
        expected += [(group, at, total) for (at, _), total in zip(own, accumulate(n for _, n in own), strict=True)]
    assert sorted(rows(op.running_totals(table, "g", "at", ["n"]))) == sorted(expected)


def test_counts_that_stay_the_same_are_one_row(spark):
    tokens = spark.createDataFrame([("once", 100), ("twice", 100), ("twice", 100), ("twice", 124)], "token string, written long")
    expected = [
        ("once", 101, 125, 1, 0), ("once", 125, 149, 0, 1),
        ("twice", 101, 125, 2, 0), ("twice", 125, 149, 1, 2), ("twice", 149, 173, 0, 1),
    ]
    assert sorted(rows(trends.word_stretches(tokens, 24))) == expected


def test_trending_words_match_counting_every_hour(spark, tmp_path):
    pick, start = random.Random(5), datetime(2026, 1, 1)
    written = [start + timedelta(minutes=pick.randrange(60 * 40)) for _ in range(30)]
    files = [(i, f"f{i}", "words", at, at) for i, at in enumerate(written)] + [(30, "f30", "words", None, start)]
    lines = [(i, n, " ".join(pick.choices("abcdefgh", range(1, 9), k=6))) for i in range(31) for n in range(2)]
    schema = "file_id long, path string, kind string, written_at timestamp, arrived_at timestamp"
    spark.createDataFrame(files, schema).write.parquet(f"{tmp_path}/corpus_files.parquet")
    spark.createDataFrame(lines, "file_id long, offset long, text string").write.parquet(f"{tmp_path}/word_lines.parquet")

    expected = []
    for hour in range(1, 50):
        newer, older = Counter(), Counter()
        for i, _, text in lines[:60]:
            back = hour - (written[i] - start) // timedelta(hours=1)
            if 1 <= back <= 6:
                (newer if back <= 3 else older).update(text.split())
        all_n, all_b = newer.total(), older.total()
        scores = []
        for token, n in newer.items():
            if n * all_b > older[token] * all_n:
                e = all_n * (n + older[token]) / (all_n + all_b)
                scores.append((-(n - e) * (n - e) / e, token, n, older[token]))
        for place, (score, *found) in enumerate(sorted(scores)[:2], 1):
            expected.append((start + timedelta(hours=hour), place, *found, -score))
    assert expected and sorted(rows(trends.trending_words(spark, str(tmp_path), hours=3, best=2))) == expected
