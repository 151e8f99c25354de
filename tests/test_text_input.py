"""Jobs on plain text files, chained through saved count folders, and strict parsing."""

from __future__ import annotations

import pytest

from tallyspark.operators.sketches import hll_lg_k
from tallyspark.plans import jobs, numbers
from tests.helpers import rows


def test_jobs_read_plain_text_and_saved_counts(spark, tmp_path):
    words, figures = tmp_path / "words.txt", tmp_path / "numbers.txt"
    words.write_text("b a b\nc b a\n")
    figures.write_text("3 x -7\n12\n")
    assert rows(jobs.most_frequent_word_job(spark, str(words), str(tmp_path / "top"))) == [("b", 3)]
    jobs.token_frequency_file_job(spark, str(words), str(tmp_path / "counts"))
    counts = str(tmp_path / "counts" / "frequencies")
    assert rows(jobs.top_word_from_count_files_job(spark, counts, str(tmp_path / "again"))) == [("b", 3)]
    assert rows(jobs.largest_number_job(spark, str(figures), str(tmp_path / "largest"))) == [(12,)]
    bad = spark.read.parquet(str(tmp_path / "largest" / "quarantine")).first()
    assert bad.token == "x" and bad.file_id.endswith("numbers.txt")


def test_parity_values_of_no_integers(spark, tmp_path):
    (tmp_path / "n.txt").write_text("x y\n")
    assert jobs.parity_values_partitioned_job(spark, str(tmp_path / "n.txt"), str(tmp_path / "out")).count() == 0


def test_merging_quarantines_bad_lines(spark, tmp_path):
    (tmp_path / "c.txt").write_text("a\t2\na\t3\nno count\n")
    assert rows(jobs.merge_count_files_job(spark, str(tmp_path / "c.txt"), str(tmp_path / "out"))) == [("a", 5)]
    assert spark.read.parquet(str(tmp_path / "out" / "quarantine")).count() == 1


@pytest.mark.parametrize("query", [numbers.integer_tokens, numbers.real_tokens])
def test_strict_parsing_fails_whatever_is_read(spark, sf001, query):
    with pytest.raises(Exception, match="not a"):
        query(spark, sf001).count()
    with pytest.raises(Exception, match="not a"):
        query(spark, sf001).select("file_id", "token").collect()


def test_errors_too_small_for_a_sketch_are_refused():
    with pytest.raises(ValueError, match="registers"):
        hll_lg_k(0.001)
