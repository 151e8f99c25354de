"""Queries on text files give what the same jobs give on the stored tables."""

from __future__ import annotations

from tallyspark.plans import jobs, text_files, words


def test_top_word_of_text_files(spark, sf001):
    assert text_files.most_frequent_word_from_text(spark, sf001).collect() == words.top_word(spark, sf001).collect()


def test_number_report_of_text_files(spark, sf001):
    report = text_files.number_report_from_text(spark, sf001).first()
    assert report.largest == jobs.largest_number(spark, sf001).first()[0]
    assert report.uniques == jobs.unique_numbers(spark, sf001).first()[0]
    mean = jobs.average_number(spark, sf001).first()[0]
    assert abs(report.average - mean) <= 1e-9 * abs(mean)
