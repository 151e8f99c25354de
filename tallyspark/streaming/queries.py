"""The streaming jobs run over the tables of a data folder.

Each function streams the stored line table as it stands (one file, hence one
micro-batch per run) into a fresh work folder under the session's checkpoint
folder, and returns the stored result after the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.tables import corpus_files, search_terms, table_path
from tallyspark.sources.workspace import fresh_path
from tallyspark.streaming import jobs


def streaming_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.word_count_stream(spark, table_path(data_dir, "word_lines"), fresh_path(spark, "streaming_word_count"))


def streaming_top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.top_word_stream(spark, table_path(data_dir, "word_lines"), fresh_path(spark, "streaming_top_word"))


def streaming_word_search(spark: SparkSession, data_dir: str, word: str = "the") -> DataFrame:
    return jobs.word_search_stream(
        spark, word, table_path(data_dir, "word_lines"), fresh_path(spark, "streaming_word_search")
    )


def streaming_term_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.term_hits_stream(
        spark, search_terms(spark, data_dir), table_path(data_dir, "word_lines"), fresh_path(spark, "streaming_term_hits")
    )


def incremental_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.incremental_word_count(spark, table_path(data_dir, "word_lines"), fresh_path(spark, "incremental_word_count"))


def streaming_largest(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.largest_stream(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "streaming_largest"))


def streaming_average(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.average_stream(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "streaming_average"))


def streaming_unique_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.unique_numbers_stream(
        spark, table_path(data_dir, "number_lines"), fresh_path(spark, "streaming_unique_numbers")
    )


def hourly_word_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return jobs.hourly_word_counts_stream(
        spark, table_path(data_dir, "word_lines"), corpus_files(spark, data_dir), fresh_path(spark, "hourly_word_counts")
    )
