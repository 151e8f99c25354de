"""Queries that start from plain text files, which are first written from the stored lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyspark.plans import jobs
from tallyspark.sources.tables import read_table
from tallyspark.sources.workspace import fresh_path


def _as_text_files(spark: SparkSession, data_dir: str, table: str) -> str:
    path = fresh_path(spark, f"{table}_text")
    read_table(spark, data_dir, table).where("text IS NOT NULL").select("text").write.text(path)
    return path


def most_frequent_word_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent word of text files, picked from the saved counts."""
    return jobs.most_frequent_word_job(spark, _as_text_files(spark, data_dir, "word_lines"), fresh_path(spark, "top"))


def number_report_from_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest, mean and distinct integers of text files, worked out from the saved frequencies."""
    return jobs.number_report_job(spark, _as_text_files(spark, data_dir, "number_lines"), fresh_path(spark, "report"))
