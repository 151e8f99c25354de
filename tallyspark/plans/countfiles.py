"""Queries over saved ``key<TAB>count`` files, stored as the ``count_lines`` table.

These are the second stages of the classic two-step jobs: an earlier run saved
a frequency table as text, and these read it back, set bad lines aside and
combine the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.numbers import real_value
from tallyspark.sources.tables import count_lines


def count_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every non-null stored line as key and value strings."""
    return op.count_pairs(count_lines(spark, data_dir), keep=("file_id", "offset"))


def bad_count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: stored lines that are null or hold no valid key and count."""
    return op.bad_lines(count_lines(spark, data_dir), keep=("file_id", "offset"))


def valid_count_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """``key`` and ``count`` of every valid stored pair."""
    return op.valid_pairs(count_lines(spark, data_dir))


def real_keyed_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid pairs whose key is a real token, with its value ``x`` and count ``freq``."""
    pairs = valid_count_pairs(spark, data_dir)
    valued = pairs.select("key", real_value("key").alias("x"), F.col("count").alias("freq"))
    return valued.where(F.col("x").isNotNull())


def weighted_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Σ value×count, number of pairs and Σ count over valid real-keyed pairs."""
    return op.weighted_totals(real_keyed_pairs(spark, data_dir), "x", "freq")
