"""The operators one by one over the shared tables: the document corpus and
numbers derived from line items and customer balances.

Each query exercises one operator end to end on real tables, including the
text and key/value sources and sinks, which write into a fresh folder under
the session's checkpoint folder and read their own output back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.plans.numbers import derived_tokens
from tallyspark.plans.words import documents_tokens
from tallyspark.sources.tables import read_table
from tallyspark.sources.textfile import kv_scan, kv_sink, text_scan, write_lines
from tallyspark.sources.workspace import fresh_path


def _documents_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return op.word_count(documents_tokens(spark, data_dir))


def text_scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document texts saved as a text folder and read back, one row per line.

    A null text has no lines, so it is not written (the text sink would write
    it as an empty line).
    """
    path = fresh_path(spark, "text_scan")
    texts = read_table(spark, data_dir, "documents").select("text").where(F.col("text").isNotNull())
    write_lines(texts, path)
    return text_scan(spark, path)


def kv_scan_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus frequency table saved as key<TAB>value lines and read back as two strings."""
    path = fresh_path(spark, "kv_scan")
    kv_sink(_documents_counts(spark, data_dir), path, "token", "freq")
    return kv_scan(spark, path)


def kv_sink_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines the key/value sink writes for the corpus frequency table, read back as text."""
    path = fresh_path(spark, "kv_sink")
    kv_sink(_documents_counts(spark, data_dir), path, "token", "freq")
    return text_scan(spark, path)


def tokenize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of the corpus."""
    return documents_tokens(spark, data_dir)


def token_filter_documents(spark: SparkSession, data_dir: str, word: str = "The") -> DataFrame:
    """The corpus token occurrences equal to ``word``."""
    return op.token_filter(documents_tokens(spark, data_dir), word)


def sort_by_key_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole corpus frequency table in UTF-8 byte order of the token, numbered from 1.

    The ordinal makes the order part of the result, so it survives any later
    unordered handling of the rows.
    """
    return op.with_ordinal(_documents_counts(spark, data_dir), "token").select("ordinal", "token", "freq")


def parse_integers_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The line-item tokens parsed strictly as integers."""
    return derived_tokens(spark, data_dir)


def parse_floats_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer balances written as text and parsed strictly back to doubles."""
    balances = read_table(spark, data_dir, "customer").select(F.col("c_acctbal").cast("string").alias("token"))
    return op.parse_reals(balances).select("x")


def parity_label_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every derived integer token with its value and parity."""
    return op.parity_label(derived_tokens(spark, data_dir))


def largest_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest derived integer."""
    return op.largest(derived_tokens(spark, data_dir))


def largest_floor_zero_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest negative derived integer with the maximum started at 0, so 0."""
    negatives = derived_tokens(spark, data_dir).where(F.col("n") < 0)
    return op.largest(negatives, floor=0)


def _derived_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = op.word_count(derived_tokens(spark, data_dir).select("token"))
    return counts.withColumn("x", F.col("token").try_cast("double"))


def average_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the derived integers, from their frequency table."""
    return op.average(_derived_frequencies(spark, data_dir), "x", weight="freq")


def average_per_distinct_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the derived integers over the number of distinct spellings."""
    return op.average(_derived_frequencies(spark, data_dir), "x", weight="freq", per_distinct=True)


def weighted_totals_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted sum, distinct spellings and occurrences of the derived frequency table."""
    return op.weighted_totals(_derived_frequencies(spark, data_dir), "x", "freq")


def count_distinct_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct derived integer values."""
    return op.count_distinct(derived_tokens(spark, data_dir), "n")


def parity_groups_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """The distinct derived integers with their parity, one row each, so that no class is ever gathered."""
    return op.parity_label(derived_tokens(spark, data_dir).select("n").distinct()).select("parity", "n")


def parity_groups_all_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every derived integer with its parity and its occurrences."""
    return op.parity_label(op.value_frequency(derived_tokens(spark, data_dir))).select("parity", "n", "freq")
