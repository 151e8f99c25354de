"""Readers for the line tables and their companions, each with a declared schema.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.
Readers never infer a schema: they declare the columns they use, which also
prunes every other column from the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_LINE_KEYS = [
    T.StructField("file_id", T.LongType(), False),
    T.StructField("offset", T.LongType(), False),
]

SCHEMAS: dict[str, T.StructType] = {
    # Lines of word files, one row per stored line.
    "word_lines": T.StructType(_LINE_KEYS + [T.StructField("text", T.StringType())]),
    # Lines of number files.
    "number_lines": T.StructType(_LINE_KEYS + [T.StructField("text", T.StringType())]),
    # Lines of saved key<TAB>count files.
    "count_lines": T.StructType(_LINE_KEYS + [T.StructField("line", T.StringType())]),
    # One row per delivered file.
    "corpus_files": T.StructType([
        T.StructField("file_id", T.LongType(), False),
        T.StructField("path", T.StringType(), False),
        T.StructField("kind", T.StringType(), False),
        T.StructField("written_at", T.TimestampType()),
        T.StructField("arrived_at", T.TimestampType(), False),
    ]),
    # Words that users asked to search for.
    "search_terms": T.StructType([
        T.StructField("term_id", T.LongType(), False),
        T.StructField("term", T.StringType()),
        T.StructField("asked_at", T.TimestampType(), False),
    ]),
    # Shared prose corpus.
    "documents": T.StructType([
        T.StructField("doc_id", T.LongType(), False),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
    ]),
    # Shared chat transcripts.
    "conversations": T.StructType([
        T.StructField("conv_id", T.LongType(), False),
        T.StructField("turn", T.LongType()),
        T.StructField("role", T.StringType()),
        T.StructField("text", T.StringType()),
    ]),
    # Customers; only the account balance, a source of real numbers.
    "customer": T.StructType([T.StructField("c_acctbal", T.DoubleType())]),
    # Order lines; only the two columns that feed derived number tokens.
    "lineitem": T.StructType([
        T.StructField("l_partkey", T.LongType()),
        T.StructField("l_linenumber", T.IntegerType()),
    ]),
}

def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def word_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def number_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "number_lines")


def count_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "count_lines")


def corpus_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "corpus_files")


def search_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_terms")
