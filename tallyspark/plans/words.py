"""Word queries over the tables of a data folder.

Each function takes the session and the folder holding the tables and returns
a lazy DataFrame; nothing is collected to the driver. Tokens are maximal runs
of characters other than space, tab, LF, CR and FF, compared exactly, and every
stored row counts, copies and redelivered files included.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.sources.tables import corpus_files, read_table, search_terms, word_lines

# The word searched for when a caller gives none: the most common English word.
DEFAULT_WORD = "the"


def word_tokens_with_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token occurrence of the word lines with file_id, offset and pos (from 1)."""
    return op.tokenize(word_lines(spark, data_dir), keep=("file_id", "offset"), with_pos=True)


def line_tokens(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Every token occurrence of the word lines, carrying the ``keep`` columns."""
    return op.tokenize(word_lines(spark, data_dir), keep=keep)


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct token of the word files."""
    return op.word_count(line_tokens(spark, data_dir))


def top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most frequent token, ties to the token whose UTF-8 bytes sort first."""
    return op.top_word(word_count(spark, data_dir))


def top_k_words(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens, ranked 1..k (ties by UTF-8 bytes)."""
    return op.top_k(word_count(spark, data_dir), k)


def _lines_containing(lines: DataFrame, word: str) -> DataFrame:
    """Lines whose text contains ``word`` at all: a cheap, exact pre-filter for a
    search, since a line holding the word as a token holds it as text."""
    return lines.where(F.col("text").contains(word))


def matching_tokens(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Every occurrence of exactly ``word``, with file_id, offset and pos."""
    lines = _lines_containing(word_lines(spark, data_dir), word)
    return op.token_filter(op.tokenize(lines, keep=("file_id", "offset"), with_pos=True), word)


def word_search(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """One row (word, occurrences) when ``word`` occurs; no row otherwise."""
    return op.word_search(op.tokenize(_lines_containing(word_lines(spark, data_dir), word)), word)


def word_search_by_file(spark: SparkSession, data_dir: str, word: str = DEFAULT_WORD) -> DataFrame:
    """Occurrences of ``word`` per file that holds it."""
    lines = _lines_containing(word_lines(spark, data_dir), word)
    hits = op.word_search(op.tokenize(lines, keep=("file_id",)), word, by=("file_id",))
    return hits.select("file_id", "freq")


def distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct token once."""
    return op.distinct_tokens(line_tokens(spark, data_dir))


def count_distinct_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct token strings (``The`` and ``the`` are two)."""
    return op.count_distinct(line_tokens(spark, data_dir))


def tokens_in_byte_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word frequencies with a gap-free ordinal in UTF-8 byte order of the token."""
    return op.with_ordinal(word_count(spark, data_dir), "token").select("ordinal", "token", "freq")


def line_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored word rows cut into true lines at CRLF, lone CR and lone LF."""
    return op.split_lines(word_lines(spark, data_dir), keep=("file_id", "offset"))


def word_count_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every token per file (a redelivered file counts under each id)."""
    return op.word_count(line_tokens(spark, data_dir, keep=("file_id",)), by=("file_id",))


def top_word_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent token of each file, ties by UTF-8 bytes."""
    return op.top_word(word_count_by_file(spark, data_dir), by=("file_id",))


def top_k_words_by_file(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens of each word file, ranked 1..k (ties by UTF-8 bytes).

    The ranking limits each file's candidates before the shuffle, so even a
    file holding most of the lines sends at most ``k`` rows per partition.
    """
    return op.top_k(word_count_by_file(spark, data_dir), k, by=("file_id",))


def batch_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every distinct search term that occurs as a token, terms taken as stored."""
    return op.search_terms_count(line_tokens(spark, data_dir), search_terms(spark, data_dir))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every phrase of one or more words that users searched for."""
    return op.phrase_counts(word_lines(spark, data_dir), search_terms(spark, data_dir))


def word_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each word is directly followed by each other word."""
    return op.word_pair_counts(word_lines(spark, data_dir))


def word_weights_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weight of each word in each file: high where it is frequent, and rare in other files."""
    counts = word_count_by_file(spark, data_dir)
    spread = counts.groupBy("token").agg(F.count(F.lit(1)).alias("n_files"))
    files = counts.select("file_id").distinct().agg(F.count(F.lit(1))).scalar()
    weight = F.col("freq") * F.log(files / F.col("n_files"))
    return counts.join(spread, "token").select("file_id", "token", "freq", "n_files", weight.alias("weight"))


def likely_misspellings(spark: SparkSession, data_dir: str, min_chars: int = 4) -> DataFrame:
    """Rare words of letters only that are one character away from a far more frequent one."""
    is_word = F.col("token").rlike(r"^\p{L}+\z") & (F.length("token") >= min_chars)
    return op.likely_misspellings(word_count(spark, data_dir).where(is_word))


def _count_by_written(spark: SparkSession, data_dir: str, bucket, name: str) -> DataFrame:
    """Token counts per ``bucket`` of each row's file ``written_at`` (null when unknown).

    Tokens are counted per file first, so the join with the files sees each token
    of a file once, even of a very large file.
    """
    files = corpus_files(spark, data_dir).select("file_id", bucket.alias(name))
    per_file = word_count_by_file(spark, data_dir)
    dated = per_file.join(files, on="file_id", how="left")
    return dated.groupBy(name, "token").agg(F.sum("freq").alias("freq"))


def word_count_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per UTC day on which each row's file was written (null day if unknown)."""
    # Days since the epoch give the UTC date whatever the session time zone.
    utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("written_at") / F.lit(86400)).cast("int"))
    return _count_by_written(spark, data_dir, utc_day, "day")


def word_count_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per UTC hour in which each row's file was written (null hour if unknown).

    The batch view of every row, with no lateness rule; the hourly stream is the
    same count with files that land too late left out.
    """
    hour_micros = F.lit(3_600_000_000)
    utc_hour = F.timestamp_micros(F.floor(F.unix_micros("written_at") / hour_micros) * hour_micros)
    return _count_by_written(spark, data_dir, utc_hour, "hour")


def documents_tokens(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Every token occurrence of the document corpus, carrying the ``keep`` columns."""
    return op.tokenize(read_table(spark, data_dir, "documents"), keep=keep)


def documents_top_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most frequent token of the document corpus."""
    return op.top_word(op.word_count(documents_tokens(spark, data_dir)))


def documents_word_count_by_lang(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts per language of the document corpus (null language is a group)."""
    return op.word_count(documents_tokens(spark, data_dir, keep=("lang",)), by=("lang",))


def documents_word_search(spark: SparkSession, data_dir: str, word: str = "The") -> DataFrame:
    """Occurrences of ``word`` in the document corpus; no row when absent."""
    documents = _lines_containing(read_table(spark, data_dir, "documents"), word)
    return op.word_search(op.tokenize(documents), word)


def conversation_top_words(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most frequent tokens per speaker role (null role is a group)."""
    tokens = op.tokenize(read_table(spark, data_dir, "conversations"), keep=("role",))
    return op.top_k(op.word_count(tokens, by=("role",)), k, by=("role",))


def approx_distinct_tokens(spark: SparkSession, data_dir: str, rel_error: float = 0.02) -> DataFrame:
    """Estimated number of distinct tokens, within ``rel_error``."""
    return op.approx_distinct(line_tokens(spark, data_dir), "token", rel_error)


def approx_distinct_tokens_by_file(spark: SparkSession, data_dir: str, rel_error: float = 0.05) -> DataFrame:
    """Estimated number of distinct tokens per file, within ``rel_error``."""
    tokens = line_tokens(spark, data_dir, keep=("file_id",))
    return op.approx_distinct(tokens, "token", rel_error, by=("file_id",))


def approx_top_words(spark: SparkSession, data_dir: str, share: float = 0.001) -> DataFrame:
    """Tokens above ``share`` of all occurrences, with approximate counts."""
    return op.heavy_hitters(line_tokens(spark, data_dir), "token", share)


def approx_term_frequency(spark: SparkSession, data_dir: str, eps: float = 0.001) -> DataFrame:
    """Estimated occurrences of every distinct search term, never below the truth.

    The count-min sketch is sized so that each estimate exceeds the true count
    by less than ``eps`` times the number of tokens with high probability.
    """
    width = 1 << math.ceil(math.log2(8 / eps))
    depth = 7
    sketch = op.count_min_sketch(line_tokens(spark, data_dir), "token", width=width, depth=depth)
    return op.count_min_estimate(sketch, search_terms(spark, data_dir), "term", width=width, depth=depth)
