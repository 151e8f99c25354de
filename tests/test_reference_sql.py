"""Every query that has reference SQL gives the same rows as DuckDB over the same tables."""

from __future__ import annotations

import collections
import datetime
import math

import duckdb
import pytest

from tallyspark.plans import corpus, countfiles, deliveries, files, jobs, numbers, searches, trends, words
from tallyspark.plans.sql import available, reference_sql
from tallyspark.streaming import queries as streams

TABLES = ["word_lines", "number_lines", "count_lines", "corpus_files", "search_terms", "documents",
          "conversations", "lineitem", "customer"]

# query name -> (library function of (spark, data folder), reference SQL file)
QUERIES = {
    "word_tokens": (words.word_tokens_with_pos, "word_tokens"),
    "word_count": (words.word_count, "word_count"),
    "top_word": (words.top_word, "top_word"),
    "top_k_words": (words.top_k_words, "top_k_words"),
    "matching_tokens": (words.matching_tokens, "matching_tokens"),
    "word_search_by_file": (words.word_search_by_file, "word_search_by_file"),
    "distinct_tokens": (words.distinct_tokens, "distinct_tokens"),
    "count_distinct_tokens": (words.count_distinct_tokens, "count_distinct_tokens"),
    "tokens_in_byte_order": (words.tokens_in_byte_order, "tokens_in_byte_order"),
    "line_records": (words.line_records, "line_records"),
    "word_count_by_file": (words.word_count_by_file, "word_count_by_file"),
    "top_word_by_file": (words.top_word_by_file, "top_word_by_file"),
    "top_k_words_by_file": (words.top_k_words_by_file, "top_k_words_by_file"),
    "batch_word_search": (words.batch_word_search, "batch_word_search"),
    "word_count_by_day": (words.word_count_by_day, "word_count_by_day"),
    "word_count_by_hour": (words.word_count_by_hour, "word_count_by_hour"),
    "documents_top_word": (words.documents_top_word, "documents_top_word"),
    "documents_word_count_by_lang": (words.documents_word_count_by_lang, "documents_word_count_by_lang"),
    "documents_word_search": (words.documents_word_search, "documents_word_search"),
    "conversation_top_words": (words.conversation_top_words, "conversation_top_words"),
    "bad_number_tokens": (numbers.bad_number_tokens, "bad_number_tokens"),
    "bad_real_tokens": (numbers.bad_real_tokens, "bad_real_tokens"),
    "parity_labels": (numbers.parity_labels, "parity_labels"),
    "largest_by_file": (numbers.largest_by_file, "largest_by_file"),
    "average_by_file": (numbers.average_by_file, "average_by_file"),
    "unique_numbers_by_file": (numbers.unique_numbers_by_file, "unique_numbers_by_file"),
    "odd_even_counts": (numbers.odd_even_counts, "odd_even_counts"),
    "odd_even_sets_by_file": (numbers.odd_even_sets_by_file, "odd_even_sets_by_file"),
    "number_value_frequency": (numbers.number_value_frequency, "number_value_frequency"),
    "spelling_variants": (numbers.spelling_variants, "spelling_variants"),
    "derived_number_summary": (numbers.derived_number_summary, "derived_number_summary"),
    "count_file_pairs": (countfiles.count_file_pairs, "count_file_pairs"),
    "bad_count_lines": (countfiles.bad_count_lines, "bad_count_lines"),
    "merge_count_files": (jobs.merge_count_files, "merge_count_files"),
    "top_word_from_merged_counts": (jobs.top_word_from_merged_counts, "top_word_from_merged_counts"),
    "weighted_totals": (countfiles.weighted_totals, "weighted_totals"),
    "redelivered_files": (files.redelivered_files, "redelivered_files"),
    "late_word_files": (files.late_word_files, "late_word_files"),
    "phrase_search": (words.phrase_search, "phrase_search"),
    "word_pair_counts": (words.word_pair_counts, "word_pair_counts"),
    "word_weights_by_file": (words.word_weights_by_file, "word_weights_by_file"),
    "quarantine_summary": (numbers.quarantine_summary, "quarantine_summary"),
    "number_percentiles": (numbers.number_percentiles, "number_percentiles"),
    "landing_audit": (deliveries.landing_audit, "landing_audit"),
    "redelivered_line_overlap": (deliveries.redelivered_line_overlap, "redelivered_line_overlap"),
    "current_lines": (deliveries.current_lines, "current_lines"),
    "likely_misspellings": (words.likely_misspellings, "likely_misspellings"),
    "ranked_file_search": (searches.ranked_file_search, "ranked_file_search"),
    "search_bursts": (searches.search_bursts, "search_bursts"),
    "search_as_asked": (searches.search_as_asked, "search_as_asked"),
    "trending_words": (trends.trending_words, "trending_words"),
    "number_drift": (trends.number_drift, "number_drift"),
    "daily_report": (trends.daily_report, "daily_report"),
    "most_frequent_word": (jobs.most_frequent_word, "top_word"),
    "token_frequency_file": (jobs.token_frequency_file, "word_count"),
    "word_search": (jobs.word_search, "word_search"),
    "top_word_from_count_files": (jobs.top_word_from_count_files, "top_word_from_count_files"),
    "count_file_normalize": (jobs.count_file_normalize, "count_file_normalize"),
    "unique_from_count_files": (jobs.unique_from_count_files, "unique_from_count_files"),
    "average_from_count_files": (jobs.average_from_count_files, "average_from_count_files"),
    "number_frequency_file": (jobs.number_frequency_file, "number_frequency_file"),
    "distinct_token_file": (jobs.distinct_token_file, "distinct_token_file"),
    "unique_spellings": (jobs.unique_spellings, "unique_spellings"),
    "largest_number": (jobs.largest_number, "largest_number"),
    "largest_number_floor_zero": (jobs.largest_number_floor_zero, "largest_number_floor_zero"),
    "average_number": (jobs.average_number, "average_number"),
    "average_per_distinct_spelling": (jobs.average_per_distinct_spelling, "average_per_distinct_spelling"),
    "unique_numbers": (jobs.unique_numbers, "unique_numbers"),
    "odd_even_sets": (jobs.odd_even_sets, "odd_even_sets"),
    "odd_even_lists": (jobs.odd_even_lists, "odd_even_lists"),
    "parity_values_partitioned": (jobs.parity_values_partitioned, "parity_values_partitioned"),
    "streaming_word_count": (streams.streaming_word_count, "word_count"),
    "streaming_top_word": (streams.streaming_top_word, "top_word"),
    "streaming_word_search": (streams.streaming_word_search, "word_search"),
    "streaming_term_hits": (streams.streaming_term_hits, "batch_word_search"),
    "incremental_word_count": (streams.incremental_word_count, "word_count"),
    "streaming_largest": (streams.streaming_largest, "largest_number"),
    "streaming_average": (streams.streaming_average, "average_number"),
    "streaming_unique_numbers": (streams.streaming_unique_numbers, "unique_numbers"),
    "hourly_word_counts": (streams.hourly_word_counts, "hourly_word_counts"),
    "text_scan_documents": (corpus.text_scan_documents, "text_scan_documents"),
    "kv_scan_documents": (corpus.kv_scan_documents, "kv_scan_documents"),
    "kv_sink_documents": (corpus.kv_sink_documents, "kv_sink_documents"),
    "tokenize_documents": (corpus.tokenize_documents, "tokenize_documents"),
    "token_filter_documents": (corpus.token_filter_documents, "token_filter_documents"),
    "sort_by_key_documents": (corpus.sort_by_key_documents, "sort_by_key_documents"),
    "parse_integers_derived": (corpus.parse_integers_derived, "parse_integers_derived"),
    "parse_floats_balances": (corpus.parse_floats_balances, "parse_floats_balances"),
    "parity_label_derived": (corpus.parity_label_derived, "parity_label_derived"),
    "largest_derived": (corpus.largest_derived, "largest_derived"),
    "largest_floor_zero_derived": (corpus.largest_floor_zero_derived, "largest_floor_zero_derived"),
    "average_derived": (corpus.average_derived, "average_derived"),
    "average_per_distinct_derived": (corpus.average_per_distinct_derived, "average_per_distinct_derived"),
    "weighted_totals_derived": (corpus.weighted_totals_derived, "weighted_totals_derived"),
    "count_distinct_derived": (corpus.count_distinct_derived, "count_distinct_derived"),
    "parity_groups_derived": (corpus.parity_groups_derived, "parity_groups_derived"),
    "parity_groups_all_derived": (corpus.parity_groups_all_derived, "parity_groups_all_derived"),
}


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else float(f"{value:.10g}")
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{data_dir}/{table}.parquet')")
    return con


@pytest.fixture(scope="module")
def duck(sf001):
    con = _duck(sf001)
    yield con
    con.close()


@pytest.fixture(scope="module")
def duck_odd(odd_dir):
    con = _duck(odd_dir)
    yield con
    con.close()


def _compare(spark, data_dir, con, name):
    function, sql_name = QUERIES[name]
    df = function(spark, data_dir)
    got = collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())
    result = con.execute(reference_sql(sql_name))
    expected = collections.Counter(tuple(_norm(v) for v in r) for r in result.fetchall())
    assert df.columns == [d[0] for d in result.description]
    assert got == expected


def test_every_sql_file_is_used():
    assert set(available()) <= {sql for _, sql in QUERIES.values()}


# The small copy of the tables with nulls, repeated rows and repeated keys.
ODD_CASES = ["likely_misspellings", "ranked_file_search", "search_bursts", "search_as_asked", "trending_words", "number_drift", "daily_report",
             "phrase_search", "word_pair_counts", "word_weights_by_file", "quarantine_summary", "number_percentiles",
             "landing_audit", "redelivered_line_overlap", "current_lines",
             "word_count", "top_word", "line_records", "word_count_by_day", "bad_number_tokens",
             "odd_even_sets_by_file", "bad_count_lines", "merge_count_files", "late_word_files", "hourly_word_counts",
             "redelivered_files", "average_number", "conversation_top_words", "tokens_in_byte_order",
             "text_scan_documents", "kv_scan_documents", "top_k_words_by_file", "word_count_by_hour", "parity_groups_all_derived", "weighted_totals"]
