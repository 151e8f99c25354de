"""DataFrame -> DataFrame operators. They chain with ``DataFrame.transform``."""

from tallyspark.operators.counting import (
    count_distinct,
    distinct_tokens,
    search_terms_count,
    word_count,
    word_search,
)
from tallyspark.operators.countfiles import (
    bad_lines,
    count_pairs,
    merge_counts,
    normalized_lines,
    valid_pairs,
    with_counts,
)
from tallyspark.operators.misspellings import likely_misspellings
from tallyspark.operators.numbers import (
    average,
    largest,
    parity_counts,
    parity_groups,
    parity_label,
    parse_floats,
    parse_integers,
    parse_reals,
    spelling_variants,
    value_frequency,
    weighted_totals,
)
from tallyspark.operators.ordering import exact_percentiles, running_totals, sort_by_key, top_k, top_word, with_ordinal
from tallyspark.operators.sequences import phrase_counts, word_pair_counts
from tallyspark.operators.sketches import (
    approx_distinct,
    count_min_estimate,
    count_min_sketch,
    heavy_hitters,
)
from tallyspark.operators.tokens import split_lines, token_filter, tokenize

__all__ = [
    "approx_distinct",
    "average",
    "bad_lines",
    "count_distinct",
    "count_min_estimate",
    "count_min_sketch",
    "count_pairs",
    "distinct_tokens",
    "exact_percentiles",
    "heavy_hitters",
    "largest",
    "likely_misspellings",
    "merge_counts",
    "normalized_lines",
    "parity_counts",
    "parity_groups",
    "parity_label",
    "parse_floats",
    "parse_integers",
    "parse_reals",
    "phrase_counts",
    "running_totals",
    "search_terms_count",
    "sort_by_key",
    "spelling_variants",
    "split_lines",
    "token_filter",
    "tokenize",
    "top_k",
    "top_word",
    "valid_pairs",
    "value_frequency",
    "weighted_totals",
    "with_counts",
    "with_ordinal",
    "word_count",
    "word_pair_counts",
    "word_search",
]
