"""Counting operators over token tables.

All of them are grouped aggregates, so Spark computes a partial result in each
input partition before the shuffle: only distinct keys per partition cross the
network, never one row per occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def word_count(df: DataFrame, col: str = "token", by: Sequence[str] = (), out: str = "freq") -> DataFrame:
    """One row per distinct value of ``col`` (within each ``by`` group) with its count."""
    return df.groupBy(*by, col).agg(F.count(F.lit(1)).alias(out))


def word_search(
    df: DataFrame, word: str, col: str = "token", by: Sequence[str] = (), out: str = "freq"
) -> DataFrame:
    """Count of ``word`` (per ``by`` group); no row where it does not occur.

    The filter runs before the partial aggregate, so only matching tokens are
    counted and the shuffle carries at most one row per partition and group.
    """
    return word_count(df.where(F.col(col) == F.lit(word)), col=col, by=by, out=out)


def distinct_tokens(df: DataFrame, col: str = "token", by: Sequence[str] = ()) -> DataFrame:
    """Each distinct value of ``col`` once (per ``by`` group)."""
    return df.select(*by, col).distinct()


def count_distinct(df: DataFrame, col: str = "token", by: Sequence[str] = (), out: str = "uniques") -> DataFrame:
    """Exact number of distinct non-null values of ``col``; 0 for an empty input.

    Spark plans this as a distinct aggregate keyed on the value followed by a
    count, so no single task ever holds the set of values.
    """
    if by:
        return df.groupBy(*by).agg(F.count_distinct(col).alias(out))
    return df.agg(F.count_distinct(col).alias(out))


def search_terms_count(
    tokens: DataFrame,
    terms: DataFrame,
    token_col: str = "token",
    term_col: str = "term",
    out: str = "freq",
) -> DataFrame:
    """Occurrences of every distinct term that occurs at least once as a token.

    Tokens are counted first, so the join with the terms sees each distinct token
    once, however often it occurs.
    """
    wanted = terms.where(F.col(term_col).isNotNull()).select(F.col(term_col).alias(token_col)).distinct()
    counts = word_count(tokens, col=token_col, out=out)
    return counts.join(wanted, on=token_col, how="left_semi").withColumnRenamed(token_col, term_col)
