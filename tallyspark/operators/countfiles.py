"""Operators over saved ``key<TAB>count`` files, the output of an earlier counting run.

A stored line is split at its first tab after one trailing carriage return is
dropped. The pair is valid when the value is ASCII digits only and at most
2^63-1; that value is the pair's count. Lines that give no valid pair (null,
blank, no tab, a second tab, an empty, signed, spaced, decimal or too large
count) belong in a quarantine rather than in any total.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import count_value
from tallyspark.functions.text import drop_trailing_cr, kv_key, kv_value


def count_pairs(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``key`` and ``value`` strings of every non-null line, without conversion."""
    stripped = df.where(F.col(col).isNotNull()).select(*keep, drop_trailing_cr(col).alias("_line"))
    return stripped.select(*keep, kv_key("_line").alias("key"), kv_value("_line").alias("value"))


def with_counts(pairs: DataFrame, value: str = "value", out: str = "count") -> DataFrame:
    """Add BIGINT ``out``: the pair's count, or null when the pair is not valid."""
    return pairs.withColumn(out, count_value(value))


def valid_pairs(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """``key`` and ``count`` of every line that holds a valid pair."""
    pairs = with_counts(count_pairs(df, col, keep))
    return pairs.where(F.col("count").isNotNull()).select(*keep, "key", "count")


def bad_lines(df: DataFrame, col: str = "line", keep: Sequence[str] = ()) -> DataFrame:
    """Rows whose line is null or gives no valid pair, with the line as stored."""
    stripped = drop_trailing_cr(col)
    count = count_value(kv_value(stripped))
    return df.where(F.col(col).isNull() | count.isNull()).select(*keep, col)


def normalized_lines(valid: DataFrame, key: str = "key", count: str = "count") -> DataFrame:
    """``key<TAB>count`` text with the count in plain decimal (``007`` becomes ``7``)."""
    return valid.select(F.concat(F.col(key), F.lit("\t"), F.col(count).cast("string")).alias("text"))


def merge_counts(valid: DataFrame, key: str = "key", count: str = "count", out: str = "freq") -> DataFrame:
    """One row per distinct key with the sum of its counts over all pairs.

    A sum beyond 2^63-1 fails the job (ANSI arithmetic) rather than wrapping.
    """
    return valid.groupBy(key).agg(F.sum(count).cast("bigint").alias(out))
