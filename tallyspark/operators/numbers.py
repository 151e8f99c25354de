"""Number operators: parsing tokens, parity, and the numeric aggregates.

Parsing comes in two forms. The strict form fails the job on the first token
that does not parse, naming it. The lenient form leaves such tokens null, so a
job can set them aside in a quarantine and aggregate the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.numbers import integer_value, parity, real_value, refuse


def parse_integers(df: DataFrame, col: str = "token", out: str = "n", strict: bool = True) -> DataFrame:
    """Add BIGINT column ``out`` with the value of integer token ``col``.

    Strict parsing fails the job on a token that is not an integer, whichever
    columns are read afterwards; lenient parsing leaves it null.
    """
    value = integer_value(col)
    if strict:
        df = df.where(refuse(F.col(col).isNotNull() & value.isNull(), col, "not an integer token"))
        value = F.col(col).try_cast("bigint")  # past the filter, every token is one
    return df.withColumn(out, value)


def parse_reals(df: DataFrame, col: str = "token", out: str = "x", strict: bool = True) -> DataFrame:
    """Add DOUBLE column ``out`` with the value of real token ``col``; see ``parse_integers``."""
    value = real_value(col)
    if strict:
        df = df.where(refuse(F.col(col).isNotNull() & value.isNull(), col, "not a real number token"))
        value = F.col(col).try_cast("double")
    return df.withColumn(out, value)


def parity_label(df: DataFrame, col: str = "n", out: str = "parity") -> DataFrame:
    """Add ``even``/``odd`` by the remainder of ``col`` by 2 (zero is even, -3 is odd)."""
    return df.withColumn(out, parity(col))


def largest(df: DataFrame, col: str = "n", floor: int | None = None, by: Sequence[str] = (), out: str = "largest") -> DataFrame:
    """Greatest non-null value of ``col``; null without values.

    ``floor`` starts the maximum at that value instead, so ``floor=0`` gives 0
    for all-negative or empty input.
    """
    best = F.max(col)
    if floor is not None:
        best = F.greatest(best, F.lit(floor))
    return (df.groupBy(*by) if by else df).agg(best.alias(out))


def average(
    df: DataFrame,
    col: str = "x",
    weight: str | None = None,
    per_distinct: bool = False,
    by: Sequence[str] = (),
    out: str = "average",
) -> DataFrame:
    """Mean of ``col``; null without values.

    With ``weight`` the input is a frequency table and each row stands for
    ``weight`` occurrences. ``per_distinct=True`` divides the weighted sum by the
    number of rows instead of the number of occurrences.
    """
    if weight is None:
        mean = F.avg(col)
    else:
        rows = df.where(F.col(col).isNotNull() & F.col(weight).isNotNull())
        total = F.sum(F.col(col) * F.col(weight))
        divisor = F.count(F.lit(1)) if per_distinct else F.sum(F.col(weight).cast("double"))
        mean = F.when(divisor > 0, total / divisor)
        df = rows
    return (df.groupBy(*by) if by else df).agg(mean.alias(out))


def weighted_totals(df: DataFrame, col: str = "x", weight: str = "freq", by: Sequence[str] = ()) -> DataFrame:
    """Σ value×weight, the number of rows and Σ weight of a frequency table.

    With no rows the total is null and both counts 0.
    """
    rows = df.where(F.col(col).isNotNull() & F.col(weight).isNotNull())
    return (rows.groupBy(*by) if by else rows).agg(
        F.sum(F.col(col) * F.col(weight)).alias("total"),
        F.count(F.lit(1)).alias("n_distinct"),
        F.coalesce(F.sum(weight), F.lit(0)).cast("bigint").alias("n_values"),
    )


def parity_counts(df: DataFrame, col: str = "n", by: Sequence[str] = ()) -> DataFrame:
    """Per parity: occurrences (``n_values``) and distinct values (``n_distinct``)."""
    rows = df.where(F.col(col).isNotNull()).withColumn("parity", parity(col))
    return rows.groupBy(*by, "parity").agg(
        F.count(F.lit(1)).alias("n_values"),
        F.count_distinct(col).alias("n_distinct"),
    )


def parity_groups(df: DataFrame, col: str = "n", distinct: bool = True, by: Sequence[str] = ()) -> DataFrame:
    """Per parity that has values: ``numbers``, an ascending array of the values.

    ``distinct=True`` gives sets; ``distinct=False`` keeps every occurrence.
    Values are first reduced to (value, occurrences) pairs by a distributed
    aggregate, so the collected arrays hold one entry per distinct value and
    repeats are expanded only in the final array. The arrays still grow with
    the number of distinct values: one output row holds a whole class, so use
    ``parity_label`` with ``distinct()`` and a table partitioned by parity for
    unbounded value ranges.
    """
    rows = df.where(F.col(col).isNotNull())
    per_value = rows.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_n")).withColumn("parity", parity(col))
    pairs = F.sort_array(F.collect_list(F.struct(F.col(col).alias("v"), F.col("_n").alias("n"))))
    grouped = per_value.groupBy(*by, "parity").agg(pairs.alias("_pairs"))
    if distinct:
        numbers = F.transform("_pairs", lambda p: p["v"])
    else:
        numbers = F.flatten(F.transform("_pairs", lambda p: F.array_repeat(p["v"], p["n"].cast("int"))))
    return grouped.select(*by, "parity", numbers.alias("numbers"))


def value_frequency(df: DataFrame, col: str = "n", out: str = "freq") -> DataFrame:
    """How often each non-null value of ``col`` occurs."""
    return df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(out))


def spelling_variants(df: DataFrame, value: str = "n", token: str = "token") -> DataFrame:
    """Values written in two or more ways, with their distinct spellings in byte order."""
    spellings = df.where(F.col(value).isNotNull()).select(value, token).distinct()
    grouped = spellings.groupBy(value).agg(
        F.count(F.lit(1)).alias("_k"), F.sort_array(F.collect_list(token)).alias("spellings")
    )
    return grouped.where(F.col("_k") >= 2).select(value, "spellings")


# Real tokens parse to DOUBLE, so the real-number parser also goes by this name.
parse_floats = parse_reals
