"""Number queries over the tables of a data folder.

An integer token is an optional sign and ASCII digits with a value in signed
64-bit range (``007``, ``+7`` and ``7`` are 7; ``-0`` is 0). A real token also
allows a fraction and an exponent, with a finite value. Unless a query says
otherwise, tokens that do not parse are left out of its result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.numbers import integer_fault, integer_value, parity, real_value
from tallyspark.sources.tables import number_lines, read_table


def number_tokens(spark: SparkSession, data_dir: str, with_pos: bool = False, keep=("file_id", "offset")) -> DataFrame:
    """Every token occurrence of the number lines, unparsed."""
    return op.tokenize(number_lines(spark, data_dir), keep=keep, with_pos=with_pos)


def integers(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Values of the valid integer tokens, one row per occurrence (column ``n``)."""
    tokens = number_tokens(spark, data_dir, keep=keep)
    return tokens.select(*keep, "token", integer_value("token").alias("n")).where(F.col("n").isNotNull())


def reals(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Values of the valid real tokens, one row per occurrence (column ``x``)."""
    tokens = number_tokens(spark, data_dir, keep=keep)
    return tokens.select(*keep, "token", real_value("token").alias("x")).where(F.col("x").isNotNull())


def integer_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its integer value; the job fails naming a token that is not one."""
    parsed = op.parse_integers(number_tokens(spark, data_dir, with_pos=True), strict=True)
    return parsed.select("file_id", "offset", "pos", "token", "n")


def real_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every token with its real value; the job fails naming a token that is not one."""
    parsed = op.parse_reals(number_tokens(spark, data_dir, with_pos=True), strict=True)
    return parsed.select("file_id", "offset", "pos", "token", "x")


def bad_number_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every token occurrence that is not an integer token."""
    tokens = number_tokens(spark, data_dir, with_pos=True)
    return tokens.where(integer_value("token").isNull()).select("file_id", "offset", "pos", "token")


def bad_real_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine: every token occurrence that is not a real token."""
    tokens = number_tokens(spark, data_dir, with_pos=True)
    return tokens.where(real_value("token").isNull()).select("file_id", "offset", "pos", "token")


def quarantine_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens that are not integers, counted per file and by what is wrong with them."""
    faults = number_tokens(spark, data_dir, keep=("file_id",)).select("file_id", integer_fault("token").alias("kind"))
    return faults.where(F.col("kind").isNotNull()).groupBy("file_id", "kind").agg(F.count(F.lit(1)).alias("n_tokens"))


def number_percentiles(
    spark: SparkSession, data_dir: str, percentiles: tuple[int, ...] = (1, 5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Exact percentiles of all real-token occurrences, without interpolation."""
    return op.exact_percentiles(reals(spark, data_dir), "x", percentiles)


def parity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid integer occurrence tagged even or odd (pos counts all tokens)."""
    tokens = number_tokens(spark, data_dir, with_pos=True)
    valued = tokens.select("file_id", "offset", "pos", integer_value("token").alias("n"))
    return valued.where(F.col("n").isNotNull()).withColumn("parity", parity("n"))


def largest_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greatest valid integer per file that has one."""
    return op.largest(integers(spark, data_dir, keep=("file_id",)), by=("file_id",))


def average_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of the real-token occurrences per file that has one."""
    return op.average(reals(spark, data_dir, keep=("file_id",)), by=("file_id",))


def unique_numbers_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of distinct integer values per file that has one."""
    return op.count_distinct(integers(spark, data_dir, keep=("file_id",)), "n", by=("file_id",))


def odd_even_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences and distinct values per parity."""
    return op.parity_counts(integers(spark, data_dir))


def odd_even_sets_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per file and parity: the file's distinct values of that parity, ascending."""
    grouped = op.parity_groups(integers(spark, data_dir, keep=("file_id",)), distinct=True, by=("file_id",))
    return grouped.select("file_id", "parity", "numbers")


def number_value_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Occurrences of every integer value, all spellings together."""
    return op.value_frequency(integers(spark, data_dir))


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values written in more than one way, with their spellings in byte order."""
    return op.spelling_variants(integers(spark, data_dir))


def approx_distinct_numbers(spark: SparkSession, data_dir: str, rel_error: float = 0.02) -> DataFrame:
    """Estimated number of distinct integer values, within ``rel_error``."""
    return op.approx_distinct(integers(spark, data_dir), "n", rel_error)


def derived_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer tokens of a line of text per line item, with their values ``n``.

    A line holds the part key minus 100 and the line number padded to 3 digits: a
    source of numbers with negatives, repeats and zero-padded spellings (``7`` is
    written ``007``). Null inputs give no token.
    """
    number = F.col("l_linenumber").cast("string")
    padded = F.when(F.length(number) >= 3, number).otherwise(F.lpad(number, 3, "0"))
    text = F.concat_ws(" ", (F.col("l_partkey") - 100).cast("string"), padded)
    lines = read_table(spark, data_dir, "lineitem").select(text.alias("text"))
    return op.parse_integers(op.tokenize(lines))


def derived_number_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest, mean, distinct values, distinct spellings and parity counts of the derived tokens.

    Tokens are counted per spelling and then per value, so no row is repeated for a distinct count.
    """
    spellings = derived_tokens(spark, data_dir).groupBy("token", "n").agg(F.count("*").alias("freq"))
    values = spellings.groupBy("n").agg(F.sum("freq").alias("freq"), F.count("*").alias("spellings"))

    def total(column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0))

    return values.agg(
        F.max("n").alias("largest"),
        (F.sum(F.col("n") * F.col("freq")) / F.sum("freq")).alias("average"),
        F.count("*").alias("uniques"),
        total("spellings").alias("spellings"),
        total(F.when(F.col("n") % 2 == 0, F.col("freq"))).alias("n_even"),
        total(F.when(F.col("n") % 2 != 0, F.col("freq"))).alias("n_odd"),
    )
