"""End-to-end jobs: read a line table, compute, and save text outputs.

Each ``*_job`` function takes an input path and an output folder that must not
exist yet; it refuses an existing folder before doing any work. Outputs are
plain text folders of ``key<TAB>value`` lines (the hand-over format of the
classic two-step jobs), quarantines of unparsable input as Parquet, and one
answer line such as ``largest<TAB>1899``.

The functions named after a query (``most_frequent_word`` and so on) run the
job over the tables of a data folder into a fresh folder under the session's
checkpoint folder and return the job's result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyspark import operators as op
from tallyspark.functions.numbers import integer_value, parity, real_value
from tallyspark.sources.tables import SCHEMAS, table_path
from tallyspark.sources.textfile import SAVED_LINE_SEP, kv_scan, kv_sink, text_scan, write_lines
from tallyspark.sources.workspace import fresh_path, require_new

# Labels of the one-line answers, as the classic jobs write them.
LARGEST_LABEL = "largest"
AVERAGE_LABEL = "Average"
UNIQUES_LABEL = "Uniques: "


def read_lines(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Lines of ``path``: a stored line table if its name ends in ``.parquet``, else plain text.

    ``table`` names the line table (``word_lines``, ``number_lines`` or
    ``count_lines``) whose columns are returned. For plain text files and folders
    ``file_id`` is the path of the file and ``offset`` is null.
    """
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.schema(SCHEMAS[table]).parquet(path)
    return spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file_id"),
        F.lit(None).cast("bigint").alias("offset"),
        F.col("value").alias(SCHEMAS[table].names[-1]),
    )


def _computed(answer: DataFrame) -> DataFrame:
    """An answer of at most one row, computed once for saving and returning it."""
    return answer.sparkSession.createDataFrame(answer.collect(), answer.schema)


def read_frequency_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved ``token<TAB>count`` folder back as ``token STRING, freq BIGINT``."""
    pairs = kv_scan(spark, path, SAVED_LINE_SEP)
    return pairs.select(F.col("key").alias("token"), F.col("value").cast("bigint").alias("freq"))


def _answer(spark: SparkSession, label: str, value: DataFrame, column: str, path: str) -> None:
    """Save ``label<TAB>value`` as a single line."""
    kv_sink(value.select(F.lit(label).alias("k"), F.col(column).alias("v")), path, "k", "v", single_file=True)


def _quarantine(rows: DataFrame, path: str) -> None:
    rows.write.mode("errorifexists").parquet(path)


def _bad_integer_tokens(lines: DataFrame) -> DataFrame:
    tokens = op.tokenize(lines, keep=("file_id", "offset"), with_pos=True)
    return tokens.where(integer_value("token").isNull()).select("file_id", "offset", "pos", "token")


def _bad_real_tokens(lines: DataFrame) -> DataFrame:
    tokens = op.tokenize(lines, keep=("file_id", "offset"), with_pos=True)
    return tokens.where(real_value("token").isNull()).select("file_id", "offset", "pos", "token")


def _integers(lines: DataFrame) -> DataFrame:
    tokens = op.tokenize(lines)
    return tokens.select("token", integer_value("token").alias("n")).where(F.col("n").isNotNull())


# --------------------------------------------------------------------------- words


def most_frequent_word_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Most frequent token of a word-line table, in two stages.

    Stage one counts every token and saves the table as ``token<TAB>freq``
    lines under ``frequencies``; stage two reads that folder back, picks the
    largest count (ties to the smallest UTF-8 bytes) and saves it under
    ``answer``. Returns the answer read back: one row, or none for no tokens.
    """
    require_new(spark, output_dir)
    counts = op.word_count(op.tokenize(read_lines(spark, input_path, "word_lines")))
    kv_sink(counts, f"{output_dir}/frequencies", "token", "freq")
    best = op.top_word(read_frequency_file(spark, f"{output_dir}/frequencies"))
    kv_sink(best, f"{output_dir}/answer", "token", "freq", single_file=True)
    return read_frequency_file(spark, f"{output_dir}/answer")


def token_frequency_file_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Save the token frequency table as ``token<TAB>freq`` lines in UTF-8 byte order."""
    require_new(spark, output_dir)
    counts = op.word_count(op.tokenize(read_lines(spark, input_path, "word_lines")))
    kv_sink(op.sort_by_key(counts, "token"), f"{output_dir}/frequencies", "token", "freq")
    return read_frequency_file(spark, f"{output_dir}/frequencies")


def word_search_job(spark: SparkSession, word: str, input_path: str, output_dir: str) -> DataFrame:
    """Count ``word`` and save ``word<TAB>count`` only when it occurs (else an empty folder)."""
    require_new(spark, output_dir)
    # A line holding the word as a token holds it as text, so only those lines are tokenized.
    lines = read_lines(spark, input_path, "word_lines").where(F.col("text").contains(word))
    hits = op.word_search(op.tokenize(lines), word)
    kv_sink(hits, f"{output_dir}/answer", "token", "freq", single_file=True)
    return read_frequency_file(spark, f"{output_dir}/answer")


# --------------------------------------------------------------------- count files


def top_word_from_count_files_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Pick the valid pair with the largest count from saved count files; quarantine bad lines."""
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "count_lines")
    _quarantine(op.bad_lines(lines, keep=("file_id", "offset")), f"{output_dir}/quarantine")
    pairs = op.valid_pairs(lines).select(F.col("key").alias("token"), F.col("count").alias("freq"))
    best = _computed(op.top_word(pairs))
    kv_sink(best, f"{output_dir}/answer", "token", "freq", single_file=True)
    return best


def merge_count_files_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Add up the counts of every key over all count files and save the sums; quarantine bad lines."""
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "count_lines")
    _quarantine(op.bad_lines(lines, keep=("file_id", "offset")), f"{output_dir}/quarantine")
    merged = op.merge_counts(op.valid_pairs(lines))
    merged.write.parquet(f"{output_dir}/merged")
    return spark.read.schema(merged.schema).parquet(f"{output_dir}/merged")


def top_word_from_merged_counts_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """The key with the largest summed count over all count files; quarantine bad lines."""
    merged = merge_count_files_job(spark, input_path, output_dir)
    return op.top_word(merged.withColumnRenamed("key", "token"))


def count_file_normalize_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Rewrite saved count files as clean ``key<TAB>count`` lines; quarantine bad lines."""
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "count_lines")
    _quarantine(op.bad_lines(lines, keep=("file_id", "offset")), f"{output_dir}/quarantine")
    clean = op.normalized_lines(op.valid_pairs(lines))
    write_lines(clean, f"{output_dir}/normalized")
    return text_scan(spark, f"{output_dir}/normalized", SAVED_LINE_SEP).toDF(*clean.columns)


def unique_from_count_files_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Count distinct keys among valid pairs and save ``Uniques: <TAB>n``."""
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "count_lines")
    _quarantine(op.bad_lines(lines, keep=("file_id", "offset")), f"{output_dir}/quarantine")
    uniques = _computed(op.count_distinct(op.valid_pairs(lines), "key"))
    _answer(spark, UNIQUES_LABEL, uniques, "uniques", f"{output_dir}/answer")
    return uniques


def average_from_count_files_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Count-weighted mean of the real keys of saved count files; save ``Average<TAB>value``."""
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "count_lines")
    pairs = op.valid_pairs(lines).select(real_value("key").alias("x"), F.col("count").alias("freq"))
    mean = _computed(op.average(pairs.where(F.col("x").isNotNull()), "x", weight="freq"))
    _answer(spark, AVERAGE_LABEL, mean, "average", f"{output_dir}/answer")
    return mean


# ------------------------------------------------------------------------- numbers


def number_frequency_file_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Count every token string of a number-line table; save ``token<TAB>count`` in byte order."""
    require_new(spark, output_dir)
    counts = op.word_count(op.tokenize(read_lines(spark, input_path, "number_lines")))
    kv_sink(op.sort_by_key(counts, "token"), f"{output_dir}/frequencies", "token", "freq")
    return read_frequency_file(spark, f"{output_dir}/frequencies")


def distinct_token_file_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Save each distinct token of a number-line table once, as ``token<TAB>1`` in byte order."""
    require_new(spark, output_dir)
    distinct = op.distinct_tokens(op.tokenize(read_lines(spark, input_path, "number_lines")))
    kv_sink(op.sort_by_key(distinct, "token"), f"{output_dir}/distinct_tokens", "token", F.lit(1))
    return kv_scan(spark, f"{output_dir}/distinct_tokens", SAVED_LINE_SEP).select(F.col("key").alias("token"))


def unique_spellings_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Distinct token strings in two stages: save them once each, then count the saved lines."""
    distinct = distinct_token_file_job(spark, input_path, output_dir)
    uniques = distinct.agg(F.count(F.lit(1)).alias("uniques"))
    _answer(spark, UNIQUES_LABEL, uniques, "uniques", f"{output_dir}/answer")
    return uniques


def largest_number_job(spark: SparkSession, input_path: str, output_dir: str, floor: int | None = None) -> DataFrame:
    """Largest integer of a number-line table; quarantine bad tokens; save ``largest<TAB>n``.

    One scan does both: the maximum is observed on the token rows while the
    quarantine is written (a maximum is the same however often a row is seen,
    so retried tasks cannot change it).
    """
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "number_lines")
    tokens = op.tokenize(lines, keep=("file_id", "offset"), with_pos=True).withColumn("n", integer_value("token"))
    seen = Observation("largest")
    observed = tokens.observe(seen, F.max("n").alias("largest"))
    _quarantine(observed.where(F.col("n").isNull()).select("file_id", "offset", "pos", "token"), f"{output_dir}/quarantine")
    value = seen.get["largest"]
    if floor is not None:
        value = floor if value is None else max(value, floor)
    best = spark.createDataFrame([(value,)], "largest BIGINT")
    _answer(spark, LARGEST_LABEL, best, "largest", f"{output_dir}/answer")
    return best


def average_number_job(spark: SparkSession, input_path: str, output_dir: str, per_distinct: bool = False) -> DataFrame:
    """Mean of the real tokens of a number-line table, in two stages.

    Stage one saves the frequency of every token string under ``frequencies``;
    stage two reads it back, parses each distinct spelling once and takes the
    count-weighted mean (or, with ``per_distinct``, divides by the number of
    distinct real spellings). Bad tokens go to ``quarantine``.
    """
    frequencies = number_frequency_file_job(spark, input_path, output_dir)
    lines = read_lines(spark, input_path, "number_lines")
    _quarantine(_bad_real_tokens(lines), f"{output_dir}/quarantine")
    valued = frequencies.select(real_value("token").alias("x"), "freq").where(F.col("x").isNotNull())
    mean = _computed(op.average(valued, "x", weight="freq", per_distinct=per_distinct))
    _answer(spark, AVERAGE_LABEL, mean, "average", f"{output_dir}/answer")
    return mean


def number_report_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Largest integer, mean of the real tokens and distinct integers, all from one saved frequency folder.

    Tokens that are not real numbers go to ``quarantine``.
    """
    frequencies = number_frequency_file_job(spark, input_path, output_dir)
    _quarantine(_bad_real_tokens(read_lines(spark, input_path, "number_lines")), f"{output_dir}/quarantine")
    valued = frequencies.select(integer_value("token").alias("n"), real_value("token").alias("x"), "freq")
    occurrences = F.sum(F.when(F.col("x").isNotNull(), F.col("freq")))
    return valued.agg(
        F.max("n").alias("largest"),
        (F.sum(F.col("x") * F.col("freq")) / occurrences).alias("average"),
        F.count_distinct("n").alias("uniques"),
    )


def unique_numbers_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Distinct integer values of a number-line table; quarantine bad tokens; save ``Uniques: <TAB>n``."""
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "number_lines")
    _quarantine(_bad_integer_tokens(lines), f"{output_dir}/quarantine")
    uniques = _computed(op.count_distinct(_integers(lines), "n"))
    _answer(spark, UNIQUES_LABEL, uniques, "uniques", f"{output_dir}/answer")
    return uniques


def odd_even_job(spark: SparkSession, input_path: str, output_dir: str, distinct: bool = True) -> DataFrame:
    """Even and odd numbers of a number-line table as ``parity<TAB>n1 n2 ...`` lines.

    ``distinct=True`` gives sets, ``distinct=False`` every occurrence. Bad
    tokens go to ``quarantine``.
    """
    require_new(spark, output_dir)
    lines = read_lines(spark, input_path, "number_lines")
    _quarantine(_bad_integer_tokens(lines), f"{output_dir}/quarantine")
    groups = op.parity_groups(_integers(lines), distinct=distinct)
    text = groups.orderBy("parity").select("parity", F.array_join(F.col("numbers").cast("array<string>"), " ").alias("numbers"))
    kv_sink(text, f"{output_dir}/answer", "parity", "numbers", single_file=True)
    saved = kv_scan(spark, f"{output_dir}/answer", SAVED_LINE_SEP)
    numbers = F.split("value", " ").cast("array<bigint>")
    return saved.select(F.col("key").alias("parity"), numbers.alias("numbers"))


def parity_values_partitioned_job(spark: SparkSession, input_path: str, output_dir: str) -> DataFrame:
    """Distinct integers in long form, saved as a Parquet table partitioned by parity."""
    require_new(spark, output_dir)
    values = _integers(read_lines(spark, input_path, "number_lines")).select("n").distinct()
    values.withColumn("parity", parity("n")).write.partitionBy("parity").parquet(f"{output_dir}/values")
    return spark.read.schema("n bigint, parity string").parquet(f"{output_dir}/values")


# -------------------------------------------------- the same jobs over a data folder


def most_frequent_word(spark: SparkSession, data_dir: str) -> DataFrame:
    return most_frequent_word_job(spark, table_path(data_dir, "word_lines"), fresh_path(spark, "most_frequent_word"))


def token_frequency_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return token_frequency_file_job(spark, table_path(data_dir, "word_lines"), fresh_path(spark, "token_frequency_file"))


def word_search(spark: SparkSession, data_dir: str, word: str = "the") -> DataFrame:
    return word_search_job(spark, word, table_path(data_dir, "word_lines"), fresh_path(spark, "word_search"))


def merge_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_count_files_job(spark, table_path(data_dir, "count_lines"), fresh_path(spark, "merge_count_files"))


def top_word_from_merged_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    output = fresh_path(spark, "top_word_from_merged_counts")
    return top_word_from_merged_counts_job(spark, table_path(data_dir, "count_lines"), output)


def top_word_from_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_word_from_count_files_job(
        spark, table_path(data_dir, "count_lines"), fresh_path(spark, "top_word_from_count_files")
    )


def count_file_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    return count_file_normalize_job(spark, table_path(data_dir, "count_lines"), fresh_path(spark, "count_file_normalize"))


def unique_from_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_from_count_files_job(
        spark, table_path(data_dir, "count_lines"), fresh_path(spark, "unique_from_count_files")
    )


def average_from_count_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_from_count_files_job(
        spark, table_path(data_dir, "count_lines"), fresh_path(spark, "average_from_count_files")
    )


def number_frequency_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return number_frequency_file_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "number_frequency_file"))


def distinct_token_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return distinct_token_file_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "distinct_token_file"))


def unique_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_spellings_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "unique_spellings"))


def largest_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_number_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "largest_number"))


def largest_number_floor_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    return largest_number_job(
        spark, table_path(data_dir, "number_lines"), fresh_path(spark, "largest_number_floor_zero"), floor=0
    )


def average_number(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_number_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "average_number"))


def average_per_distinct_spelling(spark: SparkSession, data_dir: str) -> DataFrame:
    return average_number_job(
        spark, table_path(data_dir, "number_lines"), fresh_path(spark, "average_per_distinct_spelling"), per_distinct=True
    )


def unique_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    return unique_numbers_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "unique_numbers"))


def odd_even_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    return odd_even_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "odd_even_sets"), distinct=True)


def odd_even_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return odd_even_job(spark, table_path(data_dir, "number_lines"), fresh_path(spark, "odd_even_lists"), distinct=False)


def parity_values_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return parity_values_partitioned_job(
        spark, table_path(data_dir, "number_lines"), fresh_path(spark, "parity_values_partitioned")
    )
