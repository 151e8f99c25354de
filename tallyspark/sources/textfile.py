"""Plain-text sources and sinks: line files and tab-separated key/value files.

Key/value files are the hand-over format between the stages of the classic
two-step jobs (count, then pick). They are read with Spark's text reader and
split by hand, never with the CSV reader, which would drop text after a second
tab, turn empty fields into nulls and treat ``"`` as a quote.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions.columns import as_column
from tallyspark.functions.text import kv_key, kv_value

#: What ends the lines of saved text folders.
SAVED_LINE_SEP = "\n"


def text_scan(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """One row per line of the given files or folders, as column ``text``.

    LF, CR and CRLF all end a line, or only ``line_sep`` if it is given; the
    terminators are not part of the text.
    """
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.text(list(paths), lineSep=line_sep).withColumnRenamed("value", "text")


def kv_scan(spark: SparkSession, paths: str | Sequence[str], line_sep: str | None = None) -> DataFrame:
    """Read ``key<TAB>value`` files as two string columns.

    The key is the text before the first tab and the value everything after it,
    further tabs included. A line without a tab has an empty value. Nothing is
    trimmed, unquoted or converted. Folders saved by ``kv_sink`` end lines with
    ``SAVED_LINE_SEP``; read with that, keys that hold a carriage return stay whole.
    """
    lines = text_scan(spark, paths, line_sep)
    return lines.select(kv_key("text").alias("key"), kv_value("text").alias("value"))


def _checked(col: Column, forbidden: str, what: str) -> Column:
    """``col`` with nulls as empty text; fails the job if it holds a forbidden character."""
    text = F.coalesce(col.cast("string"), F.lit(""))
    return F.when(~text.rlike(forbidden), text).otherwise(
        F.raise_error(F.concat(F.lit(f"{what} cannot be written as one text line: "), text))
    )


def kv_lines(df: DataFrame, key, value) -> DataFrame:
    """``key<TAB>value`` text lines, one per row, in the row order of ``df``.

    Nulls are written as empty text so that a value never moves into the key
    position. A key holding a tab, or a key or value holding a line feed, would
    not read back as the same pair and fails the job instead.
    """
    k = _checked(as_column(key), r"[\t\n]", "key")
    v = _checked(as_column(value), r"\n", "value")
    return df.select(F.concat(k, F.lit("\t"), v).alias("text"))


def write_lines(lines: DataFrame, path: str, single_file: bool = False) -> None:
    """Save a one-column string DataFrame as a text folder; an existing path fails.

    Row order is kept: partition ``i`` is written to part file ``i``, so a sorted
    DataFrame gives sorted files. ``single_file`` is for outputs of one or a few
    lines, such as a job's answer.
    """
    if single_file:
        lines = lines.coalesce(1)
    lines.write.mode("errorifexists").text(path, lineSep=SAVED_LINE_SEP)


def kv_sink(df: DataFrame, path: str, key="key", value="value", single_file: bool = False) -> None:
    """Write ``key<TAB>value`` lines to a new text folder; an existing path fails."""
    write_lines(kv_lines(df, key, value), path, single_file=single_file)
