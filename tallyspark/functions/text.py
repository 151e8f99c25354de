"""Column expressions for splitting text into tokens, lines and key/value pairs.

Everything here returns a ``Column`` built from Spark's own functions, so the
work stays inside the JVM and whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.columns import as_column

# The five characters that separate tokens: space, tab, line feed, carriage
# return and form feed. Vertical tab and no-break space are *not* separators.
TOKEN_PATTERN = r"[^ \t\n\r\f]+"

# A line ends at CRLF, a lone CR or a lone LF (CRLF is tried first).
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def token_array(text) -> Column:
    """Array of the tokens of ``text``: maximal runs of non-separator characters.

    No token is empty; null text gives null, which ``explode`` turns into no rows.
    """
    return F.regexp_extract_all(as_column(text), F.lit(TOKEN_PATTERN), 0)


def line_array(text) -> Column:
    """Array of the lines of ``text``, cut at CRLF, lone CR and lone LF.

    A terminator at the very end closes the last line without opening an empty
    one; an empty text is one empty line; null text gives null.
    """
    text = as_column(text)
    parts = F.split(text, LINE_BREAK_PATTERN, -1)
    ends_with_break = text.rlike(r"[\r\n]\z")
    return F.when(ends_with_break, F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def drop_trailing_cr(line) -> Column:
    """``line`` without one carriage return at its very end."""
    return F.regexp_replace(as_column(line), r"\r\z", "")


def kv_key(line) -> Column:
    """Text before the first tab of ``line`` (the whole line when it has none)."""
    line = as_column(line)
    tab = F.instr(line, "\t")
    return F.when(tab > 0, F.substring(line, F.lit(1), tab - 1)).otherwise(line)


def kv_value(line) -> Column:
    """Text after the first tab of ``line``, further tabs included; empty when it has none."""
    line = as_column(line)
    tab = F.instr(line, "\t")
    return F.when(tab > 0, F.substring(line, tab + 1, F.length(line))).otherwise(F.lit(""))
