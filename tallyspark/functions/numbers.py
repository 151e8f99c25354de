"""Column expressions that recognise and parse number tokens.

Spark's casts are more lenient than the token grammars used here (they trim
blanks, accept ``inf`` and ``NaN`` and return infinity for ``1e400``), so each
parser first checks the token against an explicit pattern and then casts with
``try_cast``. The patterns use ``\\z`` rather than ``$`` because Java's ``$``
also matches before a final line terminator.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyspark.functions.columns import as_column

# Optional sign, then ASCII digits only.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

# Optional sign, digits with an optional point and fraction (at least one digit
# in all), then an optional exponent.
REAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

# The same without an exponent and with a point.
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.[0-9]*|\.[0-9]+)\z"

# A saved count: ASCII digits only, no sign or blanks.
COUNT_PATTERN = r"^[0-9]+\z"


def integer_value(token) -> Column:
    """Value of an integer token as BIGINT, or null when the token is not one.

    An integer token is an optional ``+`` or ``-`` followed by ASCII digits whose
    value fits in a signed 64-bit integer: ``007``, ``+7`` and ``7`` are all 7,
    ``-0`` is 0.
    """
    token = as_column(token)
    # The cast refuses all but a sign and digits, yet ignores blanks and control characters
    # at both ends. Comparing the ends is several times cheaper than matching a pattern.
    bare = (token >= "+") & (token < ":") & (F.right(token, F.lit(1)) >= "0") & ~token.contains("\x7f")
    return F.when(bare, token.try_cast("bigint"))


def real_value(token) -> Column:
    """Value of a real token as the nearest DOUBLE, or null when it is not one.

    Integers, decimals (``1.5``, ``2.``, ``.5``) and exponents (``1e3``) are real
    tokens when their value is finite; ``inf``, ``NaN`` and ``1e400`` are not.
    """
    token = as_column(token)
    x = token.try_cast("double")
    finite = F.abs(x) <= F.lit(1.7976931348623157e308)
    return F.when(token.rlike(REAL_PATTERN) & finite, x)


def integer_fault(token) -> Column:
    """What keeps a token from being an integer: ``too large``, ``decimal``, ``exponent`` or ``junk``; else null."""
    token = as_column(token)
    return (
        F.when(integer_value(token).isNotNull() | token.isNull(), F.lit(None))
        .when(token.rlike(INTEGER_PATTERN), F.lit("too large"))
        .when(token.rlike(DECIMAL_PATTERN), F.lit("decimal"))
        .when(token.rlike(REAL_PATTERN), F.lit("exponent"))
        .otherwise(F.lit("junk"))
    )


def count_value(value) -> Column:
    """A saved count as BIGINT: ASCII digits only, at most 2^63-1; else null."""
    value = as_column(value)
    return F.when(value.rlike(COUNT_PATTERN), value.try_cast("bigint"))


def parity(n) -> Column:
    """``even`` when the remainder of ``n`` by 2 is 0, ``odd`` otherwise, null for null.

    The remainder is compared with 0, never with 1, since ``-3 % 2`` is -1.
    """
    n = as_column(n)
    return F.when(n % 2 == 0, F.lit("even")).when(n.isNotNull(), F.lit("odd"))


def refuse(fault: Column, token, message: str) -> Column:
    """True, for use as a filter; where ``fault`` holds, fail the job naming the token."""
    return F.when(fault, F.raise_error(F.concat(F.lit(f"{message}: "), as_column(token)))).isNull()
