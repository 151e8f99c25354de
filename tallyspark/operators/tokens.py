"""Row-multiplying operators: one row per token or per line of a text column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import line_array, token_array


def tokenize(
    df: DataFrame,
    col: str = "text",
    keep: Sequence[str] = (),
    with_pos: bool = False,
    out: str = "token",
) -> DataFrame:
    """One row per token occurrence of ``df[col]``, carrying the ``keep`` columns.

    Tokens are maximal runs of characters other than space, tab, LF, CR and FF;
    case, punctuation and Unicode form are kept as written. With ``with_pos`` an
    INT column ``pos`` numbers the tokens of each row from 1. Null text gives no
    rows.
    """
    keep = list(keep)
    if with_pos:
        exploded = df.select(*keep, F.posexplode(token_array(col)).alias("_pos", out))
        return exploded.select(*keep, (F.col("_pos") + 1).cast("int").alias("pos"), out)
    return df.select(*keep, F.explode(token_array(col)).alias(out))


def split_lines(df: DataFrame, col: str = "text", keep: Sequence[str] = ()) -> DataFrame:
    """One row per true line of ``df[col]``: ``piece`` (from 1) and ``line``.

    Lines end at CRLF, lone CR and lone LF; see ``functions.text.line_array``.
    """
    keep = list(keep)
    exploded = df.select(*keep, F.posexplode(line_array(col)).alias("_piece", "line"))
    return exploded.select(*keep, (F.col("_piece") + 1).cast("int").alias("piece"), "line")


def token_filter(df: DataFrame, word: str, col: str = "token") -> DataFrame:
    """Rows whose token is exactly ``word``: no trimming, case folding or patterns."""
    return df.where(F.col(col) == F.lit(word))
