"""Small helpers shared by the tests."""

from __future__ import annotations


def rows(df, *cols):
    """Collected rows as plain tuples (all columns unless some are named)."""
    picked = df.select(*cols) if cols else df
    return [tuple(r) for r in picked.collect()]


def text_frame(spark, texts):
    """A one-column ``text`` DataFrame."""
    return spark.createDataFrame([(t,) for t in texts], "text STRING")
