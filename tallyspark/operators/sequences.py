"""Operators on tokens that follow one another within a row of text."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import token_array


def word_pair_counts(lines: DataFrame, col: str = "text") -> DataFrame:
    """Occurrences of every ordered pair of neighbouring tokens; pairs never run across rows."""
    words = lines.select(token_array(col).alias("word"))
    shifted = words.select("word", F.slice("word", F.lit(2), F.greatest(F.size("word") - 1, F.lit(0))).alias("next_word"))
    pairs = shifted.select(F.explode(F.arrays_zip("word", "next_word")).alias("pair")).select("pair.*")
    # The last token of a row has no successor. As tokens hold no spaces, a pair can be
    # grouped as one string, which makes smaller rows to shuffle than two.
    joined = pairs.where(F.col("next_word").isNotNull()).select(F.concat_ws(" ", "word", "next_word").alias("pair"))
    counts = joined.groupBy("pair").agg(F.count(F.lit(1)).alias("freq"))
    return counts.select(F.substring_index("pair", " ", 1).alias("word"), F.substring_index("pair", " ", -1).alias("next_word"), "freq")


def phrase_counts(lines: DataFrame, terms: DataFrame, col: str = "text", term: str = "term") -> DataFrame:
    """Occurrences of every distinct phrase of ``terms``, overlaps included; absent phrases give no row.

    A phrase is the tokens of a term joined by single spaces. Text is cut into runs
    of tokens only where a phrase's first word stands, and only at the lengths of the
    phrases that begin with it, so many phrases with one first word cost no more.
    """
    asked = terms.select(token_array(term).alias("words")).where(F.size("words") > 0)
    phrases = asked.select(
        F.array_join("words", " ").alias("phrase"), F.element_at("words", 1).alias("word"), F.size("words").alias("n")
    ).distinct()
    texts = lines.select(token_array(col).alias("words")).select("words", F.posexplode("words").alias("at", "word"))
    starts = texts.join(phrases.select("word", "n").distinct(), "word").where(F.col("at") + F.col("n") <= F.size("words"))
    runs = starts.select(F.array_join(F.slice("words", F.col("at") + 1, F.col("n")), " ").alias("phrase"))
    counts = runs.groupBy("phrase").agg(F.count(F.lit(1)).alias("freq"))
    return counts.join(phrases, "phrase", "left_semi")
