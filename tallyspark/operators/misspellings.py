"""Rare words that are one character away from a far more frequent one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _neighbour_keys(word: Column) -> Column:
    """Hashes of the word and of all words that it becomes without one of its characters.

    Two words that differ by one added, removed or replaced character have a key in common.
    """
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(word)),
        lambda i: F.xxhash64(F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))),
    )
    return F.explode(F.array_distinct(F.concat(shorter, F.array(F.xxhash64(word)))))


def likely_misspellings(counts: DataFrame, min_ratio: int = 100, token: str = "token", freq: str = "freq") -> DataFrame:
    """Each rare word with the most frequent word that it is one character away from.

    ``counts`` has a row for each distinct word. The word meant occurs at least
    ``min_ratio`` times as often and differs by more than case; ties go to the smallest
    in UTF-8 byte order. Words are joined by the hashes of what is left of them without
    one character, so no word is compared with the whole vocabulary, and only words
    frequent enough to be meant are indexed.
    """
    words = counts.select(F.col(token).alias("token"), F.col(freq).alias("freq"))
    rare = words.select("token", "freq", _neighbour_keys(F.col("token")).alias("key"))
    frequent = words.where(F.col("freq") >= min_ratio).toDF("meant", "meant_freq")
    frequent = frequent.select("meant", "meant_freq", _neighbour_keys(F.col("meant")).alias("key"))
    pairs = rare.join(frequent, "key").where(F.col("meant_freq") >= min_ratio * F.col("freq"))
    one_away = (F.levenshtein("token", "meant", 1) == 1) & (F.lower("token") != F.lower("meant"))
    best = F.min(F.struct((-F.col("meant_freq")).alias("neg"), "meant")).alias("best")
    found = pairs.where(one_away).groupBy("token", "freq").agg(best)
    return found.select("token", "freq", "best.meant", (-F.col("best.neg")).alias("meant_freq"))
