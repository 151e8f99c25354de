"""URL rules looked up in Bloom filter cascades instead of joins.

A rule is a host and the start of a path, and fits the host and all its
subdomains. The possible keys of a URL are its host's suffixes with the starts
of its path, so a rule fits exactly when one of the keys is listed.

Membership comes from a cascade: the first filter encodes the listed keys, the
second those keys of the corpus that pass the first although they are not
listed, the third the listed keys that pass the second, and so on until no key
is misjudged. The filters are small bit arrays within the query plan, so the
answer is exact for every key of the corpus and no row moves to find it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import Scratch

HASHES = 4
#: Bits for each encoded key; four hashes then pass about one foreign key in 8,000.
BITS_PER_KEY = 40


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.coalesce(F.translate(host, upper, lower), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _keys(host: Column, path: Column, lengths: Sequence[int]) -> Column:
    """All rule texts that would fit, longest first."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    starts = F.filter(
        F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in lengths)), lambda x: x.isNotNull()
    )
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(starts, lambda p: F.concat(s, p))))
    return F.array_sort(keys, lambda a, b: F.length(b) - F.length(a))


def _bits(key: Column, level: int, size: int) -> list[Column]:
    return [F.pmod(F.xxhash64(key, F.lit(level), F.lit(i)), F.lit(size)) for i in range(HASHES)]


def _build_filter(keys: DataFrame, level: int) -> tuple[int, list[int]] | None:
    """Bit array over the keys as 64-bit words, or nothing for no keys."""
    count = keys.count()
    if not count:
        return None
    size = 64 * max(4, -(-count * BITS_PER_KEY // 64))
    bit = F.explode(F.array(*_bits(F.col("key"), level, size)))
    words = keys.select(bit.alias("bit")).groupBy(F.expr("bit div 64").alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit % 64 as int))")).alias("value")
    )
    filled = dict(words.collect())  # BITS_PER_KEY bits a key, never the keys
    return size, [filled.get(i, 0) for i in range(size // 64)]


def _passes(key: Column, level: int, bloom: tuple[int, list[int]]) -> Column:
    size, words = bloom
    table = F.lit(words)
    tests = [
        F.getbit(F.element_at(table, (F.floor(bit / 64) + 1).cast("int")), F.pmod(bit, F.lit(64)).cast("int")) == 1
        for bit in _bits(key, level, size)
    ]
    passed = tests[0]
    for test in tests[1:]:
        passed = passed & test
    return passed


class Cascade:
    """Exact membership of a set of keys within a known universe of keys."""

    def __init__(self, listed: DataFrame, universe: DataFrame) -> None:
        """``listed`` and ``universe`` hold distinct strings in a column ``key``."""
        self.levels: list[tuple[int, list[int]]] = []
        inside = listed
        outside = universe.join(F.broadcast(listed), "key", "left_anti") if listed.take(1) else universe
        while (bloom := _build_filter(inside, len(self.levels))) is not None:
            passed = _passes(F.col("key"), len(self.levels), bloom)
            self.levels.append(bloom)
            inside, outside = outside.where(passed), inside

    def contains(self, key: Column) -> Column:
        """True for the listed keys; defined for keys of the universe."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for level in reversed(range(len(self.levels))):
            answer = F.when(_passes(key, level, self.levels[level]), answer).otherwise(F.lit(level % 2 == 1))
        return answer


def filter_urls(pages: DataFrame, rules: Sequence[tuple[str, str, str]], url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every row of ``pages``.

    ``rules`` are (verdict, host, start of path) with the verdict ``allow`` or
    ``block``. The longest fitting rule decides; without one the URL is on no list
    and is allowed. A null URL, or one without ``://``, has an empty host and path.
    Columns of those four names that the table already has are replaced. Row count
    and other columns stay as they are.
    """
    spark = pages.sparkSession
    parsed = pages.withColumns({"host": host_of(F.col(url_col)), "path": path_of(F.col(url_col))})
    lengths = sorted({len(path) for _, _, path in rules})
    if not lengths:
        return parsed.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    keys = _keys(F.col("host"), F.col("path"), lengths)
    scratch = Scratch(spark, "url-filters")
    universe = scratch.save(parsed.select(F.explode(keys).alias("key")).distinct())
    lists = {
        verdict: Cascade(
            spark.createDataFrame([(h + p,) for v, h, p in rules if v == verdict], "key string").distinct(), universe
        )
        for verdict in ("allow", "block")
    }
    scratch.drop(universe)
    fitting = F.filter(keys, lambda k: lists["allow"].contains(k) | lists["block"].contains(k))
    judged = parsed.withColumn("rule", F.get(fitting, F.lit(0)))
    blocked = F.col("rule").isNotNull() & lists["block"].contains(F.col("rule"))
    return judged.withColumn("verdict", F.when(blocked, "block").otherwise("allow"))
