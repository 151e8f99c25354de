"""Approximate operators: distinct counts, heavy hitters and a count-min sketch.

Each keeps per-task memory and shuffle volume bounded by its error parameter
instead of by the number of distinct keys.

* Distinct counts use Spark's built-in HyperLogLog sketches
  (``hll_sketch_agg`` / ``hll_union_agg``), merged in two levels so that no
  single task has to merge one sketch from every input partition.
* Heavy hitters use Spark's built-in sketches of frequent items
  (``approx_top_k_accumulate`` / ``approx_top_k_combine``).
* The count-min sketch is built with a plain grouped count over
  ``(row, bucket)`` cells, so it is a ``depth x width`` table whatever the
  input size; a point query takes the minimum over its ``depth`` cells and
  never undercounts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.functions.text import TOKEN_PATTERN


def hll_lg_k(rel_error: float) -> int:
    """HLL register exponent that keeps ``rel_error`` beyond five standard errors.

    The standard error of an HLL estimate is about 1.04/sqrt(2^lg_k). Sketches
    have at most 2^21 registers; an error too small for that is refused.
    """
    lg_k = math.ceil(math.log2((1.04 * 5 / rel_error) ** 2))
    if lg_k > 21:
        raise ValueError(f"a relative error of {rel_error} needs more than 2^21 registers")
    return max(4, lg_k)


def approx_distinct(
    df: DataFrame,
    col: str,
    rel_error: float,
    by: Sequence[str] = (),
    out: str = "uniques",
    fan_in: int | None = None,
) -> DataFrame:
    """Estimated number of distinct non-null values of ``col`` (per ``by`` group).

    Level one builds one sketch per group in every input partition and merges
    them in ``fan_in`` buckets of partitions; level two merges those buckets.
    So a final task merges at most ``fan_in`` sketches per group, even for a
    global count or a group that spans every partition. Small cardinalities are
    counted exactly by the sketch's list mode. An empty input gives 0.
    """
    spark = df.sparkSession
    lg_k = hll_lg_k(rel_error)
    fan_in = fan_in or int(spark.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("_bucket")
    level1 = df.where(F.col(col).isNotNull()).groupBy(*by, bucket).agg(
        F.hll_sketch_agg(col, lg_k).alias("_sketch")
    )
    merged = F.hll_union_agg("_sketch", True)
    if by:
        level2 = level1.groupBy(*by).agg(merged.alias("_sketch"))
    else:
        level2 = level1.agg(merged.alias("_sketch"))
    estimate = F.coalesce(F.hll_sketch_estimate("_sketch"), F.lit(0)).cast("bigint")
    return level2.select(*by, estimate.alias(out))


def heavy_hitters(df: DataFrame, col: str = "token", share: float = 0.001, out: str = "est_freq") -> DataFrame:
    """Tokens that make up more than ``share`` of all occurrences, with estimated counts.

    Guarantees, with N occurrences and f the exact count: every token with
    f > share*N is reported, none with f < share*N/2 is, and every estimate is
    within share*N/10 of f.

    Sketches of frequent items are built in every partition and merged in two
    levels, as for ``approx_distinct``. An estimate is off by at most 3.5*N over the
    number of tracked tokens, which ``share`` decides, whatever the size of the input.
    """
    tracked = 1 << math.ceil(math.log2(35 / share))
    if not 0 < share < 1 or tracked > 1_000_000:
        raise ValueError("share must be below 1 and at least 0.00007")
    fan_in = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.pmod(F.spark_partition_id(), F.lit(fan_in)).alias("bucket")
    parts = df.select(bucket, F.col(col).alias("item")).where("item IS NOT NULL").groupBy("bucket").agg(
        F.expr(f"approx_top_k_accumulate(item, {tracked})").alias("sketch"), F.count(F.lit(1)).alias("n")
    )
    whole = parts.agg(F.expr(f"approx_top_k_combine(sketch, {tracked})").alias("sketch"), F.sum("n").alias("n"))
    # Fewer than 2/share tokens can pass the filter.
    found = whole.where("n > 0").select("n", F.expr(f"inline(approx_top_k_estimate(sketch, {math.ceil(2 / share)}))"))
    return found.where(F.col("count") > share * F.col("n")).select(F.col("item").alias(col), F.col("count").alias(out))


def count_min_sketch(df: DataFrame, col: str = "token", width: int = 8192, depth: int = 7) -> DataFrame:
    """Count-min sketch of ``df[col]`` as a ``(row, bucket, cnt)`` table.

    Every value adds 1 to one bucket in each of ``depth`` rows, chosen by a
    seeded 64-bit hash. The grouped count runs partially per partition, so the
    shuffle carries at most ``width * depth`` cells per partition.
    """
    cells = df.where(F.col(col).isNotNull()).select(
        F.posexplode(F.array(*[F.pmod(F.xxhash64(F.lit(r), F.col(col)), F.lit(width)) for r in range(depth)]))
        .alias("row", "bucket")
    )
    return cells.groupBy("row", "bucket").agg(F.count(F.lit(1)).alias("cnt"))


def count_min_estimate(
    sketch: DataFrame, keys: DataFrame, col: str = "term", width: int = 8192, depth: int = 7, out: str = "est_freq"
) -> DataFrame:
    """Point estimates from ``count_min_sketch`` for every distinct non-null key.

    An estimate is never below the true count and, with probability at least
    1 - (e/width/eps)^depth, at most eps*N above it. Keys that cannot be a token
    (empty, or holding a separator) are known to occur 0 times. The sketch has
    ``width * depth`` rows whatever the data size, so it is broadcast.
    """
    wanted = keys.where(F.col(col).isNotNull()).select(col).distinct()
    probes = wanted.select(
        col,
        F.posexplode(F.array(*[F.pmod(F.xxhash64(F.lit(r), F.col(col)), F.lit(width)) for r in range(depth)]))
        .alias("row", "bucket"),
    )
    hit = probes.join(F.broadcast(sketch), on=["row", "bucket"], how="left")
    estimate = hit.groupBy(col).agg(F.min(F.coalesce("cnt", F.lit(0))).alias("_est"))
    can_be_token = F.col(col).rlike("^" + TOKEN_PATTERN + r"\z")
    return estimate.select(col, F.when(can_be_token, F.col("_est")).otherwise(F.lit(0)).cast("bigint").alias(out))
