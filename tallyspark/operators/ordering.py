"""Ordering operators: top-1, top-k, byte-order sorting and global ordinals.

Strings compare by their UTF-8 bytes (Spark's default ``UTF8_BINARY``
collation), so ``10`` sorts before ``9``, ``Z`` before ``a`` and U+FF5E before
U+1F600. Every tie between equal counts is broken by that order, smallest
first, which makes all results independent of how the input is split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.sources.workspace import checkpoint_root


def top_word(
    counts: DataFrame, key: str = "token", count: str = "freq", by: Sequence[str] = ()
) -> DataFrame:
    """The row with the largest ``count`` (per ``by`` group), ties to the smallest key.

    Without groups this is a ``TakeOrderedAndProject``: every partition keeps its
    best row and one task compares those. With groups it is a plain aggregate of
    ``min(struct(-count, key))``, which Spark combines partially before the
    shuffle, so a group with a huge number of keys is never gathered in one task.
    No input rows give no output row.
    """
    if not by:
        return counts.orderBy(F.col(count).desc(), F.col(key).asc()).limit(1).select(key, count)
    best = F.min(F.struct((-F.col(count)).alias("neg"), F.col(key).alias("key"))).alias("_best")
    return counts.groupBy(*by).agg(best).select(
        *by, F.col("_best.key").alias(key), (-F.col("_best.neg")).alias(count)
    )


def top_k(
    counts: DataFrame,
    k: int,
    key: str = "token",
    count: str = "freq",
    by: Sequence[str] = (),
    rank: str = "rank",
) -> DataFrame:
    """The ``k`` rows with the largest ``count`` (per ``by`` group), ranked 1..k without gaps.

    Ties go to the smallest key. Without groups, ``orderBy().limit(k)`` keeps at
    most ``k`` rows per partition and the final ranking sees only ``k`` rows.
    With groups, ``row_number() <= k`` lets Spark insert a partial
    ``WindowGroupLimit`` before the shuffle, so each partition sends at most ``k``
    rows per group even when one group holds most of the keys.
    """
    if k < 1:
        raise ValueError("k must be a positive integer")
    order = [F.col(count).desc(), F.col(key).asc()]
    if not by:
        best = counts.orderBy(*order).limit(k)
        ranked = best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    else:
        window = Window.partitionBy(*by).orderBy(*order)
        ranked = counts.withColumn(rank, F.row_number().over(window)).where(F.col(rank) <= k)
    return ranked.select(*by, F.col(rank).cast("int").alias(rank), key, count)


def sort_by_key(df: DataFrame, key: str = "token") -> DataFrame:
    """``df`` ordered by the UTF-8 bytes of ``key``, as keyed output files are.

    Spark range-partitions on the key and sorts each range, so partition ``i``
    holds the ``i``-th range and a written folder is ordered part by part.
    """
    return df.orderBy(F.col(key).asc())


def exact_percentiles(df: DataFrame, col: str, percentiles: Sequence[int]) -> DataFrame:
    """The value at position p*n/100 (rounded up, from 1) of the n sorted values, for each percentile p.

    Values are counted first, and the distinct ones sorted into ranges and
    checkpointed; the ranges' totals then show which range holds a position, so no
    task sees all values. Null values are left out; without values there are no rows.
    """
    if any(p not in range(1, 101) for p in percentiles):
        raise ValueError("percentiles must be whole numbers from 1 to 100")
    checkpoint_root(df.sparkSession)
    counts = df.where(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    ranges = counts.orderBy(col).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    sizes = ranges.groupBy("_part").agg(F.sum("_n").alias("_size"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        "_part",
        F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_start"),
        F.sum("_size").over(Window.partitionBy()).alias("_total"),
    )
    so_far = Window.partitionBy("_part").orderBy(col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = ranges.withColumn("_sum", F.sum("_n").over(so_far)).join(F.broadcast(starts), "_part")
    wanted = placed.select(
        F.explode(F.array(*[F.lit(p) for p in percentiles])).alias("percentile"),
        col,
        "_total",
        "_n",
        (F.col("_start") + F.col("_sum")).alias("_last"),
    )
    position = F.expr("(percentile * _total + 99) div 100")
    held = (position > F.col("_last") - F.col("_n")) & (position <= F.col("_last"))
    return wanted.where(held).select("percentile", col)


def running_totals(df: DataFrame, by: str, order: str, columns: Sequence[str]) -> DataFrame:
    """``df`` with each of ``columns`` added up within its ``by`` group, in ascending ``order``.

    Rows are sorted into ranges and checkpointed, and each range starts from the totals
    of the group's earlier ranges, so a large group is spread over many tasks.
    """
    checkpoint_root(df.sparkSession)
    ranges = df.orderBy(by, order).checkpoint(eager=True).withColumn("_part", F.spark_partition_id())
    earlier = Window.partitionBy(by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranges.groupBy(by, "_part").agg(*(F.sum(c).alias(c) for c in columns))
    starts = sums.select(by, "_part", *(F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_start_{c}") for c in columns))
    so_far = Window.partitionBy("_part", by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = {c: F.sum(c).over(so_far) for c in columns}
    # Ranges follow one another, so there are no more starts than ranges and groups together.
    summed = ranges.withColumns(totals).join(F.broadcast(starts), [by, "_part"])
    return summed.withColumns({c: F.col(c) + F.col(f"_start_{c}") for c in columns}).select(*df.columns)


def with_ordinal(df: DataFrame, key: str, name: str = "ordinal") -> DataFrame:
    """``df`` sorted by ``key`` with a gap-free 1-based BIGINT ordinal in that order.

    A window without partitions would send every row to one task. Instead the
    sorted rows are checkpointed to the shared checkpoint folder (so both passes
    below see the very same partitions), each partition's row count is taken,
    and a row's ordinal is the count of all earlier partitions plus its place in
    its own partition. Only one small row per partition is broadcast.
    """
    checkpoint_root(df.sparkSession)
    ordered = df.orderBy(F.col(key).asc()).checkpoint(eager=True)
    tagged = ordered.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    sizes = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"))
    # monotonically_increasing_id puts the partition in the upper 31 bits and
    # the row number within the partition in the lower 33 bits.
    place = F.col("_mono") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    joined = tagged.join(F.broadcast(starts), on="_part")
    return joined.select((F.col("_start") + place + 1).alias(name), *df.columns)
