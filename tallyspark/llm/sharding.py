"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts are put in the order of their hash and cut into contiguous
shards. The cuts make the largest shard as small as any contiguous cut can: a
binary search over capacities fills shards greedily and keeps the smallest
capacity that needs no more shards than allowed. Within that capacity every cut is then
moved as near as possible to an even share, so that no shard stays empty without need.

The driver never sees the groups. It searches over blocks of the hash range,
which give a lower and an upper bound for the capacity, and then splits only the
blocks in which a cut may fall, until each of those holds a single group.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tallyspark.llm.scratch import Scratch

#: Leading hash bits of the first blocks, and the bits that each refinement adds.
FIRST_BITS = 12
MORE_BITS = 5


class Block(NamedTuple):
    """A range of hashes: its first hash, the free bits below it, the bytes and groups in it."""

    start: int
    bits: int
    size: int
    groups: int


def _cuts(sizes: list[int], capacity: int, shards: int) -> list[int] | None:
    """First block of each shard when shards are filled greedily; nothing if they do not suffice."""
    ends, starts, at = list(accumulate(sizes)), [], 0
    for _ in range(shards):
        starts.append(at)
        at = bisect_right(ends, (ends[at - 1] if at else 0) + capacity, at)
        if at == len(ends):
            return starts
    return None


def smallest_capacity(sizes: list[int], shards: int) -> int:
    """Smallest capacity at which the sizes, in order, fit into the shards."""
    low, high = max(max(sizes, default=0), -(-sum(sizes) // shards)), sum(sizes)
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _cuts(sizes, middle, shards) is not None else (middle + 1, high)
    return low


def even_cuts(sizes: list[int], capacity: int, shards: int) -> list[int]:
    """First block of each shard, as near to even shares as the capacity lets them be."""
    ends = [0, *accumulate(sizes)]
    # The earliest start from which the later shards can still take all that is left.
    earliest, at = [], len(sizes)
    for _ in range(shards):
        at = bisect_left(ends, ends[at] - capacity)
        earliest.append(at)
    starts = [0]
    for left, low in zip(range(shards - 1, 0, -1), reversed(earliest[:-1]), strict=True):
        high = bisect_right(ends, ends[starts[-1]] + capacity) - 1
        target = ends[starts[-1]] + (ends[-1] - ends[starts[-1]]) / (left + 1)
        near = bisect_left(ends, target)
        near -= near > 0 and target - ends[near - 1] < ends[min(near, len(sizes))] - target
        starts.append(min(max(near, low, starts[-1]), high))
    return starts


def _blocks(groups: DataFrame, bits: int) -> list[Block]:
    found = groups.groupBy(F.shiftright("place", bits).alias("block")).agg(F.sum("size"), F.count("*")).collect()
    return [Block(block << bits, bits, size, count) for block, size, count in found]


def _refine(groups: DataFrame, blocks: list[Block]) -> list[Block]:
    """The same hashes in smaller blocks."""
    finer = []
    for bits in {b.bits for b in blocks}:
        inside = F.shiftright("place", bits).isin([b.start >> bits for b in blocks if b.bits == bits])
        finer += _blocks(groups.where(inside), max(0, bits - MORE_BITS))
    return finer


def _undecided(blocks: list[Block], low: int, high: int, shards: int) -> list[Block]:
    """Blocks of several groups in which a shard may end at a capacity from ``low`` to ``high``."""
    ends = list(accumulate(b.size for b in blocks))
    found, first, last = set(), 0, 0
    for _ in range(shards):
        # Whole blocks at the low capacity reach no further than groups do, bytes at the high one no less far.
        reached = bisect_right(ends, first + low)
        first = max(first, ends[reached - 1] if reached else 0)
        last = min(last + high, ends[-1])
        found.update(range(bisect_right(ends, first), min(bisect_left(ends, last) + 1, len(blocks))))
    return [blocks[i] for i in sorted(found) if blocks[i].groups > 1 and blocks[i].bits]


def shard_starts(groups: DataFrame, shards: int) -> list[int]:
    """First ``place`` of every shard but the first, for groups (place, size) in order of place."""
    blocks = sorted(_blocks(groups, 64 - FIRST_BITS))
    while blocks:
        sizes = [b.size for b in blocks]
        high = smallest_capacity(sizes, shards)
        widest = max((b.size for b in blocks if b.groups > 1), default=0)
        split = _undecided(blocks, max(high - widest, -(-sum(sizes) // shards)), high, shards)
        if not split:
            # The capacity is exact now. Blocks beside a cut are split until the cut can move no further.
            cuts = even_cuts(sizes, high, shards)
            beside = {i for cut in cuts[1:] for i in (cut - 1, cut) if 0 <= i < len(blocks)}
            split = [blocks[i] for i in sorted(beside) if blocks[i].groups > 1 and blocks[i].bits]
            if not split:
                return [blocks[i].start if i < len(blocks) else 2**63 for i in cuts[1:]]
        blocks = sorted(set(blocks) - set(split) | set(_refine(groups, split)))
    return []


def assign_shards(documents: DataFrame, shards: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Put every document into one of ``shards`` shards with nearly equal bytes.

    Returns one row per input row: the id, ``size`` (UTF-8 bytes of the text plus 8),
    ``text_crc32``, ``shard`` (from 0) and ``slot`` (the row's place in its shard,
    without gaps from 0). Equal texts share a shard; a text whose copies exceed an
    even share gets a shard of its own, and the others divide the rest. Null texts
    count as empty. Repeated rows and rows without an id each get a slot. With fewer
    groups than shards the last shards stay empty.
    """
    spark = documents.sparkSession
    scratch = Scratch(spark, "sharding")
    text = F.coalesce(F.col(text_col), F.lit(""))
    rows = scratch.save(
        documents.select(
            F.col(id_col).alias("id"),
            (F.octet_length(text) + 8).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("place"),
            F.monotonically_increasing_id().alias("row"),
        )
    )
    groups = scratch.save(rows.groupBy("place").agg(F.sum("size").alias("size")))
    rest, left, alone = groups.agg(F.sum("size")).first()[0] or 0, shards, []
    # At most ``shards`` groups can exceed an even share.
    for place, size in groups.where(F.col("size") * shards > rest).orderBy(F.desc("size"), "place").collect():
        if left > 1 and size * left > rest:
            alone.append(place)
            rest, left = rest - size, left - 1
    others = groups.where(~F.col("place").isin(alone)) if alone else groups
    shard = F.lit(len(alone))
    for start in shard_starts(others, left):
        shard = shard + (F.col("place") >= start).cast("int")
    for number, place in enumerate(alone):
        shard = F.when(F.col("place") == place, number).otherwise(shard)
    return _number(rows.withColumn("shard", shard.cast("int")), scratch).select(
        F.col("id").alias(id_col), "size", "text_crc32", "shard", "slot"
    )


def _number(rows: DataFrame, scratch: Scratch) -> DataFrame:
    """Number the rows of each shard in parts, so that no task sorts a whole shard."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = rows.withColumn("part", F.pmod(F.xxhash64("row"), F.lit(parts)))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    offsets = scratch.save(counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("offset")))
    numbered = rows.withColumn("place", F.row_number().over(Window.partitionBy("shard", "part").orderBy("row")))
    return numbered.join(offsets, ["shard", "part"]).withColumn("slot", F.col("offset") + F.col("place") - 1)
