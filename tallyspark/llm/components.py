"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import Scratch


def connected_components(links: DataFrame, scratch: Scratch) -> DataFrame:
    """Map every linked node to the smallest node that it can reach.

    ``links`` has columns ``a`` and ``b``. The result has ``node`` and
    ``component``, one row for each node that is not the smallest of its own
    component. Each step re-hangs neighbours on the smallest node in sight, first
    the larger ones and then the smaller ones, so long chains shrink quickly and
    no node's neighbours are ever gathered in one place.
    """
    ordered = links.where("a != b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component")
    )
    table = scratch.save(ordered.distinct())
    while not _unsettled(table).isEmpty():
        after = scratch.save(_hang_smaller(scratch.save(_hang_larger(table))))
        scratch.drop(table)
        table = after
    return table


def _unsettled(table: DataFrame) -> DataFrame:
    """Nodes that hang on several others, or on one while others hang on them.

    Without any, each node hangs on the smallest of its component. Looking for them takes
    less of the driver's memory than one more step that changes nothing.
    """
    ends = table.select(F.col("node").alias("end"), F.lit(1).alias("hangs")).unionByName(
        table.select(F.col("component").alias("end"), F.lit(0).alias("hangs"))
    )
    uses = ends.groupBy("end").agg(F.sum("hangs").alias("hangs"), F.count("*").alias("links"))
    return uses.where("hangs > 0 AND links > 1")


def _hang_larger(table: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node among it and its neighbours."""
    both = table.unionByName(table.select(F.col("component").alias("node"), F.col("node").alias("component")))
    least = both.groupBy("node").agg(F.min("component").alias("lowest"))
    least = least.select("node", F.least("node", "lowest").alias("lowest"))
    return (
        both.join(least, "node")
        .where("component > node")
        .select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        .distinct()
    )


def _hang_smaller(table: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = table.groupBy("node").agg(F.min("component").alias("lowest"))
    moved = table.join(least, "node").where("component != lowest")
    return (
        moved.select(F.col("component").alias("node"), F.col("lowest").alias("component"))
        .unionByName(least.select("node", F.col("lowest").alias("component")))
        .distinct()
    )
