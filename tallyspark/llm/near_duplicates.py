"""Near-duplicate documents: set sketches find candidates, full shingle sets confirm them.

Each distinct shingle set gets a sketch of ``BANDS * ROWS`` registers. A register
holds the smallest of exponentially distributed hash values on a logarithmic
scale, cut off at both ends, so the sketch of a union is the register-wise
maximum, and two registers are equal about as often as the sets overlap. Sets
that agree on all registers of a band share a bucket. Pairs from a bucket are
judged first by the likelihood of their registers and then on the full sets.

Buckets are never expanded into all their pairs. Every member is compared with
one member of its bucket, found links merge components, and only buckets that
still hold several components go on. At the end the members outside a bucket's
main component are compared with the members of all its other components, so a
link can be lost only if two sets share no bucket at all: at a similarity of 0.8
that happens to three pairs in a million.

Pages made from one template fill a bucket without being linked, and comparing them
all would take the square of their number. The members of such a bucket are indexed
by their rarest shingles instead: sets that are similar enough cannot differ in all of
them, and pages that share the template alone have none in common.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.components import connected_components
from tallyspark.llm.scratch import Scratch
from tallyspark.llm.wordhash import mix, shingles, text_slices, word_hashes

BANDS = 32
ROWS = 5
#: Ratio between neighbouring register values, and the largest value.
STEP = 1.02
TOP = 1600
#: Comparisons with a single member of each bucket before the rest is compared in full.
STAR_PASSES = 2
#: Members of a bucket that one task compares with as many others at a time.
BLOCK = 2000
#: Comparisons in a bucket from which on its members are indexed by rare shingles.
MANY = 50_000
#: Counters that tell rare shingles from common ones.
SLOTS = 1 << 18
#: How far below the threshold an estimate may lie, in standard errors, and still be confirmed.
MARGIN = 4.0

_SEEDS = np.random.default_rng(20210505).integers(0, 2**32, (2, BANDS * ROWS, 1), np.uint32)
_SEEDS[0] |= 1
_SKETCH = "id long, n_shingles long, low long, high long, registers binary, bands array<long>"


def registers(items: np.ndarray) -> np.ndarray:
    """Sketch of a set of 64-bit hashes; the sketch of a union is the maximum of the sketches."""
    lowest = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    high = (items >> np.uint64(32)).astype(np.uint32)
    for start in range(0, len(high), 1 << 15):
        values = _SEEDS[0] * high[start : start + (1 << 15)] + _SEEDS[1]
        lowest = np.minimum(lowest, values.min(axis=1))
    exponential = -np.log1p(-(lowest + 0.5) / 2**32)
    scaled = np.floor(TOP - 100 - np.log(exponential * 2**32) / np.log(STEP))
    return np.clip(scaled, 0, TOP).astype(np.int16)


def estimate_similarity(left: np.ndarray, right: np.ndarray, n_left: np.ndarray, n_right: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each row of sketches, given the sizes of the sets.

    The counts of registers in which either side is larger follow from the
    similarity and the sizes; the likelihood is evaluated on a grid.
    """
    more = (left > right).sum(axis=1)[:, None]
    less = (left < right).sum(axis=1)[:, None]
    same = left.shape[1] - more - less
    u = (n_left / (n_left + n_right))[:, None]
    grid = np.linspace(0, 1, 101)[None, :] * np.minimum(u / (1 - u), (1 - u) / u)

    def share(x: np.ndarray) -> np.ndarray:
        return np.clip(-np.log1p(-x * (STEP - 1) / STEP) / np.log(STEP), 1e-9, 1)

    up, down = share(u - (1 - u) * grid), share((1 - u) - u * grid)
    equal = np.clip(1 - up - down, 1e-9, 1)
    likelihood = more * np.log(up) + less * np.log(down) + same * np.log(equal)
    return np.take_along_axis(grid, likelihood.argmax(axis=1)[:, None], 1)[:, 0]


def _sketch(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, at = word_hashes(part.column("text"))
            counts, low, high, sketches, bands = [], [], [], [], []
            for i in range(len(part)):
                items = shingles(words[at[i] : at[i + 1]], size)
                counts.append(len(items))
                low.append(int(items.sum(dtype=np.uint64).view(np.int64)))
                high.append(int(np.bitwise_xor.reduce(mix(items + np.uint64(1))).view(np.int64)) if len(items) else 0)
                sketch = registers(items)
                sketches.append(sketch.tobytes() if len(items) else None)
                keys = np.arange(BANDS, dtype=np.uint64)
                for column in sketch.reshape(BANDS, ROWS).T.astype(np.uint64):
                    keys = mix(keys * np.uint64(2 * TOP + 1) + column)
                bands.append(keys.view(np.int64) if len(items) else None)
            yield pa.record_batch(
                [
                    part.column("id"),
                    pa.array(counts, pa.int64()),
                    pa.array(low, pa.int64()),
                    pa.array(high, pa.int64()),
                    pa.array(sketches, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                names=["id", "n_shingles", "low", "high", "registers", "bands"],
            )

    return run


def _shingle_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            words, at = word_hashes(part.column("text"))
            sets = [shingles(words[at[i] : at[i + 1]], size).tobytes() for i in range(len(part))]
            yield pa.record_batch([part.column("id"), pa.array(sets, pa.binary())], names=["id", "items"])

    return run


def _likely(similarity: float):
    floor = similarity - MARGIN * (similarity * (1 - similarity) / (BANDS * ROWS)) ** 0.5

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                left, right = (
                    np.frombuffer(b"".join(batch.column(c).to_pylist()), np.int16).reshape(len(batch), -1)
                    for c in ("registers_a", "registers_b")
                )
                sizes = (batch.column(c).to_numpy().astype(float) for c in ("n_a", "n_b"))
                keep = estimate_similarity(left, right, *sizes) >= floor
                yield batch.select(["a", "b"]).filter(pa.array(keep))

    return run


def _confirmed(similarity: float):
    percent = round(100 * similarity)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch.column("items_a"), batch.column("items_b"), strict=True):
                x, y = (np.frombuffer(side.as_buffer(), np.uint64) for side in (left, right))
                shared = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def _compare_blocks(similarity: float):
    percent = round(100 * similarity)

    def run(block: pa.Table) -> pa.Table:
        outside = block.filter(block.column("outside"))
        others = block.filter(pc.invert(block.column("outside")))
        ids, components = (others.column(c).to_numpy() for c in ("id", "component"))
        items = [np.frombuffer(x.as_buffer(), np.uint64) for x in others.column("items")]
        lengths = np.array([len(x) for x in items])
        starts, flat = np.cumsum(lengths) - lengths, np.concatenate(items) if items else []
        a, b = [], []
        for row in range(len(outside) if items else 0):
            own = np.frombuffer(outside.column("items")[row].as_buffer(), np.uint64)
            place = np.minimum(np.searchsorted(own, flat), len(own) - 1)
            shared = np.add.reduceat((own[place] == flat).astype(np.int64), starts)
            linked = 100 * shared >= percent * (len(own) + lengths - shared)
            linked &= components != outside.column("component")[row].as_py()
            _, first = np.unique(components[linked], return_index=True)
            b.extend(ids[linked][first].tolist())
            a.extend([outside.column("id")[row].as_py()] * len(first))
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _links(pairs: DataFrame, sketches: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""

    def side(table: DataFrame, name: str, **columns: str) -> DataFrame:
        return table.select(F.col("id").alias(name), *(F.col(c).alias(f"{to}_{name}") for c, to in columns.items()))

    for name in ("a", "b"):
        pairs = pairs.join(side(sketches, name, registers="registers", n_shingles="n"), name)
    likely = scratch.save(pairs.mapInArrow(_likely(similarity), "a long, b long"))
    for name in ("a", "b"):
        likely = likely.join(side(sets, name, items="items"), name)
    return likely.mapInArrow(_confirmed(similarity), "a long, b long")


def near_duplicate_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 5, similarity: float = 0.8
) -> DataFrame:
    """Group documents whose word-shingle sets have at least ``similarity`` in common.

    Returns one row per input row: ``<id_col>``, ``n_shingles``, ``component_id``
    (the smallest id that links reach, the document's own included) and ``kept``
    (true for that smallest document). A text of fewer words than a shingle is one
    shingle. Null, empty and blank texts have no shingles and are linked with
    nothing. Rows without an id are linked with nothing either: their component is
    null and they are kept. Rows that repeat an id share its component. Other
    columns are ignored, and an empty table gives an empty result.
    """
    scratch = Scratch(documents.sparkSession, "near-duplicates")
    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    everything = scratch.save(texts.mapInArrow(_sketch(shingle_words), _SKETCH))
    linkable = everything.where("n_shingles > 0 AND id IS NOT NULL")
    # Equal shingle sets are one node, named by its smallest id.
    nodes = linkable.groupBy("n_shingles", "low", "high").agg(F.min("id").alias("id"), F.count("*").alias("copies"))
    nodes = scratch.save(nodes)
    sketches = linkable.join(nodes.select("id", "n_shingles", "low", "high"), ["id", "n_shingles", "low", "high"])
    banded = sketches.select("id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = scratch.save(banded.groupBy("bucket").agg(F.count("*").alias("members")).where("members > 1").select("bucket"))
    members = scratch.save(banded.join(shared, "bucket").distinct())
    wanted = scratch.save(members.select("id").distinct())
    sketches = scratch.save(sketches.join(wanted, "id").select("id", "n_shingles", "registers").dropDuplicates(["id"]))
    sets = scratch.save(
        texts.join(wanted, "id").mapInArrow(_shingle_sets(shingle_words), "id long, items binary").dropDuplicates(["id"])
    )
    groups = scratch.save(members.sparkSession.createDataFrame([], "node long, component long"))
    for turn in range(STAR_PASSES + 1):
        placed = members.join(groups, members.id == groups.node, "left").select(
            "bucket", "id", "n_shingles", F.coalesce("component", "id").alias("component")
        )
        placed = scratch.save(placed)
        if turn < STAR_PASSES:
            pairs = scratch.save(_undecided_pairs(placed, turn, similarity))
            if pairs.isEmpty():
                continue
            links = scratch.save(_links(pairs, sketches, sets, similarity, scratch))
        else:
            links = _remaining_links(placed, sets, similarity, scratch)
        if links.isEmpty():  # the components stay as they are
            continue
        known = groups.select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = connected_components(links.unionByName(known), scratch)
    # Only classes with copies or links need a lookup; every other document is its own group.
    moved = nodes.join(groups, nodes.id == groups.node, "left").where("copies > 1 OR component IS NOT NULL")
    moved = scratch.save(moved.select("n_shingles", "low", "high", F.coalesce("component", "id").alias("found")))
    found = everything.select("id", "n_shingles", "low", "high").join(moved, ["n_shingles", "low", "high"], "left")
    component = F.when(F.col("id").isNotNull(), F.coalesce("found", "id"))
    return found.select(
        F.col("id").alias(id_col),
        "n_shingles",
        component.alias("component_id"),
        F.coalesce(component == F.col("id"), F.lit(True)).alias("kept"),
    )


def _undecided_pairs(placed: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Each member with one member of its bucket, where their components differ."""
    close = F.expr(f"least(n_a, n_b) >= {similarity} * greatest(n_a, n_b)")
    pivot = F.min_by(F.struct("id", "component", "n_shingles"), F.struct(F.xxhash64("id", F.lit(turn)), "id"))
    buckets = placed.groupBy("bucket").agg(
        pivot.alias("pivot"), F.min("component").alias("least"), F.max("component").alias("most")
    )
    buckets = buckets.where("least != most")
    pairs = placed.join(buckets, "bucket").where("component != pivot.component").select(
        F.least("id", "pivot.id").alias("a"),
        F.greatest("id", "pivot.id").alias("b"),
        F.col("n_shingles").alias("n_a"),
        F.col("pivot.n_shingles").alias("n_b"),
    )
    return pairs.where(close).select("a", "b").distinct()


def _remaining_links(placed: DataFrame, sets: DataFrame, similarity: float, scratch: Scratch) -> DataFrame:
    """Links between different components of a bucket, one for each member and component.

    Members outside the bucket's main component are compared with all its members.
    Each comparison is saved by itself, since the driver needs more memory for one large
    plan of them all, whatever the size of the tables.
    """
    members = scratch.save(_with_main(placed))
    if members.isEmpty():
        return members.selectExpr("id AS a", "id AS b")
    outer = F.col("members") - F.col("main_members")
    direct = members.where(outer * F.col("members") <= MANY)
    links = scratch.save(_compared(direct.where("component != main"), direct, sets, similarity))
    many = scratch.save(members.where(outer * F.col("members") > MANY).select("id", "component").distinct())
    if many.isEmpty():
        return links
    rare = scratch.save(_with_main(_rare_shingles(many, sets, similarity)))
    # Of two similar sets, the smaller one has a shared shingle among its few rarest.
    beside = rare.where("component != main")
    first = scratch.save(_compared(beside.where("first"), rare, sets, similarity))
    others = scratch.save(_compared(beside.where("NOT first"), rare.where("first AND component = main"), sets, similarity))
    return links.unionByName(first).unionByName(others)


def _with_main(placed: DataFrame) -> DataFrame:
    """Members of buckets that hold several components, with the bucket's size and its largest component."""
    sizes = placed.groupBy("bucket", "component").count()
    buckets = sizes.groupBy("bucket").agg(
        F.max_by("component", F.struct("count", "component")).alias("main"),
        F.max("count").alias("main_members"),
        F.sum("count").alias("members"),
        F.count("*").alias("components"),
    )
    return placed.join(buckets.where("components > 1").drop("components"), "bucket")


def _rare_shingles(members: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Each member under its rarest shingles as buckets; ``first`` marks those that suffice for the smaller set.

    Two sets with a similarity of s share at least s times the larger set, and at least
    2s / (1 + s) times the smaller one. What is left of each, and one more, is looked at
    in one order of all shingles, so the first shared shingle is seen from both sides.
    How often a shingle occurs is read from a small table of counters that shingles share.
    That may put one too late, but in the same place for all members, so no link is lost.
    """
    held = members.join(sets, "id")
    slots = held.select("items").mapInArrow(_slot_counts, "slot int, n long").groupBy("slot").agg(F.sum("n").alias("n"))
    counted = slots.toPandas()  # at most SLOTS rows
    uses = np.zeros(SLOTS, np.int64)
    uses[counted["slot"].to_numpy(np.int64)] = counted["n"].to_numpy(np.int64)
    shared = members.sparkSession.sparkContext.broadcast(uses)
    return held.mapInArrow(_rarest(shared, similarity), "bucket long, id long, component long, first boolean")


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(SLOTS, np.int64)
    for batch in batches:
        items = np.frombuffer(b"".join(batch.column("items").to_pylist()), np.uint64)
        total += np.bincount((items % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    used = np.flatnonzero(total)
    yield pa.record_batch([pa.array(used.astype(np.int32)), pa.array(total[used])], names=["slot", "n"])


def _rarest(shared: Broadcast, similarity: float):
    def enough(size: int, share: float) -> int:
        return size - math.ceil(size * share - 1e-6) + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, first, counts = [], [], []
            for held in batch.column("items"):
                items = np.frombuffer(held.as_buffer(), np.uint64)
                uses = shared.value[items % np.uint64(SLOTS)]
                order = np.lexsort((items, uses))[: enough(len(items), similarity)]
                few = np.arange(len(order)) < enough(len(items), 2 * similarity / (1 + similarity))
                # A shingle of one member links nothing, but it takes its place in the order.
                common = uses[order] > 1
                buckets.append(items[order][common])
                first.append(few[common])
                counts.append(int(common.sum()))
            owner = pa.array(np.repeat(np.arange(len(batch)), counts))
            if len(owner):
                yield pa.record_batch(
                    [pa.array(np.concatenate(buckets).view(np.int64)), batch.column("id").take(owner),
                     batch.column("component").take(owner), pa.array(np.concatenate(first))],
                    names=["bucket", "id", "component", "first"],
                )

    return run


def _compared(outside: DataFrame, others: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links from ``outside`` to ``others`` of the same bucket.

    Both sides are dealt into blocks, so a task holds two blocks of any bucket.
    """
    sides = {"rows": outside, "cols": others}
    blocks = [side.groupBy("bucket").agg(F.ceil(F.count("*") / BLOCK).alias(name)) for name, side in sides.items()]
    blocks = blocks[0].join(blocks[1], "bucket")
    own = F.xxhash64("id")

    def dealt(side: DataFrame, mine: str, across: str, is_outside: bool) -> DataFrame:
        place = {mine: F.pmod(own, mine), across: F.explode(F.sequence(F.lit(0), F.col(across) - 1))}
        return side.select("bucket", "id", "component").join(blocks, "bucket").select(
            "bucket", "id", "component", F.lit(is_outside).alias("outside"), *(place[c].alias(c[:3]) for c in sides)
        )

    both = dealt(outside, "rows", "cols", True).unionByName(dealt(others, "cols", "rows", False))
    grouped = both.join(sets, "id").groupBy("bucket", "row", "col")
    return grouped.applyInArrow(_compare_blocks(similarity), "a long, b long")
