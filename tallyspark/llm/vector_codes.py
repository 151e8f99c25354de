"""Vectors compressed to a few bytes by codebooks that are learned from all of them.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook. Entries are found through a geometric
near-neighbour access tree: every node has a few split points and knows how near and
how far the entries below each child lie from each of them. A query measures the
split points and skips all children that cannot hold anything as near as the best
entry so far.

All arithmetic is on integers, so results do not depend on how rows are dealt.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.scratch import Scratch

PARTS = 8
ENTRIES = 16
ROUNDS = 6
#: Components become whole multiples of one part in so many.
SCALE = 4096
#: Components from here on could overflow the squared distances.
LARGEST = 1 << 15
SPLIT_POINTS = 4
#: Bounds are moved outwards by this share, far more than floating point is ever off.
_SLACK = 1e-9


class Node(NamedTuple):
    """Split points of a set of entries, and the range of distances from each to all entries of each child."""

    points: np.ndarray  # entry numbers
    nearest: np.ndarray  # from split point (row) to the entries below a child (column)
    farthest: np.ndarray
    children: tuple[Node | None, ...]


def _squares(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Squared distances between all rows of two tables."""
    return np.stack([((left - row) ** 2).sum(axis=1) for row in right], axis=1)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """Tree over the rows of ``entries``. Split points are far apart; all others join the nearest one."""
    members = np.arange(len(entries)) if members is None else members
    gaps = np.sqrt(_squares(entries[members], entries[members]).astype(float))
    chosen = [0]
    while len(chosen) < min(SPLIT_POINTS, len(members)):
        away = gaps[chosen].min(axis=0)
        away[chosen] = -1
        chosen.append(int(away.argmax()))
    home = gaps[chosen].argmin(axis=0)
    home[chosen] = len(chosen)  # split points are measured at this node and stand below no child
    below = [np.flatnonzero(home == child) for child in range(len(chosen))]
    nearest, farthest = (
        np.array([[pick(gaps[point, rows], initial=start) for rows in below] for point in chosen])
        for pick, start in ((np.min, np.inf), (np.max, 0.0))
    )
    children = tuple(build_tree(entries, members[rows]) if len(rows) else None for rows in below)
    return Node(members[chosen], nearest * (1 - _SLACK), farthest * (1 + _SLACK), children)


def nearest_entries(tree: Node, entries: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest entry for every query, ties to the lower one, and the squared distance."""
    best = np.full(len(queries), -1, np.int64)
    least = np.full(len(queries), np.iinfo(np.int64).max)

    def search(node: Node, rows: np.ndarray) -> None:
        found = _squares(queries[rows], entries[node.points])
        for column, entry in enumerate(node.points):
            squares = found[:, column]
            closer = (squares < least[rows]) | ((squares == least[rows]) & (entry < best[rows]))
            best[rows[closer]], least[rows[closer]] = entry, squares[closer]
        away = np.sqrt(found.astype(float))
        for child, below in enumerate(node.children):
            if below is not None:
                reach = np.sqrt(least[rows].astype(float))[:, None] * (1 + _SLACK)
                # Only what is strictly farther than the best may go: an equally near entry can have a lower number.
                beyond = away * (1 - _SLACK) - node.farthest[:, child] > reach
                within = node.nearest[:, child] - away * (1 + _SLACK) > reach
                left = rows[~(beyond | within).any(axis=1)]
                if len(left):
                    search(below, left)

    search(tree, np.arange(len(queries)))
    return best, least


def _parts(vectors: pa.Array, length: int) -> np.ndarray:
    """Whole-number components by row, part and position."""
    sizes = np.diff(np.asarray(vectors.offsets))
    if (sizes != length).any():
        raise ValueError(f"vectors must all have {length} components, not {sizes[sizes != length][0]}")
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    if len(values) and np.abs(values).max() >= LARGEST:
        raise ValueError(f"components must be smaller than {LARGEST}")
    return np.floor(values * SCALE).astype(np.int64).reshape(len(vectors), PARTS, length // PARTS)


def _sums(books: np.ndarray, length: int):
    """Rows (item, value): the sums of the parts nearest to each entry, position by position, and their number."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in books]
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for batch in batches:
            vectors = _parts(batch.column("vector"), length)
            for part, book in enumerate(books):
                codes, _ = nearest_entries(trees[part], book, vectors[:, part])
                for entry in np.unique(codes):
                    mine = vectors[codes == entry, part]
                    total[part, entry] += np.append(mine.sum(axis=0), len(mine))
        items = np.flatnonzero(total)
        yield pa.record_batch([pa.array(items), pa.array(total.ravel()[items])], names=["item", "value"])

    return run


def _codes(books: np.ndarray, length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in books]
        for batch in batches:
            vectors = _parts(batch.column("vector"), length)
            found = [nearest_entries(trees[p], book, vectors[:, p]) for p, book in enumerate(books)]
            codes = np.stack([codes for codes, _ in found], axis=1).astype(np.uint8)
            errors = sum(squares for _, squares in found)
            yield pa.record_batch(
                [batch.column("id"), batch.column("label"), pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(errors)],
                names=["id", "label", "code", "error"],
            )

    return run


def _finite(vectors: DataFrame) -> DataFrame:
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vector").isNotNull() & ~bad)


def learn_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks (part, entry, position) for the column ``vector``, starting from the smallest ids.

    Every round assigns all vectors; the driver only receives one sum for each
    position of each entry.
    """
    first = vectors.orderBy(F.col("id").asc_nulls_last(), "vector").limit(ENTRIES).select("vector").toArrow()
    if not len(first):
        return np.zeros((PARTS, 0, 0), np.int64)
    column = first.column("vector").combine_chunks()
    length = len(column[0])
    if length % PARTS:
        raise ValueError(f"vectors of {length} components cannot be cut into {PARTS} equal parts")
    books = _parts(column, length).swapaxes(0, 1).copy()
    for _ in range(ROUNDS):
        sums = vectors.select("vector").mapInArrow(_sums(books, length), "item long, value long")
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for row in sums.groupBy("item").agg(F.sum("value").alias("value")).collect():
            total.flat[row.item] = row.value
        used = total[..., -1] > 0
        books[used] = total[used][:, :-1] // total[used][:, -1:]
    return books


def codebook_digest(books: np.ndarray) -> str:
    """SHA-256 of all components in order, written as decimal numbers between commas."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress_vectors(
    embeddings: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, position) to read them with.

    Returns one row per vector: the id, the label, ``code`` (a byte for each part),
    ``error`` (squared distance to the coded vector, in units of ``SCALE``) and
    ``label_error``, the sum of errors over all vectors of that label; vectors without
    a label form one group. Rows are left out if their vector is null or holds nulls,
    infinities or NaN. Repeated rows and rows without an id are coded like all others;
    the latter come last when codebooks are started. Fewer vectors than entries make smaller
    codebooks; an empty table gives an empty result. Vectors of unequal length, or with
    components of ``LARGEST`` or more, fail the job.
    """
    scratch = Scratch(embeddings.sparkSession, "vector-codes")
    vectors = _finite(embeddings.select(*(F.col(c).alias(n) for c, n in ((id_col, "id"), (label_col, "label"), (vector_col, "vector")))))
    books = learn_codebooks(vectors)
    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    length = books.shape[0] * books.shape[2]
    schema = f"id {kinds['id']}, label {kinds['label']}, code binary, error long"
    coded = vectors.mapInArrow(_codes(books, length), schema) if books.size else vectors.limit(0).selectExpr(
        "id", "label", "CAST(NULL AS binary) AS code", "CAST(NULL AS long) AS error"
    )
    coded = scratch.save(coded)
    totals = scratch.save(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    same = coded["label"].eqNullSafe(totals["label"])
    joined = coded.join(totals, same).select("id", coded["label"], "code", "error", "label_error")
    return joined.withColumnsRenamed({"id": id_col, "label": label_col}), books
