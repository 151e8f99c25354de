"""Result tables kept current by a stream, committed once per micro-batch.

``SnapshotTable`` keeps one full snapshot per batch, for small results.
``KeyedTable`` keeps a snapshot plus per-batch change sets, for keyed results
that are large.

Each commit goes into its own folder, ``v<batch id>-<random>``, inside a
folder per 1000 consecutive batch ids. Spark's file committer writes ``_SUCCESS`` only when
that write has fully finished, so a snapshot without it (a write cut short by
a stop) is ignored. A batch that is replayed after a restart finds its commit
already there and does nothing, so no batch is ever applied twice. Nothing is
deleted: old snapshots stay until the owner of the folder removes them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.sources.workspace import list_children, path_exists

_VERSION = re.compile(r"^v(\d{12})-[0-9a-f]{32}$")
_EPOCH = re.compile(r"^e(\d{9})$")

# Versions are grouped into folders of this many consecutive batch ids, so a
# lookup lists at most one such folder (plus the short list of folders).
EPOCH_SIZE = 1000


class SnapshotTable:
    """Committed snapshots of one result table under ``root``.

    A commit lives in ``e<batch id // 1000>/v<batch id>-<random>``; lookups
    walk the newest folders first and stop at the first committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _epochs(self) -> list[int]:
        return sorted(int(m.group(1)) for m in map(_EPOCH.match, list_children(self.spark, self.root)) if m)

    def _epoch_dir(self, epoch: int) -> str:
        return f"{self.root}/e{epoch:09d}"

    def _versions(self, epoch: int) -> list[tuple[int, str]]:
        found = []
        for name in list_children(self.spark, self._epoch_dir(epoch)):
            match = _VERSION.match(name)
            if match:
                found.append((int(match.group(1)), f"{self._epoch_dir(epoch)}/{name}"))
        return sorted(found)

    def _complete(self, path: str) -> bool:
        return path_exists(self.spark, f"{path}/_SUCCESS")

    def latest_entry(self) -> tuple[int, str] | None:
        """Batch id and folder of the newest committed snapshot, or None."""
        for epoch in reversed(self._epochs()):
            for batch, path in reversed(self._versions(epoch)):
                if self._complete(path):
                    return batch, path
        return None

    def committed_after(self, batch_id: int) -> list[tuple[int, str]]:
        """Committed versions with a batch id above ``batch_id``, oldest first."""
        found = []
        for epoch in self._epochs():
            if (epoch + 1) * EPOCH_SIZE <= batch_id + 1:
                continue
            found += [(b, path) for b, path in self._versions(epoch) if b > batch_id and self._complete(path)]
        return found

    def latest_batch(self) -> int | None:
        """Batch id of the newest committed snapshot, or None."""
        entry = self.latest_entry()
        return entry[0] if entry else None

    def is_committed(self, batch_id: int) -> bool:
        return any(b == batch_id and self._complete(path) for b, path in self._versions(batch_id // EPOCH_SIZE))

    def latest(self) -> DataFrame | None:
        """The newest committed snapshot, or None before the first commit."""
        entry = self.latest_entry()
        return self.spark.read.parquet(entry[1]) if entry else None

    def commit(self, batch_id: int, snapshot: DataFrame) -> None:
        """Write ``snapshot`` as the table's state after ``batch_id``, once."""
        if self.is_committed(batch_id):
            return
        folder = f"{self._epoch_dir(batch_id // EPOCH_SIZE)}/v{batch_id:012d}-{uuid.uuid4().hex}"
        snapshot.write.mode("errorifexists").parquet(folder)

    def commit_next(self, snapshot: DataFrame) -> None:
        """Write ``snapshot`` as the version after the newest committed one."""
        newest = self.latest_batch()
        self.commit(0 if newest is None else newest + 1, snapshot)


class KeyedTable:
    """A keyed result table kept as a snapshot plus a log of per-batch changes.

    Each micro-batch writes only its own rows, into a version folder under ``changes/``,
    so a batch costs what it changed, not the size of the table. Every
    ``compact_every`` batches the current state is written once as a new
    snapshot under ``snapshots/``; readers take the newest committed snapshot
    and the (at most ``compact_every``) committed change sets after it.

    ``merge="replace"``: a change row is the key's new value (the newest batch
    wins), as an update-mode streaming aggregate emits. ``merge="add"``: change
    rows are increments of numeric columns and are summed.

    A batch that was already committed, as a change set or inside a snapshot, is
    not applied again; a write cut short lacks ``_SUCCESS`` and is ignored.
    """

    def __init__(self, spark: SparkSession, root: str, key: list[str], merge: str = "replace", compact_every: int = 20):
        if merge not in ("replace", "add"):
            raise ValueError("merge must be 'replace' or 'add'")
        self.spark = spark
        self.root = root.rstrip("/")
        self.key = list(key)
        self.merge = merge
        self.compact_every = compact_every
        self._changes = SnapshotTable(spark, f"{self.root}/changes")
        self._snapshots = SnapshotTable(spark, f"{self.root}/snapshots")

    def _state(self) -> tuple[tuple[int, str] | None, list[tuple[int, str]]]:
        base = self._snapshots.latest_entry()
        return base, self._changes.committed_after(base[0] if base else -1)

    def _rows(self, base, changes) -> DataFrame | None:
        parts = []
        if base is not None:
            parts.append(self.spark.read.parquet(base[1]).withColumn("_batch", F.lit(base[0])))
        for batch, path in changes:
            parts.append(self.spark.read.parquet(path).withColumn("_batch", F.lit(batch)))
        if not parts:
            return None
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def _view(self, base, changes) -> DataFrame | None:
        rows = self._rows(base, changes)
        if rows is None:
            return None
        values = [c for c in rows.columns if c not in self.key and c != "_batch"]
        if self.merge == "add":
            return rows.groupBy(*self.key).agg(*[F.sum(c).alias(c) for c in values])
        newest = F.max_by(F.struct(*values), F.col("_batch")).alias("_row")
        return rows.groupBy(*self.key).agg(newest).select(*self.key, *[F.col(f"_row.{c}").alias(c) for c in values])

    def is_committed(self, batch_id: int) -> bool:
        base, changes = self._state()
        return (base is not None and batch_id <= base[0]) or any(b == batch_id for b, _ in changes)

    def latest(self) -> DataFrame | None:
        """The current table, or None before the first commit."""
        return self._view(*self._state())

    def increments(self) -> DataFrame | None:
        """The stored rows of a table that adds up, not yet added up by key; None before the first commit.

        For sums over other groups than the key, which then need no sums by key first.
        """
        if self.merge != "add":
            raise ValueError("only a table with merge='add' has increments")
        rows = self._rows(*self._state())
        return None if rows is None else rows.drop("_batch")

    def commit(self, batch_id: int, rows: DataFrame) -> None:
        """Record the rows of ``batch_id`` once, compacting when enough batches piled up."""
        if self.is_committed(batch_id):
            return
        self._changes.commit(batch_id, rows)
        base, changes = self._state()
        if len(changes) >= self.compact_every:
            self._snapshots.commit(changes[-1][0], self._view(base, changes))
