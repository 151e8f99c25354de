"""The work folder and the committed result tables."""

from __future__ import annotations

import uuid

import pytest

from tallyspark.sources.workspace import checkpoint_root, fresh_path, list_children, path_exists, require_new
from tallyspark.streaming.store import SnapshotTable
from tests.helpers import rows


def test_checkpoint_root_uses_the_sessions_folder(spark):
    root = checkpoint_root(spark)
    assert root.rstrip("/") == spark.sparkContext.getCheckpointDir().rstrip("/")
    first, second = fresh_path(spark, "job"), fresh_path(spark, "job")
    assert first != second and first.startswith(root) and not path_exists(spark, first)


def test_require_new_refuses_an_existing_folder(spark, tmp_path):
    require_new(spark, str(tmp_path / "missing"))
    with pytest.raises(FileExistsError):
        require_new(spark, str(tmp_path))


def test_snapshot_without_success_marker_is_ignored(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    table.commit(0, spark.createDataFrame([("a", 1)], "token STRING, freq BIGINT"))
    # A later batch whose write was cut short: its folder has data but no _SUCCESS.
    partial = tmp_path / "t" / "e000000000" / f"v{1:012d}-{uuid.uuid4().hex}"
    spark.createDataFrame([("a", 99)], "token STRING, freq BIGINT").write.parquet(str(partial))
    (partial / "_SUCCESS").unlink()
    assert rows(table.latest()) == [("a", 1)]
    assert table.latest_batch() == 0 and not table.is_committed(1)
    # The replayed batch commits beside the partial folder and wins.
    table.commit(1, spark.createDataFrame([("a", 2)], "token STRING, freq BIGINT"))
    assert rows(table.latest()) == [("a", 2)]
    assert list_children(spark, str(tmp_path / "t")) == ["e000000000"]
    assert len(list_children(spark, str(tmp_path / "t" / "e000000000"))) == 3


def test_versions_are_grouped_by_batch_id(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path / "t"))
    for batch_id in (5, 999, 1000, 2500):
        table.commit(batch_id, spark.createDataFrame([(batch_id,)], "n BIGINT"))
    assert list_children(spark, str(tmp_path / "t")) == ["e000000000", "e000000001", "e000000002"]
    assert table.latest_batch() == 2500 and rows(table.latest()) == [(2500,)]
    assert [b for b, _ in table.committed_after(999)] == [1000, 2500]
    assert table.is_committed(999) and not table.is_committed(1999)
