"""The clean line table: what it keeps and sets aside, and how often the stored lines are read."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from tallyspark.plans.deliveries import current_lines_job
from tallyspark.sources.tables import SCHEMAS
from tests.helpers import rows

EARLY, LATE = datetime(2026, 1, 1), datetime(2026, 1, 2)
# made-up deliveries: /w/a was delivered twice, and its first delivery is listed twice
FILES = [(1, "/w/a", "words", None, EARLY), (1, "/w/a", "words", None, EARLY), (2, "/w/a", "words", None, LATE), (3, "/n/b", "numbers", EARLY, EARLY)]
WORDS = [(1, 0, "old"), (2, 0, "new"), (2, 0, "new"), (2, 4, None)]
NUMBERS = [(3, 0, "7")]
CLEAN = [("numbers", "/n/b", 0, 3, "7"), ("words", "/w/a", 0, 2, "new"), ("words", "/w/a", 4, 2, None)]


@pytest.fixture
def reads(monkeypatch):
    """How often saved tables were made from each table."""
    found, write = Counter(), DataFrameWriter.parquet

    def counted(writer, path, *args, **options):
        found.update({Path(file).parent.name for file in writer._df.inputFiles()})
        return write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", counted)
    return found


@pytest.mark.parametrize(
    ("files", "words", "numbers", "clean", "unlisted", "times"),
    [
        (FILES, WORDS, NUMBERS, CLEAN, [], 1),
        (FILES, [*WORDS, (9, 0, "x"), (9, 0, "x")], NUMBERS, CLEAN, [(9, "words", 0, "x")] * 2, 2),
        ([], WORDS[:1], NUMBERS, [], [(1, "words", 0, "old"), (3, "numbers", 0, "7")], 2),
        (FILES, [], [], [], [], 1),
        ([], [], [], [], [], 1),
    ],
    ids=["all listed", "some unlisted", "nothing listed", "no lines", "nothing"],
)
def test_lines_are_read_twice_only_if_some_are_unlisted(spark, tmp_path, reads, files, words, numbers, clean, unlisted, times):
    for name, data in {"corpus_files": files, "word_lines": words, "number_lines": numbers, "count_lines": []}.items():
        spark.createDataFrame(data, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    current = current_lines_job(spark, str(tmp_path), f"{tmp_path}/out")
    assert sorted(rows(current), key=str) == sorted(clean, key=str)
    assert sorted(rows(spark.read.parquet(f"{tmp_path}/out/unlisted"))) == unlisted
    assert reads["word_lines.parquet"] == times
