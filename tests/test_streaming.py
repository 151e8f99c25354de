"""Streams over a landing folder: batches, restarts and replays add nothing twice."""

from __future__ import annotations

import os
from collections import Counter
from pathlib import Path

from tallyspark.plans.files import file_watermarks
from tallyspark.streaming import jobs
from tests.helpers import rows

# made-up word files, landed one after another
FILES = [
    ["the cat", "the dog the"],
    ["a b", None, "the\tcat"],
    ["", "dog dog", "the"],
    ["b a Z", "Z"],
]


def _land(spark, folder: Path, index: int, texts, table="word_lines"):
    data = [(index, i * 100, t) for i, t in enumerate(texts)]
    target = folder / f"f{index:03d}"
    spark.createDataFrame(data, "file_id BIGINT, offset BIGINT, text STRING").coalesce(1).write.parquet(str(target))
    for part in target.glob("*.parquet"):
        os.replace(part, folder / f"{index:03d}.parquet")
        os.utime(folder / f"{index:03d}.parquet", (1_700_000_000 + index, 1_700_000_000 + index))


def _expected(texts_lists):
    counts = Counter()
    for texts in texts_lists:
        for t in texts:
            if t is not None:
                counts.update(t.replace("\t", " ").split())
    return counts


def test_word_count_stream_across_runs(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "work")
    for i in (0, 1):
        _land(spark, landing, i, FILES[i])
    first = dict(rows(jobs.word_count_stream(spark, str(landing), work, files_per_batch=1)))
    assert first == _expected(FILES[:2])
    for i in (2, 3):
        _land(spark, landing, i, FILES[i])
    second = dict(rows(jobs.word_count_stream(spark, str(landing), work, files_per_batch=1)))
    assert second == _expected(FILES)
    # a run with nothing new changes nothing
    assert dict(rows(jobs.word_count_stream(spark, str(landing), work, files_per_batch=1))) == second


def test_incremental_counts_survive_a_lost_commit(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    store = str(tmp_path / "store")
    for i in range(3):
        _land(spark, landing, i, FILES[i])
    jobs.incremental_word_count(spark, str(landing), store, files_per_batch=1)
    # Forget that the last micro-batch finished, as after a stop between the
    # table commit and the stream's own commit: the batch is replayed on restart.
    commits = sorted((Path(store) / "checkpoints" / "lines" / "commits").glob("[0-9]*"), key=lambda p: int(p.name))
    last = commits[-1]
    last.unlink()
    (last.parent / f".{last.name}.crc").unlink(missing_ok=True)
    _land(spark, landing, 3, FILES[3])
    result = dict(rows(jobs.incremental_word_count(spark, str(landing), store, files_per_batch=1)))
    assert result == _expected(FILES)


def test_top_word_and_search_streams(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, texts in enumerate(FILES):
        _land(spark, landing, i, texts)
    assert rows(jobs.top_word_stream(spark, str(landing), str(tmp_path / "top"), files_per_batch=2)) == [("the", 5)]
    assert rows(jobs.word_search_stream(spark, "dog", str(landing), str(tmp_path / "s"), files_per_batch=1)) == [("dog", 3)]
    assert rows(jobs.word_search_stream(spark, "Hello", str(landing), str(tmp_path / "s2"))) == []


def test_number_streams_quarantine_bad_tokens(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    texts = [["-3 -8", "x 007"], ["1.5 +7", "-0"], ["nan 2"]]
    for i, t in enumerate(texts):
        _land(spark, landing, i, t)
    assert rows(jobs.largest_stream(spark, str(landing), str(tmp_path / "l"), files_per_batch=1)) == [(7,)]
    bad = spark.read.parquet(str(tmp_path / "l" / "quarantine"))
    assert sorted(rows(bad, "token")) == [("1.5",), ("nan",), ("x",)]
    uniques = jobs.unique_numbers_stream(spark, str(landing), str(tmp_path / "u"), files_per_batch=1)
    assert rows(uniques) == [(5,)]
    mean = rows(jobs.average_stream(spark, str(landing), str(tmp_path / "a"), files_per_batch=1))[0][0]
    assert abs(mean - (-3 - 8 + 7 + 1.5 + 7 + 0 + 2) / 7) < 1e-12


def test_hourly_stream_drops_late_files(spark, tmp_path):
    import datetime as dt

    def ts(h, m=0):
        return dt.datetime(2026, 1, 10, h, m)

    # made-up listing: file 3 is written at 01:30 but lands after a 06:10 file
    listing = spark.createDataFrame(
        [(1, "/w/1", "words", ts(1, 10), ts(1, 20)),
         (2, "/w/2", "words", ts(6, 10), ts(6, 20)),
         (3, "/w/3", "words", ts(1, 30), ts(7, 0)),
         (4, "/w/4", "words", ts(5, 30), ts(7, 30)),
         (5, "/w/5", "words", None, ts(8, 0))],
        "file_id BIGINT, path STRING, kind STRING, written_at TIMESTAMP, arrived_at TIMESTAMP",
    )
    landing = tmp_path / "landing"
    landing.mkdir()
    texts = {1: ["a b"], 2: ["b"], 3: ["a a"], 4: ["c"], 5: ["z"]}
    for i in range(1, 6):
        _land(spark, landing, i, texts[i])
    expected = [(ts(1), "a", 1), (ts(1), "b", 1), (ts(5), "c", 1), (ts(6), "b", 1)]
    for per_batch in (1, 2, 10):
        work = str(tmp_path / f"h{per_batch}")
        got = rows(jobs.hourly_word_counts_stream(spark, str(landing), listing, work, files_per_batch=per_batch))
        assert sorted(got) == expected
    marks = file_watermarks(spark.read.parquet(str(landing)), listing)
    assert rows(marks.where("late"), "file_id") == [(3,)]

    # The same files landing over two runs of one stream give the same windows.
    later = tmp_path / "later"
    later.mkdir()
    work = str(tmp_path / "two-runs")
    for i in (1, 2):
        _land(spark, later, i, texts[i])
    jobs.hourly_word_counts_stream(spark, str(later), listing, work, files_per_batch=1)
    for i in (3, 4, 5):
        _land(spark, later, i, texts[i])
    got = rows(jobs.hourly_word_counts_stream(spark, str(later), listing, work, files_per_batch=1))
    assert sorted(got) == expected

    # Commits cut short leave data files without a success marker; the next run makes them anew.
    for marker in Path(work, "windows").rglob("_SUCCESS"):
        marker.unlink()
    got = rows(jobs.hourly_word_counts_stream(spark, str(later), listing, work, files_per_batch=1))
    assert sorted(got) == expected


def test_hourly_stream_over_odd_rows_judges_files_once(spark, tmp_path):
    from datetime import datetime

    late, early, noon = datetime(1700, 1, 1, 5), datetime(2026, 1, 10, 1, 30), datetime(2026, 1, 10, 12)
    # made-up listing: file 2 is listed twice, file 3 is very old, file 4 has no tokens, file 9 no rows and file 6 no entry
    listing = spark.createDataFrame(
        [(1, early, early), (2, noon, noon), (2, noon, noon), (3, late, datetime(2026, 1, 10, 13)),
         (4, noon, noon), (5, None, noon), (9, datetime(2026, 1, 11), early)],
        "file_id BIGINT, written_at TIMESTAMP, arrived_at TIMESTAMP",
    )
    landing = tmp_path / "landing"
    landing.mkdir()
    for i, texts in enumerate([["a b", None, "a"], ["b"], ["x"], ["", None], ["y"], ["z"]], 1):
        _land(spark, landing, i, texts)
    lines = [(1, 0, "a b"), (1, 900, "b")]
    spark.createDataFrame(lines, "file_id BIGINT, offset BIGINT, text STRING").coalesce(1).write.parquet(str(tmp_path / "again"))
    for part in (tmp_path / "again").glob("*.parquet"):
        os.replace(part, landing / "007.parquet")
    work = str(tmp_path / "work")
    got = jobs.hourly_word_counts_stream(spark, str(landing), listing, work, files_per_batch=2)
    one, twelve = datetime(2026, 1, 10, 1), datetime(2026, 1, 10, 12)
    assert sorted(rows(got)) == [(one, "a", 3), (one, "b", 3), (twelve, "b", 2)]
    # Counts go straight into the hours, and which files are late is not worked out again.
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "keys=[file_id" not in plan and "Window" not in plan
    # A run with nothing new closes no window again.
    again = jobs.hourly_word_counts_stream(spark, str(landing), listing, work)
    assert sorted(rows(again)) == sorted(rows(got))


def test_hourly_stream_before_anything_landed(spark, tmp_path):
    listing = spark.createDataFrame([], "file_id BIGINT, written_at TIMESTAMP, arrived_at TIMESTAMP")
    (tmp_path / "landing").mkdir()
    got = jobs.hourly_word_counts_stream(spark, str(tmp_path / "landing"), listing, str(tmp_path / "work"))
    assert got.columns == ["window_start", "token", "freq"] and rows(got) == []


def test_searches_and_averages_go_on_after_a_restart(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    terms = spark.createDataFrame([("7",), ("x",), ("8",)], "term STRING")
    # made-up files in two runs of the same streams
    expected = [([("7", 2)], [("7", 2)], 7.0, 1), ([("7", 3)], [("7", 3), ("8", 1)], 7.25, 2)]
    for i, texts in enumerate([["7 7"], ["8 7"]]):
        _land(spark, landing, i, texts)
        source, work = str(landing), str(tmp_path)
        assert rows(jobs.word_search_stream(spark, "7", source, f"{work}/search")) == expected[i][0]
        assert sorted(rows(jobs.term_hits_stream(spark, terms, source, f"{work}/terms"))) == expected[i][1]
        assert rows(jobs.average_stream(spark, source, f"{work}/average")) == [(expected[i][2],)]
        assert rows(jobs.unique_numbers_stream(spark, source, f"{work}/uniques")) == [(expected[i][3],)]


def test_keyed_table_compacts_and_ignores_replays(spark, tmp_path):
    from tallyspark.streaming.store import KeyedTable

    # made-up per-batch changes
    batches = [
        [("a", 1), ("b", 1)],
        [("a", 3)],
        [("c", 2)],
        [("b", 5), ("d", 1)],
        [("a", 4)],
    ]
    latest = KeyedTable(spark, str(tmp_path / "latest"), key=["token"], merge="replace", compact_every=2)
    added = KeyedTable(spark, str(tmp_path / "added"), key=["token"], merge="add", compact_every=2)
    for batch_id, data in enumerate(batches):
        df = spark.createDataFrame(data, "token STRING, freq BIGINT")
        latest.commit(batch_id, df)
        added.commit(batch_id, df)
        # a replayed batch changes nothing
        latest.commit(batch_id, spark.createDataFrame([("a", 999)], "token STRING, freq BIGINT"))
        added.commit(batch_id, df)
    assert sorted(rows(latest.latest())) == [("a", 4), ("b", 5), ("c", 2), ("d", 1)]
    assert sorted(rows(added.latest())) == [("a", 8), ("b", 6), ("c", 2), ("d", 1)]
    assert any((tmp_path / "latest" / "snapshots").iterdir())
    assert added.increments().groupBy().sum("freq").collect()[0][0] == 17


def test_top_word_stream_follows_a_changing_leader(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    work = str(tmp_path / "top")
    # made-up files: the leader changes, then a tie is broken by byte order
    files = [["b b a"], ["a a"], ["c c c"], ["b"], ["a"]]
    expected = [("b", 2), ("a", 3), ("a", 3), ("a", 3), ("a", 4)]
    for i, texts in enumerate(files):
        _land(spark, landing, i, texts)
        assert rows(jobs.top_word_stream(spark, str(landing), work, files_per_batch=1)) == [expected[i]]


def test_number_streams_across_runs_quarantine_each_bad_token_once(spark, tmp_path):
    landing = tmp_path / "landing"
    landing.mkdir()
    # made-up number files with bad tokens in both runs
    first, second = [["5 x", "-2"], ["y 3"]], [["9 z", "x"]]
    for i, texts in enumerate(first):
        _land(spark, landing, i, texts)
    work = str(tmp_path / "largest")
    assert rows(jobs.largest_stream(spark, str(landing), work, files_per_batch=1)) == [(5,)]
    for i, texts in enumerate(second, start=len(first)):
        _land(spark, landing, i, texts)
    assert rows(jobs.largest_stream(spark, str(landing), work, files_per_batch=1)) == [(9,)]
    bad = spark.read.parquet(f"{work}/quarantine")
    assert sorted(rows(bad, "token")) == [("x",), ("x",), ("y",), ("z",)]
    uniques = str(tmp_path / "uniques")
    jobs.unique_numbers_stream(spark, str(landing / "000.parquet"), uniques)
    assert rows(jobs.unique_numbers_stream(spark, str(landing), uniques + "-all")) == [(4,)]
