"""Text sources and sinks, and the end-to-end jobs that save their outputs."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tallyspark.plans import jobs
from tallyspark.sources import kv_scan, kv_sink, text_scan
from tests.helpers import rows


def test_text_scan_line_endings(spark, tmp_path):
    (tmp_path / "in.txt").write_bytes(b"a\r\nb\rc\n\nd")
    assert rows(text_scan(spark, str(tmp_path / "in.txt"))) == [("a",), ("b",), ("c",), ("",), ("d",)]


def test_kv_scan_edges(spark, tmp_path):
    (tmp_path / "kv.txt").write_bytes(b'a\t1\nb\t2\t3\nnotab\n\t0\n"q\t4\n')
    assert rows(kv_scan(spark, str(tmp_path / "kv.txt"))) == [
        ("a", "1"), ("b", "2\t3"), ("notab", ""), ("", "0"), ('"q', "4")
    ]


def test_kv_sink_writes_label_line_and_refuses_existing_path(spark, tmp_path):
    out = str(tmp_path / "out")
    df = spark.createDataFrame([("Uniques: ", 4)], "k STRING, v BIGINT")
    kv_sink(df, out, "k", "v", single_file=True)
    parts = sorted(Path(out).glob("part-*"))
    assert b"".join(p.read_bytes() for p in parts) == b"Uniques: \t4\n"
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS|already exists"):
        kv_sink(df, out, "k", "v")


def test_kv_sink_round_trip_with_nulls(spark, tmp_path):
    out = str(tmp_path / "rt")
    df = spark.createDataFrame([("a", "1"), ("b", None), ("", "x\ty")], "k STRING, v STRING")
    kv_sink(df, out, "k", "v")
    assert sorted(rows(kv_scan(spark, out))) == sorted([("a", "1"), ("b", ""), ("", "x\ty")])


def test_kv_sink_rejects_keys_that_would_not_read_back(spark, tmp_path):
    df = spark.createDataFrame([("a\tb", "1")], "k STRING, v STRING")
    with pytest.raises(PySparkException):
        kv_sink(df, str(tmp_path / "bad"), "k", "v")


# The tables below are made up for the tests.
def _word_table(spark, tmp_path, texts):
    path = str(tmp_path / "word_lines.parquet")
    data = [(1, i * 10, t) for i, t in enumerate(texts)]
    spark.createDataFrame(data, "file_id BIGINT, offset BIGINT, text STRING").write.parquet(path)
    return path


def _number_table(spark, tmp_path, texts):
    path = str(tmp_path / "number_lines.parquet")
    data = [(7, i * 10, t) for i, t in enumerate(texts)]
    spark.createDataFrame(data, "file_id BIGINT, offset BIGINT, text STRING").write.parquet(path)
    return path


def _lines_of(folder):
    return b"".join(p.read_bytes() for p in sorted(Path(folder).glob("part-*"))).decode().splitlines()


def test_most_frequent_word_job(spark, tmp_path):
    source = _word_table(spark, tmp_path, ["b a Z", "Z a b", "c"])
    out = str(tmp_path / "out")
    answer = jobs.most_frequent_word_job(spark, source, out)
    assert rows(answer) == [("Z", 2)]
    assert _lines_of(f"{out}/answer") == ["Z\t2"]
    assert sorted(_lines_of(f"{out}/frequencies")) == ["Z\t2", "a\t2", "b\t2", "c\t1"]
    with pytest.raises(FileExistsError):
        jobs.most_frequent_word_job(spark, source, out)


def test_frequency_file_is_in_byte_order(spark, tmp_path):
    source = _word_table(spark, tmp_path, ["a 9 Z 10 -1 é", "9 10"])
    out = str(tmp_path / "freq")
    jobs.token_frequency_file_job(spark, source, out)
    assert _lines_of(f"{out}/frequencies") == ["-1\t1", "10\t2", "9\t2", "Z\t1", "a\t1", "é\t1"]


def test_word_search_job_writes_only_on_a_match(spark, tmp_path):
    source = _word_table(spark, tmp_path, ["x y x"])
    assert rows(jobs.word_search_job(spark, "x", source, str(tmp_path / "hit"))) == [("x", 2)]
    assert _lines_of(str(tmp_path / "hit" / "answer")) == ["x\t2"]
    assert rows(jobs.word_search_job(spark, "Hello", source, str(tmp_path / "miss"))) == []
    assert _lines_of(str(tmp_path / "miss" / "answer")) == []


def test_largest_job_quarantines_and_labels(spark, tmp_path):
    source = _number_table(spark, tmp_path, ["-3 -8 x", "-1 1.5"])
    out = str(tmp_path / "largest")
    assert rows(jobs.largest_number_job(spark, source, out)) == [(-1,)]
    assert _lines_of(f"{out}/answer") == ["largest\t-1"]
    bad = spark.read.parquet(f"{out}/quarantine")
    assert sorted(rows(bad, "offset", "pos", "token")) == [(0, 3, "x"), (10, 2, "1.5")]
    out0 = str(tmp_path / "largest0")
    assert rows(jobs.largest_number_job(spark, source, out0, floor=0)) == [(0,)]


def test_average_job_two_stages(spark, tmp_path):
    source = _number_table(spark, tmp_path, ["2 2 2", "5 junk"])
    out = str(tmp_path / "avg")
    assert rows(jobs.average_number_job(spark, source, out)) == [(2.75,)]
    assert _lines_of(f"{out}/answer") == ["Average\t2.75"]
    assert _lines_of(f"{out}/frequencies") == ["2\t3", "5\t1", "junk\t1"]
    out2 = str(tmp_path / "avg2")
    assert rows(jobs.average_number_job(spark, source, out2, per_distinct=True)) == [(5.5,)]


def test_unique_and_odd_even_jobs(spark, tmp_path):
    source = _number_table(spark, tmp_path, ["7 +7 007 2 2", "-0 x"])
    assert rows(jobs.unique_numbers_job(spark, source, str(tmp_path / "u"))) == [(3,)]
    assert _lines_of(str(tmp_path / "u" / "answer")) == ["Uniques: \t3"]
    assert rows(jobs.unique_spellings_job(spark, source, str(tmp_path / "s"))) == [(6,)]
    groups = jobs.odd_even_job(spark, source, str(tmp_path / "oe"), distinct=False)
    assert dict(rows(groups)) == {"even": [0, 2, 2], "odd": [7, 7, 7]}
    assert _lines_of(str(tmp_path / "oe" / "answer")) == ["even\t0 2 2", "odd\t7 7 7"]


def test_parity_values_are_partitioned(spark, tmp_path):
    source = _number_table(spark, tmp_path, ["1 2 3 -4 2"])
    out = str(tmp_path / "pv")
    table = jobs.parity_values_partitioned_job(spark, source, out)
    assert sorted(rows(table)) == [(-4, "even"), (1, "odd"), (2, "even"), (3, "odd")]
    assert sorted(p.name for p in Path(out, "values").glob("parity=*")) == ["parity=even", "parity=odd"]
    assert table.where(F.col("parity") == "odd").count() == 2


def test_command_line_runs_a_job_and_refuses_an_existing_folder(spark, tmp_path, capsys):
    from tallyspark.__main__ import main

    source = _word_table(spark, tmp_path, ["b a b", "c b"])
    out = str(tmp_path / "cli")
    assert main(["most-frequent-word", source, out]) == 0
    assert capsys.readouterr().out.strip() == "b\t3"
    with pytest.raises(FileExistsError):
        main(["most-frequent-word", source, out])


def test_count_file_jobs(spark, tmp_path):
    # made-up saved count lines, with one bad line
    path = str(tmp_path / "count_lines.parquet")
    data = [(1, 0, "a\t3"), (1, 4, "7\t2\r"), (1, 9, "b\tx"), (2, 0, "a\t4")]
    spark.createDataFrame(data, "file_id BIGINT, offset BIGINT, line STRING").write.parquet(path)
    assert rows(jobs.top_word_from_count_files_job(spark, path, str(tmp_path / "t"))) == [("a", 4)]
    assert _lines_of(str(tmp_path / "t" / "answer")) == ["a\t4"]
    assert rows(spark.read.parquet(str(tmp_path / "t" / "quarantine")), "offset") == [(9,)]
    assert rows(jobs.unique_from_count_files_job(spark, path, str(tmp_path / "u"))) == [(2,)]
    assert _lines_of(str(tmp_path / "u" / "answer")) == ["Uniques: \t2"]
    assert rows(jobs.average_from_count_files_job(spark, path, str(tmp_path / "a"))) == [(7.0,)]
    clean = jobs.count_file_normalize_job(spark, path, str(tmp_path / "n"))
    assert sorted(rows(clean)) == [("7\t2",), ("a\t3",), ("a\t4",)]


def test_keys_with_a_carriage_return_stay_whole(spark, tmp_path):
    path = str(tmp_path / "count_lines.parquet")
    lines = [(1, 0, "a\rb\t9"), (1, 5, "c\t2")]  # made up: a carriage return inside a key
    spark.createDataFrame(lines, "file_id BIGINT, offset BIGINT, line STRING").write.parquet(path)
    assert sorted(rows(jobs.count_file_normalize_job(spark, path, str(tmp_path / "n")))) == [("a\rb\t9",), ("c\t2",)]
    assert rows(jobs.top_word_from_count_files_job(spark, path, str(tmp_path / "t"))) == [("a\rb", 9)]
    assert rows(jobs.read_frequency_file(spark, str(tmp_path / "t" / "answer"))) == [("a\rb", 9)]


def test_command_line_keeps_stream_counts_across_runs(spark, tmp_path):
    from tallyspark.__main__ import main
    from tallyspark.streaming.store import KeyedTable

    landing = tmp_path / "landing"
    spark.createDataFrame([(1, 0, "a b a")], "file_id BIGINT, offset BIGINT, text STRING").write.parquet(str(landing / "one"))
    state = str(tmp_path / "state")
    assert main(["incremental-word-count", str(landing / "one"), state]) == 0
    counts = KeyedTable(spark, f"{state}/counts", key=["token"], merge="add").latest()
    assert sorted(rows(counts)) == [("a", 2), ("b", 1)]
