"""Streaming jobs: the counting queries kept current as line files land.

Every job reads a line table as a Structured Streaming file source (a folder
where Parquet files land, or a single Parquet file), keeps its progress in a
checkpoint folder and stores its result in a table committed once per
micro-batch (see ``store``: keyed results as change sets plus periodic
snapshots, one-row results as snapshots). Runs use ``availableNow``: each run takes everything
that has landed since the last one, in as many micro-batches as the source
allows, and stops. A run that is stopped part way resumes from its checkpoint
on the next run; a micro-batch that was already committed is not applied again.

Aggregates live in Spark's state store, so the stream never re-reads old
input. Quarantines of bad tokens are written by a second query on the same
source with Spark's exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark import operators as op
from tallyspark.functions.numbers import integer_value, real_value
from tallyspark.functions.text import token_array
from tallyspark.plans.files import HOUR_MICROS, file_watermarks
from tallyspark.sources.tables import SCHEMAS
from tallyspark.streaming.store import KeyedTable, SnapshotTable


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath) and fs.getFileStatus(hpath).isFile())


def stream_lines(spark: SparkSession, path: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """A line table read as a stream with its declared schema.

    ``path`` is a folder where files land, or one Parquet file. A file source
    needs a folder or a pattern, so a single file is named by a pattern that
    matches only itself. ``files_per_batch`` caps the files per micro-batch;
    files are taken in the order they were last modified.
    """
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_file(spark, path):
        path = f"{path[:-1]}[{path[-1]}]"
    return reader.parquet(path)


def _run(writer, checkpoint: str) -> None:
    """Run a stream over everything available now, then stop."""
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def _replace(table: SnapshotTable):
    """foreachBatch sink: the batch output is the whole new result."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch)

    return sink


def _record(table: KeyedTable):
    """foreachBatch sink: the batch's rows are this batch's changes to a keyed table."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, batch)

    return sink


def _result(spark: SparkSession, table, schema: str) -> DataFrame:
    latest = table.latest()
    return latest if latest is not None else spark.createDataFrame([], schema)


def _quarantine_stream(tokens: DataFrame, bad: F.Column, work_dir: str) -> None:
    rows = tokens.where(bad).select("file_id", "offset", "pos", "token")
    writer = rows.writeStream.format("parquet").option("path", f"{work_dir}/quarantine")
    _run(writer, f"{work_dir}/checkpoints/quarantine")


# ----------------------------------------------------------------------- words


def word_count_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running count of every token.

    Each micro-batch stores only the tokens whose counts it changed (update
    mode), as changes to a keyed table; see ``store.KeyedTable``.
    """
    counts = op.word_count(op.tokenize(stream_lines(spark, source, "word_lines", files_per_batch)))
    table = KeyedTable(spark, f"{work_dir}/counts", key=["token"], merge="replace")
    _run(counts.writeStream.outputMode("update").foreachBatch(_record(table)), f"{work_dir}/checkpoints/counts")
    return _result(spark, table, "token STRING, freq BIGINT")


def top_word_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """The current most frequent token (ties to the smallest UTF-8 bytes).

    Counts only grow, so after a micro-batch the leader is either the previous
    leader or one of the tokens whose counts the batch changed: a token the
    batch did not touch still has a count no larger than the old leader's,
    and loses a tie to it as before. Each batch therefore looks only at its
    changed counts (update mode) and the stored leader, never at the whole
    count state.
    """
    counts = op.word_count(op.tokenize(stream_lines(spark, source, "word_lines", files_per_batch)))
    table = SnapshotTable(spark, f"{work_dir}/top")

    def lead(batch: DataFrame, batch_id: int) -> None:
        if table.is_committed(batch_id):
            return
        previous = table.latest()
        candidates = batch
        if previous is not None:
            candidates = previous.join(batch.select("token"), on="token", how="left_anti").unionByName(batch)
        table.commit(batch_id, op.top_word(candidates))

    _run(counts.writeStream.outputMode("update").foreachBatch(lead), f"{work_dir}/checkpoints/top")
    return _result(spark, table, "token STRING, freq BIGINT")


def word_search_stream(
    spark: SparkSession, word: str, source: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running count of one word; no row until it occurs."""
    tokens = op.tokenize(stream_lines(spark, source, "word_lines", files_per_batch))
    hits = op.word_search(tokens, word)
    table = SnapshotTable(spark, f"{work_dir}/hits")
    _run(hits.writeStream.outputMode("complete").foreachBatch(_replace(table)), f"{work_dir}/checkpoints/hits")
    return _result(spark, table, "token STRING, freq BIGINT")


def term_hits_stream(
    spark: SparkSession, terms: DataFrame, source: str, work_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Running occurrences of every search term that occurs, terms matched exactly as stored.

    The term list is a static table joined to the stream; it is broadcast when
    proven small.
    """
    wanted = terms.where(F.col("term").isNotNull()).select(F.col("term").alias("token")).distinct()
    tokens = op.tokenize(stream_lines(spark, source, "word_lines", files_per_batch))
    hits = op.word_count(tokens.join(wanted, on="token", how="left_semi"))
    table = KeyedTable(spark, f"{work_dir}/hits", key=["token"], merge="replace")
    _run(hits.writeStream.outputMode("update").foreachBatch(_record(table)), f"{work_dir}/checkpoints/hits")
    return _result(spark, table, "token STRING, freq BIGINT").select(F.col("token").alias("term"), "freq")


def incremental_word_count(spark: SparkSession, source: str, store_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Add newly landed word files to a stored token-count table, each file exactly once.

    The stream's file log records which files are done; each micro-batch
    counts its own lines and stores those counts as increments of a keyed
    table (see ``store.KeyedTable``), so equal tokens add up and a batch costs
    only its own lines. Any number of runs, stops and restarts give the counts
    of all lines that have landed.
    """
    lines = stream_lines(spark, source, "word_lines", files_per_batch)
    table = KeyedTable(spark, f"{store_dir}/counts", key=["token"], merge="add")

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.commit(batch_id, op.word_count(op.tokenize(batch)))

    _run(lines.writeStream.foreachBatch(merge), f"{store_dir}/checkpoints/lines")
    return _result(spark, table, "token STRING, freq BIGINT")


def hourly_word_counts_stream(
    spark: SparkSession, source: str, files: DataFrame, work_dir: str, delay_hours: int = 2, files_per_batch: int | None = None
) -> DataFrame:
    """Token counts per UTC hour in which each file was written, without files that land too late.

    The stream keeps one count per file and token, committed once per micro-batch.
    After each run the files listing says when every file with rows was written and
    landed, and so which files are late (``plans.files.file_watermarks``); files that
    are unlisted or have no ``written_at`` are left out. As lateness is judged per file
    over all that has landed, it depends neither on the size of the micro-batches nor
    on the order of the part files within a run.

    A window is committed to ``windows`` once, by the first run after which no file can
    change it. All lines of a file must therefore have landed by the run that closes
    its window. A commit that was cut short is ignored and made anew by the next run.
    Each run also saves under ``files`` which files had landed and which of them were late.

    Returns the closed windows together with those that are still open.
    """
    counts = KeyedTable(spark, f"{work_dir}/counts", key=["file_id", "token"], merge="add")

    def add(batch: DataFrame, batch_id: int) -> None:
        # The null token counts the rows, so that files without any token are known too.
        none = F.array(F.lit(None).cast("string"))
        tokens = batch.select("file_id", F.explode(F.concat(none, F.coalesce(token_array("text"), F.array()))).alias("token"))
        counts.commit(batch_id, tokens.groupBy("file_id", "token").agg(F.count(F.lit(1)).alias("freq")))

    lines = stream_lines(spark, source, "word_lines", files_per_batch)
    _run(lines.writeStream.foreachBatch(add), f"{work_dir}/checkpoints/counts")

    schema = "window_start TIMESTAMP, token STRING, freq BIGINT"
    windows = SnapshotTable(spark, f"{work_dir}/windows")

    def closed() -> DataFrame:
        paths = [path for _, path in windows.committed_after(-1)]
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    per_file = _result(spark, counts, "file_id BIGINT, token STRING, freq BIGINT")
    marks = file_watermarks(per_file.where("token IS NULL"), files, delay_hours)
    hour = F.lit(HOUR_MICROS)
    start = F.timestamp_micros(F.floor(F.unix_micros("written_at") / hour) * hour)
    emitted = closed().select("window_start").distinct().withColumn("closed", F.lit(True))
    # Saved, as it takes a read of all counts, and so that its true size decides how it is joined.
    landed = SnapshotTable(spark, f"{work_dir}/files")
    landed.commit_next(marks.select("file_id", "written_at", "late", start.alias("window_start")).join(emitted, "window_start", "left"))
    known = landed.latest()
    latest = known.agg(F.max("written_at")).first()[0]
    if latest is None:
        return closed()
    pending = known.where("NOT late AND closed IS NULL").select("file_id", "window_start")
    hourly = counts.increments().where("token IS NOT NULL").join(pending, on="file_id").groupBy("window_start", "token")
    hourly = hourly.agg(F.sum("freq").alias("freq"))
    final = F.col("window_start") + F.expr(f"INTERVAL {int(delay_hours) + 1} HOURS") <= F.lit(latest)
    windows.commit_next(hourly.where(final))
    return closed().unionByName(hourly.where(~final))


# --------------------------------------------------------------------- numbers


def _number_tokens(spark: SparkSession, source: str, files_per_batch: int | None) -> DataFrame:
    lines = stream_lines(spark, source, "number_lines", files_per_batch)
    return op.tokenize(lines, keep=("file_id", "offset"), with_pos=True)


def largest_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running largest integer; tokens that are not integers go to ``quarantine``."""
    tokens = _number_tokens(spark, source, files_per_batch).withColumn("n", integer_value("token"))
    _quarantine_stream(tokens, F.col("n").isNull(), work_dir)
    best = tokens.agg(F.max("n").alias("largest"))
    table = SnapshotTable(spark, f"{work_dir}/largest")
    _run(best.writeStream.outputMode("complete").foreachBatch(_replace(table)), f"{work_dir}/checkpoints/largest")
    latest = table.latest()
    return latest if latest is not None else spark.createDataFrame([(None,)], "largest BIGINT")


def average_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Running mean of all real tokens; tokens that are not real numbers go to ``quarantine``."""
    tokens = _number_tokens(spark, source, files_per_batch).withColumn("x", real_value("token"))
    _quarantine_stream(tokens, F.col("x").isNull(), work_dir)
    totals = tokens.agg(F.sum("x").alias("total"), F.count("x").alias("n"))
    table = SnapshotTable(spark, f"{work_dir}/totals")
    _run(totals.writeStream.outputMode("complete").foreachBatch(_replace(table)), f"{work_dir}/checkpoints/totals")
    latest = _result(spark, table, "total DOUBLE, n BIGINT")
    empty = spark.createDataFrame([(None, 0)], "total DOUBLE, n BIGINT")
    totals_now = latest.unionByName(empty).agg(F.sum("total").alias("total"), F.sum("n").alias("n"))
    return totals_now.select(F.when(F.col("n") > 0, F.col("total") / F.col("n")).alias("average"))


def unique_numbers_stream(spark: SparkSession, source: str, work_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Exact running count of distinct integer values.

    The distinct values themselves are the stream's state (one entry per
    value, kept in the state store on the executors), so the count is exact.
    """
    tokens = _number_tokens(spark, source, files_per_batch).withColumn("n", integer_value("token"))
    _quarantine_stream(tokens, F.col("n").isNull(), work_dir)
    uniques = tokens.where(F.col("n").isNotNull()).dropDuplicates(["n"]).agg(F.count(F.lit(1)).alias("uniques"))
    table = SnapshotTable(spark, f"{work_dir}/uniques")
    _run(uniques.writeStream.outputMode("complete").foreachBatch(_replace(table)), f"{work_dir}/checkpoints/uniques")
    latest = table.latest()
    return latest if latest is not None else spark.createDataFrame([(0,)], T.StructType([T.StructField("uniques", T.LongType())]))
