"""Queries that hold the file listing against the stored lines of all three line tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tallyspark.sources.tables import corpus_files, count_lines, number_lines, word_lines
from tallyspark.sources.workspace import fresh_path, require_new


def stored_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rows of all line tables: kind, file_id, offset and text."""
    tables = {
        "words": word_lines(spark, data_dir),
        "numbers": number_lines(spark, data_dir),
        "counts": count_lines(spark, data_dir).withColumnRenamed("line", "text"),
    }
    labelled = [lines.select(F.lit(kind).alias("kind"), "file_id", "offset", "text") for kind, lines in tables.items()]
    return reduce(DataFrame.unionByName, labelled)


def landing_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each file is listed, how many rows it has stored, and how many of them are not repeats."""
    once = stored_lines(spark, data_dir).groupBy("file_id", "kind", "offset").agg(F.count(F.lit(1)).alias("copies"))
    stored = once.groupBy("file_id").agg(F.sum("copies").alias("n_rows"), F.count(F.lit(1)).alias("n_lines"))
    listing = corpus_files(spark, data_dir).select("file_id", F.lit(True).alias("listed")).distinct()
    return listing.join(stored, "file_id", "full").select(
        "file_id",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        F.coalesce("n_lines", F.lit(0)).alias("n_lines"),
    )


def redelivered_line_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per path delivered more than once: its distinct lines, and those that every delivery holds."""
    files = corpus_files(spark, data_dir).select("path", "file_id")
    redelivered = files.groupBy("path").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("file_id").alias("deliveries")
    ).where("rows >= 2")
    deliveries = files.join(redelivered, "path", "left_semi").distinct()
    lines = stored_lines(spark, data_dir).join(deliveries, "file_id")
    holders = lines.groupBy("path", "offset", "text").agg(F.count_distinct("file_id").alias("holders"))
    # Lines are added up by the number of deliveries that hold them, then set against all deliveries.
    tally = holders.groupBy("path", "holders").agg(F.count(F.lit(1)).alias("lines"))
    shared = F.when(F.col("holders") == F.col("deliveries"), F.col("lines"))
    return redelivered.join(tally, "path", "left").groupBy("path").agg(
        F.coalesce(F.sum("lines"), F.lit(0)).alias("n_lines"), F.coalesce(F.sum(shared), F.lit(0)).alias("n_shared")
    )


def current_lines_job(spark: SparkSession, data_dir: str, output_dir: str) -> DataFrame:
    """Save each path's newest delivery, each line once, under ``lines``; lines of unlisted files under ``unlisted``.

    The newest delivery is the one that arrived last, ties going to the greatest
    file id. If it has no lines, the path has none.
    """
    require_new(spark, output_dir)
    files, lines = corpus_files(spark, data_dir), stored_lines(spark, data_dir)
    last = F.max(F.struct("arrived_at", "file_id")).over(Window.partitionBy("path"))["file_id"]
    listing = files.select("file_id", "path", last.eqNullSafe(F.col("file_id")).alias("newest"))
    found = Observation()
    placed = lines.join(listing, "file_id", "left").observe(found, F.count_if(F.col("newest").isNull()).alias("unlisted"))
    clean = placed.where("newest").dropDuplicates(["kind", "path", "offset"]).select("kind", "path", "offset", "file_id", "text")
    clean.write.parquet(f"{output_dir}/lines")
    # All lines are read a second time only if some of them are unlisted.
    unlisted = lines.join(files, "file_id", "left_anti")
    (unlisted if found.get["unlisted"] else unlisted.limit(0)).write.parquet(f"{output_dir}/unlisted")
    return spark.read.schema(clean.schema).parquet(f"{output_dir}/lines")


def current_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table of a data folder, saved in a new folder."""
    return current_lines_job(spark, data_dir, fresh_path(spark, "current_lines"))
